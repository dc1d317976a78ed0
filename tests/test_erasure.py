"""Erasing inactive customers; all rows are made up."""

import datetime as dt
import glob
from collections import Counter

from tavola import jobs
from tavola.plans.enriched import stage_customers, stage_order_lines, stage_orders
from tavola.plans.erasure import CustomerTables
from tests.rawdata import line, order, write_raw


def bag(rows):
    return Counter(tuple(r[c] for c in sorted(rows.columns)) for r in rows.collect())


def test_inactive_customers_leave_every_table_and_sales_stay(spark, tmp_folder):
    def customer(name, signup, **more):
        return {"customer_id": name, "signup_date": signup, "email": f"{name.strip()}@example.com", "loyalty_tier": "Gold", **more}

    later = {"_loaded_at": dt.datetime(2025, 3, 1)}
    raw = write_raw(spark, f"{tmp_folder}/raw", {
        "raw_customers": [
            customer("gone", "2023-05-01"), customer("gone", "2023-05-01"), customer(" gone ", "2023-05-01", **later), customer("Gone", "2025-01-01"),
            customer("returned", "2023-05-01"), customer("cancelled", "2023-05-01"), customer("undated", None), customer("silent", "2024-12-31"),
        ],
        "raw_orders": [
            order("1", "gone", date="2024-12-31"), order("2", " gone ", date="2024-02-01"), order("2", "gone", date="2024-03-01", **later),
            order("3", "gone", date=None), order("4", "returned", date="2025-01-01"), order("5", "cancelled", date="2025-06-01", status="Cancelled"),
            order("6", None, date="2024-12-30"), order("7", "stranger", date="2024-12-30"), order("8", "Gone", date="2024-12-30"),
            order("9", "gone", date="2024-12-30", status="Cancelled"), order(None, "gone", date="2024-12-30"),
        ],
        "raw_locations": [{"location_id": "L1"}],
    })
    stored = CustomerTables(spark, f"{tmp_folder}/stored")
    stored.create(jobs.warehouse(spark, raw))
    before = stored.read("fct_sales").select("order_id", "date_key", "location_key", "total_amount")
    sales = bag(before)
    rows = {r[0]: tuple(r)[1:] for r in stored.erase_inactive(dt.date(2025, 1, 1)).collect()}
    assert rows == {
        "int_customers": (6, 2, 0, 4), "dim_customer": (7, 2, 0, 5), "snapshot_customers_by_time": (7, 3, 0, 4),
        "fct_sales": (7, 0, 3, 7), "raw_orders": (11, 0, 6, 11), "raw_customers": (8, 4, 0, 4),
    }
    assert bag(stored.read("fct_sales").select("order_id", "date_key", "location_key", "total_amount")) == sales

    # The other tables are what the changed raw tables give.
    for name in ("raw_customers", "raw_orders"):
        stored.read(name).write.mode("overwrite").parquet(f"{raw}/{name}.parquet")
    jobs.close(spark, raw)
    for name in ("int_customers", "dim_customer", "snapshot_customers_by_time", "fct_sales"):
        assert bag(stored.read(name)) == bag(getattr(jobs, name)(spark, raw)), name

    assert all(r["rows_removed"] == r["rows_changed"] == 0 for r in stored.erase_inactive(dt.date(2025, 1, 1)).collect())
    for path in glob.glob(f"{tmp_folder}/stored/**/*.parquet", recursive=True):
        assert not spark.read.parquet(path).filter("contains(to_json(struct(*)), 'silent')").head(1)


def test_first_columns_of_current_rows_do_not_need_the_others(spark, tmp_folder):
    """Versions with the same lineage: the greater values win, whether or not the last columns are read."""
    people = [{"customer_id": "c", "first_name": a, "signup_date": b, "loyalty_tier": t} for a, b, t in (
        ("Ann", "2024-01-01", "Silver"), ("Ann", None, "Gold"), ("Ann", "2023-01-01", "Gold"), (None, "2025-01-01", "Gold"))]
    raw = write_raw(spark, f"{tmp_folder}/raw", {
        "raw_customers": [*people, {"customer_id": None, "signup_date": "2024-01-01"}],
        "raw_orders": [
            order("1", "a", date="2025-01-01", total="9.00"), order("1", "a", date="2025-01-02", total="1.00"), order("1", None, date="2025-01-03"),
            order(" 1 ", "a", date=None), order(None), order("2", "a", _source_file="a.csv"), order("2", "b", _source_file="b.csv", date=None),
        ],
        "raw_order_items": [line("1", "o", quantity="1"), line("1", "o", quantity="2"), line("1", "p", quantity=None), line("1", None), line("2", None)],
    })
    w = jobs.warehouse(spark, raw)
    for stage, name, last in ((stage_customers, "raw_customers", "signup_date"), (stage_orders, "raw_orders", "order_date"), (stage_order_lines, "raw_order_items", "order_id")):
        some = stage(w.raw(name), last_column=last)
        assert some.columns[-3:] == [last, "_loaded_at", "_source_file"]
        assert bag(some) == bag(stage(w.raw(name)).select(*some.columns)) and some.count(), name
