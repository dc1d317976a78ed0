"""Reports across deliveries, baskets and runs; all rows are made up."""

import collections
import datetime as dt
import itertools
from decimal import Decimal

from tavola import jobs
from tavola.plans import analysis
from tests.rawdata import line, order, write_raw


def at(day, hour=0):
    return {"_loaded_at": dt.datetime(2025, 1, day, hour)}


def test_days_are_restated_by_late_corrected_and_moved_orders(spark, tmp_folder):
    orders = [
        order("same", date="2025-01-01", total="10", **at(2)),
        order("late", date="2025-01-01", total="5", **at(3)),  # loaded when the day has closed
        order("fixed", date="2025-01-02", total="7", **at(3)), order("fixed", date="2025-01-02", total="9", **at(5)),
        order("early fix", date="2025-01-03", total="1", **at(3)), order("early fix", date="2025-01-03", total="2", **at(4, 23)),
        order("moved", date="2025-01-04", total="3", **at(5)), order("moved", date="2025-01-05", total="3", **at(8)),
        order("cancelled", date="2025-01-06", location=None, **at(7)), order("cancelled", date="2025-01-06", location=None, status="Cancelled", **at(9)),
        order("undated", date=None, **at(2)),
    ]
    write_raw(spark, tmp_folder, {"raw_orders": orders})
    got = {(r["order_date"].day, r["location_id"]): tuple(r)[2:] for r in jobs.rpt_restated_days(spark, tmp_folder).collect()}
    assert got == {
        (1, "L1"): (1, 10, 2, 15, 5, 1, True), (2, "L1"): (1, 7, 1, 9, 2, 0, True), (3, "L1"): (1, 2, 1, 2, 0, 0, False),
        (4, "L1"): (1, 3, 0, 0, -3, 0, True), (5, "L1"): (0, 0, 1, 3, 3, 0, True), (6, None): (1, 11, 0, 0, -11, 0, True),
    }


def test_pairs_contribution_and_values(spark, tmp_folder):
    baskets = {"O1": "ABBC", "O2": "BA", "O3": "A", "O4": "CX", "O5": "CB"}  # X is on no menu
    orders = [order(o, payment="Cash" if o != "O2" else "Credit Card", type_="dine-in" if o == "O3" else "Dine-In") for o in baskets]
    orders += [order("O9", status="Cancelled", type_=None), order("O8", date=None)]
    lines = [line(f"{o}{i}", o, item) for o, items in [*baskets.items(), ("O9", "AC")] for i, item in enumerate(items)]
    menu = [{"item_id": i, "item_name": i.lower(), "base_price": "10", "calories": "100"} for i in "ABC"]
    recipe = {"raw_ingredients": [{"ingredient_id": "G", "cost_per_unit": "2.00"}], "raw_menu_item_ingredients": [{"item_id": "B", "ingredient_id": "G", "quantity_required": "0.5"}]}
    write_raw(spark, tmp_folder, {"raw_orders": orders, "raw_order_items": lines[::-1], "raw_menu_items": menu, **recipe})

    sets = [{*items} - {"X"} for items in baskets.values()]
    single = collections.Counter(i for s in sets for i in s)
    together = collections.Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    rows = {(r["item_a_id"], r["item_b_id"]): r for r in jobs.rpt_item_pairs(spark, tmp_folder).collect()}
    assert {*rows} == {*together}
    for (a, b), r in rows.items():
        n = together[a, b]
        exact = [n / 5, n / single[a], n / single[b], n * 5 / (single[a] * single[b])]
        assert tuple(r)[2:7] == (a.lower(), b.lower(), n, single[a], single[b])
        assert tuple(r)[7:] == tuple(Decimal(f"{x:.4f}") for x in exact)

    month, = jobs.rpt_location_contribution(spark, tmp_folder).collect()
    fee = {r["payment_method"]: r["processing_fee_pct"] for r in jobs.dim_payment_method(spark, tmp_folder).collect()}
    fees = 11 * fee["Credit Card"] + 44 * fee["Cash"]
    assert (month["order_count"], month["net_sales"], month["food_cost"], month["payment_fees"]) == (5, 50, 4, fees)
    assert month["contribution"] == 46 - fees and month["contribution_pct"] == round((46 - fees) * 2, 2)

    assert [tuple(r) for r in jobs.dq_accepted_values(spark, tmp_folder).collect()] == [("orders", "order_type", "dine-in", 1)]


def test_trend_compares_with_the_result_before_and_the_first(spark):
    rates = [(1, None, "a"), (2, "5.0", "a"), (3, "3.0", "a"), (4, None, "a"), (5, "5.0", "a"), (6, "5.0", "a"), (7, "1.0", None)]
    rows = [(i, f"R{i}", dt.datetime(2025, 1, i), "c", "n", "raw", "s", "t", column, Decimal(rate) if rate else None) for i, rate, column in rates]
    schema = ("result_id long, run_id string, run_timestamp timestamp_ntz, check_category string, check_name string, layer string, schema_name string, "
              "table_name string, column_name string, failure_percentage decimal(10,4)")
    got = {r["result_id"]: (r["previous_percentage"], r["change"], r["change_since_first"], r["direction"]) for r in analysis.quality_trend(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (None,) * 4, 2: (None, None, 0, None), 3: (5, -2, -2, "improved"), 4: (3, None, None, None),
                   5: (None, None, 0, None), 6: (5, 0, 0, "unchanged"), 7: (None, None, 0, None)}
