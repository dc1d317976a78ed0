"""Builders of small raw tables for tests; every value here is made up for the tests."""

import datetime as dt
import os

from tavola.sources.raw import RAW_COLUMNS, RAW_TABLES

LOADED = dt.datetime(2025, 1, 2, 3, 0, 0)


def write_raw(spark, folder, tables: dict):
    """Write each named raw table (a list of dicts of text values) as Parquet under ``folder``.

    Missing business columns are NULL; ``_loaded_at`` and ``_source_file`` get defaults.
    Tables not given are written empty.
    """
    for name in RAW_TABLES:
        cols = RAW_COLUMNS[name]
        rows = []
        for r in tables.get(name, []):
            rows.append(tuple([r.get(c) for c in cols] + [r.get("_loaded_at", LOADED), r.get("_source_file", f"{name}/f_00.csv")]))
        schema = ", ".join(f"`{c}` string" for c in cols) + ", _loaded_at timestamp_ntz, _source_file string"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def order(order_id, customer="C1", location="L1", employee="E1", date="2025-01-06", time="12:30:00",
          type_="Dine-In", status="Completed", subtotal="10.00", tax="1.00", discount="0.00", tip="0.00",
          total="11.00", payment="Cash", **extra):
    row = {
        "order_id": order_id, "customer_id": customer, "employee_id": employee, "location_id": location,
        "order_date": date, "order_time": time, "order_type": type_, "order_status": status,
        "subtotal": subtotal, "tax_amount": tax, "discount_amount": discount, "tip_amount": tip,
        "total_amount": total, "payment_method": payment,
    }
    row.update(extra)
    return row


def line(line_id, order_id, item="I1", quantity="1", price="10.00", total="10.00", custom=None, **extra):
    row = {"order_item_id": line_id, "order_id": order_id, "item_id": item, "quantity": quantity,
           "unit_price": price, "line_total": total, "customizations": custom}
    row.update(extra)
    return row
