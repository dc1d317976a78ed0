"""Forecasts against plain baselines, and their independence of what comes later."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tavola import jobs
from tavola.plans.forecasts import daily_orders, returning_customers

DAY = dt.timedelta(days=1)


def _without_later(orders, start):
    return orders.filter(F.col("order_date").isNull() | (F.col("order_date") < F.lit(start)))


def test_daily_orders(spark, data_dir):
    start = dt.date(2025, 12, 4)
    rows = jobs.forecast_daily_orders(spark, data_dir).collect()
    orders = jobs.warehouse(spark, data_dir).stg_orders
    days = Counter((r[0], r[1]) for r in orders.filter("order_status = 'Completed' and order_date is not null").select("location_id", "order_date").collect())
    known = {place for place, day in days if place is not None and day < start}
    assert {(r[0], r[1]) for r in rows} == {(place, start + i * DAY) for place in known for i in range(28)} and len(rows) == 28 * len(known)
    assert all(r["actual_orders"] == days[r[0], r[1]] and r["predicted_orders"] >= 0 for r in rows)

    def plain(place, day):
        first = start + ((day - start).days % 7) * DAY
        return sum(days[place, first - 7 * week * DAY] for week in range(1, 9)) / 8

    assert sum(abs(r[3] - r[2]) for r in rows) <= 1.05 * sum(abs(plain(r[0], r[1]) - r[2]) for r in rows)
    blind = {(r[0], r[1]): r[3] for r in daily_orders(_without_later(orders, start), start).collect()}
    assert blind == {(r[0], r[1]): r[3] for r in rows}


def test_returning_customers(spark, data_dir):
    start, days = dt.date(2025, 10, 3), 90
    rows = {r[0]: (r[1], r[2]) for r in jobs.predict_returning_customers(spark, data_dir).collect()}
    w = jobs.warehouse(spark, data_dir)
    dated = w.stg_orders.filter("order_status = 'Completed' and order_date is not null").join(w.int_customers.select("customer_id"), "customer_id")
    ordered = [tuple(r) for r in dated.select("customer_id", "order_date").collect()]

    def between(first, end):
        return {customer for customer, day in ordered if first <= day < end}

    before, after = between(dt.date.min, start), between(start, start + days * DAY)
    assert {*rows} == before and all(came == (customer in after) and 0 <= chance <= 1 for customer, (came, chance) in rows.items())
    old = between(dt.date.min, start - days * DAY)
    share = len(old & between(start - days * DAY, start)) / len(old)
    assert sum((chance - came) ** 2 for came, chance in rows.values()) <= 0.9 * sum((share - came) ** 2 for came, _ in rows.values())
    blind = returning_customers(_without_later(w.stg_orders, start), w.int_customers, start).collect()
    assert {r[0]: r[2] for r in blind} == {customer: chance for customer, (_, chance) in rows.items()}
