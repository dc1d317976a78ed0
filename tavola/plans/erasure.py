"""Erasing inactive customers from stored tables, history included, while all sales totals stay."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.calc import null_spread_key
from tavola.functions.parsing import clean_text
from tavola.operators.changes import StoredTable
from tavola.operators.materialize import materialize
from tavola.plans.dimensions import UNKNOWN, dim_customer
from tavola.plans.enriched import enrich_orders, stage_customers, stage_order_lines, stage_orders
from tavola.plans.facts import FCT_SALES_COLUMNS, sales
from tavola.plans.history import customers_by_time
from tavola.plans.warehouse import Warehouse

PART = "part"  # the column that divides the stored tables
_BUCKET = "left(md5(customer_id), 1)"

# How the rows of each table are divided: orders by month, so that recent months needn't be rewritten.
# The raw tables come last, because they tell who is inactive.
TABLES = {
    "int_customers": _BUCKET,
    "dim_customer": _BUCKET,
    "snapshot_customers_by_time": _BUCKET,
    "fct_sales": "cast(date_key div 100 as string)",
    "raw_orders": "date_format(try_cast(trim(order_date) as date), 'yyyy_MM')",
    "raw_customers": _BUCKET,
}

# Orders stay, but as those of a guest: these columns lose the customer. All other tables lose the rows.
GUEST = {
    "raw_orders": {"customer_id": "cast(null as string)"},
    "fct_sales": {"customer_id": "cast(null as string)", "customer_key": f"md5('{UNKNOWN}')"},
}


def inactive_customers(customers: DataFrame, orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ids of customers who signed up and last ordered, with whatever outcome, before ``cutoff``; undated ones aren't inactive."""
    last = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("order_date").alias("_ordered"))
    seen = customers.select("customer_id", "signup_date").join(last, "customer_id", "left")
    return seen.filter(F.greatest("signup_date", "_ordered") < F.lit(cutoff)).select("customer_id")


class CustomerTables:
    """The stored tables that name customers, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {name: StoredTable(spark, f"{folder}/{name}", (), PART) for name in TABLES}

    def create(self, w: Warehouse) -> None:
        """Store all tables for the first time."""
        # Sales only count the lines of an order, so no more of the lines than their order is moved.
        lines = stage_order_lines(w.raw("raw_order_items"), last_column="order_id")
        orders = enrich_orders(w.stg_orders, lines)
        rows = {
            "int_customers": lambda: w.int_customers,
            "dim_customer": lambda: dim_customer(self.read("int_customers"), w.as_of),  # stored by then
            "fct_sales": lambda: sales(orders, w.dim_customer, w.dim_location, w.dim_employee).select(*FCT_SALES_COLUMNS),
            "snapshot_customers_by_time": lambda: customers_by_time(w.raw("raw_customers")),
            "raw_orders": lambda: w.raw("raw_orders"),
            "raw_customers": lambda: w.raw("raw_customers"),
        }
        for name, part in TABLES.items():
            self.tables[name].create(rows[name]().withColumn(PART, F.expr(part)))

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read().drop(PART)

    def erase_inactive(self, cutoff: dt.date) -> DataFrame:
        """Erase customers inactive since before ``cutoff`` and report the rows each table had, lost, changed and has.

        Partitions that name none of them stay as they are. The list of erased
        customers is never stored. A run that was interrupted can be repeated:
        the raw tables, which tell who is inactive, change last.
        """
        read = {name: table.read() for name, table in self.tables.items()}
        customers = stage_customers(read["raw_customers"], last_column="signup_date")
        orders = stage_orders(read["raw_orders"], last_column="order_date")
        erased = inactive_customers(customers, orders, cutoff)
        erased = erased.select(F.col("customer_id").alias("_erased")).persist(StorageLevel.MEMORY_AND_DISK)
        steps = {name: self._without(name, rows, erased) for name, rows in read.items()}
        # Once the orders have changed, the list can't be worked out again, so what is left of the customers is kept before.
        touched, left, *counts = steps["raw_customers"]
        steps["raw_customers"] = (touched, materialize(left) if touched else left, *counts)
        report = []
        for name, (touched, left, before, found) in steps.items():
            if touched:
                self.tables[name].replace(self.spark.createDataFrame([(part,) for part in touched], f"{PART} string"), left)
            removed, changed = (0, found) if name in GUEST else (found, 0)
            report.append((name, before, removed, changed, self.tables[name].read().count()))
        erased.unpersist()
        return self.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, rows_after bigint")

    @staticmethod
    def _without(name: str, rows: DataFrame, erased: DataFrame) -> tuple[list[str | None], DataFrame, int, int]:
        """The partitions that name an erased customer, what they should hold, and the table's rows, all and naming one."""
        unique = "order_id" if name in GUEST else PART
        marked = rows.join(erased, null_spread_key(clean_text("customer_id"), unique) == F.col("_erased"), "left")
        parts = marked.groupBy(PART).agg(F.count(F.lit(1)).alias("rows"), F.count("_erased").alias("found")).collect()  # months or buckets
        touched = [p[PART] for p in parts if p["found"]]
        left = marked.filter(F.coalesce(PART, F.lit("")).isin([part or "" for part in touched]))
        if name in GUEST:
            left = left.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)).otherwise(F.expr(value)) for c, value in GUEST[name].items()})
        else:
            left = left.filter(F.col("_erased").isNull())
        return touched, left.drop("_erased"), sum(p["rows"] for p in parts), sum(p["found"] for p in parts)
