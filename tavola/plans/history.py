"""Customer history kept as type 2 versions, from the sequence of customer loads.

Each load is the set of raw rows sharing one ``_loaded_at``. A load's rows are
cleaned like the enriched customers and collapse to one row per customer
(greatest ``_source_file`` wins), then the history operators in
``operators.merges`` open and close versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.as_of import join_as_of
from tavola.operators.current import latest_per_key
from tavola.operators.merges import snapshot_by_check, snapshot_by_time
from tavola.plans.enriched import order_attributes, parse_customers
from tavola.plans.facts import completed_orders

TRACKED = ["email", "loyalty_tier", "loyalty_points"]


def customer_loads(raw_customers: DataFrame) -> DataFrame:
    """One cleaned row per customer and load time."""
    typed = parse_customers(raw_customers).select(
        "customer_id", *TRACKED, F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"), "_source_file"
    )
    return latest_per_key(typed, ["customer_id", "_loaded_at"], order=["_source_file"])


def customers_by_time(raw_customers: DataFrame) -> DataFrame:
    """Every load of a customer opens a version and closes the previous one."""
    return snapshot_by_time(customer_loads(raw_customers), ["customer_id"], "_loaded_at", TRACKED)


def customers_by_check(raw_customers: DataFrame) -> DataFrame:
    """A load opens a version only when tier, email or points differ from the open version."""
    return snapshot_by_check(customer_loads(raw_customers), ["customer_id"], "_loaded_at", TRACKED)


def sales_with_customer_then(orders: DataFrame, customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Completed orders of known customers with the tier and points held when ordering, beside today's tier.

    ``orders`` are typed current orders. One without a time counts from the start
    of its day, one before the customer's first load takes that load's values,
    and one without a date has none.
    """
    moment = F.coalesce("order_timestamp", F.col("order_date").cast("timestamp_ntz"))
    sales = order_attributes(completed_orders(orders)).select("order_id", "customer_id", "order_date", "total_amount", moment.alias("_moment"))
    versions = customers_by_time(raw_customers).select("customer_id", "valid_from", "loyalty_tier", "loyalty_points")
    now = customers.select(F.col("customer_id").alias("_customer"), F.col("loyalty_tier").alias("tier_now"))
    found = join_as_of(sales, versions, "customer_id", "_moment", "valid_from").join(now, F.col("customer_id") == F.col("_customer"))
    return found.select(
        "order_id", "customer_id", "order_date", "total_amount",
        F.col("version.loyalty_tier").alias("tier_then"),
        F.col("version.loyalty_points").alias("points_then"),
        F.col("version.valid_from").alias("version_from"),
        "tier_now",
        (F.col("version.loyalty_tier") != F.col("tier_now")).alias("tier_changed"),
    )
