"""Access to the landed raw tables and the quality-history tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``). Raw
tables keep every business column as text, plus the lineage columns
``_loaded_at`` and ``_source_file`` added by the loader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_customers",
    "raw_employees",
    "raw_locations",
    "raw_menu_items",
    "raw_ingredients",
    "raw_menu_item_ingredients",
    "raw_suppliers",
    "raw_inventory",
)

# Business columns of each raw table, in export file order.
RAW_COLUMNS = {
    "raw_orders": [
        "order_id", "customer_id", "employee_id", "location_id", "order_date", "order_time",
        "order_type", "order_status", "subtotal", "tax_amount", "discount_amount", "tip_amount",
        "total_amount", "payment_method",
    ],
    "raw_order_items": [
        "order_item_id", "order_id", "item_id", "quantity", "unit_price", "customizations", "line_total",
    ],
    "raw_customers": [
        "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
        "zip_code", "birth_date", "signup_date", "loyalty_tier", "loyalty_points",
        "preferred_location", "marketing_opt_in",
    ],
    "raw_employees": [
        "employee_id", "first_name", "last_name", "email", "phone", "hire_date", "job_title",
        "department", "hourly_rate", "location_id", "manager_id", "employment_status",
    ],
    "raw_locations": [
        "location_id", "location_name", "address", "city", "state", "zip_code", "phone",
        "manager_employee_id", "open_date", "seating_capacity", "has_drive_thru",
    ],
    "raw_menu_items": [
        "item_id", "item_name", "category", "subcategory", "description", "base_price", "is_active",
        "is_seasonal", "calories", "prep_time_minutes", "introduced_date",
    ],
    "raw_ingredients": [
        "ingredient_id", "ingredient_name", "category", "unit_of_measure", "cost_per_unit",
        "supplier_id", "is_allergen", "allergen_type", "shelf_life_days", "storage_type",
    ],
    "raw_menu_item_ingredients": [
        "item_id", "ingredient_id", "quantity_required", "is_optional", "extra_charge",
    ],
    "raw_suppliers": [
        "supplier_id", "supplier_name", "contact_name", "email", "phone", "address", "city", "state",
        "zip_code", "payment_terms", "lead_time_days", "is_active",
    ],
    "raw_inventory": [
        "inventory_id", "location_id", "ingredient_id", "snapshot_date", "quantity_on_hand",
        "quantity_reserved", "reorder_point", "reorder_quantity", "last_restock_date",
        "expiration_date",
    ],
}

LINEAGE_COLUMNS = ("_loaded_at", "_source_file")


class TableFolder:
    """Reads ``<folder>/<name>.parquet`` tables; each read is lazy and column-pruned by Spark."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)
