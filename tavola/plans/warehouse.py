"""Wiring of the whole model: raw tables to staging, enrichment, star schema and facts.

``Warehouse`` builds each model lazily from the layer below and memoises the
DataFrame (the plan, not the data), so a report that needs several facts
shares one plan for each and Spark can reuse identical exchanges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tavola.operators.materialize import materialize
from tavola.plans import dimensions as dims
from tavola.plans import enriched as enr
from tavola.plans import facts
from tavola.plans import reports as rpt
from tavola.sources.raw import TableFolder


class Warehouse:
    """The restaurant warehouse computed from one folder of raw tables."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, as_of: dt.date = enr.DEFAULT_AS_OF, stored: bool = False
    ):
        self.spark = spark
        self.tables = TableFolder(spark, tables_dir)
        self.as_of = as_of
        self.stored = stored

    def _keep(self, df: DataFrame) -> DataFrame:
        """Store a widely shared table once (checkpoint or persist) when the warehouse keeps its tables."""
        return materialize(df) if self.stored else df

    def raw(self, name: str) -> DataFrame:
        return self.tables.read(name)

    # ----------------------------------------------------------------- staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return enr.stage_customers(self.raw("raw_customers"))

    @cached_property
    def stg_employees(self) -> DataFrame:
        return enr.stage_employees(self.raw("raw_employees"))

    @cached_property
    def stg_locations(self) -> DataFrame:
        return enr.stage_locations(self.raw("raw_locations"))

    @cached_property
    def stg_menu_items(self) -> DataFrame:
        return enr.stage_menu_items(self.raw("raw_menu_items"))

    @cached_property
    def stg_ingredients(self) -> DataFrame:
        return enr.stage_ingredients(self.raw("raw_ingredients"))

    @cached_property
    def stg_menu_item_ingredients(self) -> DataFrame:
        return enr.stage_menu_item_ingredients(self.raw("raw_menu_item_ingredients"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return enr.stage_order_items(self.raw("raw_order_items"))

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._keep(enr.stage_order_lines(self.raw("raw_order_items")))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._keep(enr.stage_orders(self.raw("raw_orders")))

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return enr.stage_suppliers(self.raw("raw_suppliers"))

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return enr.stage_inventory(self.raw("raw_inventory"))

    # ----------------------------------------------------------------- enriched
    @cached_property
    def int_customers(self) -> DataFrame:
        return enr.enrich_customers(self.stg_customers, self.as_of)

    @cached_property
    def int_employees(self) -> DataFrame:
        return enr.enrich_employees(self.stg_employees, self.as_of)

    @cached_property
    def int_locations(self) -> DataFrame:
        return enr.enrich_locations(self.stg_locations, self.int_employees, self.as_of)

    @cached_property
    def int_menu_items(self) -> DataFrame:
        return enr.enrich_menu_items(self.stg_menu_items, self.as_of)

    @cached_property
    def int_ingredients(self) -> DataFrame:
        return enr.enrich_ingredients(self.stg_ingredients)

    @cached_property
    def int_menu_item_ingredients(self) -> DataFrame:
        return enr.enrich_menu_item_ingredients(self.stg_menu_item_ingredients, self.int_ingredients)

    @cached_property
    def int_order_items(self) -> DataFrame:
        return enr.enrich_order_items(self.stg_order_items)

    @cached_property
    def int_orders(self) -> DataFrame:
        return enr.enrich_orders(self.stg_orders, self.order_lines)

    @cached_property
    def int_suppliers(self) -> DataFrame:
        return enr.enrich_suppliers(self.stg_suppliers, self.int_ingredients)

    @cached_property
    def int_inventory(self) -> DataFrame:
        return enr.enrich_inventory(self.stg_inventory, self.as_of)

    # ----------------------------------------------------------------- dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dims.dim_time(self.spark)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.int_customers, self.as_of)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dims.dim_employee(self.int_employees, self.as_of)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dims.dim_location(self.int_locations, self.as_of)

    @cached_property
    def dim_menu_item(self) -> DataFrame:
        return dims.dim_menu_item(self.int_menu_items, self.int_menu_item_ingredients, self.as_of)

    @cached_property
    def dim_ingredient(self) -> DataFrame:
        return dims.dim_ingredient(self.int_ingredients, self.int_suppliers, self.as_of)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return dims.dim_payment_method(self.spark)

    @cached_property
    def dim_order_type(self) -> DataFrame:
        return dims.dim_order_type(self.spark)

    # ----------------------------------------------------------------- facts
    @cached_property
    def sales(self) -> DataFrame:
        return self._keep(facts.sales(self.int_orders, self.dim_customer, self.dim_location, self.dim_employee))

    @cached_property
    def sales_lines(self) -> DataFrame:
        # Stored sales are at hand; else their keys alone are cheaper than the whole fact.
        keys = self.sales if self.stored else facts.sale_keys(self.stg_orders, self.dim_customer, self.dim_location)
        return self._keep(facts.sales_lines(self.order_lines, keys, self.dim_menu_item))

    @cached_property
    def item_lines(self) -> DataFrame:
        """Sold lines for facts and reports on menu items, which need no customers or locations."""
        return self.sales_lines if self.stored else facts.item_lines(self.order_lines, self.stg_orders, self.dim_menu_item)

    @cached_property
    def fct_sales(self) -> DataFrame:
        return self.sales.select(*facts.FCT_SALES_COLUMNS)

    @cached_property
    def fct_sales_line_item(self) -> DataFrame:
        return self.sales_lines.select(*facts.FCT_LINE_COLUMNS)

    @cached_property
    def fct_daily_summary(self) -> DataFrame:
        return self._keep(facts.daily_summary(self.int_orders, self.order_lines))

    @cached_property
    def inventory_snapshot(self) -> DataFrame:
        return facts.inventory_snapshot(self.int_inventory, self.dim_location, self.dim_ingredient)

    @cached_property
    def fct_inventory_snapshot(self) -> DataFrame:
        return self.inventory_snapshot.select(*facts.FCT_INVENTORY_COLUMNS)

    @cached_property
    def fct_customer_activity(self) -> DataFrame:
        return self._keep(self._activity(facts.FCT_CUSTOMER_COLUMNS))

    def _activity(self, columns: Sequence[str]) -> DataFrame:
        # Stored sales are at hand; else a scan of the orders alone is cheaper than the whole fact.
        sales = self.sales if self.stored else facts.customer_sales(self.stg_orders, self.dim_customer)
        return facts.customer_activity(sales, self.sales_lines, self.as_of, columns)

    def customer_activity(self, *columns: str) -> DataFrame:
        """The customer activity fact with some of its columns, for reports that need no others."""
        return self.fct_customer_activity.select(*columns) if self.stored else self._activity(columns)

    @cached_property
    def fct_customer_engagement(self) -> DataFrame:
        return facts.customer_engagement(self.sales)

    @cached_property
    def menu_item_performance(self) -> DataFrame:
        return self._keep(facts.menu_item_performance(self.dim_menu_item, self.item_lines))

    @cached_property
    def fct_menu_item_performance(self) -> DataFrame:
        return self.menu_item_performance.select(*facts.FCT_ITEM_COLUMNS)

    @cached_property
    def fct_menu_item_reach(self) -> DataFrame:
        return facts.menu_item_reach(self.sales_lines)

    # ----------------------------------------------------------------- report inputs
    @cached_property
    def latest_inventory(self) -> DataFrame:
        return rpt.latest_counts(self.inventory_snapshot)

    @cached_property
    def inventory_alerts(self) -> DataFrame:
        return rpt.inventory_alerts(self.latest_inventory)

    # ----------------------------------------------------------------- reports
    def report(self, name: str) -> DataFrame:
        """The named report as a DataFrame."""
        some = self.customer_activity
        scored = (
            "customer_id", "total_orders", "total_spend", "last_order_date", "days_since_last_order",
            "recency_score", "frequency_score", "monetary_score", "rfm_segment",
        )
        builders = {
            "rpt_daily_sales_summary": lambda: rpt.daily_sales_summary(self.fct_daily_summary, self.dim_location),
            "rpt_weekly_sales_summary": lambda: rpt.weekly_sales_summary(self.fct_daily_summary),
            "rpt_company_daily_totals": lambda: rpt.company_daily_totals(self.fct_daily_summary),
            "rpt_revenue_trend": lambda: rpt.revenue_trend(self.fct_daily_summary),
            "rpt_customer_overview": lambda: rpt.customer_overview(
                some(*scored, "avg_order_value", "first_order_date", "favorite_location_id", "favorite_item_id"),
                self.dim_customer, self.dim_location, self.dim_menu_item,
            ),
            "rpt_rfm_segment_summary": lambda: rpt.rfm_segment_summary(
                some("rfm_segment", "total_spend", "total_orders", "days_since_last_order", "avg_order_value", "first_order_date"), self.as_of
            ),
            "rpt_loyalty_tier_analysis": lambda: rpt.loyalty_tier_analysis(some(*scored, "avg_order_value"), self.dim_customer),
            "rpt_top_customers": lambda: rpt.top_customers(some(*scored, "avg_order_value"), self.dim_customer),
            "rpt_customers_at_risk": lambda: rpt.customers_at_risk(some(*scored), self.dim_customer, self.int_customers),
            "rpt_customer_cohort_analysis": lambda: rpt.customer_cohort_analysis(
                some("customer_id", "total_orders", "total_spend", "first_order_date"), self.int_customers, self.as_of
            ),
            "rpt_cohort_activity": lambda: rpt.cohort_activity(some("customer_id", "days_since_last_order"), self.int_customers),
            "rpt_cohort_retention": lambda: rpt.cohort_retention(self.dim_customer, self.int_customers, some("customer_id", "total_spend")),
            "rpt_churn_risk": lambda: rpt.churn_risk(
                some("customer_id", "total_orders", "total_spend", "days_since_last_order", "avg_days_between_orders")
            ),
            "rpt_customer_percentiles": lambda: rpt.customer_percentiles(some("customer_id", "total_spend", "total_orders")),
            "rpt_top_selling_items": lambda: rpt.top_selling_items(self.menu_item_performance),
            "rpt_top_items_by_category": lambda: rpt.top_items_by_category(self.menu_item_performance),
            "rpt_category_performance": lambda: rpt.category_performance(self.menu_item_performance, self.item_lines),
            "rpt_menu_item_profitability": lambda: rpt.menu_item_profitability(self.menu_item_performance),
            "rpt_menu_quadrant_revenue": lambda: rpt.menu_quadrant_revenue(self.menu_item_performance),
            "rpt_menu_quadrant_median": lambda: rpt.menu_quadrant_median(self.menu_item_performance),
            "rpt_category_item_share": lambda: rpt.category_item_share(self.menu_item_performance),
            "rpt_daily_item_sales": lambda: rpt.daily_item_sales(self.item_lines),
            "rpt_location_performance": lambda: rpt.location_performance(self.fct_daily_summary, self.dim_location),
            "rpt_location_ranking": lambda: rpt.location_ranking(self.fct_daily_summary),
            "rpt_location_rank_share": lambda: rpt.location_rank_share(self.fct_daily_summary, self.dim_location),
            "rpt_location_daily_comparison": lambda: rpt.location_daily_comparison(self.fct_daily_summary),
            "rpt_location_daily_share": lambda: rpt.location_daily_share(self.fct_daily_summary),
            "rpt_location_revenue_pivot": lambda: rpt.location_revenue_pivot(self.fct_daily_summary),
            "rpt_location_peak_hours": lambda: rpt.location_peak_hours(self.sales),
            "rpt_location_employee_performance": lambda: rpt.location_employee_performance(
                self.sales, self.dim_employee
            ),
            "rpt_drive_thru_analysis": lambda: rpt.drive_thru_analysis(self.sales, self.dim_location),
            "rpt_location_daypart_mix": lambda: rpt.location_daypart_mix(self.sales),
            "rpt_inventory_status": lambda: rpt.inventory_status(
                self.latest_inventory, self.dim_location, self.dim_ingredient
            ),
            "rpt_inventory_alerts": lambda: self.inventory_alerts,
            "rpt_inventory_alert_severity": lambda: rpt.inventory_alert_severity(self.inventory_alerts),
            "rpt_inventory_value_by_location": lambda: rpt.inventory_value_by_location(
                self.latest_inventory, self.dim_location
            ),
            "rpt_inventory_value_by_category": lambda: rpt.inventory_value_by_category(
                self.latest_inventory, self.dim_ingredient
            ),
            "rpt_supplier_inventory_value": lambda: rpt.supplier_inventory_value(
                self.latest_inventory, self.dim_ingredient
            ),
            "rpt_ingredient_cost_breakdown": lambda: rpt.ingredient_cost_breakdown(
                self.int_menu_item_ingredients, self.int_menu_items
            ),
            "rpt_estimated_ingredient_usage": lambda: rpt.estimated_ingredient_usage(
                self.item_lines, self.int_menu_item_ingredients, self.int_ingredients
            ),
            "rpt_ingredient_usage_by_item": lambda: rpt.ingredient_usage_by_item(
                self.item_lines, self.int_menu_item_ingredients, self.dim_menu_item
            ),
            "rpt_ingredient_daily_usage": lambda: rpt.ingredient_daily_usage(
                self.item_lines, self.int_menu_item_ingredients
            ),
            "rpt_order_status_mix": lambda: rpt.order_status_mix(self.int_orders),
            "rpt_supplier_spend": lambda: rpt.supplier_spend(
                self.int_suppliers, self.int_ingredients, self.int_menu_item_ingredients, self.item_lines
            ),
        }
        return builders[name]()

    REPORTS = (
        "rpt_daily_sales_summary", "rpt_weekly_sales_summary", "rpt_company_daily_totals",
        "rpt_revenue_trend", "rpt_customer_overview", "rpt_rfm_segment_summary",
        "rpt_loyalty_tier_analysis", "rpt_top_customers", "rpt_customers_at_risk",
        "rpt_customer_cohort_analysis", "rpt_cohort_activity", "rpt_cohort_retention",
        "rpt_churn_risk", "rpt_customer_percentiles", "rpt_top_selling_items",
        "rpt_top_items_by_category", "rpt_category_performance", "rpt_menu_item_profitability",
        "rpt_menu_quadrant_revenue", "rpt_menu_quadrant_median", "rpt_category_item_share",
        "rpt_daily_item_sales", "rpt_location_performance", "rpt_location_ranking",
        "rpt_location_rank_share", "rpt_location_daily_comparison", "rpt_location_daily_share",
        "rpt_location_revenue_pivot", "rpt_location_peak_hours", "rpt_location_employee_performance",
        "rpt_drive_thru_analysis", "rpt_location_daypart_mix", "rpt_inventory_status",
        "rpt_inventory_alerts", "rpt_inventory_alert_severity", "rpt_inventory_value_by_location",
        "rpt_inventory_value_by_category", "rpt_supplier_inventory_value",
        "rpt_ingredient_cost_breakdown", "rpt_estimated_ingredient_usage",
        "rpt_ingredient_usage_by_item", "rpt_ingredient_daily_usage", "rpt_supplier_spend",
        "rpt_order_status_mix",
    )
