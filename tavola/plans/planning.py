"""What to buy, what can still be served, and what depends on whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.calc import pct, ratio
from tavola.functions.parsing import clean_text, is_missing
from tavola.plans.facts import completed_orders


def _required(recipes: DataFrame) -> DataFrame:
    return recipes.filter(~F.col("is_optional"))


def _first(value: Column, name: str) -> Column:
    """The ``name`` with the smallest ``value``; ties go to the smallest name."""
    return F.min(F.struct(value.alias("value"), F.col(name).alias("name")))["name"]


def daily_ingredient_use(orders: DataFrame, lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Units of each ingredient used per location and order date, after the non-optional recipe lines.

    Lines are added up per location, date and item before recipes are joined, so
    that join sees the menu of each day and not every line.
    """
    sold = completed_orders(orders).filter(F.col("order_date").isNotNull() & F.col("location_id").isNotNull())
    units = lines.join(sold.select("order_id", "location_id", "order_date"), "order_id").groupBy("location_id", "order_date", "item_id").agg(
        F.sum("quantity").alias("_units")
    )
    used = F.col("_units").cast("decimal(20,0)") * F.col("quantity_required")
    return units.join(_required(recipes), "item_id").groupBy("location_id", "order_date", "ingredient_id").agg(F.sum(used).alias("used"))


def replenishment(stock: DataFrame, used: DataFrame, ingredients: DataFrame, suppliers: DataFrame, days: int = 28) -> DataFrame:
    """Ingredients that a location must order: stock is low, or runs out before the supplier can deliver.

    ``stock`` has one row per location and ingredient. Daily usage is the mean
    over the ``days`` that end with the row's own count date.
    """
    keys = ["location_id", "ingredient_id"]
    age = F.datediff("snapshot_date", "order_date")
    recent = stock.select(*keys, "snapshot_date").join(used, keys).filter((age >= 0) & (age < days)).groupBy(*keys).agg(F.sum("used").alias("_used"))
    terms = ingredients.select("ingredient_id", "supplier_id").join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
    usage, available, lead = F.coalesce("_used", F.lit(0)), F.col("quantity_available").cast("bigint"), F.col("lead_time_days")
    # Products instead of quotients, so that nothing is rounded before it is compared.
    runs_out = available * days * F.signum(usage).cast("int") < lead * F.abs(usage)
    planned = stock.join(recent, keys, "left").join(terms, "ingredient_id", "left").withColumn(
        "reason", F.when(F.col("needs_reorder"), "Low Stock").when((usage != 0) & runs_out, "Runs Out")
    )
    return planned.filter(F.col("reason").isNotNull()).select(
        *keys, "supplier_id", "snapshot_date", "quantity_available",
        ratio(usage, F.lit(days), 4, out="decimal(18,4)").alias("daily_usage"),
        ratio(available * days, usage, out="decimal(18,2)").alias("days_left"),
        "lead_time_days", "reason", F.col("reorder_quantity").alias("order_quantity"),
        F.round(F.col("reorder_quantity") * F.col("cost_per_unit"), 2).cast("decimal(22,2)").alias("order_cost"),
        F.date_add("snapshot_date", lead).alias("expected_date"),
    )


def servable_portions(stock: DataFrame, recipes: DataFrame, items: DataFrame) -> DataFrame:
    """Portions of each active item that a location's stock still allows, and the ingredient that runs out first.

    Expired stock counts as none. Lines that need nothing or whose ingredient the
    location doesn't stock say nothing about portions; they are only counted.
    """
    usable = F.when(F.col("expiration_risk") == "Expired", 0).otherwise(F.greatest("quantity_available", F.lit(0)))
    menu = items.filter("is_active").select("item_id", "item_name")
    needed = _required(recipes).select("item_id", "ingredient_id", "quantity_required")
    lines = needed.groupBy("item_id").agg(F.count(F.lit(1)).alias("_lines"))
    # At this scale two different quotients never look equal.
    quotient = usable.cast("decimal(19,9)") / F.col("quantity_required")
    able = stock.select("location_id", "ingredient_id", "expiration_risk", "quantity_available").join(
        needed.filter("quantity_required > 0"), "ingredient_id"
    ).groupBy("location_id", "item_id").agg(
        F.floor(F.min(quotient)).cast("bigint").alias("portions"),
        _first(quotient, "ingredient_id").alias("limiting_ingredient_id"),
        F.count(F.lit(1)).alias("_checked"),
    )
    return able.join(menu, "item_id").join(lines, "item_id").select(
        "location_id", "item_id", "item_name", "portions", "limiting_ingredient_id", (F.col("_lines") - F.col("_checked")).alias("unchecked_ingredients")
    )


def supplier_dependency(suppliers: DataFrame, ingredients: DataFrame, recipes: DataFrame, performance: DataFrame) -> DataFrame:
    """Menu items that could not be made without a supplier, and the share of revenue they bring.

    An item counts once for each supplier it needs, so shares can exceed 100 together.
    """
    revenue = performance.select("item_id", F.coalesce("total_revenue", F.lit(0)).alias("_revenue"))
    needs = _required(recipes).join(ingredients.select("ingredient_id", "supplier_id"), "ingredient_id").select("item_id", "supplier_id").distinct()
    at_risk = needs.join(revenue, "item_id").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("_revenue").alias("_at_risk"), _first(-F.col("_revenue"), "item_id").alias("top_item_id")
    )
    total = revenue.agg(F.sum("_revenue").alias("_total"))
    risk = F.coalesce("_at_risk", F.lit(0)).cast("decimal(18,2)")
    return suppliers.select("supplier_id", "supplier_name").join(at_risk, "supplier_id", "left").crossJoin(total).select(  # a single row
        "supplier_id", "supplier_name", F.coalesce("_items", F.lit(0)).alias("dependent_items"),
        risk.alias("revenue_at_risk"), pct(risk, "_total", out="decimal(12,2)").alias("revenue_share"), "top_item_id",
    )


def menu_allergens(items: DataFrame, recipes: DataFrame, ingredients: DataFrame, raw_recipes: DataFrame) -> DataFrame:
    """Allergens of each menu item, those that only optional ingredients add, and whether the recipe can be relied on.

    A recipe is incomplete without lines, with a line whose ingredient is missing
    or unknown, and with an allergenic ingredient that doesn't say which allergen.
    """
    known = ingredients.select("ingredient_id", "is_allergen", "allergen_type", F.lit(True).alias("_known"))
    unsure = F.col("_known").isNull() | (F.col("is_allergen") & F.col("allergen_type").isNull())

    def types(optional: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("is_optional") == optional, F.col("allergen_type"))))

    cards = recipes.select("item_id", "ingredient_id", "is_optional").join(known, "ingredient_id", "left").groupBy("item_id").agg(
        types(False).alias("_sure"), types(True).alias("_maybe"), F.bool_or(unsure).alias("_unsure")
    )
    nameless = raw_recipes.filter(is_missing("ingredient_id")).select(clean_text("item_id").alias("item_id"), F.lit(True).alias("_nameless")).distinct()

    def listed(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.array_join(found, ", "))

    return items.join(cards, "item_id", "left").join(nameless, "item_id", "left").select(
        "item_id", "item_name", "is_active", listed(F.col("_sure")).alias("allergens"),
        listed(F.array_except("_maybe", "_sure")).alias("optional_allergens"),
        (~F.coalesce("_unsure", F.lit(True)) & F.col("_nameless").isNull()).alias("is_complete"),
    )


def amount_discrepancies(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed orders whose subtotal differs from their lines, whose total differs from its parts, or with a wrong line."""
    right = F.col("line_total") == F.col("quantity") * F.col("unit_price")
    per_order = lines.groupBy("order_id").agg(F.sum("line_total").alias("_lines"), F.count_if(~F.coalesce(right, F.lit(False))).alias("_wrong"))
    money = "decimal(18,2)"
    checked = completed_orders(orders).join(per_order, "order_id", "left").withColumns({
        "lines_total": F.coalesce("_lines", F.lit(0)).cast(money),
        "expected_total": F.expr("subtotal - discount_amount + tax_amount + tip_amount").cast(money),
        "wrong_lines": F.coalesce("_wrong", F.lit(0)),
    }).withColumns({
        "subtotal_gap": (F.col("subtotal") - F.col("lines_total")).cast(money),
        "total_gap": (F.col("total_amount") - F.col("expected_total")).cast(money),
    })
    return checked.filter("subtotal_gap != 0 or total_gap != 0 or wrong_lines > 0").select(
        "order_id", "order_date", "location_id", "subtotal", "lines_total", "subtotal_gap", "total_amount", "expected_total", "total_gap", "wrong_lines"
    )
