"""Reports against straightforward pandas computations over the same facts."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tavola.plans import reports
from tavola.plans.warehouse import Warehouse


def q2(x):
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def w(spark, data_dir):
    return Warehouse(spark, data_dir)


def test_top_selling_items_cumulative_share(w):
    perf = w.menu_item_performance.toPandas()
    sold = perf[perf.total_quantity > 0]
    total = sum(sold.total_revenue)
    got = {r["item_id"]: r for r in reports.top_selling_items(w.menu_item_performance).collect()}
    assert set(got) == set(sold.item_id)
    for _, row in sold.iterrows():
        cum = sum(v for v in sold.total_revenue if v >= row.total_revenue)
        assert got[row.item_id]["cumulative_revenue"] == cum
        assert got[row.item_id]["cumulative_share"] == q2(cum * 100 / total)
        assert got[row.item_id]["revenue_share"] == q2(row.total_revenue * 100 / total)


def test_weekly_summary_groups_by_iso_week(w):
    daily = w.fct_daily_summary.toPandas()
    got = {(r["iso_year"], r["iso_week"], r["location_id"]): r for r in reports.weekly_sales_summary(w.fct_daily_summary).collect()}
    groups = {}
    for _, row in daily.iterrows():
        y, wk, _ = row.order_date.isocalendar()
        groups.setdefault((y, wk, row.location_id), []).append(row)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        assert g["total_revenue"] == sum(r.total_revenue for r in rows)
        assert g["days_with_sales"] == len(rows)
        assert g["week_start_date"] == min(r.order_date for r in rows)
        assert g["avg_daily_order_value"] == q2(sum(r.avg_order_value for r in rows) / len(rows))
        assert g["revenue_per_day"] == q2(g["total_revenue"] / len(rows))


def test_inventory_alerts_use_the_latest_matched_count(w):
    snap = w.fct_inventory_snapshot.toPandas()
    matched = snap[snap.location_key.notna() & snap.ingredient_key.notna()]
    latest = {}
    for _, row in matched.iterrows():
        key = (row.location_id, row.ingredient_id)
        best = latest.get(key)
        rank = (row.snapshot_date or dt.date.min, row.inventory_id)
        if best is None or rank > (best.snapshot_date or dt.date.min, best.inventory_id):
            latest[key] = row
    got = {(r["location_id"], r["ingredient_id"]): r for r in reports.inventory_alerts(reports.latest_counts(w.inventory_snapshot)).collect()}
    expected = {
        k: r for k, r in latest.items()
        if r.needs_reorder or r.stock_status in ("Out of Stock", "Low Stock") or r.expiration_risk in ("Expired", "Critical", "Warning")
    }
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert got[k]["snapshot_date"] == r.snapshot_date
        if r.stock_status == "Out of Stock" or r.expiration_risk == "Expired":
            assert got[k]["alert_priority"] == 1


def test_supplier_spend_from_units_and_recipes(w):
    lines = w.sales_lines.toPandas()
    units = lines.groupby("item_id")["quantity"].sum().to_dict()
    recipes = w.int_menu_item_ingredients.toPandas()
    ingredients = w.int_ingredients.toPandas().set_index("ingredient_id")
    spend = {}
    for _, r in recipes[~recipes.is_optional.astype(bool)].iterrows():
        if r.item_id in units and r.ingredient_cost is not None and r.ingredient_id in ingredients.index:
            sup = ingredients.loc[r.ingredient_id, "supplier_id"]
            spend[sup] = spend.get(sup, Decimal(0)) + Decimal(int(units[r.item_id])) * r.ingredient_cost
    got = {r["supplier_id"]: r for r in reports.supplier_spend(
        w.int_suppliers, w.int_ingredients, w.int_menu_item_ingredients, w.sales_lines).collect()}
    for sup, row in got.items():
        assert row["estimated_spend"] == q2(spend.get(sup, Decimal(0)))


def test_order_status_mix_counts_every_dated_order(w):
    orders = w.int_orders.toPandas()
    dated = orders[orders.order_date.notna()]
    got = {(r["location_id"], r["month"]): r for r in reports.order_status_mix(w.int_orders).collect()}
    assert sum(r["total_orders"] for r in got.values()) == len(dated)
    for (loc, month), r in got.items():
        part = dated[(dated.location_id.isna() if loc is None else dated.location_id == loc)
                     & dated.order_date.map(lambda d: d.replace(day=1) == month)]
        assert r["total_orders"] == len(part)
        assert r["cancelled_orders"] == int((part.order_status == "Cancelled").sum())
        parts = sum(r[c] for c in ("completed_orders", "cancelled_orders", "refunded_orders", "pending_orders", "other_orders"))
        assert parts == r["total_orders"]
        assert r["cancelled_pct"] == q2(Decimal(r["cancelled_orders"] * 100) / r["total_orders"])
