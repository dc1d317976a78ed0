import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tavola.plans import quality as dq
from tavola.plans.warehouse import Warehouse
from tests.rawdata import LOADED, line, order, write_raw

LATER = LOADED + dt.timedelta(days=3)


def build(spark, folder):
    # Made-up chain: two locations, two customers, a guest, re-sent and cancelled orders.
    tables = {
        "raw_locations": [
            {"location_id": "L1", "location_name": "Main", "state": " tx ", "seating_capacity": "30", "has_drive_thru": "yes",
             "manager_employee_id": "E1", "open_date": "2020-01-01", "city": "Austin"},
            {"location_id": "L2", "location_name": "Second", "state": "CA", "seating_capacity": "abc", "has_drive_thru": "0"},
        ],
        "raw_employees": [
            {"employee_id": "E1", "first_name": "ana", "last_name": "o'neil", "job_title": "Store Manager",
             "hourly_rate": "25.00", "hire_date": "2024-01-01", "location_id": "L1"},
            {"employee_id": "E2", "first_name": "bo", "last_name": None, "job_title": "Cook", "hourly_rate": "$15.00"},
        ],
        "raw_customers": [
            {"customer_id": "C1", "first_name": "mary jane", "last_name": "smith", "loyalty_tier": "gold",
             "birth_date": "2000-06-01", "signup_date": "2024-12-15", "email": "A@X.TEST", "zip_code": "02330"},
            {"customer_id": "C2", "first_name": "li", "last_name": "wu", "loyalty_tier": None, "loyalty_points": "2.5"},
            {"customer_id": "C2", "first_name": "li", "last_name": "wu", "loyalty_tier": "Platinum", "_loaded_at": LATER},
            {"customer_id": " NULL ", "first_name": "nobody"},
        ],
        "raw_menu_items": [
            {"item_id": "I1", "item_name": "Burger", "category": "Mains", "base_price": "10.00", "calories": "700"},
            {"item_id": "I2", "item_name": "Fries", "category": "Sides", "base_price": "4.99", "calories": "299"},
            {"item_id": "I3", "item_name": "Never Sold", "category": "Sides", "base_price": "0"},
        ],
        "raw_ingredients": [
            {"ingredient_id": "G1", "ingredient_name": "Bun", "cost_per_unit": "0.50", "supplier_id": "S1", "category": "Bakery"},
            {"ingredient_id": "G2", "ingredient_name": "Patty", "cost_per_unit": "2.00", "supplier_id": "S9", "category": "Meat"},
        ],
        "raw_menu_item_ingredients": [
            {"item_id": "I1", "ingredient_id": "G1", "quantity_required": "1.0000", "is_optional": "false"},
            {"item_id": "I1", "ingredient_id": "G2", "quantity_required": "1.5000", "is_optional": "FALSE"},
            {"item_id": "I2", "ingredient_id": "G1", "quantity_required": "2.0000", "is_optional": "TRUE"},
        ],
        "raw_suppliers": [{"supplier_id": "S1", "supplier_name": "Bakery Co", "payment_terms": "Net 7", "lead_time_days": "3"}],
        "raw_orders": [
            order("O1", customer="C1", subtotal="20.00", total="22.00", tip="2.00"),
            order("O2", customer="C1", date="2025-01-10", location="L2", subtotal="4.99", total="5.49", discount="1.00"),
            order("O3", customer=None, date="2025-01-10", time="noon", subtotal="0", total="0"),
            order("O4", customer="C2", status="Cancelled"),
            order("O4", customer="C2", status=" Completed ", _loaded_at=LATER, location="L9"),
            order("O5", customer="C404", type_="Drive-Thru", time="7:05", employee="E404"),
        ],
        "raw_order_items": [
            line("OI1", "O1", "I1", "2", "10.00", "20.00", custom="no onions, please"),
            line("OI2", "O2", "I2", "1", "4.99", "4.99", custom="   "),
            line("OI3", "O5", "ITM9999", "1", "3.00", "3.00"),
            line("OI4", "O404", "I1", "1", "10.00", "10.00"),
            line("OI5", None, "I1", "1"),
        ],
    }
    write_raw(spark, folder, tables)
    return Warehouse(spark, folder)


def test_enriched_cleaning(spark, tmp_folder):
    w = build(spark, tmp_folder)
    customers = {r["customer_id"]: r for r in w.int_customers.collect()}
    assert set(customers) == {"C1", "C2"}
    c1 = customers["C1"]
    assert c1["full_name"] == "Mary Jane Smith" and c1["email"] == "a@x.test" and c1["zip_code"] == "02330"
    assert c1["loyalty_tier"] == "gold" and c1["loyalty_tier_rank"] == 3 and c1["age"] == 26
    assert customers["C2"]["loyalty_tier"] == "Platinum" and customers["C2"]["loyalty_points"] == 0
    employees = {r["employee_id"]: r for r in w.int_employees.collect()}
    assert employees["E1"]["is_manager"] and employees["E2"]["full_name"] is None
    assert employees["E2"]["hourly_rate"] is None
    loc = {r["location_id"]: r for r in w.int_locations.collect()}
    assert loc["L1"]["state"] == "TX" and loc["L1"]["manager_name"] == "Ana O'neil" and loc["L2"]["seating_capacity"] is None
    orders = {r["order_id"]: r for r in w.int_orders.collect()}
    assert orders["O4"]["order_status"] == "Completed" and orders["O4"]["location_id"] == "L9"
    assert orders["O3"]["order_time"] is None and orders["O3"]["order_period"] == "Late Night" and orders["O3"]["is_guest"]
    assert orders["O5"]["order_time"] is None
    assert orders["O1"]["item_count"] == 1 and orders["O4"]["item_count"] == 0
    lines = {r["order_item_id"]: r for r in w.int_order_items.collect()}
    assert "OI5" not in lines and lines["OI1"]["has_customization"] and not lines["OI2"]["has_customization"]
    supplier = w.int_suppliers.collect()[0]
    assert supplier["payment_days"] == 7 and supplier["ingredient_count"] == 1


def test_dimensions_and_menu_costs(spark, tmp_folder):
    w = build(spark, tmp_folder)
    items = {r["item_id"]: r for r in w.dim_menu_item.collect()}
    assert items["I1"]["food_cost"] == Decimal("3.5000") and items["I1"]["food_cost_pct"] == Decimal("35.00")
    assert items["I2"]["food_cost"] == Decimal("0") and items["I3"]["gross_margin_pct"] is None
    assert w.dim_customer.filter(F.col("customer_id") == "UNKNOWN").count() == 1
    date = {r["full_date"]: r for r in w.dim_date.filter(F.year("full_date").isin(2024, 2025)).collect()}
    assert w.dim_date.count() == 4018
    assert (date[dt.date(2024, 12, 30)]["iso_week"], date[dt.date(2024, 12, 30)]["iso_year"]) == (1, 2025)
    assert date[dt.date(2024, 11, 28)]["is_holiday"] and not date[dt.date(2024, 11, 21)]["is_holiday"]
    assert date[dt.date(2024, 2, 25)]["day_of_week"] == 0
    times = w.dim_time.collect()
    assert len(times) == 1440 and times[0]["time_24"] == "00:00" and times[0]["hour_12"] == 12


def test_sales_facts_and_reconciliation(spark, tmp_folder):
    w = build(spark, tmp_folder)
    sales = {r["order_id"]: r for r in w.fct_sales.collect()}
    assert set(sales) == {"O1", "O2", "O3", "O4", "O5"}
    unknown = w.dim_customer.filter(F.col("customer_id") == "UNKNOWN").collect()[0]["customer_key"]
    assert sales["O3"]["customer_key"] == unknown and sales["O5"]["customer_key"] == unknown
    assert sales["O4"]["location_key"] is None and sales["O5"]["employee_key"] is None
    assert sales["O3"]["discount_pct"] is None and sales["O1"]["tip_pct"] == Decimal("10.00")
    lines = {r["order_item_id"]: r for r in w.fct_sales_line_item.collect()}
    assert set(lines) == {"OI1", "OI2", "OI3"}
    assert lines["OI1"]["food_cost"] == Decimal("7.0000") and lines["OI3"]["food_cost"] == Decimal("0")
    daily = {(r["order_date"], r["location_id"]): r for r in w.fct_daily_summary.collect()}
    d = daily[(dt.date(2025, 1, 10), "L1")]
    assert d["total_orders"] == 1 and d["guest_orders"] == 1 and d["unique_customers"] == 0 and d["avg_order_value"] == Decimal("0.00")
    activity = {r["customer_id"]: r for r in w.fct_customer_activity.collect()}
    assert set(activity) == {"C1", "C2"}
    assert activity["C1"]["total_orders"] == 2 and activity["C1"]["avg_days_between_orders"] == Decimal("4.00")
    assert activity["C1"]["favorite_item_id"] == "I1"
    perf = {r["item_id"]: r for r in w.fct_menu_item_performance.collect()}
    assert perf["I3"]["total_quantity"] == 0 and perf["I3"]["revenue_rank"] is None and perf["I1"]["revenue_rank"] == 1


def test_reconciliation_gaps_are_exactly_the_undated_orders_and_unknown_items(spark, data_dir):
    w = Warehouse(spark, data_dir)
    checks = {r["check_name"]: r for r in dq.reconcile_totals(w).collect()}
    assert checks["customer_spend"]["passed"]
    undated = w.fct_sales.filter(F.col("date_key").isNull()).count()
    assert checks["daily_orders"]["right_value"] - checks["daily_orders"]["left_value"] == undated
    unknown_items = w.fct_sales_line_item.filter(F.col("menu_item_key").isNull()).agg(
        F.coalesce(F.sum("line_total"), F.lit(0))
    ).collect()[0][0]
    assert checks["item_revenue"]["right_value"] - checks["item_revenue"]["left_value"] == unknown_items


def test_totals_pass_up_to_the_tolerance(spark):
    rows = [("at", "105", "100"), ("above", "94.99", "100"), ("both none", "0", "0"), ("right none", "0.01", "0")]
    totals = spark.createDataFrame(rows, "check_name string, l string, r string").selectExpr(
        "check_name", "cast(l as decimal(18,2)) as left_value", "cast(r as decimal(18,2)) as right_value")
    got = {r["check_name"]: (r["pct_difference"], r["passed"]) for r in dq.compare_totals(totals).collect()}
    assert got == {"at": (Decimal("5.0000"), True), "above": (Decimal("5.0100"), False), "both none": (None, True), "right none": (None, False)}


def test_ticket_differences_are_rounded_once(spark, tmp_folder):
    # Made-up sales: mean tickets of 10, 3.333... and 6.666..., so 6.666... on average.
    orders = [order(f"A{i}", employee="E1", total="10.00") for i in range(2)]
    orders += [order(f"B{i}", employee="E2", total=t) for i, t in enumerate(["3.33", "3.33", "3.34"])]
    orders += [order(f"C{i}", employee="E3", total=t) for i, t in enumerate(["6.67", "6.67", "6.66"])]
    staff = [{"employee_id": f"E{i}", "first_name": "x", "last_name": "y"} for i in (1, 2, 3)]
    write_raw(spark, tmp_folder, {"raw_orders": orders, "raw_employees": staff, "raw_locations": [{"location_id": "L1"}]})
    rows = {r["employee_id"]: r for r in Warehouse(spark, tmp_folder).report("rpt_location_employee_performance").collect()}
    assert [rows[e]["avg_ticket"] for e in ("E1", "E2", "E3")] == [Decimal("10.00"), Decimal("3.33"), Decimal("6.67")]
    assert [rows[e]["vs_location_avg"] for e in ("E1", "E2", "E3")] == [Decimal("3.33"), Decimal("-3.33"), Decimal("0.00")]


def _ntile(n, tiles):
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


def test_rfm_scores_and_percentiles_match_brute_force(spark, data_dir):
    from decimal import ROUND_HALF_UP

    from tavola.plans import reports

    w = Warehouse(spark, data_dir)
    activity = w.fct_customer_activity.collect()
    n = len(activity)
    tiles = _ntile(n, 5)
    for measure, score in (("last_order_date", "recency_score"), ("total_orders", "frequency_score"),
                           ("total_spend", "monetary_score")):
        ordered = sorted(activity, key=lambda r: ((r[measure] is None, r[measure]), r["customer_id"]))
        assert [r[score] for r in ordered] == tiles
    rows = reports.customer_percentiles(w.fct_customer_activity).collect()
    spend = [r["total_spend"] for r in rows]
    for r in rows:
        below = sum(1 for s in spend if s < r["total_spend"])
        expected = (Decimal(below) * 100 / Decimal(len(rows) - 1)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["spend_rank"] == 1 + sum(1 for s in spend if s > r["total_spend"])
        assert r["spend_percentile"] == expected
