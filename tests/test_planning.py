"""Purchase plan, portions, dependencies, allergens and amounts; all rows are made up."""

import datetime as dt
from decimal import Decimal

from tavola import jobs
from tests.rawdata import line, order, write_raw


def count(location, ingredient, on_hand, date="2025-01-28", point="0", expires=None, **extra):
    return {"inventory_id": f"{location}{ingredient}{date}", "location_id": location, "ingredient_id": ingredient, "snapshot_date": date,
            "quantity_on_hand": on_hand, "reorder_point": point, "reorder_quantity": "7", "expiration_date": expires, **extra}


def recipe(item, ingredient, quantity="1", optional="false"):
    return {"item_id": item, "ingredient_id": ingredient, "quantity_required": quantity, "is_optional": optional}


LOCATIONS = [{"location_id": "L1"}, {"location_id": "L2"}]


def test_ingredients_are_ordered_when_low_or_when_they_run_out_before_delivery(spark, tmp_folder):
    write_raw(spark, tmp_folder, {
        "raw_locations": LOCATIONS,
        "raw_suppliers": [{"supplier_id": "S", "lead_time_days": "6"}],
        "raw_ingredients": [
            {"ingredient_id": "runs out", "supplier_id": "S", "cost_per_unit": "1.25"}, {"ingredient_id": "just enough", "supplier_id": "S"},
            {"ingredient_id": "low", "supplier_id": "unknown"}, {"ingredient_id": "optional", "supplier_id": "S"},
        ],
        "raw_inventory": [
            count("L1", "runs out", "99", date="2025-01-10"), count("L1", "runs out", "5"), count("L1", "just enough", "6"), count("L2", "runs out", "1"),
            count("L1", "low", "3", point="3"), count("L1", "optional", "1"), count("L3", "low", "0"),
        ],
        "raw_menu_item_ingredients": [recipe("A", "runs out", "0.5"), recipe("A", "just enough", "0.5"), recipe("A", "optional", "9", "true")],
        "raw_orders": [
            order("last day", date="2025-01-28"), order("first day", date="2025-01-01"), order("too old", date="2024-12-31"),
            order("later", date="2025-01-29"), order("cancelled", status="Cancelled"), order("undated", date=None),
        ],
        "raw_order_items": [line(o, o, "A", quantity="28") for o in ("last day", "first day", "too old", "later", "cancelled", "undated")]
        + [line("unreadable", "last day", "A", quantity="x")],
    })
    rows = {r["ingredient_id"]: tuple(r) for r in jobs.plan_replenishment(spark, tmp_folder).collect()}
    day = dt.date(2025, 1, 28)
    assert rows == {
        "runs out": ("L1", "runs out", "S", day, 5, 1, 5, 6, "Runs Out", 7, Decimal("8.75"), dt.date(2025, 2, 3)),
        "low": ("L1", "low", "unknown", day, 3, 0, None, None, "Low Stock", 7, None, None),
    }


def test_portions_end_with_the_scarcest_ingredient(spark, tmp_folder):
    write_raw(spark, tmp_folder, {
        "raw_locations": LOCATIONS,
        "raw_ingredients": [{"ingredient_id": i} for i in ("a", "b", "c", "old", "minus")],
        "raw_inventory": [
            count("L1", "a", "7"), count("L1", "b", "7"), count("L1", "c", "100"), count("L2", "c", "10"),
            count("L1", "old", "50", expires="2025-01-27"), count("L1", "minus", "1", quantity_reserved="4"),
        ],
        "raw_menu_items": [{"item_id": i, "item_name": i, "is_active": str(i != "off")} for i in ("two", "expired", "off", "free", "short")],
        "raw_menu_item_ingredients": [
            recipe("two", "b", "2"), recipe("two", "a", "2"), recipe("two", "c", "0.3"), recipe("two", "nowhere"), recipe("two", "old", "1", "true"),
            recipe("expired", "old"), recipe("expired", "a", "0"), recipe("off", "a"), recipe("free", "a", "0"), recipe("short", "minus"), recipe("gone", "a"),
        ],
    })
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.rpt_servable_portions(spark, tmp_folder).collect()}
    assert rows == {
        ("L1", "two"): ("two", 3, "a", 1), ("L2", "two"): ("two", 33, "c", 3),
        ("L1", "expired"): ("expired", 0, "old", 1), ("L1", "short"): ("short", 0, "minus", 0),
    }


def test_suppliers_and_allergens_of_the_menu(spark, tmp_folder):
    write_raw(spark, tmp_folder, {
        "raw_suppliers": [{"supplier_id": s, "supplier_name": s.lower()} for s in "STU"],
        "raw_ingredients": [
            {"ingredient_id": "milk", "supplier_id": "S", "is_allergen": "true", "allergen_type": "Dairy"},
            {"ingredient_id": "cream", "supplier_id": "S", "allergen_type": "Dairy"},
            {"ingredient_id": "nut", "supplier_id": "T", "is_allergen": "yes", "allergen_type": "almond"},
            {"ingredient_id": "odd", "supplier_id": "U", "is_allergen": "1"},
        ],
        "raw_menu_items": [{"item_id": i, "item_name": i, "is_active": "true"} for i in ("A", "B", "C", "D", "E", "F")],
        "raw_menu_item_ingredients": [
            recipe("A", "milk"), recipe("A", "milk"), recipe("A", "cream"), recipe("A", "nut"), recipe("B", "milk"), recipe("B", "nut", optional="true"),
            recipe("B", "cream", optional="true"), recipe("C", "odd", optional="true"), recipe("D", "unknown"), recipe("F", "milk"), recipe("F", " null "),
        ],
        "raw_orders": [order("O")],
        "raw_order_items": [line("1", "O", "A", total="30"), line("2", "O", "B", total="30"), line("3", "O", "E", total="15"), line("4", "O", "gone", total="99")],
    })
    rows = [tuple(r) for r in jobs.rpt_supplier_dependency(spark, tmp_folder).orderBy("supplier_id").collect()]
    assert rows == [("S", "s", 3, 60, 80, "A"), ("T", "t", 1, 30, 40, "A"), ("U", "u", 0, 0, 0, None)]
    cards = {r["item_id"]: tuple(r)[2:] for r in jobs.rpt_menu_allergens(spark, tmp_folder).collect()}
    assert cards == {
        "A": (True, "Dairy, almond", None, True), "B": (True, "Dairy", "almond", True), "C": (True, None, None, False),
        "D": (True, None, None, False), "E": (True, None, None, False), "F": (True, "Dairy", None, False),
    }


def test_orders_are_listed_when_their_amounts_do_not_add_up(spark, tmp_folder):
    lines = [line(o, o) for o in ("right", "total", "cancelled")] + [
        line("a", "lines", total="4.00", price="4.00"), line("b", "lines", total="5.99", price="5.99"),
        line("c", "wrong", quantity="2"), line("d", "unread", price="x"), line("e", "right", quantity="3", price="0.00", total="0.00"),
    ]
    write_raw(spark, tmp_folder, {"raw_order_items": lines, "raw_orders": [
        order("right"), order("total", total="11.01", date=None), order("lines"), order("wrong"), order("unread"), order("empty", location=None),
        order("cancelled", total="99", status="Cancelled"), order("none", subtotal="0", total="1.00"),
    ]})
    rows = {r["order_id"]: (r["lines_total"], r["subtotal_gap"], r["total_gap"], r["wrong_lines"]) for r in jobs.audit_order_amounts(spark, tmp_folder).collect()}
    cent = Decimal("0.01")
    assert rows == {"total": (10, 0, cent, 0), "lines": (10 - cent, cent, 0, 0), "wrong": (10, 0, 0, 1), "unread": (10, 0, 0, 1), "empty": (0, 10, 0, 0)}
