import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tavola.functions import parsing as p


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_clean_text_null_tokens_and_trim(spark):
    got = _one(spark, [None, "", "   ", "NULL", "null", " Null ", "  x  ", " NULL "], p.clean_text("v"))
    assert got == [None, None, None, None, None, "Null", "x", None]


def test_null_token_to_null_keeps_text_byte_for_byte(spark):
    got = _one(spark, [None, "", "NULL", "null", " NULL ", "  a, b  "], p.null_token_to_null("v"))
    assert got == [None, None, None, None, " NULL ", "  a, b  "]


def test_decimal_parsing_rounds_half_up_and_rejects_junk(spark):
    values = ["12.345", "2.5", " 7 ", "-1.005", "abc", "$15.00", "1e3", "99999999999", "0.5 lb", None, "NULL"]
    got = _one(spark, values, p.to_decimal("v", 10, 2))
    assert got == [
        Decimal("12.35"), Decimal("2.50"), Decimal("7.00"), Decimal("-1.01"), None, None, None, None, None, None, None,
    ]
    with_default = _one(spark, ["abc", "99999999999", None], p.to_decimal("v", 10, 2, default=0))
    assert with_default == [Decimal("0.00")] * 3


def test_integer_parsing(spark):
    got = _one(spark, ["2.5", "2.4", "-1", "abc", "3000000000", " 12 ", None], p.to_int("v"))
    assert got == [3, 2, -1, None, None, 12, None]
    assert _one(spark, ["abc"], p.to_int("v", default=0)) == [0]


def test_dates_must_be_real_iso_dates(spark):
    got = _one(spark, ["2024-02-29", "2025-02-30", "03/15/2024", " 2024-01-05 ", "2024-1-5", None], p.to_date("v"))
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 5), None, None]


def test_booleans(spark):
    values = ["TRUE", "true", " yes ", "Y", "1", "0", "no", "maybe", None, "FALSE"]
    assert _one(spark, values, p.to_bool("v")) == [True, True, True, False, True, False, False, False, False, False]


def test_clock_times(spark):
    values = ["11:30:00", "11:30", "2024-03-01 07:05:09", "7pm", "noon", "25:00:00", None, " 09:15 "]
    got = _one(spark, values, p.to_clock_time("v"))
    assert got == ["11:30:00", "11:30:00", "07:05:09", None, None, None, None, "09:15:00"]


def test_first_integer(spark):
    df = spark.createDataFrame([("Net 7",), ("2/10 Net 30",), ("COD",), (None,), ("net30",)], "v string")
    got = [r[0] for r in df.select(p.first_integer(F.col("v"), 30)).collect()]
    assert got == [7, 2, 30, 30, 30]
