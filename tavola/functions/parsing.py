"""Column expressions that turn the chain's all-text exports into typed values.

Every raw column arrives as text exactly as it stood in the CSV file. These
helpers are plain Spark column expressions, so they stay inside whole-stage
code generation and never leave the JVM.

Rules shared by every cleaned table:

* a value that trims to empty, ``NULL`` or ``null`` is NULL; other text is
  trimmed and its case kept;
* numbers must be plain numerals (optional sign, digits, optional fraction);
  they are rounded half up to the target scale (``2.5`` gives integer 3);
  anything else, or a value that overflows the target type, becomes the
  default or NULL;
* dates must be real ``yyyy-MM-dd`` dates;
* booleans are true for ``TRUE``, ``YES`` or ``1`` in any case, else false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the exporters write for a missing value, besides an empty field.
NULL_TOKENS = ("NULL", "null")

# Text that counts as a true boolean, compared after trimming and upper-casing.
TRUE_TOKENS = ("TRUE", "YES", "1")

NUMERAL = r"^[+-]?[0-9]+([.][0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HH = r"([01][0-9]|2[0-3])"
_MM = r"[0-5][0-9]"
TIME_HMS = rf"^{_HH}:{_MM}:{_MM}$"
TIME_HM = rf"^{_HH}:{_MM}$"
DATETIME_HMS = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_HH}:{_MM}:{_MM}$"

# The rules are written as SQL expressions: one call builds a whole column
# rule on the JVM, and Spark compiles them to the same built-in functions.


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _tokens(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _clean_sql(name: str) -> str:
    t = f"trim({_q(name)})"
    return f"CASE WHEN {t} IN ('', {_tokens(NULL_TOKENS)}) THEN NULL ELSE {t} END"


def clean_text(name: str) -> Column:
    """Trimmed text, with empty strings and null tokens turned into NULL."""
    return F.expr(_clean_sql(name))


def null_token_to_null(name: str) -> Column:
    """Keep text byte for byte, but map an exact null token or empty string to NULL."""
    c = _q(name)
    return F.expr(f"CASE WHEN {c} IN ('', {_tokens(NULL_TOKENS)}) THEN NULL ELSE {c} END")


def is_missing(name: str) -> Column:
    """True when the raw value is NULL or trims to empty or a null token."""
    return F.expr(f"({_clean_sql(name)}) IS NULL")


def initcap_words(name: str) -> Column:
    """Initial capital per space-separated word, the rest lower-case."""
    return F.expr(f"initcap({_clean_sql(name)})")


def _numeral_sql(name: str, target: str, scale: int) -> str:
    t = f"trim({_q(name)})"
    return (
        f"CASE WHEN {t} RLIKE '{NUMERAL}' "
        f"THEN try_cast(round(try_cast({t} AS decimal(38,12)), {scale}) AS {target}) END"
    )


def to_decimal(name: str, precision: int = 10, scale: int = 2, default=None) -> Column:
    """Plain numeral to ``decimal(precision, scale)``, rounded half up.

    Unparseable or overflowing input gives ``default`` (NULL when None).
    """
    target = f"decimal({precision},{scale})"
    sql = _numeral_sql(name, target, scale)
    if default is not None:
        sql = f"coalesce({sql}, CAST({default} AS {target}))"
    return F.expr(sql)


def to_int(name: str, default=None) -> Column:
    """Plain numeral to int, rounded half up; NULL (or default) outside int range."""
    sql = _numeral_sql(name, "int", 0)
    if default is not None:
        sql = f"coalesce({sql}, {int(default)})"
    return F.expr(sql)


def to_date(name: str) -> Column:
    """Real ``yyyy-MM-dd`` date, else NULL (``2025-02-30`` and ``03/15/2024`` are NULL)."""
    t = f"trim({_q(name)})"
    return F.expr(f"CASE WHEN {t} RLIKE '{ISO_DATE}' THEN try_to_date({t}, 'yyyy-MM-dd') END")


def to_bool(name: str) -> Column:
    """True for TRUE, YES or 1 in any case after trimming; anything else is false."""
    return F.expr(f"coalesce(upper(trim({_q(name)})) IN ({_tokens(TRUE_TOKENS)}), false)")


def to_clock_time(name: str) -> Column:
    """``HH:mm:ss`` from ``HH:mm:ss``, ``HH:mm`` or ``yyyy-MM-dd HH:mm:ss``; else NULL."""
    t = f"trim({_q(name)})"
    return F.expr(
        f"CASE WHEN {t} RLIKE '{TIME_HMS}' THEN {t} "
        f"WHEN {t} RLIKE '{TIME_HM}' THEN concat({t}, ':00') "
        f"WHEN {t} RLIKE '{DATETIME_HMS}' THEN substring({t}, 12, 8) END"
    )


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assemble_timestamp(date_col, time_col) -> Column:
    """Timestamp without zone from a date and an ``HH:mm:ss`` string; NULL if either is NULL."""
    d, t = _col(date_col), _col(time_col)
    return F.when(
        d.isNotNull() & t.isNotNull(),
        F.to_timestamp_ntz(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)),
    )


def first_integer(c, default: int) -> Column:
    """The first run of digits in the text as an integer, else ``default``."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.coalesce(
        F.when(digits != "", digits.try_cast("int")), F.lit(default).cast("int")
    )
