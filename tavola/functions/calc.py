"""Exact decimal arithmetic helpers: guarded ratios and half-up rounding.

Money stays in decimals end to end. Ratios are computed at a wide scale and
rounded half up once, so a half-cent average rounds the same way on any
cluster size or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, places: int = 2, scale_by: int = 1, out: str | None = None) -> Column:
    """``num / den * scale_by`` rounded half up to ``places``; NULL when ``den`` is 0 or NULL or the result doesn't fit.

    Operands are widened to ``decimal(24,6)`` so the quotient keeps at least
    fourteen fractional digits before the single rounding step.
    """
    n = _col(num).cast("decimal(24,6)")
    if scale_by != 1:
        n = (n * F.lit(scale_by).cast("decimal(6,0)")).try_cast("decimal(24,6)")
    d = _col(den).cast("decimal(24,6)")
    value = F.round(F.try_divide(n, d), places)
    return value.try_cast(out or f"decimal(12,{places})")


def pct(num, den, places: int = 2, out: str | None = None) -> Column:
    """Percentage ``num / den * 100`` rounded half up; NULL when ``den`` is 0."""
    return ratio(num, den, places=places, scale_by=100, out=out)


def mean(values, places: int = 2, out: str | None = None) -> Column:
    """Exact mean of the non-NULL values, rounded half up (an aggregate expression)."""
    v = _col(values)
    return ratio(F.sum(v), F.count(v), places=places, out=out)


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` as an int."""
    return F.datediff(_col(end), _col(start)).cast("int")


def band(value, bounds, labels, null_label=None) -> Column:
    """First-match banding: ``value < bounds[i]`` gives ``labels[i]``; the last label catches the rest.

    A NULL value falls into the last label unless ``null_label`` is given.
    """
    v = _col(value)
    expr = None
    if null_label is not None:
        expr = F.when(v.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        cond = v < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def day_period(hour) -> Column:
    """Day part by hour: 6-10 Breakfast, 11-14 Lunch, 15-17 Afternoon, 18-21 Dinner, else Late Night."""
    h = _col(hour)
    return (
        F.when(h.between(6, 10), "Breakfast")
        .when(h.between(11, 14), "Lunch")
        .when(h.between(15, 17), "Afternoon")
        .when(h.between(18, 21), "Dinner")
        .otherwise("Late Night")
    )


def md5_key(*cols) -> Column:
    """Lower-case hex MD5 of the natural key.

    One column hashes its UTF-8 text. Several are joined by ``||`` with NULL
    parts replaced by a sentinel, so distinct composite keys cannot collide.
    """
    if len(cols) == 1:
        return F.md5(_col(cols[0]).cast("string"))
    parts = [F.coalesce(_col(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("||", *parts))


def date_key(d) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(hhmmss) -> Column:
    """Integer ``HHmm`` key of an ``HH:mm:ss`` string; NULL without a time."""
    c = _col(hhmmss)
    return (F.substring(c, 1, 2).cast("int") * 100 + F.substring(c, 4, 2).cast("int")).cast("int")


def null_spread_key(key, unique) -> Column:
    """A join key that never matches for NULL keys and spreads them over all partitions.

    Hash joins send every NULL key to one partition; a fact table with many
    guest rows would pile them into one task. Replacing NULL with a per-row
    value that no dimension holds keeps the rows and balances the shuffle.
    """
    return F.coalesce(_col(key), F.concat(F.lit("\u0000"), _col(unique).cast("string")))
