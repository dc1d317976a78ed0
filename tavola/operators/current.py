"""Pick the current version of each key from a table that receives re-sends.

The latest ``_loaded_at`` wins, then the greatest ``_source_file``; rows still
tied are identical in those two columns and any one may be kept.

The choice is an aggregate (``max`` of a struct led by the ordering columns),
not a window. Spark combines it map-side before the shuffle, so a key that
holds a large share of the rows is reduced inside each input task instead of
landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = ("_loaded_at", "_source_file")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """One row per non-NULL key: the row greatest in ``order``, columns kept in place."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = "max(struct(" + ", ".join(_q(c) for c in order + rest) + ")) AS _v"
    present = " AND ".join(f"{_q(k)} IS NOT NULL" for k in keys)
    picked = df.filter(present).groupBy(*keys).agg(F.expr(packed))
    return picked.selectExpr(*[_q(c) if c in keys else f"_v.{_q(c)} AS {_q(c)}" for c in df.columns])


def latest_of_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``latest_per_key`` for rows that come straight from files, dealt out by key before they are compared.

    Comparing needs sorted rows. One task may have to read a large block of a
    file, so sorting there takes memory that grows with the files. Keys rarely
    repeat in these tables, so little would be combined before the shuffle anyway.
    """
    keys = list(keys)
    return latest_per_key(df.dropna(subset=keys).repartition(*keys), keys)
