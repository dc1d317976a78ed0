"""Join each row to the version of its key that was valid at the row's own moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, moment: str, valid_from: str, name: str = "version") -> DataFrame:
    """Keep ``rows`` whose key has versions and add the valid one as the struct ``name``.

    The valid version is the last that began at or before ``moment``, or the
    first of all for earlier moments; without a moment it is NULL. ``versions``
    has one row per key and ``valid_from``.

    A key's versions travel together as one sorted array, so rows are joined by
    an ordinary equi-join. Spark splits the rows of a crowded key between tasks
    there, which a window over rows and versions in one sequence would not allow.
    """
    ordered = F.array_sort(F.collect_list(F.struct(valid_from, *[c for c in versions.columns if c not in (key, valid_from)])))
    known = versions.groupBy(F.col(key).alias("_key")).agg(ordered.alias("_versions"))
    joined = rows.join(known, F.col(key) == F.col("_key"))
    begun = F.filter("_versions", lambda v: v[valid_from] <= F.col(moment))
    valid = F.when(F.col(moment).isNotNull(), F.coalesce(F.try_element_at(begun, F.lit(-1)), F.col("_versions")[0]))
    return joined.withColumn(name, valid).drop("_key", "_versions")
