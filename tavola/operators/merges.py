"""Incremental table maintenance: each operator returns the table's next state.

Plain Parquet tables have no ``MERGE``, so every operator computes the next
state with joins and unions; the caller writes it to a new location (never
over the input it is reading) or overwrites only the partitions it changed.
Keyed operators reject a source that holds a key twice, so applying the same
batch twice always gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.operators.ranking import with_global_position


class DuplicateSourceKey(ValueError):
    """The source of a keyed merge holds one key more than once."""


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-NULL key occurs twice in ``source`` (one small aggregate job)."""
    present = source
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    dup = present.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKey(f"source holds key {tuple(dup[0][k] for k in keys)} {dup[0]['count']} times")


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def assign_sequence_keys(existing_max: DataFrame, new_rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Give ``new_rows`` integer keys ``max + 1`` upward in ``order``.

    ``existing_max`` is a one-row table with column ``_max`` (NULL when empty).
    Positions come from a distributed ranking, not a single-partition window.
    """
    positioned = with_global_position(new_rows, [F.col(c).asc() for c in order], name="_seq")
    return positioned.crossJoin(F.broadcast(existing_max)).withColumn(
        name, (F.coalesce(F.col("_max"), F.lit(0)) + F.col("_seq") + 1).cast("bigint")
    ).drop("_seq", "_max")


def merge_scd1(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_columns: Sequence[str],
    surrogate: str,
    new_values: dict,
) -> DataFrame:
    """Type 1 merge: update listed columns of matching rows, insert new keys, delete nothing.

    Matching rows take every listed column from the source, a source NULL
    included, and keep all other columns. New keys get fresh surrogate keys
    above the target's maximum, in key order, and the literal ``new_values``
    (such as an effective date). Target-only rows are unchanged.
    """
    reject_duplicate_keys(source, [key])
    src = source.select(key, *update_columns).withColumn("_in_source", F.lit(True))
    t = target.alias("t")
    s = src.alias("s")
    matched_or_old = t.join(s, key, "left").select(
        *[
            (F.when(F.col("_in_source"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) if c in update_columns
             else F.col(c) if c == key else F.col(f"t.{c}"))
            for c in target.columns
        ]
    )
    new_keys = source.join(target.select(key), key, "left_anti")
    current_max = target.agg(F.max(surrogate).alias("_max"))
    inserted = assign_sequence_keys(current_max, new_keys, [key], surrogate)
    for c, v in new_values.items():
        inserted = inserted.withColumn(c, F.lit(v))
    types = dict(target.dtypes)
    inserted = inserted.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns])
    return matched_or_old.unionByName(inserted)


def upsert_by_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key; other target rows stay; new keys are added.

    Rows with a NULL key part never match and are kept as they come.
    """
    reject_duplicate_keys(source, keys)
    src_keys = source.select(*keys)
    for k in keys:
        src_keys = src_keys.filter(F.col(k).isNotNull())
    kept = target.join(src_keys.distinct(), _key_match(target, src_keys, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_insert(target: DataFrame, source: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    """Remove target rows whose key is in the source, then add every source row; no key appends."""
    if not keys:
        return target.unionByName(source.select(*target.columns))
    src_keys = source.select(*keys).distinct()
    kept = target.join(src_keys, list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def replace_window(target: DataFrame, source: DataFrame, column: str, start, end) -> DataFrame:
    """Replace every target row with ``start <= column < end``; rows outside or NULL stay."""
    c = F.col(column)
    inside = (c >= F.lit(start)) & (c < F.lit(end))
    kept = target.filter(~F.coalesce(inside, F.lit(False)))
    return kept.unionByName(source.filter(inside).select(*target.columns))


def _versions(loads: DataFrame, keys: Sequence[str], updated_at: str) -> DataFrame:
    """Close each version at the key's next version time; the last one stays open.

    The window is per key over that key's distinct load times, which is
    bounded by the number of loads, not by the table size.
    """
    w = Window.partitionBy(*keys).orderBy(updated_at)
    return loads.withColumns(
        {"valid_from": F.col(updated_at), "valid_to": F.lead(updated_at).over(w)}
    ).withColumn("is_current", F.col("valid_to").isNull())


def snapshot_by_time(loads: DataFrame, keys: Sequence[str], updated_at: str, columns: Sequence[str]) -> DataFrame:
    """Full history: every distinct load time of a key opens a version and closes the previous one.

    ``loads`` holds one row per key and load time. Keys missing from a later
    load stay open; replaying a load adds nothing.
    """
    versions = _versions(loads.select(*keys, updated_at, *columns).dropDuplicates([*keys, updated_at]), keys, updated_at)
    return versions.select(*keys, *columns, "valid_from", "valid_to", "is_current")


def snapshot_by_check(loads: DataFrame, keys: Sequence[str], updated_at: str, tracked: Sequence[str]) -> DataFrame:
    """History of real changes: a load opens a version only when a tracked column differs.

    Differences are NULL-safe (NULL differs from a value, equals NULL). The
    open version always equals the key's latest load, so comparing each load
    with the previous one finds exactly the loads that change something.
    """
    rows = loads.select(*keys, updated_at, *tracked).dropDuplicates([*keys, updated_at])
    w = Window.partitionBy(*keys).orderBy(updated_at)
    changed = F.lag(updated_at).over(w).isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = rows.withColumn("_opens", changed).filter(F.col("_opens")).drop("_opens")
    versions = _versions(opened, keys, updated_at)
    return versions.select(*keys, *tracked, "valid_from", "valid_to", "is_current")


class SchemaChangeRejected(ValueError):
    """The batch's columns differ from the target's under the ``fail`` policy."""


POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def append_with_schema_change(target: DataFrame, batch: DataFrame, policy: str = "append_new_columns") -> DataFrame:
    """Append ``batch`` to ``target`` when their columns differ, under a schema-change policy.

    ``ignore`` keeps the target's columns; ``fail`` rejects any difference;
    ``append_new_columns`` adds the batch's new columns and keeps removed
    ones as NULL; ``sync_all_columns`` takes the batch's columns and types.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; use one of {POLICIES}")
    t_types, b_types = dict(target.dtypes), dict(batch.dtypes)
    if policy == "fail" and t_types != b_types:
        raise SchemaChangeRejected(f"columns differ: target {sorted(t_types)} batch {sorted(b_types)}")
    if policy in ("ignore", "fail"):
        cols = list(target.columns)
        return target.unionByName(
            batch.select(*[(F.col(c) if c in b_types else F.lit(None)).cast(t_types[c]).alias(c) for c in cols])
        )
    if policy == "sync_all_columns":
        cols = list(batch.columns)
        return target.select(
            *[(F.col(c) if c in t_types else F.lit(None)).cast(b_types[c]).alias(c) for c in cols]
        ).unionByName(batch)
    cols = list(target.columns) + [c for c in batch.columns if c not in t_types]
    types = {**b_types, **t_types}
    return target.select(
        *[(F.col(c) if c in t_types else F.lit(None)).cast(types[c]).alias(c) for c in cols]
    ).unionByName(batch.select(*[(F.col(c) if c in b_types else F.lit(None)).cast(types[c]).alias(c) for c in cols]))
