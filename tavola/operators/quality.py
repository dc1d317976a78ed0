"""Data-quality checks as aggregate jobs, graded into a results table.

Every check returns rows in one shape: ``check_category``, ``check_name``,
``layer``, ``table_name``, ``column_name``, ``records_checked``,
``records_failed``, ``failure_percentage`` (0-100, four places),
``warning_threshold`` and ``failure_threshold`` (fractions), ``status`` and
``error_details``. Each check is one aggregation over its table (combined
map-side), so checking a billion-row table moves only partial counts.

Grading: no failures (or nothing checked) passes; otherwise the failure rate
``failed / checked`` fails at or above ``failure_threshold``, warns at or
above ``warning_threshold`` and passes below both. A NULL threshold never
triggers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = [
    "check_category", "check_name", "layer", "table_name", "column_name", "records_checked",
    "records_failed", "failure_percentage", "warning_threshold", "failure_threshold", "status",
    "error_details",
]


def failure_percentage(failed: Column, checked: Column) -> Column:
    """``failed / checked * 100`` rounded half up to four places; 0 when nothing is checked."""
    value = F.round(
        F.try_divide((failed * F.lit(100)).cast("decimal(38,6)"), checked.cast("decimal(38,6)")), 4
    ).cast("decimal(10,4)")
    return F.when(checked == 0, F.lit(0).cast("decimal(10,4)")).otherwise(value)


def grade(failed: Column, checked: Column, warning: Column, failure: Column) -> Column:
    """PASSED, WARNING or FAILED from counts and fractional thresholds, compared exactly."""

    def reaches(t: Column) -> Column:
        return t.isNotNull() & (failed.cast("decimal(38,4)") >= t * checked)

    return (
        F.when(failed.isNull() | (failed == 0) | (checked == 0), "PASSED")
        .when(reaches(failure), "FAILED")
        .when(reaches(warning), "WARNING")
        .otherwise("PASSED")
    )


def _result(
    counts: DataFrame,
    category: str,
    name: str,
    layer: str,
    table: str,
    column: str | None,
    warning: float | None,
    failure: float | None,
    details: Column | None = None,
) -> DataFrame:
    """Shape a one-row (checked, failed) aggregate into a graded result row."""
    w = F.lit(warning).cast("decimal(10,4)")
    f = F.lit(failure).cast("decimal(10,4)")
    checked, failed = F.col("checked").cast("bigint"), F.col("failed").cast("bigint")
    return counts.select(
        F.lit(category).alias("check_category"),
        F.lit(name).alias("check_name"),
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        checked.alias("records_checked"),
        failed.alias("records_failed"),
        failure_percentage(failed, checked).alias("failure_percentage"),
        w.alias("warning_threshold"),
        f.alias("failure_threshold"),
        grade(failed, checked, w, f).alias("status"),
        (details if details is not None else F.lit(None).cast("string")).alias("error_details"),
    )


def limit_thresholds(warn_below: float | None) -> tuple[float, float]:
    """Thresholds for "no failure passes; a rate below ``warn_below`` warns; else fails".

    ``warn_below=None`` means any failure fails.
    """
    if warn_below is None:
        return 0.0, 0.0
    return 0.0, warn_below


# --------------------------------------------------------------------------- checks

def null_check(df: DataFrame, table: str, column: str, missing: Column, warn_below=None,
               layer: str = "raw", name: str | None = None, category: str = "completeness") -> DataFrame:
    """Rows whose key is missing, out of all rows."""
    counts = df.agg(F.count(F.lit(1)).alias("checked"), F.count(F.when(missing, 1)).alias("failed"))
    w, f = limit_thresholds(warn_below)
    return _result(counts, category, name or f"null_{column}", layer, table, column, w, f)


def duplicate_check(df: DataFrame, table: str, column: str, key: Column, layer: str = "raw",
                    name: str | None = None) -> DataFrame:
    """Surplus rows per key: rows with a key minus distinct keys; NULL keys are ignored."""
    keyed = df.select(key.alias("_k")).filter(F.col("_k").isNotNull())
    per_key = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("checked"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("failed"),
    )
    return _result(counts, "uniqueness", name or f"duplicate_{column}", layer, table, column, 0.0, 0.0)


def referential_check(child: DataFrame, column: str, parent: DataFrame, parent_key: str, name: str,
                      table: str, layer: str = "enriched", warn_below=0.01, sample: int = 10) -> DataFrame:
    """Non-NULL child keys with no exact parent, with up to ``sample`` smallest offending values."""
    keys = child.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull())
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    orphans = keys.join(parents, "_k", "left_anti")
    checked = keys.agg(F.count(F.lit(1)).alias("checked"))
    failed = orphans.agg(F.count(F.lit(1)).alias("failed"))
    # The listed values are a fixed-size sample: a distributed top-k of the smallest distinct ones.
    listed = (
        orphans.distinct()
        .orderBy("_k")
        .limit(sample)
        .agg(F.array_join(F.array_sort(F.collect_list("_k")), ", ").alias("_d"))
    )
    counts = checked.crossJoin(failed).crossJoin(listed)
    w, f = limit_thresholds(warn_below)
    details = F.when(F.col("_d") != "", F.col("_d"))
    return _result(counts, "referential", name, layer, table, column, w, f, details)


def condition_check(df: DataFrame, name: str, table: str, column: str, fails: Column, warn_below=None,
                    layer: str = "enriched", category: str = "validity") -> DataFrame:
    """Rows breaking a row rule, out of all rows (a NULL rule result passes)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(F.coalesce(fails, F.lit(False)), 1)).alias("failed")
    )
    w, f = limit_thresholds(warn_below)
    return _result(counts, category, name, layer, table, column, w, f)


def parity_check(source_count: DataFrame, target_count: DataFrame, name: str, table: str,
                 layer: str = "enriched", column: str | None = None, category: str = "consistency",
                 warning: float = 0.01, failure: float = 0.05) -> DataFrame:
    """Absolute difference of two counts as a share of the first; two empty sides pass.

    ``source_count`` and ``target_count`` are one-row tables with a column ``n``.
    """
    counts = source_count.select(F.col("n").alias("checked")).crossJoin(
        target_count.select(F.col("n").alias("_t"))
    ).select("checked", F.abs(F.col("checked") - F.col("_t")).alias("failed"))
    return _result(counts, category, name, layer, table, column, warning, failure)


def union_results(results: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, results).select(*RESULT_COLUMNS)


# --------------------------------------------------------------------------- thresholds

def apply_thresholds(results: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Choose the most specific active threshold row for each result and regrade it.

    A row applies when it is active, its check_category is equal and each of
    layer, table_name and column_name is NULL or equal. The row with most
    non-NULL scope fields wins; ties go to the smaller failure, then warning
    threshold. Without one the result keeps its own thresholds. The join is
    an equi-join on the category; Spark broadcasts the thresholds when its
    size check allows.
    Needs ``result_id`` on ``results``; adds ``threshold_matched``,
    ``warning_used``, ``failure_used`` and ``graded_status``.
    """
    t = thresholds.filter(F.col("is_active")).select(
        F.col("check_category").alias("_cat"),
        F.col("layer").alias("_layer"),
        F.col("table_name").alias("_table"),
        F.col("column_name").alias("_column"),
        F.col("warning_threshold").alias("_w"),
        F.col("failure_threshold").alias("_f"),
    )
    r = results

    def scope(col, mine):
        return F.col(col).isNull() | (F.col(col) == r[mine])

    cond = (
        (r["check_category"] == F.col("_cat"))
        & scope("_layer", "layer")
        & scope("_table", "table_name")
        & scope("_column", "column_name")
    )
    specificity = (
        F.col("_layer").isNotNull().cast("int")
        + F.col("_table").isNotNull().cast("int")
        + F.col("_column").isNotNull().cast("int")
    )
    candidates = r.select("result_id", "check_category", "layer", "table_name", "column_name").join(t, cond, "inner")
    best = candidates.groupBy("result_id").agg(
        F.min(
            F.struct(
                (-specificity).alias("s"),
                F.col("_f").isNull().alias("fn"),
                F.col("_f").alias("f"),
                F.col("_w").isNull().alias("wn"),
                F.col("_w").alias("w"),
            )
        ).alias("_best")
    )
    out = results.join(best, "result_id", "left")
    matched = F.col("_best").isNotNull()
    out = out.withColumns(
        {
            "threshold_matched": matched,
            "warning_used": F.when(matched, F.col("_best.w")).otherwise(F.col("warning_threshold")).cast("decimal(10,4)"),
            "failure_used": F.when(matched, F.col("_best.f")).otherwise(F.col("failure_threshold")).cast("decimal(10,4)"),
        }
    )
    return out.withColumn(
        "graded_status",
        grade(F.col("records_failed"), F.col("records_checked"), F.col("warning_used"), F.col("failure_used")),
    ).drop("_best")


# --------------------------------------------------------------------------- run history

def run_summary(results: DataFrame) -> DataFrame:
    """One row per run: checks, counts by status (anything else counts as failed), overall status."""
    s = F.col("status")
    per = results.groupBy("run_id").agg(
        F.max("run_timestamp").alias("run_timestamp"),
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        F.count(F.when(s == "PASSED", 1)).cast("bigint").alias("checks_passed"),
        F.count(F.when(s == "WARNING", 1)).cast("bigint").alias("checks_warned"),
        F.count(F.when(s.isNull() | ~s.isin("PASSED", "WARNING"), 1)).cast("bigint").alias("checks_failed"),
    )
    return per.withColumn(
        "overall_status",
        F.when(F.col("checks_failed") > 0, "FAILED").when(F.col("checks_warned") > 0, "WARNING").otherwise("PASSED"),
    )


def _newest_first() -> list[Column]:
    return [F.col("run_timestamp").desc_nulls_last(), F.col("run_id").desc_nulls_last()]


def run_history(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent runs with pass rate and recency (1 = latest); a top-k, then numbering."""
    latest = run_summary(results).orderBy(*_newest_first()).limit(n)
    return latest.select(
        "run_id", "run_timestamp", "total_checks", "checks_passed", "checks_warned", "checks_failed",
        "overall_status",
        F.round(
            F.try_divide((F.col("checks_passed") * 100).cast("decimal(20,4)"), F.col("total_checks").cast("decimal(20,4)")),
            1,
        ).cast("decimal(5,1)").alias("pass_rate"),
        F.row_number().over(Window.orderBy(*_newest_first())).cast("int").alias("recency"),
    )


def latest_run_results(results: DataFrame) -> DataFrame:
    """Results of the run with the greatest run_timestamp (ties: greatest run_id)."""
    latest = results.select("run_id", "run_timestamp").orderBy(*_newest_first()).limit(1).select("run_id")
    return results.join(F.broadcast(latest), "run_id", "left_semi")


DEFAULT_ISSUE_STATUSES = ("FAILED", "WARNING", "ERROR")


def latest_issues(results: DataFrame, statuses=DEFAULT_ISSUE_STATUSES) -> DataFrame:
    """The latest run's results with a listed status, worst first."""
    issues = latest_run_results(results).filter(F.col("status").isin(*statuses))
    order = Window.orderBy(
        F.col("failure_percentage").desc_nulls_last(),
        F.col("layer").asc_nulls_last(),
        F.col("table_name").asc_nulls_last(),
        F.col("result_id").asc_nulls_last(),
    )
    return issues.select(
        "result_id", "check_category", "check_name", "layer", "table_name", "column_name", "status",
        "records_checked", "records_failed", "failure_percentage",
        F.row_number().over(order).cast("int").alias("issue_rank"),
    )


def pass_rates(results: DataFrame, by: str = "check_category") -> DataFrame:
    """The latest run's status counts and pass rate by check category (or layer)."""
    s = F.col("status")
    per = latest_run_results(results).groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        F.count(F.when(s == "PASSED", 1)).cast("bigint").alias("passed"),
        F.count(F.when(s == "WARNING", 1)).cast("bigint").alias("warned"),
        F.count(F.when(s.isNull() | ~s.isin("PASSED", "WARNING"), 1)).cast("bigint").alias("failed"),
    )
    return per.withColumn(
        "pass_rate",
        F.round(
            F.try_divide((F.col("passed") * 100).cast("decimal(20,4)"), F.col("total_checks").cast("decimal(20,4)")), 1
        ).cast("decimal(5,1)"),
    )


def recurring_issues(results: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Table and category pairs that warned or failed in the ``days`` up to ``as_of``, both ends included."""
    end = (
        F.lit(as_of).cast("timestamp_ntz")
        if as_of is not None
        else results.agg(F.max("run_timestamp").alias("_end")).select("_end")
    )
    if isinstance(end, DataFrame):
        scoped = results.crossJoin(F.broadcast(end))
        end_col = F.col("_end")
    else:
        scoped, end_col = results, end
    window = scoped.filter(
        (F.col("run_timestamp") >= end_col - F.make_dt_interval(F.lit(days)))
        & (F.col("run_timestamp") <= end_col)
    )
    s = F.col("status")
    per = window.groupBy("table_name", "check_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("times_checked"),
        F.count(F.when(s == "FAILED", 1)).cast("bigint").alias("times_failed"),
        F.count(F.when(s == "WARNING", 1)).cast("bigint").alias("times_warned"),
        F.round(
            F.try_divide(F.sum("failure_percentage").cast("decimal(38,6)"), F.count("failure_percentage").cast("decimal(38,6)")),
            4,
        ).cast("decimal(10,4)").alias("avg_failure_pct"),
    )
    return per.filter((F.col("times_failed") + F.col("times_warned")) > 0)


# --------------------------------------------------------------------------- statements for DuckDB
# What the run-history reports return, stated in DuckDB SQL over the view dq_results.
# Half-up rounding is done on integers so no double rounding can differ.

RUN_SUMMARY_SQL = """
SELECT run_id,
       max(run_timestamp) AS run_timestamp,
       count(*)::BIGINT AS total_checks,
       count(*) FILTER (WHERE status = 'PASSED')::BIGINT AS checks_passed,
       count(*) FILTER (WHERE status = 'WARNING')::BIGINT AS checks_warned,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PASSED', 'WARNING'))::BIGINT AS checks_failed,
       CASE WHEN count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PASSED', 'WARNING')) > 0 THEN 'FAILED'
            WHEN count(*) FILTER (WHERE status = 'WARNING') > 0 THEN 'WARNING'
            ELSE 'PASSED' END AS overall_status
FROM dq_results
GROUP BY run_id
"""

RUN_HISTORY_SQL = f"""
WITH runs AS ({RUN_SUMMARY_SQL})
SELECT run_id, run_timestamp, total_checks, checks_passed, checks_warned, checks_failed, overall_status,
       CAST(CAST(((2 * checks_passed * 1000 + total_checks) // (2 * total_checks)) AS DECIMAL(18, 1)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(5, 1)) AS pass_rate,
       row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC)::INT AS recency
FROM runs
ORDER BY run_timestamp DESC, run_id DESC
LIMIT 10
"""

LATEST_ISSUES_SQL = """
WITH latest AS (SELECT run_id FROM dq_results ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)
SELECT result_id, check_category, check_name, layer, table_name, column_name, status, records_checked,
       records_failed, failure_percentage,
       row_number() OVER (ORDER BY failure_percentage DESC NULLS LAST, layer NULLS LAST,
                                   table_name NULLS LAST, result_id NULLS LAST)::INT AS issue_rank
FROM dq_results
WHERE run_id IN (SELECT run_id FROM latest) AND status IN ('FAILED', 'WARNING', 'ERROR')
"""

PASS_RATES_SQL = """
WITH latest AS (SELECT run_id FROM dq_results ORDER BY run_timestamp DESC, run_id DESC LIMIT 1),
per AS (
  SELECT check_category, count(*) AS total_checks,
         count(*) FILTER (WHERE status = 'PASSED') AS passed,
         count(*) FILTER (WHERE status = 'WARNING') AS warned,
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PASSED', 'WARNING')) AS failed
  FROM dq_results WHERE run_id IN (SELECT run_id FROM latest) GROUP BY check_category)
SELECT check_category, total_checks::BIGINT AS total_checks, passed::BIGINT AS passed, warned::BIGINT AS warned,
       failed::BIGINT AS failed,
       CAST(CAST(((2 * passed * 1000 + total_checks) // (2 * total_checks)) AS DECIMAL(18, 1)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(5, 1)) AS pass_rate
FROM per
"""

RECURRING_ISSUES_SQL = """
WITH bounds AS (SELECT max(run_timestamp) AS e FROM dq_results),
scoped AS (SELECT r.* FROM dq_results r, bounds b
           WHERE r.run_timestamp >= b.e - INTERVAL 7 DAY AND r.run_timestamp <= b.e),
per AS (
  SELECT table_name, check_category, count(*) AS times_checked,
         count(*) FILTER (WHERE status = 'FAILED') AS times_failed,
         count(*) FILTER (WHERE status = 'WARNING') AS times_warned,
         sum(CAST(failure_percentage * 10000 AS HUGEINT)) AS s, count(failure_percentage) AS n
  FROM scoped GROUP BY table_name, check_category)
SELECT table_name, check_category, times_checked::BIGINT AS times_checked, times_failed::BIGINT AS times_failed,
       times_warned::BIGINT AS times_warned,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST(((2 * s + n) // (2 * n)) AS DECIMAL(18, 4)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(10, 4)) END AS avg_failure_pct
FROM per
WHERE times_failed + times_warned > 0
"""

REGRADE_SQL = """
WITH cand AS (
  SELECT r.result_id, t.warning_threshold AS w, t.failure_threshold AS f,
         (t.layer IS NOT NULL)::INT + (t.table_name IS NOT NULL)::INT + (t.column_name IS NOT NULL)::INT AS spec
  FROM dq_results r
  JOIN dq_thresholds t
    ON t.is_active AND t.check_category = r.check_category
   AND (t.layer IS NULL OR t.layer = r.layer)
   AND (t.table_name IS NULL OR t.table_name = r.table_name)
   AND (t.column_name IS NULL OR t.column_name = r.column_name)),
best AS (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY spec DESC, f ASC NULLS LAST, w ASC NULLS LAST) AS rn
  FROM cand),
used AS (
  SELECT r.result_id, r.records_checked, r.records_failed, b.result_id IS NOT NULL AS threshold_matched,
         CAST(CASE WHEN b.result_id IS NOT NULL THEN b.w ELSE r.warning_threshold END AS DECIMAL(10, 4)) AS wt,
         CAST(CASE WHEN b.result_id IS NOT NULL THEN b.f ELSE r.failure_threshold END AS DECIMAL(10, 4)) AS ft
  FROM dq_results r LEFT JOIN best b ON b.result_id = r.result_id AND b.rn = 1)
SELECT result_id, threshold_matched, wt AS warning_threshold, ft AS failure_threshold,
       CASE WHEN records_failed IS NULL OR records_failed = 0 OR records_checked = 0 THEN 'PASSED'
            WHEN ft IS NOT NULL AND records_failed >= ft * records_checked THEN 'FAILED'
            WHEN wt IS NOT NULL AND records_failed >= wt * records_checked THEN 'WARNING'
            ELSE 'PASSED' END AS graded_status
FROM used
"""
