"""Trend jobs built on the spike history and the feed's calendar coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.operators.detect import ACCOUNT_KEYS, PRODUCT_KEYS
from spikewatch.operators.staging import counted_rows
from spikewatch.plans import runs
from spikewatch.plans.accounts import account_spike_history
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE
from spikewatch.plans.runs import SPIKE_HISTORY_CTE
from spikewatch.sources.tables import read_daily


def persistence(history: DataFrame, keys=PRODUCT_KEYS) -> DataFrame:
    """Per series and window of a spike history: months scored, months flagged, the run of
    consecutive flagged months ending at the latest month in which its window was scored,
    and the last flagged month. A part month at the end has no scores for windows that have
    not elapsed, so each window has its own latest month. A series not scored in it has no
    current run. ``latest_as_of`` is the history's last month.

    The window partitions hold one row per month of a series and window, so they are
    bounded by the calendar span, not by the feed size.
    """
    part = Window.partitionBy(*keys, "window_days")
    # One date for each window length, of which there are as many as days in a month at most.
    by_window = {r[0]: r[1] for r in history.groupBy("window_days").agg(F.max("as_of")).collect()}
    latest = max(by_window.values(), default=None)
    in_latest = F.lit(False)
    for window, month in by_window.items():
        in_latest |= (F.col("window_days") == window) & (F.col("_series_latest") == F.lit(month))
    marked = history.withColumn("_last_clear", F.max(F.when(~F.col("is_spike"), F.col("as_of"))).over(part))
    per = marked.groupBy(*keys, "window_days").agg(
        F.count(F.lit(1)).alias("months_scored"),
        F.count_if("is_spike").alias("flagged_months"),
        F.max("as_of").alias("_series_latest"),
        F.count_if(F.col("is_spike") & (F.col("_last_clear").isNull() | (F.col("as_of") > F.col("_last_clear"))))
        .alias("_tail"),
        F.max(F.when(F.col("is_spike"), F.col("as_of"))).alias("last_flagged_as_of"),
    )
    return per.select(
        *keys, "window_days", "months_scored", "flagged_months",
        F.when(in_latest, F.col("_tail")).otherwise(F.lit(0))
        .cast("bigint").alias("current_streak"),
        "last_flagged_as_of", F.lit(latest).cast("date").alias("latest_as_of"))


def spike_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each series has been spiking: flag streaks over the monthly spike history."""
    return persistence(runs.spike_history_backfill(spark, tables_dir))


def series_gaps(rows: DataFrame, keys=PRODUCT_KEYS, date_col: str = "issue_date") -> DataFrame:
    """Per series: first and last dates, days with rows, days missing in between and the
    longest run of missing days. Dates are made distinct per series first, so the
    ordered window holds at most one row per calendar day of a series."""
    days = rows.select(*keys, F.col(date_col).alias("_d")).distinct()
    w = Window.partitionBy(*keys).orderBy("_d")
    gaps = days.withColumn("_gap", F.datediff("_d", F.lag("_d").over(w)) - 1)
    return gaps.groupBy(*keys).agg(
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        (F.datediff(F.max("_d"), F.min("_d")) + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without any row between each series' first and last date, to find feeds that
    stop or skip."""
    return series_gaps(counted_rows(read_daily(spark, tables_dir)))


# DuckDB references.
SERIES_GAP_REPORT_SQL = f"""WITH {COUNTED_DAILY_CTE},
days AS (SELECT DISTINCT product, issue_type, d FROM counted),
gaps AS (
    SELECT *, d - lag(d) OVER (PARTITION BY product, issue_type ORDER BY d) - 1 AS gap FROM days
)
SELECT product, issue_type, min(d) AS first_date, max(d) AS last_date, count(*) AS active_days,
       CAST(max(d) - min(d) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(COALESCE(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY product, issue_type"""

SPIKE_PERSISTENCE_SQL = f"""WITH {SPIKE_HISTORY_CTE},
latest AS (SELECT max(as_of) AS latest_as_of FROM history),
window_latest AS (SELECT window_days, max(as_of) AS as_of FROM history GROUP BY window_days),
per AS (
    SELECT product, issue_type, window_days, count(*) AS months_scored,
           count(*) FILTER (WHERE is_spike) AS flagged_months, max(as_of) AS series_latest,
           max(as_of) FILTER (WHERE NOT is_spike) AS last_clear,
           max(as_of) FILTER (WHERE is_spike) AS last_flagged_as_of
    FROM history GROUP BY ALL
),
tails AS (
    SELECT p.product, p.issue_type, p.window_days,
           count(h.as_of) FILTER (WHERE h.is_spike AND (p.last_clear IS NULL OR h.as_of > p.last_clear)) AS tail
    FROM per p JOIN history h ON h.product IS NOT DISTINCT FROM p.product
         AND h.issue_type IS NOT DISTINCT FROM p.issue_type AND h.window_days = p.window_days
    GROUP BY ALL
)
SELECT p.product, p.issue_type, p.window_days, p.months_scored, p.flagged_months,
       CAST(CASE WHEN p.series_latest = w.as_of THEN t.tail ELSE 0 END AS BIGINT) AS current_streak,
       p.last_flagged_as_of, l.latest_as_of
FROM per p, latest l, tails t, window_latest w
WHERE w.window_days = p.window_days AND t.product IS NOT DISTINCT FROM p.product AND t.issue_type IS NOT DISTINCT FROM p.issue_type
  AND t.window_days = p.window_days"""


def account_spike_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag streaks per account, product and issue type over the account spike history."""
    return persistence(account_spike_history(spark, tables_dir), ACCOUNT_KEYS)
