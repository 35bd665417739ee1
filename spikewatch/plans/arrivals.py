"""Late-arrival jobs: lateness per month, point-in-time scores, drift and restatement merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import utc_date, utc_timestamp_lit
from spikewatch.operators import dedup
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores, mtd_scores_with_cutoff
from spikewatch.operators.staging import counted_rows, dated_rows
from spikewatch.plans.defaults import DEFAULT_AS_OF, DEFAULT_KNOWN_AT
from spikewatch.plans.events import merge_into_state
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily

UPSERT_KEYS = ["issue_date", "account_id", "product", "issue_type"]


def late_arrival_report(spark: SparkSession, tables_dir: str, lag_days: int = 2) -> DataFrame:
    """Per month of the row dates: rows, late rows (loaded more than ``lag_days`` days after
    their date, by UTC load date), the largest delay and the last load time."""
    rows = dated_rows(read_daily(spark, tables_dir))
    delay = F.datediff(utc_date("loaded_at"), F.col("issue_date"))
    # Malformed dates fall in the NULL month, dropped on an aggregate condition (parse once).
    return (rows.select(F.year("issue_date").alias("issue_year"), F.month("issue_date").alias("issue_month"),
                        "issue_date", delay.alias("_delay"), "loaded_at")
            .groupBy("issue_year", "issue_month")
            .agg(F.count("issue_date").alias("rows"),
                 F.count_if(F.col("_delay") > lag_days).alias("late_rows"),
                 F.max("_delay").cast("int").alias("max_delay_days"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("rows") > 0))


def point_in_time_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                         known_at: dt.datetime | str = DEFAULT_KNOWN_AT, threshold: float = 2.0) -> DataFrame:
    """Scores at ``as_of`` as they were at ``known_at``: only rows loaded by then count.

    The load-time bound is a plain comparison on ``loaded_at``, so it reaches the scan.
    """
    daily = read_daily(spark, tables_dir).where(F.col("loaded_at") <= utc_timestamp_lit(known_at))
    return mtd_scores(dated_rows(daily), as_of, PRODUCT_KEYS, threshold=threshold)


def late_row_score_drift(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                         known_at: dt.datetime | str = DEFAULT_KNOWN_AT) -> DataFrame:
    """Scores whose current count or flag changed because rows loaded after ``known_at``:
    the cut-off scores against the scores on all rows, both from one scan of the feed.

    Every series scored at the cut-off is also scored on all rows, so a missing side is
    always the cut-off side (a series first seen in late rows)."""
    rows = dated_rows(read_daily(spark, tables_dir))
    both = mtd_scores_with_cutoff(rows, as_of, F.col("loaded_at") <= utc_timestamp_lit(known_at), PRODUCT_KEYS)
    changed = (~F.col("current_count_then").eqNullSafe(F.col("current_count_now"))
               | ~F.col("is_spike_then").eqNullSafe(F.col("is_spike_now")))
    return both.where(changed).select(
        *PRODUCT_KEYS, "window_days", "current_count_then", "current_count_now", "z_score_then", "z_score_now",
        "is_spike_then", "is_spike_now")


def daily_restatement_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into a current-state table, one row per natural key; the latest-loaded
    delivery replaces earlier ones (ties: the greater count, NULL lowest)."""
    rows = counted_rows(read_daily(spark, tables_dir)).select(*UPSERT_KEYS, "issue_count", "loaded_at")
    path = out_dir or storage.job_dir(spark, "daily_current", tables_dir)
    return merge_into_state(spark, rows, path, UPSERT_KEYS, dedup.DAILY_VERSION_ORDER)


# DuckDB references.
LATE_ARRIVAL_REPORT_SQL = f"""WITH {COUNTED_DAILY_CTE}
SELECT CAST(year(d) AS INTEGER) AS issue_year, CAST(month(d) AS INTEGER) AS issue_month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - d > 2) AS late_rows,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - d) AS INTEGER) AS max_delay_days,
       max(loaded_at) AS last_loaded_at
FROM counted GROUP BY ALL"""

_KNOWN = "TIMESTAMPTZ '2025-06-25 00:00:00+00'"

POINT_IN_TIME_SCORES_SQL = f"""WITH {COUNTED_DAILY_CTE},
known AS (SELECT * FROM counted WHERE loaded_at <= {_KNOWN}),
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS, source="known")}
SELECT * FROM scores"""

LATE_ROW_SCORE_DRIFT_SQL = f"""WITH {COUNTED_DAILY_CTE},
known AS (SELECT * FROM counted WHERE loaded_at <= {_KNOWN}),
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS, source="known").replace("scores AS (", "then_s AS (")},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS).replace("params AS (", "params2 AS (").replace(
    "FROM params", "FROM params2").replace("wins AS (", "wins2 AS (").replace("JOIN wins ", "JOIN wins2 ").replace(
    "CROSS JOIN wins ", "CROSS JOIN wins2 ").replace("months AS (", "months2 AS (").replace(
    "JOIN months ", "JOIN months2 ").replace("CROSS JOIN months ", "CROSS JOIN months2 ").replace(
    "series AS (", "series2 AS (").replace("FROM series ", "FROM series2 ").replace("sums AS (", "sums2 AS (").replace(
    "JOIN sums ", "JOIN sums2 ").replace("grid AS (", "grid2 AS (").replace("FROM grid ", "FROM grid2 ").replace(
    "stats AS (", "stats2 AS (").replace("FROM stats", "FROM stats2").replace("moments AS (", "moments2 AS (").replace(
    "FROM moments", "FROM moments2").replace("zs AS (", "zs2 AS (").replace("FROM zs", "FROM zs2")}
SELECT COALESCE(t.product, n.product) AS product, COALESCE(t.issue_type, n.issue_type) AS issue_type,
       COALESCE(t.window_days, n.window_days) AS window_days,
       t.current_count AS current_count_then, n.current_count AS current_count_now,
       t.z_score AS z_score_then, n.z_score AS z_score_now, t.is_spike AS is_spike_then, n.is_spike AS is_spike_now
FROM then_s t FULL OUTER JOIN scores n
  ON t.product IS NOT DISTINCT FROM n.product AND t.issue_type IS NOT DISTINCT FROM n.issue_type
 AND t.window_days = n.window_days
WHERE t.current_count IS DISTINCT FROM n.current_count OR t.is_spike IS DISTINCT FROM n.is_spike"""

DAILY_RESTATEMENT_UPSERT_SQL = f"""WITH {COUNTED_DAILY_CTE}
SELECT d AS issue_date, account_id, product, issue_type, issue_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY d, account_id, product, issue_type
                                 ORDER BY loaded_at DESC, issue_count DESC NULLS LAST) AS rn
    FROM counted
) WHERE rn = 1"""
