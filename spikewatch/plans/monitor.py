"""Spike detector jobs over the daily feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date
from spikewatch.operators import detect, windows
from spikewatch.operators.detect import ACCOUNT_KEYS, PRODUCT_KEYS, score_columns
from spikewatch.operators.staging import counted_rows, dated_rows
from spikewatch.operators.windows import DEFAULT_HISTORY, mtd_filter
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.csv_feed import read_feed
from spikewatch.sources.tables import read_daily


def daily_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 threshold: float = detect.DEFAULT_THRESHOLD) -> DataFrame:
    """Lazy product x issue-type scores at ``as_of`` (not written)."""
    rows = dated_rows(read_daily(spark, tables_dir))
    return detect.mtd_scores(rows, as_of, PRODUCT_KEYS, threshold=threshold)


def mtd_spike_monitor(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                      threshold: float = detect.DEFAULT_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Score each product and issue type's month-to-date count per elapsed window against
    the same days of the previous 18 months; write the score table as its new current version.

    The feed is read with its declared schema; rows with malformed dates are skipped.
    With no counted rows the result is an empty table with the nine typed columns.
    """
    as_of = as_date(as_of)
    scores = daily_scores(spark, tables_dir, as_of, threshold)
    return storage.write_table(scores.select(*score_columns(PRODUCT_KEYS)),
                               out_dir or score_table(spark, tables_dir, as_of, threshold))


def score_table(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                threshold: float = detect.DEFAULT_THRESHOLD) -> str:
    """Folder of the score table that the monitor keeps for these tables and this date."""
    return storage.job_dir(spark, "mtd_scores", tables_dir, as_date(as_of), threshold)


def csv_feed_monitor(spark: SparkSession, feed_path: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     threshold: float = detect.DEFAULT_THRESHOLD) -> DataFrame:
    """The detector on a feed delivered as CSV files: the same scores as from the table."""
    rows = dated_rows(read_feed(spark, feed_path))
    return detect.mtd_scores(rows, as_of, PRODUCT_KEYS, threshold=threshold).select(*score_columns(PRODUCT_KEYS))


def mtd_spike_monitor_by_account(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                                 threshold: float = detect.DEFAULT_THRESHOLD,
                                 out_dir: str | None = None) -> DataFrame:
    """The detector with each account's product and issue type as its own series;
    writes the per-account score table."""
    as_of = as_date(as_of)
    rows = dated_rows(read_daily(spark, tables_dir))
    scores = detect.mtd_scores(rows, as_of, ACCOUNT_KEYS, threshold=threshold)
    path = out_dir or storage.job_dir(spark, "mtd_scores_by_account", tables_dir, as_of, threshold)
    return storage.write_table(scores.select(*score_columns(ACCOUNT_KEYS)), path)


def account_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   threshold: float = detect.DEFAULT_THRESHOLD) -> DataFrame:
    """Lazy per-account scores at ``as_of``."""
    rows = dated_rows(read_daily(spark, tables_dir))
    return detect.mtd_scores(rows, as_of, ACCOUNT_KEYS, threshold=threshold)


def flagged_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Score rows whose flag is set (unrounded z at or above the threshold)."""
    spikes, _ = detect.split_spikes(daily_scores(spark, tables_dir, as_of))
    return spikes


def normal_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Score rows whose flag is not set, drops and flat histories included."""
    _, normal = detect.split_spikes(daily_scores(spark, tables_dir, as_of))
    return normal


def history_matrix(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   history: int = 18) -> DataFrame:
    """Dense series x window x month grid of month-to-date sums, absent cells 0."""
    rows = dated_rows(read_daily(spark, tables_dir))
    return detect.history_matrix(rows, as_of, PRODUCT_KEYS, history=history)


def trailing_baseline(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                      history: int = 18) -> DataFrame:
    """Per series and active window, unrounded mean and sample std of the zero-filled history."""
    rows = dated_rows(read_daily(spark, tables_dir))
    return detect.trailing_baseline(rows, as_of, PRODUCT_KEYS, history=history)


def mtd_window_sums(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 6,
                    days: int = 14) -> DataFrame:
    """Per series seen anywhere in the feed, the sum over days 1..days of one month (0 if none)."""
    rows = dated_rows(read_daily(spark, tables_dir))
    return detect.window_sums(rows, year, month, days, PRODUCT_KEYS)


def mtd_window_rows(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 6,
                    days: int = 14) -> DataFrame:
    """Counted daily rows dated from day 1 to day ``days`` of one month, both inclusive."""
    rows = counted_rows(read_daily(spark, tables_dir))
    return mtd_filter(rows, year, month, days).select(
        "issue_date", "account_id", "product", "issue_type", "issue_count", "loaded_at")


def series_slice(spark: SparkSession, tables_dir: str, product: str = "Team",
                 issue_type: str = "Invoicing") -> DataFrame:
    """All counted rows of one series, by exact equality on both keys."""
    rows = counted_rows(read_daily(spark, tables_dir))
    return detect.select_series(rows, product=product, issue_type=issue_type).select(
        "issue_date", "account_id", "product", "issue_type", "issue_count", "loaded_at")


def comparison_periods(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                       history: int = DEFAULT_HISTORY) -> DataFrame:
    """The labelled calendar periods that the detector compares, and how much of the feed each holds.

    The feed is reduced to one row per day before it meets the periods.
    """
    days = (dated_rows(read_daily(spark, tables_dir)).groupBy("issue_date")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("issue_count"), F.lit(0)).alias("issues")))
    periods = windows.comparison_periods(spark, as_of, history=history)
    first = F.make_date("period_year", "period_month", F.lit(1))
    periods = periods.select("window_days", "months_back", "label", first.alias("period_start"),
                             F.date_add(first, F.col("window_days") - 1).alias("period_end"))
    month = F.trunc("issue_date", "month")
    found = days.join(periods, (month == F.col("period_start")) & (F.col("issue_date") <= F.col("period_end")))
    held = found.groupBy("window_days", "months_back").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"), F.sum("issues").alias("issues"))
    return periods.join(held, ["window_days", "months_back"], "left").select(
        "window_days", "months_back", "label", "period_start", "period_end",
        F.coalesce("n", F.lit(0)).alias("feed_rows"), F.coalesce("days", F.lit(0)).cast("int").alias("days_with_rows"),
        F.coalesce("issues", F.lit(0)).cast("bigint").alias("total_issues"))


# DuckDB reference for the product x issue-type scores at the default as_of.
MTD_SCORES_SQL = f"""WITH {COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)}
SELECT * FROM scores"""

MTD_SCORES_BY_ACCOUNT_SQL = f"""WITH {COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), ACCOUNT_KEYS)}
SELECT * FROM scores"""

FLAGGED_SCORES_SQL = MTD_SCORES_SQL.replace("SELECT * FROM scores", "SELECT * FROM scores WHERE is_spike")
NORMAL_SCORES_SQL = MTD_SCORES_SQL.replace("SELECT * FROM scores", "SELECT * FROM scores WHERE NOT is_spike")

_GRID_CTE = f"""{COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)}"""

HISTORY_MATRIX_SQL = f"""WITH {_GRID_CTE}
SELECT g.product, g.issue_type, CAST(g.w AS INTEGER) AS window_days, CAST(g.k AS INTEGER) AS months_back,
       CAST(year(mo.m) AS INTEGER) AS period_year, CAST(month(mo.m) AS INTEGER) AS period_month,
       CAST(g.x AS BIGINT) AS window_sum
FROM grid g JOIN months mo ON mo.k = g.k"""

TRAILING_BASELINE_SQL = f"""WITH {_GRID_CTE},
row_months AS (
    SELECT DISTINCT c.product, c.issue_type, w.w, mo.k
    FROM counted c JOIN months mo ON CAST(date_trunc('month', c.d) AS DATE) = mo.m
    JOIN wins w ON day(c.d) <= w.w
    WHERE mo.k >= 1
)
SELECT m.product, m.issue_type, CAST(m.w AS INTEGER) AS window_days, m.mean AS hist_mean, m.std AS hist_std,
       CAST((SELECT count(*) FROM row_months r WHERE r.product IS NOT DISTINCT FROM m.product
             AND r.issue_type IS NOT DISTINCT FROM m.issue_type AND r.w = m.w) AS INTEGER) AS months_with_rows
FROM moments m"""

MTD_WINDOW_SUMS_SQL = f"""WITH {COUNTED_DAILY_CTE}
SELECT s.product, s.issue_type, CAST(COALESCE(x.v, 0) AS BIGINT) AS window_sum
FROM (SELECT DISTINCT product, issue_type FROM counted) s
LEFT JOIN (SELECT product, issue_type, sum(issue_count) AS v FROM counted
           WHERE year(d) = 2025 AND month(d) = 6 AND day(d) <= 14 GROUP BY ALL) x
  ON x.product = s.product AND x.issue_type = s.issue_type"""

MTD_WINDOW_ROWS_SQL = f"""WITH {COUNTED_DAILY_CTE}
SELECT d AS issue_date, account_id, product, issue_type, issue_count, loaded_at
FROM counted WHERE d BETWEEN DATE '2025-06-01' AND DATE '2025-06-14'"""

SERIES_SLICE_SQL = f"""WITH {COUNTED_DAILY_CTE}
SELECT d AS issue_date, account_id, product, issue_type, issue_count, loaded_at
FROM counted WHERE product = 'Team' AND issue_type = 'Invoicing'"""
