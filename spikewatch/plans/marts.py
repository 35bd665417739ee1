"""Monthly fact, baseline and insight jobs over the daily feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.dates import as_date
from spikewatch.operators import marts
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.operators.staging import dated_rows, stage_daily
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, half_away, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily

STAGING_VIEW = "stg_daily_issues"


def staged_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed read with its declared schema and staged (parsed date and its parts)."""
    return stage_daily(read_daily(spark, tables_dir))


def stage_daily_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged daily rows, one per input row, published as the ``stg_daily_issues`` view."""
    return storage.publish_view(staged_daily(spark, tables_dir), STAGING_VIEW)


def facts_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy monthly facts per product and issue type."""
    return marts.monthly_facts(staged_daily(spark, tables_dir), PRODUCT_KEYS)


def build_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the staging view and rebuild the monthly facts table in full."""
    staged = storage.publish_view(staged_daily(spark, tables_dir), STAGING_VIEW)
    facts = marts.monthly_facts(staged, PRODUCT_KEYS)
    path = out_dir or storage.job_dir(spark, "monthly_facts", tables_dir)
    return storage.write_table(facts, path)


def monthly_issue_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals, cumulative day 7/14/21/28 buckets and first/last observed dates."""
    return build_facts(spark, tables_dir)


def exclude_current_month(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows outside the ``as_of`` month; later months stay."""
    return marts.exclude_month(facts_frame(spark, tables_dir), as_of)


def monthly_baseline(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per product and issue type, the rounded mean and sample std, max and min of monthly
    totals over every month except the ``as_of`` month, and how many months were used."""
    return marts.monthly_baseline(facts_frame(spark, tables_dir), as_of, PRODUCT_KEYS)


def build_insights(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   window: str = "all", facts: DataFrame | None = None,
                   scores: DataFrame | None = None, out_dir: str | None = None,
                   job: str = "insights") -> DataFrame:
    """Rebuild the insights table for ``as_of`` from the facts and the scores.

    The facts are written first (under the job's own folder) when not given. Scores,
    when not given, are built first from the stored facts when the active windows are
    fact buckets (a small aggregation of the facts, so the daily feed is scanned once),
    else from the feed.
    """
    d = as_date(as_of)
    root = storage.job_dir(spark, f"{job}_{window}", tables_dir, d)
    if facts is None:
        facts = build_facts(spark, tables_dir, f"{root}/monthly_facts")
    if scores is None:
        scores = marts.scores_from_facts(facts, d, PRODUCT_KEYS)
        if scores is None:
            scores = mtd_scores(dated_rows(read_daily(spark, tables_dir)), d, PRODUCT_KEYS)
    ins = marts.insights(facts, scores, d, PRODUCT_KEYS, window=window)
    return storage.write_table(ins, out_dir or f"{root}/insights")


def compliance_insights(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Insights with current-month rows repeated once per active-window score, in dashboard order."""
    return build_insights(spark, tables_dir, as_of, "all", job="compliance_insights").orderBy(
        *marts.dashboard_order())


def compliance_insights_latest_window(spark: SparkSession, tables_dir: str,
                                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Insights with one row per month and key; the current month takes its widest window's score."""
    return build_insights(spark, tables_dir, as_of, "latest", job="compliance_insights").orderBy(
        *marts.dashboard_order())


def ordered_insights_preview(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                             n: int = 10) -> DataFrame:
    """The first ``n`` insight rows in dashboard order, numbered."""
    ins = build_insights(spark, tables_dir, as_of, "all", job="insights_preview")
    top = marts.ordered_insights(ins, n)
    return top.select("row_no", "issue_year", "issue_month", "product", "issue_type", "total_issues",
                      "avg_monthly_issues", "z_score", "is_current_spike", "is_above_1std")


def insights_fanout_check(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Month and key combinations with more than one insight row."""
    return marts.insights_fanout(build_insights(spark, tables_dir, as_of, "all", job="insights_fanout"))


def bucket_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each score's current count against the matching day bucket of the current month's facts."""
    d = as_date(as_of)
    scores = mtd_scores(dated_rows(read_daily(spark, tables_dir)), d, PRODUCT_KEYS)
    return marts.bucket_reconciliation(scores, facts_frame(spark, tables_dir), d)


# DuckDB references. Staged rows keep malformed dates as NULL.
STAGED_DAILY_SQL = """
SELECT CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS issue_date,
       CAST(year(issue_date) AS INTEGER) AS issue_year,
       CAST(month(issue_date) AS INTEGER) AS issue_month,
       CAST(day(issue_date) AS INTEGER) AS issue_day,
       account_id, product, issue_type, issue_count, loaded_at
FROM daily_issues"""

_FACTS_CTE = f"""{COUNTED_DAILY_CTE},
facts AS (
    SELECT CAST(year(d) AS INTEGER) AS issue_year, CAST(month(d) AS INTEGER) AS issue_month,
           strftime(make_date(year(d), month(d), 1), '%b %Y') AS month_label,
           product, issue_type,
           CAST(sum(issue_count) AS BIGINT) AS total_issues,
           CAST(sum(CASE WHEN day(d) <= 7 THEN issue_count ELSE 0 END) AS BIGINT) AS issues_day_01_07,
           CAST(sum(CASE WHEN day(d) <= 14 THEN issue_count ELSE 0 END) AS BIGINT) AS issues_day_01_14,
           CAST(sum(CASE WHEN day(d) <= 21 THEN issue_count ELSE 0 END) AS BIGINT) AS issues_day_01_21,
           CAST(sum(CASE WHEN day(d) <= 28 THEN issue_count ELSE 0 END) AS BIGINT) AS issues_day_01_28,
           min(d) AS month_start, max(d) AS month_end_observed
    FROM counted
    GROUP BY year(d), month(d), product, issue_type
)"""

MONTHLY_FACTS_SQL = f"WITH {_FACTS_CTE}\nSELECT * FROM facts"

EXCLUDE_CURRENT_MONTH_SQL = f"""WITH {_FACTS_CTE}
SELECT * FROM facts WHERE NOT (issue_year = {DEFAULT_AS_OF.year} AND issue_month = {DEFAULT_AS_OF.month})"""

_BASELINE_CTE = f"""{_FACTS_CTE},
baseline AS (
    SELECT product, issue_type,
           {half_away('avg(total_issues)', 2)} AS avg_monthly_issues,
           {half_away('sqrt(CAST(count(total_issues) * sum(CAST(total_issues AS HUGEINT) * total_issues)'
                      ' - sum(CAST(total_issues AS HUGEINT)) * sum(CAST(total_issues AS HUGEINT)) AS DOUBLE)'
                      ' / (count(total_issues) * (count(total_issues) - 1)))', 2)}
               AS stddev_monthly_issues_raw,
           count(total_issues) AS n_totals,
           max(total_issues) AS max_monthly_issues,
           min(total_issues) AS min_monthly_issues,
           count(*) AS months
    FROM facts
    WHERE NOT (issue_year = {DEFAULT_AS_OF.year} AND issue_month = {DEFAULT_AS_OF.month})
    GROUP BY product, issue_type
)"""

MONTHLY_BASELINE_SQL = f"""WITH {_BASELINE_CTE}
SELECT product, issue_type, avg_monthly_issues,
       CASE WHEN n_totals >= 2 THEN stddev_monthly_issues_raw END AS stddev_monthly_issues,
       max_monthly_issues, min_monthly_issues, months
FROM baseline"""

_INSIGHTS_CTE = f"""{_BASELINE_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)},
insights AS (
    SELECT f.issue_year, f.issue_month, f.month_label, f.product, f.issue_type, f.total_issues,
           f.issues_day_01_07, f.issues_day_01_14, f.issues_day_01_21, f.issues_day_01_28,
           b.avg_monthly_issues,
           CASE WHEN b.n_totals >= 2 THEN b.stddev_monthly_issues_raw END AS stddev_monthly_issues,
           b.max_monthly_issues, b.min_monthly_issues,
           s.z_score, s.pct_above_mean,
           COALESCE(s.is_spike, FALSE) AS is_current_spike,
           COALESCE(f.total_issues > b.avg_monthly_issues
                    + CASE WHEN b.n_totals >= 2 THEN b.stddev_monthly_issues_raw END, FALSE) AS is_above_1std,
           s.window_days AS _w
    FROM facts f
    LEFT JOIN baseline b ON f.product = b.product AND f.issue_type = b.issue_type
    LEFT JOIN scores s ON f.product = s.product AND f.issue_type = s.issue_type
         AND f.issue_year = {DEFAULT_AS_OF.year} AND f.issue_month = {DEFAULT_AS_OF.month}
)"""

_INSIGHT_COLS = ", ".join(marts.INSIGHT_COLUMNS)

COMPLIANCE_INSIGHTS_SQL = f"""WITH {_INSIGHTS_CTE}
SELECT {_INSIGHT_COLS} FROM insights"""

COMPLIANCE_INSIGHTS_LATEST_SQL = f"""WITH {_INSIGHTS_CTE}
SELECT {_INSIGHT_COLS} FROM insights
WHERE _w IS NULL OR _w = (SELECT max(w) FROM wins)"""

ORDERED_INSIGHTS_PREVIEW_SQL = f"""WITH {_INSIGHTS_CTE}
SELECT CAST(row_number() OVER (
           ORDER BY issue_year DESC, issue_month DESC, product NULLS LAST, issue_type NULLS LAST,
                    z_score DESC NULLS LAST, is_current_spike DESC) AS INTEGER) AS row_no,
       issue_year, issue_month, product, issue_type, total_issues, avg_monthly_issues, z_score,
       is_current_spike, is_above_1std
FROM insights ORDER BY row_no LIMIT 10"""

INSIGHTS_FANOUT_SQL = f"""WITH {_INSIGHTS_CTE}
SELECT issue_year, issue_month, product, issue_type, count(*) AS insight_rows
FROM insights GROUP BY ALL HAVING count(*) >= 2"""

BUCKET_RECONCILIATION_SQL = f"""WITH {_FACTS_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)}
SELECT s.product, s.issue_type, s.window_days, s.current_count,
       CASE s.window_days WHEN 7 THEN f.issues_day_01_07 WHEN 14 THEN f.issues_day_01_14
            WHEN 21 THEN f.issues_day_01_21 WHEN 28 THEN f.issues_day_01_28 END AS bucket_value,
       s.current_count = COALESCE(bucket_value, 0) AS matches
FROM scores s
LEFT JOIN facts f ON f.product = s.product AND f.issue_type = s.issue_type
     AND f.issue_year = {DEFAULT_AS_OF.year} AND f.issue_month = {DEFAULT_AS_OF.month}"""
