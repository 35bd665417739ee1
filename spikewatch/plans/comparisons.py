"""Jobs that hold one view against another: two feeds, two runs, two months, several thresholds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_utc_timestamp_micros, month_index
from spikewatch.operators import dedup
from spikewatch.operators.detect import PRODUCT_KEYS, exact_z
from spikewatch.operators.staging import counted_rows
from spikewatch.operators.windows import DEFAULT_HISTORY, active_windows
from spikewatch.plans import arrivals, events, marts, runs
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily, read_events

MONDAY_RUN = "2025-06-23T07:00:00Z"
THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0)
# Rows of both feeds together that a task of the reconciliation gets.
ROWS_PER_TASK = 500_000


def feed_reconciliation(spark: SparkSession, tables_dir: str, tolerance_pct: float = 10) -> DataFrame:
    """Daily feed against issue log per day, product and issue type, both without redeliveries.

    ``accounts_off`` counts the accounts whose own two counts differ, so drift that cancels
    out between accounts shows too. Both sides are stacked and summed, not joined, so null
    keys meet and a day that only one side has stays.

    A task sorts its part of the feed and then groups it with the same part of the log, all in
    memory. So the number of parts follows the number of rows, and larger feeds make more tasks,
    not larger ones.
    """
    day = ["issue_date", *PRODUCT_KEYS]
    daily = read_daily(spark, tables_dir)
    delivered = daily.count() + read_events(spark, tables_dir).count()
    parts = max(spark.sparkContext.defaultParallelism, -(-delivered // ROWS_PER_TASK))
    rows = counted_rows(daily).select(*arrivals.UPSERT_KEYS, "issue_count", "loaded_at")
    feed = dedup.latest_per_key(rows, arrivals.UPSERT_KEYS, dedup.DAILY_VERSION_ORDER, parts)
    log = events.daily_counts_from_events(spark, tables_dir).repartition(parts, *arrivals.UPSERT_KEYS)
    none = F.lit(0).cast("bigint")
    count = F.coalesce("issue_count", F.lit(0)).cast("bigint")
    both = feed.select(*arrivals.UPSERT_KEYS, count.alias("f"), none.alias("l")).unionByName(
        log.select(*arrivals.UPSERT_KEYS, none.alias("f"), count.alias("l")))
    per_account = both.groupBy(*arrivals.UPSERT_KEYS).agg(F.sum("f").alias("f"), F.sum("l").alias("l"))
    total = per_account.groupBy(*day).agg(F.sum("f").alias("feed_count"), F.sum("l").alias("log_count"),
                                          F.count_if(F.col("f") != F.col("l")).alias("accounts_off"))
    off = F.col("feed_count") - F.col("log_count")
    return total.select(*day, "feed_count", "log_count", off.alias("difference"), "accounts_off",
                        (F.abs(off) * 100 <= F.greatest("feed_count", "log_count") * F.lit(tolerance_pct))
                        .alias("within_tolerance"))


def weekly_alert_changes(spark: SparkSession, tables_dir: str, run_at: dt.datetime | str = MONDAY_RUN) -> DataFrame:
    """Series on alert in this run or the one a week before: new, continuing or ended.

    Each run sees only the rows loaded by its own time and is judged by its widest window.
    """
    at = dt.datetime.fromtimestamp(as_utc_timestamp_micros(run_at) // 1_000_000, dt.timezone.utc).replace(
        microsecond=as_utc_timestamp_micros(run_at) % 1_000_000)

    def run(time: dt.datetime, prefix: str) -> DataFrame:
        scores = arrivals.point_in_time_scores(spark, tables_dir, time.date(), time)
        return scores.where(F.col("window_days") == max(active_windows(time.date()))).select(
            *PRODUCT_KEYS, F.col("is_spike").alias(f"{prefix}alert"),
            *[F.col(c).alias(prefix + c) for c in ("window_days", "current_count", "z_score")])

    # Series with a null key are never on alert, so it does not matter that they find no partner.
    both = run(at, "").join(run(at - dt.timedelta(days=7), "previous_"), list(PRODUCT_KEYS), "full")
    now, before = (F.coalesce(c, F.lit(False)) for c in ("alert", "previous_alert"))
    change = F.when(now & before, "continuing").when(now, "new").otherwise("ended")
    return both.where(now | before).select(
        *PRODUCT_KEYS, change.alias("change"), "window_days", "current_count", "z_score", "previous_window_days",
        "previous_current_count", "previous_z_score")


def month_over_month_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's monthly total with the month before and the same month a year earlier.

    Every fact row is counted towards its own month, the next one and the one a year later, so
    one grouping lines the three up and a key that fell silent still shows. A comparison month
    without any fact row is null, one in which only this key has none is 0.
    """
    facts = marts.build_facts(spark, tables_dir, storage.job_dir(spark, "month_context_facts", tables_dir))
    uses = {"total_issues": 0, "previous_month": 1, "year_earlier": 12}
    month = month_index(F.col("issue_year"), F.col("issue_month"))

    def lined_up(*keys: str) -> DataFrame:
        shifted = facts.select(*keys, F.coalesce("total_issues", F.lit(0)).alias("n"), F.explode(F.array(*[
            F.struct((month + later).alias("month"), F.lit(use).alias("use")) for use, later in uses.items()])).alias("u"))
        return shifted.groupBy("u.month", *keys).agg(*[F.sum(F.when(F.col("u.use") == use, F.col("n"))).alias(use)
                                                       for use in uses])

    held = lined_up().where("total_issues is not null").select(
        "month", *[F.col(use).isNotNull().alias(f"has_{use}") for use in uses])
    out = lined_up(*PRODUCT_KEYS).join(held, "month").select(
        F.floor(F.col("month") / 12).cast("int").alias("issue_year"), (F.col("month") % 12 + 1).cast("int").alias("issue_month"),
        *PRODUCT_KEYS, *[F.when(F.col(f"has_{use}"), F.coalesce(use, F.lit(0))).alias(use) for use in uses])
    change = F.col("total_issues") - F.col("previous_month")
    return out.select("*", change.alias("change"), F.when(
        F.col("previous_month") > 0, change * 100 / F.col("previous_month")).alias("pct_change"))


def threshold_backtest(spark: SparkSession, tables_dir: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Alerts that each threshold would have raised per product in every month of the feed.

    ``history_months`` tells how many of the compared months hold any rows: with few of them
    alerts come too easily.
    """
    facts = marts.build_facts(spark, tables_dir, storage.job_dir(spark, "backtest_facts", tables_dir))
    month = month_index(F.col("issue_year"), F.col("issue_month"))
    # Calendar months with data, a list bounded by the calendar span.
    held = F.lit(sorted(r[0] for r in facts.select(month).distinct().collect())).cast("array<int>")
    z = exact_z(F.col("m.c"), F.col("m.s1"), F.col("m.s2"), DEFAULT_HISTORY)
    scored = runs.feed_moments(spark, tables_dir, facts).select(
        "as_of", *PRODUCT_KEYS, z.alias("z"), F.explode(F.lit([float(t) for t in thresholds])).alias("threshold"))
    hit = F.col("z") >= F.col("threshold")
    counted = scored.groupBy("as_of", "product", "threshold").agg(
        F.count_if(hit).alias("alerts"), F.count_distinct(F.when(hit, F.struct("issue_type"))).alias("series_alerted"))
    own = month_index(F.year("as_of"), F.month("as_of"))
    return counted.withColumn("history_months", F.size(F.filter(held, lambda m: (m < own) & (m >= own - DEFAULT_HISTORY))))


# DuckDB references.
FEED_RECONCILIATION_SQL = f"""
WITH feed AS ({arrivals.DAILY_RESTATEMENT_UPSERT_SQL}),
log AS ({events.DAILY_COUNTS_FROM_EVENTS_SQL}),
per AS (
    SELECT issue_date, account_id, product, issue_type, sum(f) AS f, sum(l) AS l FROM (
        SELECT issue_date, account_id, product, issue_type, coalesce(issue_count, 0) AS f, 0 AS l FROM feed
        UNION ALL SELECT issue_date, account_id, product, issue_type, 0, issue_count FROM log)
    GROUP BY ALL
)
SELECT issue_date, product, issue_type, CAST(sum(f) AS BIGINT) AS feed_count, CAST(sum(l) AS BIGINT) AS log_count,
       CAST(sum(f) - sum(l) AS BIGINT) AS difference, count(*) FILTER (WHERE f <> l) AS accounts_off,
       100 * abs(sum(f) - sum(l)) <= 10 * greatest(sum(f), sum(l)) AS within_tolerance
FROM per GROUP BY issue_date, product, issue_type"""


def _run_sql(day: str) -> str:
    return f"""(WITH {COUNTED_DAILY_CTE},
seen AS (SELECT * FROM counted WHERE loaded_at <= TIMESTAMPTZ '{day} 07:00:00+00'),
{mtd_scores_sql(day, PRODUCT_KEYS, "seen")}
SELECT * FROM scores WHERE window_days = (SELECT max(w) FROM wins))"""


WEEKLY_ALERT_CHANGES_SQL = f"""
SELECT coalesce(n.product, p.product) AS product, coalesce(n.issue_type, p.issue_type) AS issue_type,
       CASE WHEN n.is_spike AND p.is_spike THEN 'continuing' WHEN n.is_spike THEN 'new' ELSE 'ended' END AS change,
       n.window_days, n.current_count, n.z_score, p.window_days AS previous_window_days,
       p.current_count AS previous_current_count, p.z_score AS previous_z_score
FROM {_run_sql("2025-06-23")} n FULL JOIN {_run_sql("2025-06-16")} p
  ON n.product = p.product AND n.issue_type = p.issue_type
WHERE n.is_spike OR p.is_spike"""

MONTH_OVER_MONTH_CONTEXT_SQL = f"""
WITH f AS (SELECT make_date(issue_year, issue_month, 1) AS m, product, issue_type, coalesce(total_issues, 0) AS n
           FROM ({marts.MONTHLY_FACTS_SQL})),
months AS (SELECT DISTINCT m FROM f),
keys AS (SELECT DISTINCT product, issue_type FROM f),
x AS (
    SELECT months.m, keys.product, keys.issue_type, a.n AS a, b.n AS b, c.n AS c,
           months.m - INTERVAL 1 MONTH IN (SELECT m FROM months) AS has_b,
           months.m - INTERVAL 1 YEAR IN (SELECT m FROM months) AS has_c
    FROM months CROSS JOIN keys
    LEFT JOIN f a ON a.m = months.m AND a.product IS NOT DISTINCT FROM keys.product
         AND a.issue_type IS NOT DISTINCT FROM keys.issue_type
    LEFT JOIN f b ON b.m = months.m - INTERVAL 1 MONTH AND b.product IS NOT DISTINCT FROM keys.product
         AND b.issue_type IS NOT DISTINCT FROM keys.issue_type
    LEFT JOIN f c ON c.m = months.m - INTERVAL 1 YEAR AND c.product IS NOT DISTINCT FROM keys.product
         AND c.issue_type IS NOT DISTINCT FROM keys.issue_type
    WHERE a.n IS NOT NULL OR b.n IS NOT NULL OR c.n IS NOT NULL
)
SELECT CAST(year(m) AS INTEGER) AS issue_year, CAST(month(m) AS INTEGER) AS issue_month, product, issue_type,
       coalesce(a, 0) AS total_issues, CASE WHEN has_b THEN coalesce(b, 0) END AS previous_month,
       CASE WHEN has_c THEN coalesce(c, 0) END AS year_earlier,
       coalesce(a, 0) - CASE WHEN has_b THEN coalesce(b, 0) END AS change,
       CASE WHEN b > 0 THEN 100 * (coalesce(a, 0) - b) / b END AS pct_change
FROM x"""

THRESHOLD_BACKTEST_SQL = f"""
WITH {runs.SPIKE_HISTORY_CTE},
held AS (SELECT DISTINCT date_trunc('month', d) AS m FROM counted)
SELECT as_of, product, CAST(t AS DOUBLE) AS threshold, count(*) FILTER (WHERE z >= t) AS alerts,
       count(DISTINCT issue_type) FILTER (WHERE z >= t) AS series_alerted,
       (SELECT count(*) FROM held WHERE m < date_trunc('month', as_of)
        AND m >= date_trunc('month', as_of) - INTERVAL 18 MONTH) AS history_months
FROM zs, (VALUES (1.5), (2.0), (2.5), (3.0), (4.0), (5.0)) v(t)
GROUP BY as_of, product, t"""
