"""End-to-end runs: the weekly monitor, the monthly close, the spike history backfill and
the score-table round trip the notifier jobs rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date, last_day_of_previous_month
from spikewatch.operators import marts as mart_ops
from spikewatch.operators import reports as report_ops
from spikewatch.operators.detect import (
    PRODUCT_KEYS,
    moments_to_scores,
    month_sum_moments,
    month_window_sums,
    mtd_scores,
    score_columns,
)
from spikewatch.operators.staging import dated_rows
from spikewatch.operators.windows import DEFAULT_HISTORY, DEFAULT_WINDOWS
from spikewatch.plans import marts, reports
from spikewatch.plans.defaults import ALL_PRODUCTS, DEFAULT_AS_OF
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, half_even, mtd_scores_sql
from spikewatch.sources import files, storage
from spikewatch.sources.tables import read_daily, read_table


def _scores_for(spark: SparkSession, tables_dir: str, facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Scores read off the written facts when the windows are fact buckets, else from the feed."""
    scores = mart_ops.scores_from_facts(facts, as_of, PRODUCT_KEYS)
    if scores is None:
        scores = mtd_scores(dated_rows(read_daily(spark, tables_dir)), as_of, PRODUCT_KEYS)
    return scores.select(*score_columns(PRODUCT_KEYS))


def weekly_monitor_run(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """The weekly run for ``run_date``: rebuild the monthly facts (one scan of the feed),
    write the month-to-date scores, rebuild the insights and build the chat alerts.

    All tables go to one new folder that is committed last, so a run that stops half-way
    leaves the previous set in use. Returns the chat alert payloads per report group;
    nothing is sent.
    """
    d = as_date(run_date)
    base = out_dir or storage.job_dir(spark, "weekly_run", tables_dir, d)
    root = storage.new_version(base)
    facts = marts.build_facts(spark, tables_dir, f"{root}/monthly_facts")
    scores = storage.write_table(_scores_for(spark, tables_dir, facts, d), f"{root}/mtd_scores")
    marts.build_insights(spark, tables_dir, d, "all", facts=facts, scores=scores, out_dir=f"{root}/insights")
    payloads = reports.chat_alert_payloads(spark, tables_dir, d, scores=scores)
    alerts = storage.write_table(payloads, f"{root}/chat_alerts")
    storage.commit_version(spark, base, root)
    return alerts


def monthly_close_run(spark: SparkSession, tables_dir: str, run_date: dt.date | str = dt.date(2025, 6, 1),
                      out_dir: str | None = None) -> DataFrame:
    """The run on the 1st: score the closed month as of its last day (all four windows),
    write the scores, rebuild facts and insights, and build the email digests (not sent).
    The tables are committed together, as in the weekly run."""
    as_of = last_day_of_previous_month(as_date(run_date))
    base = out_dir or storage.job_dir(spark, "monthly_close", tables_dir, as_of)
    root = storage.new_version(base)
    facts = marts.build_facts(spark, tables_dir, f"{root}/monthly_facts")
    scores = storage.write_table(_scores_for(spark, tables_dir, facts, as_of), f"{root}/mtd_scores")
    marts.build_insights(spark, tables_dir, as_of, "all", facts=facts, scores=scores, out_dir=f"{root}/insights")
    grouped = report_ops.group_spikes(scores, read_table(spark, tables_dir, "narratives"), ALL_PRODUCTS)
    digests = report_ops.email_html(grouped, as_of, with_as_of=True)
    digests = storage.write_table(digests, f"{root}/email_digests")
    storage.commit_version(spark, base, root)
    return digests


def history_scores(facts: DataFrame, last_date: dt.date, keys=PRODUCT_KEYS, history: int = DEFAULT_HISTORY,
                   threshold: float = 2.0, day: int = 28) -> DataFrame:
    """Detector rows for every month of the facts, from ``history_moments``."""
    return moments_to_scores(history_moments(facts, last_date, keys, history, day), ["as_of", *keys], history, threshold)


def history_moments(facts: DataFrame, last_date: dt.date, keys=PRODUCT_KEYS, history: int = DEFAULT_HISTORY,
                    day: int = 28) -> DataFrame:
    """Current sums and history moments for every month of the facts at ``as_of(M)`` = day ``day`` of M, or
    ``last_date`` when that is earlier, using only fact buckets.

    The fact rows are shuffled once, by series. Within a series, each fact row expands to
    the feed's months up to the next fact row, so every month that holds data from the
    series' first one on has a row, and a mistyped far date adds one month, not centuries; a month-index window ``rangeBetween(-history,
    -1)`` then sums the previous months' buckets and their squares, absent months adding
    nothing. Window partitions hold one row per month of a series, bounded by the
    calendar span. The months that hold data, with their ``as_of`` (a table bounded by
    the calendar span, broadcast), pick the scored months; a series is scored from the
    first ``as_of`` on or after its first observed date. Windows above ``as_of``'s day
    are dropped, so the last, partial month keeps only its elapsed windows; a window
    below 7 (``last_date`` before the 7th) is not a bucket and is left to the caller.
    """
    mi = F.col("issue_year") * 12 + F.col("issue_month") - 1
    months = (facts.select(mi.alias("mi"), "issue_year", "issue_month").distinct()
              .select("mi", F.least(F.make_date("issue_year", "issue_month", F.lit(day)), F.lit(last_date))
                      .alias("as_of")))
    held = F.lit(sorted(r["mi"] for r in months.select("mi").collect()))
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    series = Window.partitionBy(*keys)
    ordered = series.orderBy("mi")
    rows = facts.select(*keys, mi.alias("mi"), "month_start", *[
        F.when(present, F.coalesce(F.col(mart_ops.bucket_column(w)), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias(f"s{w}") for w in DEFAULT_WINDOWS])
    # Each fact month, plus the empty months after it up to the next fact month.
    grid = (rows.withColumn("_next", F.lead("mi").over(ordered))
            .withColumn("_first", F.min("month_start").over(series))
            .select(*keys, "_first", *[F.col(f"s{w}") for w in DEFAULT_WINDOWS], "mi",
                    F.explode(F.filter(held, lambda m: (m >= F.col("mi")) & F.coalesce(m < F.col("_next"), F.lit(True))))
                    .alias("_m"))
            .select(*keys, "_first", F.col("_m").alias("mi"),
                    *[F.when(F.col("_m") == F.col("mi"), F.col(f"s{w}")).otherwise(F.lit(0)).alias(f"s{w}")
                      for w in DEFAULT_WINDOWS]))
    past = ordered.rangeBetween(-history, -1)
    moments = grid.select(*keys, "_first", "mi", *[x for w in DEFAULT_WINDOWS for x in (
        F.col(f"s{w}").alias(f"c{w}"),
        F.coalesce(F.sum(f"s{w}").over(past), F.lit(0)).alias(f"a{w}"),
        F.coalesce(F.sum(F.col(f"s{w}").cast("decimal(38,0)") * F.col(f"s{w}")).over(past),
                   F.lit(0).cast("decimal(38,0)")).alias(f"b{w}"))])
    scored_months = (moments.join(F.broadcast(months), "mi", "inner")
                     .where(F.col("_first") <= F.col("as_of")))
    entries = F.filter(F.array(*[
        F.struct(F.lit(w).alias("w"), F.col(f"c{w}").alias("c"), F.col(f"a{w}").alias("s1"),
                 F.col(f"b{w}").cast("decimal(38,0)").alias("s2"))
        for w in DEFAULT_WINDOWS]), lambda e: e["w"] <= F.dayofmonth(F.col("as_of")))
    return scored_months.select("as_of", *keys, F.explode(entries).alias("m"))


def feed_moments(spark: SparkSession, tables_dir: str, facts: DataFrame) -> DataFrame:
    """``history_moments`` of the feed's ``facts``; a last month that ends before the 7th has a
    window that is no fact bucket, so it is summed from the feed."""
    last = facts.agg(F.max("month_end_observed")).first()[0] or DEFAULT_AS_OF
    moments = history_moments(facts, last)
    if last.day >= min(DEFAULT_WINDOWS):
        return moments
    sums = month_window_sums(dated_rows(read_daily(spark, tables_dir)), last, PRODUCT_KEYS)
    tail = month_sum_moments(sums, [last.day]).select(F.lit(last).alias("as_of"), *PRODUCT_KEYS, "m")
    return moments.where(F.col("as_of") != F.lit(last)).unionByName(tail)


def spike_history_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detector rows for every month of the feed at the 28th (or the last counted date in the
    final month), written as a spike history table partitioned by ``as_of``.

    The feed is scanned once to build the monthly facts; every month's scores are read
    off the fact buckets, not by rerunning the detector per month.
    """
    root = out_dir or storage.job_dir(spark, "spike_history", tables_dir)
    facts = marts.build_facts(spark, tables_dir, f"{root}/monthly_facts")
    last = facts.agg(F.max("month_end_observed")).first()[0]
    cols = ["as_of", *score_columns(PRODUCT_KEYS)]
    if last is None:
        return storage.write_table(spark.createDataFrame([], mtd_scores(
            dated_rows(read_daily(spark, tables_dir)), DEFAULT_AS_OF).withColumn("as_of", F.lit(DEFAULT_AS_OF))
            .select(*cols).schema), f"{root}/history")
    hist = history_scores(facts, last).select(*cols)
    if last.day < min(DEFAULT_WINDOWS):
        tail = mtd_scores(dated_rows(read_daily(spark, tables_dir)), last, PRODUCT_KEYS)
        hist = hist.where(F.col("as_of") != F.lit(last)).unionByName(
            tail.withColumn("as_of", F.lit(last)).select(*cols))
    return storage.write_table(hist, f"{root}/history", partition_by=["as_of"])


def score_table_reload(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Write the score table as a headered CSV exchange file and read it back with its
    nine declared columns; a missing table reads as no scores."""
    d = as_date(as_of)
    path = out_dir or storage.job_dir(spark, "score_csv", tables_dir, d)
    files.write_csv(mtd_scores(dated_rows(read_daily(spark, tables_dir)), d, PRODUCT_KEYS)
                    .select(*score_columns(PRODUCT_KEYS)), path)
    return files.read_latest_scores(spark, path)


# DuckDB references: every month's scores by a dense grid per as_of.
SPIKE_HISTORY_CTE = f"""{COUNTED_DAILY_CTE},
last_day AS (SELECT max(d) AS last_d FROM counted),
asofs AS (
    SELECT DISTINCT CAST(least(CAST(date_trunc('month', d) AS DATE) + 27, last_d) AS DATE) AS as_of
    FROM counted, last_day
),
wins AS (
    SELECT a.as_of, w FROM asofs a, (VALUES (7), (14), (21), (28)) t(w) WHERE w <= day(a.as_of)
    UNION ALL SELECT as_of, day(as_of) FROM asofs WHERE day(as_of) < 7
),
firsts AS (SELECT product, issue_type, min(d) AS first_d FROM counted GROUP BY ALL),
series AS (SELECT a.as_of, f.product, f.issue_type FROM asofs a JOIN firsts f ON f.first_d <= a.as_of),
months AS (
    SELECT a.as_of, k, CAST(date_trunc('month', a.as_of) - to_months(k) AS DATE) AS m
    FROM asofs a, range(0, 19) t(k)
),
sums AS (
    SELECT mo.as_of, c.product, c.issue_type, w.w, mo.k, sum(c.issue_count) AS x
    FROM counted c
    JOIN months mo ON CAST(date_trunc('month', c.d) AS DATE) = mo.m AND c.d <= mo.as_of
    JOIN wins w ON w.as_of = mo.as_of AND day(c.d) <= w.w
    GROUP BY ALL
),
grid AS (
    SELECT s.as_of, s.product, s.issue_type, w.w, mo.k, COALESCE(x.x, 0) AS x
    FROM series s JOIN wins w ON w.as_of = s.as_of JOIN months mo ON mo.as_of = s.as_of
    LEFT JOIN sums x ON x.as_of = s.as_of AND x.product = s.product AND x.issue_type = s.issue_type
         AND x.w = w.w AND x.k = mo.k
),
stats AS (
    SELECT as_of, product, issue_type, w,
           sum(x) FILTER (WHERE k = 0) AS cur, sum(x) FILTER (WHERE k > 0) AS s1,
           sum(CAST(x AS HUGEINT) * x) FILTER (WHERE k > 0) AS s2
    FROM grid GROUP BY ALL
),
moments AS (
    SELECT *, CAST(s1 AS DOUBLE) / 18 AS mean,
           sqrt(greatest(CAST(18 * s2 - s1 * s1 AS DOUBLE), 0) / 306) AS std
    FROM stats
),
zs AS (
    SELECT *, CASE WHEN std > 0 THEN (cur - mean) / std ELSE 0.0 END AS z,
              CASE WHEN mean > 0 THEN (cur - mean) / mean * 100 ELSE 0.0 END AS pct
    FROM moments
),
history AS (
    SELECT as_of, product, issue_type, CAST(w AS INTEGER) AS window_days, CAST(cur AS BIGINT) AS current_count,
           {half_even('mean', 2)} AS hist_mean, {half_even('std', 2)} AS hist_std,
           {half_even('z', 2)} AS z_score, {half_even('pct', 1)} AS pct_above_mean, z >= 2.0 AS is_spike
    FROM zs
)"""

SPIKE_HISTORY_SQL = f"WITH {SPIKE_HISTORY_CTE}\nSELECT * FROM history"

SCORE_TABLE_RELOAD_SQL = f"""WITH {COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)}
SELECT * FROM scores"""
