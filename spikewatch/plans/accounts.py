"""Account-level spike jobs: per-region summary and the account leaderboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date
from spikewatch.operators import marts as mart_ops
from spikewatch.operators.detect import ACCOUNT_KEYS, mtd_scores, score_columns
from spikewatch.operators.staging import dated_rows, stage_daily
from spikewatch.operators.windows import DEFAULT_WINDOWS
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.monitor import account_scores
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.plans.runs import history_scores
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily, read_table


def region_alert_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer region: scored account-series rows, flagged rows, accounts affected and
    the top rounded z; accounts without a known region report as ``unknown``.

    Scores are already one row per account series and window, so the hot account's raw
    volume is gone before the join with the account table.
    """
    scores = account_scores(spark, tables_dir, as_of)
    acc = read_table(spark, tables_dir, "accounts").select(F.col("account_id").alias("_a"), "region")
    j = scores.join(acc, scores["account_id"] == acc["_a"], "left")
    region = F.coalesce(F.col("region"), F.lit("unknown"))
    return (j.groupBy(region.alias("region"))
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.count_if("is_spike").alias("spike_rows"),
                 F.count_distinct(F.when(F.col("is_spike"), F.col("account_id"))).alias("accounts_flagged"),
                 F.max(F.when(F.col("is_spike"), F.col("z_score"))).alias("top_z")))


def account_spike_leaderboard(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                              k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most spiking product and issue-type series this month
    (ties: higher top z, then account id), ranked 1..k, with their names."""
    flagged = account_scores(spark, tables_dir, as_of).where(F.col("is_spike"))
    per_account = flagged.groupBy("account_id").agg(
        F.count_distinct("product", "issue_type").alias("spiking_series"),
        F.max("z_score").alias("top_z"))
    order = [F.col("spiking_series").desc(), F.col("top_z").desc(), F.col("account_id").asc()]
    top = per_account.orderBy(*order).limit(k)
    ranked = top.withColumn("account_rank", F.row_number().over(Window.orderBy(*order)))
    acc = read_table(spark, tables_dir, "accounts").select(F.col("account_id").alias("_a"), "account_name")
    return (ranked.join(acc, ranked["account_id"] == acc["_a"], "left")
            .select("account_rank", "account_id", "account_name", "spiking_series", "top_z"))


# DuckDB references over the per-account scores.
_ACCOUNT_SCORES_CTE = f"""{COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), ACCOUNT_KEYS)}"""

REGION_ALERT_SUMMARY_SQL = f"""WITH {_ACCOUNT_SCORES_CTE}
SELECT COALESCE(a.region, 'unknown') AS region, count(*) AS scored_rows,
       count(*) FILTER (WHERE s.is_spike) AS spike_rows,
       count(DISTINCT s.account_id) FILTER (WHERE s.is_spike) AS accounts_flagged,
       max(s.z_score) FILTER (WHERE s.is_spike) AS top_z
FROM scores s LEFT JOIN accounts a ON a.account_id = s.account_id
GROUP BY ALL"""

ACCOUNT_SPIKE_LEADERBOARD_SQL = f"""WITH {_ACCOUNT_SCORES_CTE},
per AS (
    SELECT account_id, count(DISTINCT (product, issue_type)) AS spiking_series, max(z_score) AS top_z
    FROM scores WHERE is_spike GROUP BY account_id
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY spiking_series DESC, top_z DESC, account_id) AS INTEGER)
               AS account_rank, *
    FROM per
)
SELECT r.account_rank, r.account_id, a.account_name, r.spiking_series, r.top_z
FROM ranked r LEFT JOIN accounts a ON a.account_id = r.account_id
WHERE r.account_rank <= 20"""


def account_monthly_insights(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """The insights mart per account, product and issue type: monthly facts with each
    series' baseline over its other months, the current month's scores per window and the
    spike and above-one-deviation flags, for account-team dashboards.

    The feed is scanned once for the per-account facts; scores are read off their buckets
    (or from the feed early in a month, when a window is not a bucket).
    """
    d = as_date(as_of)
    root = out_dir or storage.job_dir(spark, "account_insights", tables_dir, d)
    facts = storage.write_table(mart_ops.monthly_facts(stage_daily(read_daily(spark, tables_dir)), ACCOUNT_KEYS),
                                f"{root}/monthly_facts")
    scores = mart_ops.scores_from_facts(facts, d, ACCOUNT_KEYS)
    if scores is None:
        scores = mtd_scores(dated_rows(read_daily(spark, tables_dir)), d, ACCOUNT_KEYS)
    scores = storage.write_table(scores, f"{root}/mtd_scores")
    return storage.write_table(mart_ops.insights(facts, scores, d, ACCOUNT_KEYS), f"{root}/insights")


def account_spike_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The spike history per account series: the detector for every month of the feed at
    the 28th (or the last counted date in the final month), written partitioned by as_of.

    Built from the per-account monthly facts (one scan of the feed) like the product-level
    history: one shuffle of the fact rows by series and month-index window sums.
    """
    root = out_dir or storage.job_dir(spark, "account_spike_history", tables_dir)
    facts = storage.write_table(mart_ops.monthly_facts(stage_daily(read_daily(spark, tables_dir)), ACCOUNT_KEYS),
                                f"{root}/monthly_facts")
    cols = ["as_of", *score_columns(ACCOUNT_KEYS)]
    last = facts.agg(F.max("month_end_observed")).first()[0]
    if last is None:
        empty = mtd_scores(dated_rows(read_daily(spark, tables_dir)), DEFAULT_AS_OF, ACCOUNT_KEYS)
        return storage.write_table(empty.withColumn("as_of", F.lit(DEFAULT_AS_OF)).select(*cols).limit(0),
                                   f"{root}/history", partition_by=["as_of"])
    hist = history_scores(facts, last, ACCOUNT_KEYS).select(*cols)
    if last.day < min(DEFAULT_WINDOWS):
        tail = mtd_scores(dated_rows(read_daily(spark, tables_dir)), last, ACCOUNT_KEYS)
        hist = hist.where(F.col("as_of") != F.lit(last)).unionByName(tail.withColumn("as_of", F.lit(last)).select(*cols))
    return storage.write_table(hist, f"{root}/history", partition_by=["as_of"])
