"""Jobs that explain a spike: the accounts behind it and the words its issues use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date, month_index, utc_date
from spikewatch.operators import dedup
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.operators.ranges import in_ranges, with_running
from spikewatch.operators.staging import counted_rows
from spikewatch.operators.windows import DEFAULT_HISTORY
from spikewatch.plans import events, monitor
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily, read_events, read_table

# A word: letters, decimal digits and combining marks, not starting with a mark.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def spike_account_drivers(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every flagged spike broken down by account, largest excess over its own history first.

    Rows of other series are dropped by the join with the few spikes, and the rest is summed
    per account before it is shuffled. Those sums are ranked in ranges of their order, so the
    accounts of one large spike are spread over many tasks.
    """
    d = as_date(as_of)
    spike = [*PRODUCT_KEYS, "window_days"]
    spikes = monitor.daily_scores(spark, tables_dir, d).where("is_spike").select(*spike)
    back = F.lit(d.year * 12 + d.month - 1) - month_index(F.year("issue_date"), F.month("issue_date"))
    rows = counted_rows(read_daily(spark, tables_dir)).select(
        *PRODUCT_KEYS, "account_id", "issue_count", back.alias("back"), F.dayofmonth("issue_date").alias("day"))
    compared = rows.where(F.col("back").between(0, DEFAULT_HISTORY)).join(spikes, list(PRODUCT_KEYS)) \
        .where(F.col("day") <= F.col("window_days"))

    def total(months: Column) -> Column:
        return F.coalesce(F.sum(F.when(months, F.col("issue_count").cast("bigint"))), F.lit(0)).cast("bigint")

    sums = compared.groupBy(*spike, "account_id").agg(
        total(F.col("back") == 0).alias("current_count"), total(F.col("back") > 0).alias("history_count"))
    # Whole numbers, so that ranks and shares do not hang on rounding.
    scaled = F.col("current_count") * DEFAULT_HISTORY - F.col("history_count")
    order = [F.desc("scaled"), F.asc("account_id")]
    rows = sums.select("*", F.struct(*spike).alias("spike"), scaled.alias("scaled"), F.lit(1).alias("one"))
    ranked = with_running(in_ranges(rows, ["spike", *order], "spike-accounts"), "spike", order, ["scaled", "one"]).select(
        "*", (F.col("current_count") - F.col("history_count") / DEFAULT_HISTORY).alias("excess"),
        F.try_divide("scaled", "scaled_all").alias("excess_share"),
        (F.col("one_before") + 1).cast("int").alias("driver_rank"))
    names = read_table(spark, tables_dir, "accounts").select("account_id", "account_name")
    return ranked.join(names, "account_id", "left").select(
        *spike, "account_id", "account_name", "current_count", "history_count", "excess", "excess_share", "driver_rank")


def spike_summary_terms(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Words in the summaries of each spiking series this month, and how common they were before.

    The narrow maxima of the log decide which issues belong to a spiking series; summaries are
    shuffled for those alone.
    """
    d = as_date(as_of)
    root = storage.job_dir(spark, "spike_summary_terms", tables_dir, d)
    log = read_events(spark, tables_dir)
    latest = dedup.latest_event_keys(log, lambda per: storage.write_table(per, f"{root}/issue_maxima"))
    issues = latest.select("issue_id", *PRODUCT_KEYS, utc_date("opened_at").alias("issue_date"), F.lit(1).alias("issue_count"))
    series = mtd_scores(issues, d, PRODUCT_KEYS).where("is_spike").select(*PRODUCT_KEYS).distinct()
    back = F.lit(d.year * 12 + d.month - 1) - month_index(F.year("issue_date"), F.month("issue_date"))
    wanted = (issues.where(back.between(0, DEFAULT_HISTORY) & (F.col("issue_date") <= F.lit(d)))
              .join(series, list(PRODUCT_KEYS)).select("issue_id", *PRODUCT_KEYS, (back == 0).alias("now")))
    wanted = storage.write_table(wanted, f"{root}/issues")
    texts = dedup.latest_events(log.join(wanted.select("issue_id"), "issue_id", "left_semi")).where("summary is not null")
    terms = F.array_distinct(F.transform(F.regexp_extract_all("summary", F.lit(TERM), F.lit(0)), F.lower))
    used = storage.write_table(wanted.join(texts.select("issue_id", terms.alias("terms")), "issue_id"), f"{root}/terms")

    def counts(rows: DataFrame, *keys: str, prefix: str) -> DataFrame:
        return rows.groupBy(*PRODUCT_KEYS, *keys).agg(F.count_if("now").alias(f"{prefix}_now"),
                                                      F.count_if(~F.col("now")).alias(f"{prefix}_before"))

    found = counts(used.select(*PRODUCT_KEYS, "now", F.explode("terms").alias("term")), "term", prefix="issues")
    return found.where("issues_now > 0").join(counts(used, prefix="all"), list(PRODUCT_KEYS)).select(
        *PRODUCT_KEYS, "term", "issues_now", "issues_before", (F.col("issues_now") / F.col("all_now")).alias("share_now"),
        F.try_divide("issues_before", "all_before").alias("share_before"))


# DuckDB references.
SPIKE_ACCOUNT_DRIVERS_SQL = f"""
WITH spikes AS ({monitor.FLAGGED_SCORES_SQL}),
feed AS (
    SELECT *, datediff('month', issue_date, DATE '{DEFAULT_AS_OF.isoformat()}') AS back FROM (
        SELECT CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS issue_date, account_id, product, issue_type, issue_count
        FROM daily_issues WHERE regexp_full_match(trim(date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
    WHERE issue_date IS NOT NULL
),
sums AS (
    SELECT s.product, s.issue_type, s.window_days, f.account_id,
           CAST(coalesce(sum(issue_count) FILTER (WHERE back = 0), 0) AS BIGINT) AS current_count,
           CAST(coalesce(sum(issue_count) FILTER (WHERE back > 0), 0) AS BIGINT) AS history_count
    FROM spikes s JOIN feed f ON s.product = f.product AND s.issue_type = f.issue_type
         AND day(f.issue_date) <= s.window_days AND back BETWEEN 0 AND 18
    GROUP BY ALL
)
SELECT product, issue_type, window_days, s.account_id, a.account_name, current_count, history_count,
       current_count - history_count / 18 AS excess,
       (18 * current_count - history_count) / sum(18 * current_count - history_count)
           OVER (PARTITION BY product, issue_type, window_days) AS excess_share,
       CAST(row_number() OVER (PARTITION BY product, issue_type, window_days
            ORDER BY 18 * current_count - history_count DESC, s.account_id) AS INTEGER) AS driver_rank
FROM sums s LEFT JOIN accounts a ON a.account_id = s.account_id"""

SPIKE_SUMMARY_TERMS_SQL = f"""
WITH series AS (SELECT DISTINCT product, issue_type FROM ({events.EVENT_SPIKE_MONITOR_SQL}) WHERE is_spike),
issues AS (
    SELECT issue_id, e.product, e.issue_type, summary,
           datediff('month', CAST(timezone('UTC', opened_at) AS DATE), DATE '{DEFAULT_AS_OF.isoformat()}') = 0 AS now
    FROM ({events.ISSUE_EVENT_DEDUP_SQL}) e JOIN series s ON e.product = s.product AND e.issue_type = s.issue_type
    WHERE summary IS NOT NULL AND CAST(timezone('UTC', opened_at) AS DATE)
          BETWEEN DATE '{DEFAULT_AS_OF.replace(day=1).isoformat()}' - INTERVAL 18 MONTH AND DATE '{DEFAULT_AS_OF.isoformat()}'
),
totals AS (SELECT product, issue_type, count(*) FILTER (WHERE now) AS a, count(*) FILTER (WHERE NOT now) AS b
           FROM issues GROUP BY ALL),
terms AS (SELECT DISTINCT issue_id, product, issue_type, now,
                 lower(unnest(regexp_extract_all(summary, '{TERM}'))) AS term FROM issues)
SELECT t.product, t.issue_type, term, count(*) FILTER (WHERE now) AS issues_now,
       count(*) FILTER (WHERE NOT now) AS issues_before, count(*) FILTER (WHERE now) / a AS share_now,
       count(*) FILTER (WHERE NOT now) / nullif(b, 0) AS share_before
FROM terms t JOIN totals s ON t.product = s.product AND t.issue_type = s.issue_type
GROUP BY t.product, t.issue_type, term, a, b HAVING count(*) FILTER (WHERE now) > 0"""
