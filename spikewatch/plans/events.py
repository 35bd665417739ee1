"""Jobs over the issue log: redelivery dedup, daily counts, detector, facts, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import MICROS_PER_HOUR, utc_date
from spikewatch.operators import dedup, marts, quality
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.reference_sql import mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.tables import ISSUE_EVENTS_SCHEMA, read_events, read_table

EVENT_COLUMNS = [f.name for f in ISSUE_EVENTS_SCHEMA.fields]


def merge_into_state(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str],
                     order: tuple[str, ...]) -> DataFrame:
    """Merge rows into the current-state table at ``path`` (created when absent).

    The newest complete version is merged with the incoming rows and written as the next
    version, so a stopped merge leaves the last good version in place. Rerunning is safe:
    the merge is idempotent.
    """
    current = storage.read_latest(spark, path, incoming.schema)
    return storage.write_table(dedup.merge_latest(current, incoming, keys, order), path)


def issue_event_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the issue log into a current-state table keyed by issue_id, one row per issue."""
    path = out_dir or storage.job_dir(spark, "issue_events_current", tables_dir)
    return merge_into_state(spark, read_events(spark, tables_dir), path, ["issue_id"], dedup.EVENT_VERSION_ORDER)


def _event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events as counted rows: UTC issue date, keys and a count of one."""
    path = storage.job_dir(spark, "issue_maxima", tables_dir)
    latest = dedup.latest_event_keys(read_events(spark, tables_dir), lambda per: storage.write_table(per, path))
    return latest.select(utc_date("opened_at").alias("issue_date"), "account_id", "product", "issue_type",
                         F.lit(1).alias("issue_count"))


def daily_counts_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues per UTC date, account, product and issue type after removing redeliveries."""
    return (_event_rows(spark, tables_dir)
            .groupBy("issue_date", "account_id", "product", "issue_type")
            .agg(F.count(F.lit(1)).alias("issue_count")))


def event_spike_monitor(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The month-to-date detector on deduplicated issues per product and issue type."""
    return mtd_scores(_event_rows(spark, tables_dir), as_of, PRODUCT_KEYS)


def event_monthly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals and day buckets of deduplicated issues per product and issue type."""
    return marts.monthly_facts(_event_rows(spark, tables_dir), PRODUCT_KEYS)


def event_arrival_delays(spark: SparkSession, tables_dir: str, lag_hours: int = 48) -> DataFrame:
    """Per month of opening (UTC): records, late records, redeliveries and the longest delay."""
    ev = read_events(spark, tables_dir)
    d = utc_date("opened_at")
    delay = F.unix_micros("loaded_at") - F.unix_micros("opened_at")
    return (ev.select(F.year(d).alias("issue_year"), F.month(d).alias("issue_month"), "issue_id",
                      delay.alias("_delay"))
            .groupBy("issue_year", "issue_month")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("_delay") > F.lit(lag_hours * MICROS_PER_HOUR)).alias("late_records"),
                 (F.count(F.lit(1)) - F.count_distinct("issue_id")).alias("redeliveries"),
                 F.floor(F.max("_delay") / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("max_delay_hours")))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Per month and key of the issue log: an estimate of distinct accounts and the exact
    row count.

    DataSketches HLL sketches merge map-side, so no (group, account) pairs are shuffled.
    Small groups stay in the sketch's exact coupon list or set, so they are counted
    exactly; large groups use a dense sketch of 2^lg_config_k buckets (about 1.6% relative
    standard error at the default 12, and a few kilobytes per group).
    """
    ev = read_events(spark, tables_dir)
    d = utc_date("opened_at")
    return (ev.select(F.year(d).alias("issue_year"), F.month(d).alias("issue_month"), "product", "issue_type",
                      "account_id")
            .groupBy("issue_year", "issue_month", "product", "issue_type")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).alias("accounts_approx"),
                 F.count(F.lit(1)).alias("issues")))


def event_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen checks over every issue record: NULLs per column, catalogue values,
    repeated ids, unknown accounts and loads before opening."""
    ev = read_events(spark, tables_dir)
    products = read_table(spark, tables_dir, "products")
    issue_types = read_table(spark, tables_dir, "issue_types")
    accounts = read_table(spark, tables_dir, "accounts")
    per_key = ev.groupBy("account_id", "product", "issue_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in EVENT_COLUMNS],
        F.count_if(F.col("loaded_at") < F.col("opened_at")).alias("early"),
    )
    cats = quality.catalogue_values([("product", products, "product"), ("issue_type", issue_types, "issue_type")])
    okp = cats.where(F.col("column_name") == "product").select(F.col("value").alias("_p"), F.lit(True).alias("_okp"))
    oki = cats.where(F.col("column_name") == "issue_type").select(F.col("value").alias("_i"),
                                                                   F.lit(True).alias("_oki"))
    known = accounts.where(F.col("account_id").isNotNull()).select("account_id", F.lit(True).alias("_known")).distinct()
    marked = (per_key.join(known, "account_id", "left").join(okp, per_key["product"] == okp["_p"], "left")
              .join(oki, per_key["issue_type"] == oki["_i"], "left"))
    rows, total = F.col("rows"), quality.total
    main = marked.agg(
        *[total(F.col(f"null_{c}")).alias(f"nn_{c}") for c in EVENT_COLUMNS],
        total(F.when(F.col("product").isNotNull() & F.col("_okp").isNull(), rows)).alias("acc_p"),
        total(F.when(F.col("issue_type").isNotNull() & F.col("_oki").isNull(), rows)).alias("acc_i"),
        total(F.col("early")).alias("early"),
        total(F.when(F.col("_known").isNull(), rows)).alias("unknown"),
    )
    repeated = ev.groupBy("issue_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.count_if(F.col("c") >= 2).alias("repeated"))
    entries = [(("not_null", c), f"nn_{c}") for c in EVENT_COLUMNS] + [
        (("accepted_values", "product"), "acc_p"),
        (("accepted_values", "issue_type"), "acc_i"),
        (("loaded_before_opened", "loaded_at"), "early"),
        (("unknown_account", "account_id"), "unknown"),
    ]
    out = quality.unpivot_counts(main, entries, ["test", "column_name"], "failures")
    out = out.unionByName(repeated.select(F.lit("repeated_id").alias("test"), F.lit("issue_id").alias("column_name"),
                                          F.col("repeated").alias("failures")))
    return out.select("test", "column_name", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


# DuckDB references. Deduplicated events: greatest (loaded_at, issue_type, product, channel, summary).
_LATEST_EVENTS_CTE = """latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY loaded_at DESC NULLS LAST,
               issue_type DESC NULLS LAST, product DESC NULLS LAST, channel DESC NULLS LAST,
               summary DESC NULLS LAST, opened_at DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM issue_events
    ) WHERE rn = 1
),
counted AS (
    SELECT CAST(timezone('UTC', opened_at) AS DATE) AS d, account_id, product, issue_type, 1 AS issue_count
    FROM latest
)"""

ISSUE_EVENT_DEDUP_SQL = f"""WITH {_LATEST_EVENTS_CTE}
SELECT issue_id, opened_at, account_id, product, issue_type, channel, summary, loaded_at FROM latest"""

DAILY_COUNTS_FROM_EVENTS_SQL = f"""WITH {_LATEST_EVENTS_CTE}
SELECT d AS issue_date, account_id, product, issue_type, count(*) AS issue_count FROM counted GROUP BY ALL"""

EVENT_MONTHLY_FACTS_SQL = f"""WITH {_LATEST_EVENTS_CTE}
SELECT CAST(year(d) AS INTEGER) AS issue_year, CAST(month(d) AS INTEGER) AS issue_month,
       strftime(make_date(year(d), month(d), 1), '%b %Y') AS month_label, product, issue_type,
       CAST(count(*) AS BIGINT) AS total_issues,
       CAST(count(*) FILTER (WHERE day(d) <= 7) AS BIGINT) AS issues_day_01_07,
       CAST(count(*) FILTER (WHERE day(d) <= 14) AS BIGINT) AS issues_day_01_14,
       CAST(count(*) FILTER (WHERE day(d) <= 21) AS BIGINT) AS issues_day_01_21,
       CAST(count(*) FILTER (WHERE day(d) <= 28) AS BIGINT) AS issues_day_01_28,
       min(d) AS month_start, max(d) AS month_end_observed
FROM counted GROUP BY year(d), month(d), product, issue_type"""

EVENT_ARRIVAL_DELAYS_SQL = """
SELECT CAST(year(timezone('UTC', opened_at)) AS INTEGER) AS issue_year,
       CAST(month(timezone('UTC', opened_at)) AS INTEGER) AS issue_month,
       count(*) AS records,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(opened_at) > 48 * 3600000000) AS late_records,
       count(*) - count(DISTINCT issue_id) AS redeliveries,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(opened_at)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM issue_events GROUP BY ALL"""

EVENT_QUALITY_CHECKS_SQL = """
WITH checks AS (
    SELECT 'not_null' AS test, 'issue_id' AS column_name, count(*) - count(issue_id) AS failures FROM issue_events
    UNION ALL SELECT 'not_null', 'opened_at', count(*) - count(opened_at) FROM issue_events
    UNION ALL SELECT 'not_null', 'account_id', count(*) - count(account_id) FROM issue_events
    UNION ALL SELECT 'not_null', 'product', count(*) - count(product) FROM issue_events
    UNION ALL SELECT 'not_null', 'issue_type', count(*) - count(issue_type) FROM issue_events
    UNION ALL SELECT 'not_null', 'channel', count(*) - count(channel) FROM issue_events
    UNION ALL SELECT 'not_null', 'summary', count(*) - count(summary) FROM issue_events
    UNION ALL SELECT 'not_null', 'loaded_at', count(*) - count(loaded_at) FROM issue_events
    UNION ALL SELECT 'accepted_values', 'product', count(*) FROM issue_events
        WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM products WHERE product IS NOT NULL)
    UNION ALL SELECT 'accepted_values', 'issue_type', count(*) FROM issue_events
        WHERE issue_type IS NOT NULL
          AND issue_type NOT IN (SELECT issue_type FROM issue_types WHERE issue_type IS NOT NULL)
    UNION ALL SELECT 'repeated_id', 'issue_id', count(*) FROM
        (SELECT issue_id FROM issue_events GROUP BY issue_id HAVING count(*) >= 2)
    UNION ALL SELECT 'unknown_account', 'account_id', count(*) FROM issue_events e
        WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.account_id)
    UNION ALL SELECT 'loaded_before_opened', 'loaded_at', count(*) FROM issue_events WHERE loaded_at < opened_at
)
SELECT test, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"""

EVENT_SPIKE_MONITOR_SQL = f"""WITH {_LATEST_EVENTS_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)}
SELECT * FROM scores"""
