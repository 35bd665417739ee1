"""Monthly fact table kept current from a stream of daily feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import month_label
from spikewatch.operators.marts import BUCKETS, PRODUCT_KEYS, bucket_column
from spikewatch.operators.staging import counted_rows
from spikewatch.sources import storage
from spikewatch.streaming import common

FACT_KEYS = ["issue_year", "issue_month", *PRODUCT_KEYS]


def _aggregate(rows: DataFrame) -> DataFrame:
    d = F.col("issue_date")
    v = F.col("issue_count").cast("bigint")
    return (rows.select(F.year(d).alias("issue_year"), F.month(d).alias("issue_month"), *PRODUCT_KEYS,
                        d.alias("_d"), F.dayofmonth(d).alias("_day"), v.alias("_v"))
            .groupBy(*FACT_KEYS)
            .agg(F.sum("_v").alias("total_issues"),
                 *[F.sum(F.when(F.col("_day") <= w, F.col("_v")).otherwise(F.lit(0))).alias(bucket_column(w))
                   for w in BUCKETS],
                 F.min("_d").alias("month_start"),
                 F.max("_d").alias("month_end_observed")))


def current_facts(spark: SparkSession, root: str, schema) -> DataFrame:
    """The facts table: the latest stored version of every month and key."""
    log = common.read_log(spark, f"{root}/facts_log", schema)
    if log is None:
        log = common.empty_log(spark, schema)
    latest = common.latest_by_key(log, FACT_KEYS)
    return latest.select(
        "issue_year", "issue_month", month_label(F.col("issue_year"), F.col("issue_month")).alias("month_label"),
        *PRODUCT_KEYS, "total_issues", *[bucket_column(w) for w in BUCKETS], "month_start", "month_end_observed")


def run(spark: SparkSession, source_dir: str, root: str, batch_bytes: int = common.BATCH_BYTES) -> DataFrame:
    """Stream the daily feed in ``source_dir`` into the facts table under ``root``.

    The grouped sums live in the stream's state; in update mode each micro-batch emits
    only the months and keys it changed, and those rows replace the stored versions
    (stored per batch id; a replayed batch repeats the same rows), and a current copy of
    the small facts table (months x series) follows at once. Late and restated rows update
    their own month.
    """
    rows = counted_rows(common.read_stream(spark, source_dir, "daily_issues", batch_bytes))
    agg = _aggregate(rows)
    schema = agg.schema

    def upsert(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{root}/facts_log", batch_id)
        storage.write_table(current_facts(spark, root, schema), f"{root}/facts")

    common.run_available(agg.writeStream.outputMode("update").foreachBatch(common.foreach_batch(upsert)),
                         f"{root}/checkpoint")
    facts = storage.latest_version(spark, f"{root}/facts")
    if facts is None:  # no input yet
        return storage.write_table(current_facts(spark, root, schema), f"{root}/facts")
    return spark.read.parquet(facts)


def streaming_monthly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the monthly fact table current while daily rows stream in, across restarts."""
    root = storage.job_dir(spark, "stream_monthly_facts", tables_dir, common.STATE_VERSION)
    return run(spark, tables_dir, root)
