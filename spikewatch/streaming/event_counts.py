"""Daily issue counts kept current from a stream of issue records, redeliveries replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.dates import utc_date
from spikewatch.operators import dedup
from spikewatch.sources import storage
from spikewatch.sources.tables import read_events
from spikewatch.streaming import common

COUNT_KEYS = ["issue_date", "account_id", "product", "issue_type"]


def current_counts(spark: SparkSession, root: str, source_dir: str, schema: T.StructType) -> DataFrame:
    """Counts per UTC date, account, product and issue type of the issues' latest versions.

    The per-issue maxima only grow, so the latest of every issue is the maximum over all
    stored batches, whatever their order; undecided ties are resolved from the source
    records.
    """
    log = common.read_log(spark, f"{root}/maxima_log", schema) or common.empty_log(spark, schema)
    per = log.groupBy("issue_id").agg(F.max("hi").alias("hi"), F.max("lo").alias("lo"))
    source = read_events(spark, source_dir).where(F.col("issue_id").isNotNull())
    keys = dedup.keys_from_maxima(per, source)
    return (keys.select(utc_date("opened_at").alias("issue_date"), "account_id", "product", "issue_type")
            .groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("issue_count")))


def run(spark: SparkSession, source_dir: str, root: str, batch_bytes: int = common.BATCH_BYTES) -> DataFrame:
    """Stream issue records, keeping each issue's latest version in the stream's state.

    The state is a built-in streaming aggregation per issue_id of the two narrow maxima
    that decide the latest version's count key (no summaries, no Python), with no
    watermark, so redeliveries weeks late still replace it. In update mode each
    micro-batch emits the issues it changed; they are stored under the batch id (a replay
    repeats the same rows, which the maxima absorb). So a batch costs what it holds, however
    much came before it. Once all available input is in, the counts are built from the stored
    maxima as a new version of their table.
    """
    ev = common.read_stream(spark, source_dir, "issue_events", batch_bytes)
    maxima = ev.where(F.col("issue_id").isNotNull()).groupBy("issue_id").agg(*dedup.event_maxima(ev))

    def store(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{root}/maxima_log", batch_id)

    common.run_available(maxima.writeStream.outputMode("update").foreachBatch(common.foreach_batch(store)),
                         f"{root}/checkpoint")
    return storage.write_table(current_counts(spark, root, source_dir, maxima.schema), f"{root}/counts")


def streaming_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily issue counts while issue records stream in, surviving restarts."""
    root = storage.job_dir(spark, "stream_event_counts", tables_dir, common.STATE_VERSION)
    return run(spark, tables_dir, root)
