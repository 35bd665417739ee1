"""Stream sources, the per-batch upsert log and helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.sources.storage import is_missing
from spikewatch.sources.tables import SCHEMAS, table_path

# Bumped whenever a streaming plan or its state layout changes, so that an old
# checkpoint is never resumed by an incompatible plan.
STATE_VERSION = 4
# Input of one micro-batch, in bytes.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, source_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one table, ``<name>.parquet`` in ``source_dir``, in file
    order and in batches of about ``batch_bytes``.

    The table is a folder of part files or a single file. A plain path to a single file is
    refused by streams, so the path is written as a pattern that only this name fits.
    """
    path = table_path(source_dir, name)
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", str(batch_bytes))
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows under its batch id.

    Rows are appended and nothing is deleted: a replayed batch (after a stop) appends the
    same rows again, and every reader of a log keeps one value per key (the latest batch,
    or a maximum), so repeats change nothing.
    """
    df.write.mode("append").parquet(f"{log_dir}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame | None:
    """All stored batches with their ``batch_id``; None before the first batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(log_dir)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def empty_log(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A log with no batches yet."""
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def latest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for every key (NULL keys group together)."""
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct("batch_id", *others)).alias("_b")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def foreach_batch(fn: Callable[[DataFrame, int], None]):
    """Wrap a per-batch function for ``writeStream.foreachBatch``."""
    def _run(df: DataFrame, batch_id: int) -> None:
        fn(df, int(batch_id))
    return _run
