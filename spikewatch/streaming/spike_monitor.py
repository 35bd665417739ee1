"""Month-to-date spike scores refreshed from a stream of daily feed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores, score_columns
from spikewatch.operators.staging import counted_rows
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.sources import storage
from spikewatch.streaming import common

DAY_KEYS = [*PRODUCT_KEYS, "issue_date"]


def _day_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAY_KEYS).agg(F.sum(F.col("issue_count").cast("bigint")).alias("issue_count"))


def current_scores(spark: SparkSession, root: str, as_of: dt.date, schema) -> DataFrame:
    """Scores at ``as_of`` from the latest stored daily sums."""
    log = common.read_log(spark, f"{root}/day_sums_log", schema) or common.empty_log(spark, schema)
    days = common.latest_by_key(log, DAY_KEYS)
    return mtd_scores(days, as_of, PRODUCT_KEYS).select(*score_columns(PRODUCT_KEYS))


def run(spark: SparkSession, source_dir: str, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
        batch_bytes: int = common.BATCH_BYTES) -> DataFrame:
    """Stream the daily feed into per-series daily sums, and store a new version of the score
    table for ``as_of`` after every batch and at the end.

    The streaming state (one sum per series and calendar day) does not depend on
    ``as_of``, so one stream serves every run date, and it is bounded by series x days,
    not by the feed's size. Summed days stand in for rows in the detector: sums add, and
    a series exists through any dated row.
    """
    d = as_date(as_of)
    rows = counted_rows(common.read_stream(spark, source_dir, "daily_issues", batch_bytes))
    sums = _day_sums(rows)
    schema = sums.schema

    def store(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{root}/day_sums_log", batch_id)
        storage.write_table(current_scores(spark, root, d, schema), f"{root}/scores/as_of={d.isoformat()}")

    common.run_available(sums.writeStream.outputMode("update").foreachBatch(common.foreach_batch(store)),
                         f"{root}/checkpoint")
    return storage.write_table(current_scores(spark, root, d, schema), f"{root}/scores/as_of={d.isoformat()}")


def streaming_spike_monitor(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the month-to-date scores while daily rows stream in, across restarts."""
    root = storage.job_dir(spark, "stream_spike_monitor", tables_dir, common.STATE_VERSION)
    return run(spark, tables_dir, root, as_of)
