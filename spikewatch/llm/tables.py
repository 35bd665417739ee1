"""Reading the corpus tables and handing their rows to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows that go to a Python worker at a time. Texts are long, and Spark's 10,000 rows of them
# take some hundred megabytes on either side.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself; its session hands no more than ``BATCH_ROWS`` rows at once to Python from now on."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return df
