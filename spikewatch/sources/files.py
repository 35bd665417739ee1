"""CSV exchange files and the score table reader used by the notifier jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.sources.storage import commit_version, is_missing, latest_version, new_version

SCORE_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("window_days", T.IntegerType()),
    T.StructField("current_count", T.LongType()),
    T.StructField("hist_mean", T.DoubleType()),
    T.StructField("hist_std", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("pct_above_mean", T.DoubleType()),
    T.StructField("is_spike", T.BooleanType()),
])


# Exchange-file format: text kept exactly (no trimming of surrounding spaces), NULL
# written as \N so that it stays distinct from an empty string, and timestamps with
# their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, table: str) -> str:
    """Write a complete new version of a headered CSV table (no index column), text kept
    exactly; returns the folder written. Earlier versions stay in place."""
    target = new_version(table)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
    commit_version(df.sparkSession, table, target)
    return target


def read_scores(spark: SparkSession, path: str, missing_ok: bool = False, fmt: str = "csv") -> DataFrame:
    """Read a score table back with its nine declared columns.

    With ``missing_ok`` a missing table reads as no scores (a typed empty table), as the
    notifier jobs treat it; otherwise the missing path raises.
    """
    reader = spark.read.schema(SCORE_SCHEMA)
    try:
        df = reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)
        if missing_ok:
            df.schema  # resolves the path now, so a missing table is caught here
        return df.select(*SCORE_SCHEMA.fieldNames())
    except AnalysisException as error:
        if not missing_ok or not is_missing(error):
            raise
        return spark.createDataFrame([], SCORE_SCHEMA)


def read_latest_scores(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a CSV score table; no scores when there is none."""
    folder = latest_version(spark, table)
    if folder is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    return read_scores(spark, folder)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Saved text documents, one row per file: its path and its whole text.

    Partition folders written by the document job (``report_group=...``) come back as a
    ``report_group`` column.
    """
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), "*").withColumnRenamed("value", "text")
