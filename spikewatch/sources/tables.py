"""Declared schemas of the input tables and readers that apply them (no type inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spikewatch.sources.files import CSV_OPTIONS

DAILY_ISSUES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("issue_count", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ISSUE_EVENTS_SCHEMA = T.StructType([
    T.StructField("issue_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("created_on", T.DateType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("launched_on", T.DateType()),
])

ISSUE_TYPES_SCHEMA = T.StructType([
    T.StructField("issue_type", T.StringType()),
    T.StructField("area", T.StringType()),
])

BASE_RATES_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("base_rate", T.DoubleType()),
])

SPIKE_SCENARIOS_SCHEMA = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("multiplier", T.DoubleType()),
])

NARRATIVES_SCHEMA = T.StructType([
    T.StructField("report_group", T.StringType()),
    T.StructField("narrative", T.StringType()),
])

REPORT_TEXTS_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("report_group", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "daily_issues": DAILY_ISSUES_SCHEMA,
    "issue_events": ISSUE_EVENTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "issue_types": ISSUE_TYPES_SCHEMA,
    "base_rates": BASE_RATES_SCHEMA,
    "spike_scenarios": SPIKE_SCENARIOS_SCHEMA,
    "narratives": NARRATIVES_SCHEMA,
    "report_texts": REPORT_TEXTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily count feed: date (text as delivered), account, product, issue type, count, load time."""
    return read_table(spark, tables_dir, "daily_issues")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue log: one row per delivered issue record, redeliveries included."""
    return read_table(spark, tables_dir, "issue_events")


def read_daily_csv(spark: SparkSession, path: str, multi_line: bool = False, null_value: str = "") -> DataFrame:
    """The daily feed from headered CSV files, with the declared schema and text kept exactly.

    ``null_value`` is the text of a missing value: empty in files from other tools, ``\\N``
    in the library's own exchange files. ``multi_line`` allows quoted values spanning
    lines; such files are read whole, one task per file, so it is off by default.
    """
    return (spark.read.schema(DAILY_ISSUES_SCHEMA).options(**CSV_OPTIONS)
            .option("nullValue", null_value).option("multiLine", multi_line).csv(path))
