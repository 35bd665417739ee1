"""The daily feed in catalogue spelling, one row per day and key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.text import WHITE_SPACE_CHARS
from spikewatch.operators import dedup
from spikewatch.operators.staging import dated_rows
from spikewatch.plans.arrivals import UPSERT_KEYS
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily, read_table


def _folded(value: Column) -> Column:
    """Lower case without any white space: what spelling variants have in common."""
    return F.translate(F.lower(value), WHITE_SPACE_CHARS, "")


def with_catalogue_value(rows: DataFrame, column: str, catalogue: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the value of ``catalogue`` (its column ``column``) that
    ``column`` equals, else the first one with the same folded spelling, else null.

    Both sides of the joins have one row per catalogue value at most, so no row multiplies.
    """
    known = catalogue.where(F.col(column).isNotNull()).select(F.col(column).alias("_exact")).distinct()
    alike = known.groupBy(_folded(F.col("_exact")).alias("_folded")).agg(F.min("_exact").alias("_alike"))
    return (rows.join(known, F.col(column) == F.col("_exact"), "left")
            .join(alike, _folded(F.col(column)) == F.col("_folded"), "left")
            .withColumn(name, F.coalesce("_exact", "_alike")).drop("_exact", "_folded", "_alike"))


def conformed_daily_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge spelling variants into their catalogue series and keep the latest count per day and key.

    Rows without a valid date or a catalogue product and issue type go unchanged to the table
    ``set_aside``; the others become the table ``feed``, which the detector's operators read.
    """
    root = out_dir or storage.job_dir(spark, "conformed_feed", tables_dir)
    daily = read_daily(spark, tables_dir)
    rows = dated_rows(daily.withColumn("delivered", F.col("date")))
    for column, table in (("product", "products"), ("issue_type", "issue_types")):
        rows = with_catalogue_value(rows, column, read_table(spark, tables_dir, table), f"known_{column}")
    fits = F.col("issue_date").isNotNull() & F.col("known_product").isNotNull() & F.col("known_issue_type").isNotNull()
    storage.write_table(rows.where(~fits).withColumnRenamed("delivered", "date").select(*daily.columns), f"{root}/set_aside")
    conformed = rows.where(fits).select("issue_date", "account_id", F.col("known_product").alias("product"),
                                        F.col("known_issue_type").alias("issue_type"), "issue_count", "loaded_at")
    return storage.write_table(dedup.latest_per_key(conformed, UPSERT_KEYS, dedup.DAILY_VERSION_ORDER), f"{root}/feed")


# DuckDB reference.
_FOLD = r"lower(regexp_replace({}, '[\s\x0b\x1c-\x1f\x{{85}}\p{{Z}}]', '', 'g'))"


def _known(column: str, table: str) -> str:
    return f"""coalesce((SELECT min({column}) FROM {table} k WHERE k.{column} = d.{column}),
        (SELECT min({column}) FROM {table} k WHERE {_FOLD.format(f"k.{column}")} = {_FOLD.format(f"d.{column}")}))"""


CONFORMED_DAILY_FEED_SQL = f"""
WITH x AS (
    SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS issue_date, account_id,
           {_known("product", "products")} AS product, {_known("issue_type", "issue_types")} AS issue_type,
           issue_count, loaded_at
    FROM daily_issues d
)
SELECT * FROM x WHERE issue_date IS NOT NULL AND product IS NOT NULL AND issue_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_date, account_id, product, issue_type
                           ORDER BY loaded_at DESC NULLS LAST, issue_count DESC NULLS LAST) = 1"""
