"""The daily count feed as CSV files whose columns are found by their header names."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = {"date": "string", "product": "string", "issue_type": "string", "issue_count": "int"}
# Quotes are doubled inside quoted text and backslashes mean themselves. Nothing between two
# commas is null, a pair of quotes is empty text.
CSV_FORMAT = {
    "header": "true", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# What the parser puts in for an absent value; no text that a feed would hold.
_ABSENT = "\0absent\0"


def write_feed(daily: DataFrame, folder: str) -> str:
    """Write the feed's columns to a new folder of CSV files with headers; returns the folder."""
    daily.select(*FEED_COLUMNS).write.options(**CSV_FORMAT, nullValue="", emptyValue='""').csv(folder)
    return folder


def _layouts(spark: SparkSession, path: str) -> DataFrame:
    """``file``, its first line ``head`` and ``whole``: whether text in it holds line breaks.

    Such a text opens its quotes on one line and closes them on another, so both lines have an
    odd number of quotes. This pass reads plain lines, which many tasks share out.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), "value", F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("line"))
    first = F.min_by(F.when(F.col("at") == 0, F.col("value")), F.struct("at", "line"))
    return lines.groupBy("file").agg(first.alias("head"), F.bool_or(F.regexp_count("value", F.lit('"')) % 2 == 1).alias("whole"))


def _without_return(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """``date``, ``product``, ``issue_type`` and ``issue_count`` of all CSV files at ``path``.

    Every file starts with a header. Columns may stand in any order, which may differ between
    files, and further ones are ignored; a missing one is an error. Types are declared, not
    guessed. Lines end with a line feed or, where the header's does, with carriage return and
    line feed. A file is split between tasks unless text in it holds line breaks; then one
    task reads it.
    """
    files = _layouts(spark, path)
    kinds = files.select("head", "whole").distinct().collect()  # as many as there are layouts
    parts = []
    for head, whole in kinds:
        names = next(csv.reader([head.removeprefix("\ufeff").rstrip("\r")]), [])
        if missing := [c for c in FEED_COLUMNS if c not in names]:
            raise ValueError(f"no column {', '.join(missing)} in the CSV header {head!r}")
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=whole, nullValue=_ABSENT, emptyValue="").csv(path)
        if len(kinds) > 1:
            own = files.where((F.col("head") == head) & (F.col("whole") == whole)).select("file")
            rows = rows.select("*", F.col("_metadata.file_path").alias("file")).join(own, "file", "left_semi")
        if head.endswith("\r"):
            rows = rows.withColumn(f"c{len(names) - 1}", _without_return(F.col(f"c{len(names) - 1}")))
        parts.append(rows.select(*[F.col(f"c{names.index(c)}").try_cast(kind).alias(c) for c, kind in FEED_COLUMNS.items()]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in FEED_COLUMNS.items()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
