"""Folders of the test tables, and builders of small daily-feed frames for golden tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

ROW_SCHEMA = T.StructType([
    T.StructField("issue_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("issue_count", T.IntegerType()),
])


def tables(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def month_back(as_of: dt.date, k: int, day: int = 1) -> dt.date:
    idx = as_of.year * 12 + as_of.month - 1 - k
    return dt.date(idx // 12, idx % 12 + 1, day)


def series_rows(as_of: dt.date, history: list[int], current: int, product="P", issue_type="T"):
    """Rows for one series: history[k-1] on day 1 of the month k months back, current on day 1."""
    rows = [(month_back(as_of, 0), product, issue_type, current)]
    for k, v in enumerate(history, start=1):
        rows.append((month_back(as_of, k), product, issue_type, v))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}

