"""Staging of the daily feed: parse the delivered date and add its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.dates import parse_iso_date

STAGED_COLUMNS = (
    "issue_date", "issue_year", "issue_month", "issue_day",
    "account_id", "product", "issue_type", "issue_count", "loaded_at",
)


def stage_daily(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per input row: ``issue_date`` parsed from the trimmed ``yyyy-MM-dd`` text
    (NULL when malformed) with its year, month and day; other columns unchanged.

    No filtering, trimming or deduplication happens here, so the row count is kept.
    """
    d = parse_iso_date(F.col(date_col))
    passthrough = [c for c in daily.columns if c != date_col]
    return daily.select(
        d.alias("issue_date"),
        F.year(d).alias("issue_year"),
        F.month(d).alias("issue_month"),
        F.dayofmonth(d).alias("issue_day"),
        *passthrough,
    )


def counted_rows(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows whose date is valid, with ``issue_date`` replacing the delivered text."""
    d = parse_iso_date(F.col(date_col))
    others = [c for c in daily.columns if c != date_col]
    return daily.select(d.alias("issue_date"), *others).where(F.col("issue_date").isNotNull())


def dated_rows(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """All rows with ``issue_date`` parsed (NULL when malformed), without filtering.

    Aggregating jobs take these and drop groups without a valid date after aggregating,
    so the date is parsed once per row; a row filter would be pushed below the parse and
    evaluate it twice.
    """
    d = parse_iso_date(F.col(date_col))
    others = [c for c in daily.columns if c != date_col]
    return daily.select(d.alias("issue_date"), *others)
