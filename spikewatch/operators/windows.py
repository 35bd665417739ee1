"""Month-to-date windows and comparison periods, all derived from an ``as_of`` date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.dates import MONTH_NAMES, as_date, shift_month

# Day-of-month cut-offs that month-to-date counts are compared at.
DEFAULT_WINDOWS = (7, 14, 21, 28)
DEFAULT_HISTORY = 18


def active_windows(as_of: dt.date | str, windows: tuple[int, ...] = DEFAULT_WINDOWS) -> list[int]:
    """Windows that have elapsed by ``as_of``; early in a month, just its day of month.

    Day 10 gives ``[7]``, day 3 gives ``[3]``, days 28-31 give all four.
    """
    day = as_date(as_of).day
    active = [w for w in windows if w <= day]
    return active or [day]


def mtd_filter(staged: DataFrame, year: int, month: int, days: int, date_col: str = "issue_date") -> DataFrame:
    """Rows dated day 1 to ``days`` of one calendar month, both inclusive.

    Expressed as a date range so the bound can reach the scan; ``days`` beyond the
    month's length means the whole month.
    """
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = min(first + dt.timedelta(days=max(days, 1) - 1), nxt - dt.timedelta(days=1))
    c = F.col(date_col)
    return staged.where((c >= F.lit(first)) & (c <= F.lit(last)))


def comparison_periods(spark: SparkSession, as_of: dt.date | str,
                       windows: tuple[int, ...] = DEFAULT_WINDOWS,
                       history: int = DEFAULT_HISTORY) -> DataFrame:
    """One row per active window and month back (0 = the current month), labelled
    like ``May 2025 1–14``, the current month without its year. Its size is windows x (history + 1), fixed by the parameters."""
    d = as_date(as_of)
    rows = []
    for w in active_windows(d, windows):
        for k in range(history + 1):
            y, m = shift_month(d.year, d.month, k)
            rows.append((w, k, y, m, f"{MONTH_NAMES[m - 1]}{f' {y}' if k else ''} 1–{w}"))
    schema = T.StructType([
        T.StructField("window_days", T.IntegerType(), False),
        T.StructField("months_back", T.IntegerType(), False),
        T.StructField("period_year", T.IntegerType(), False),
        T.StructField("period_month", T.IntegerType(), False),
        T.StructField("label", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)
