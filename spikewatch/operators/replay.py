"""The month-to-date detector at many run dates at once, from one small table of month sums."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_utc_timestamp_micros, month_index
from spikewatch.operators.detect import DEFAULT_THRESHOLD, PRODUCT_KEYS, moments_to_scores
from spikewatch.operators.windows import DEFAULT_HISTORY, DEFAULT_WINDOWS, active_windows

# Every window that a run date can have: early in a month just its day, later the fixed ones.
CUTS = (*range(1, min(DEFAULT_WINDOWS)), *DEFAULT_WINDOWS)
# Weekly runs start on Mondays at 07:00 UTC and are numbered from this one.
FIRST_WEEKLY_RUN = "1970-01-05T07:00:00Z"
_WEEK_MICROS = 7 * 86_400_000_000
# The number of a run that sees all rows, whenever they were loaded.
ALL_LOADED = 1 << 30


def weekly_run_number(day: dt.date) -> int:
    """Number of the weekly run on a Monday."""
    return (day - dt.date(1970, 1, 5)).days // 7


def first_weekly_run(loaded_at: Column) -> Column:
    """Number of the first weekly run that finds a row loaded at this time."""
    since = F.unix_micros(loaded_at) - F.lit(as_utc_timestamp_micros(FIRST_WEEKLY_RUN))
    return (-F.floor(-since / F.lit(_WEEK_MICROS))).cast("int")


def month_sums(rows: DataFrame, known_run: Column | None = None, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """``keys, month, known_run, sums``: what each month held up to each of ``CUTS``.

    ``rows`` have ``issue_date`` and ``issue_count``; those without a date are left out.
    ``known_run`` numbers the first run that sees a row. Series with a null key sum to zero.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    day, count = F.dayofmonth("issue_date"), F.when(present, F.col("issue_count").cast("bigint"))
    month = month_index(F.year("issue_date"), F.month("issue_date"))
    sums = [F.coalesce(F.sum(F.when(F.col("day") <= c, F.col("count"))), F.lit(0)) for c in CUTS]
    return (rows.select(*keys, month.alias("month"), (F.lit(0) if known_run is None else known_run).alias("known_run"),
                        day.alias("day"), count.alias("count"))
            .groupBy(*keys, "month", "known_run").agg(F.array(*sums).alias("sums")).where(F.col("month").isNotNull()))


def replay_scores(sums: DataFrame, runs: Iterable[tuple[int, dt.date]], keys: Sequence[str] = PRODUCT_KEYS,
                  history: int = DEFAULT_HISTORY, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The detector's score rows of every run, with ``run`` and ``as_of``.

    ``sums`` comes from ``month_sums``; each of ``runs`` is a number and the date it scores. A run
    sees the rows whose ``known_run`` is not above its number. The cost follows the number of
    series and months, not that of the feed's rows.
    """
    planned = [(run, day, day.year * 12 + day.month - 1, w, CUTS.index(w)) for run, day in runs for w in active_windows(day)]
    plan = sums.sparkSession.createDataFrame(planned, "run int, as_of date, run_month int, w int, place int")
    group = [*keys, "run", "as_of", "w"]
    reached = sums.withColumn("run_month", F.explode(F.sequence("month", F.col("month") + history)))
    used = reached.join(plan, "run_month").where("known_run <= run").select(
        *group, (F.col("run_month") - F.col("month")).alias("back"), F.get("sums", F.col("place")).alias("x"))
    # A series is scored by every run that knows it, even where no compared month has rows. The
    # runs are as many as the calendar has, and the result has a row for each of these pairs.
    seen = sums.groupBy(*keys).agg(F.min("known_run").alias("known_run"))
    silent = seen.join(plan, F.col("known_run") <= F.col("run")).select(
        *group, F.lit(0).alias("back"), F.lit(0).cast("bigint").alias("x"))
    months = used.unionByName(silent).groupBy(*group, "back").agg(F.sum("x").alias("x"))
    past = F.when(F.col("back") > 0, F.col("x"))
    moments = months.groupBy(*group).agg(
        F.sum(F.when(F.col("back") == 0, F.col("x"))).alias("c"), F.coalesce(F.sum(past), F.lit(0)).alias("s1"),
        F.coalesce(F.sum(past.cast("decimal(38,0)") * past), F.lit(0)).cast("decimal(38,0)").alias("s2"))
    scored = [*keys, "run", "as_of"]
    return moments_to_scores(moments.select(*scored, F.struct("w", "c", "s1", "s2").alias("m")), scored, history, threshold)
