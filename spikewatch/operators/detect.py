"""Month-to-date spike detector.

For every series (a combination of key values) and every elapsed window ``w``
(days 1..w of the month), the current month's sum is compared with the sums over
the same days of the previous ``history`` months. Months without rows count as
zero, so the history always holds ``history`` values.

Plan: one scan and two small aggregations, no join.

1. Each counted row gets ``months_back`` = months between its month and
   ``as_of``'s month, or NULL when it falls outside ``0..history`` or after the
   widest window; then ``groupBy(keys, months_back)`` sums the measure per window.
   Map-side partial aggregation collapses a hot key before the shuffle.
2. ``groupBy(keys)`` folds the at most ``history + 2`` rows per series into the
   current sum and the exact integer moments ``S1 = sum(x)`` and ``S2 = sum(x^2)``
   of the history. Absent months add nothing to either, which is the zero fill.
3. Mean and sample standard deviation come from the moments; z-score, percent and
   flag follow, and the windows are exploded into rows.

Rows with a NULL key still define a series, but their measure is masked, so the
series scores all zeros.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date, month_index, shift_month
from spikewatch.functions.numeric import (
    is_spike,
    pct_above_mean,
    round_half_even,
    sample_std_from_moments,
    z_score,
)
from spikewatch.operators.windows import DEFAULT_HISTORY, DEFAULT_WINDOWS, active_windows

DEFAULT_THRESHOLD = 2.0
PRODUCT_KEYS = ("product", "issue_type")
ACCOUNT_KEYS = ("account_id", "product", "issue_type")

SCORE_VALUE_COLUMNS = (
    "window_days", "current_count", "hist_mean", "hist_std",
    "z_score", "pct_above_mean", "is_spike",
)


def score_columns(keys: Sequence[str] = PRODUCT_KEYS) -> list[str]:
    """Column order of a score table for the given keys."""
    return [*keys, *SCORE_VALUE_COLUMNS]


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _masked_value(keys: Sequence[str], value: str) -> Column:
    return F.when(_keys_present(keys), F.col(value).cast("bigint"))


def select_series(rows: DataFrame, **key_values) -> DataFrame:
    """Rows of one series, by exact equality on every given key (NULL never matches)."""
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return rows.where(cond)


def distinct_series(rows: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Key combinations seen anywhere in the rows, NULL parts included."""
    return rows.select(*keys).distinct()


def window_sums(rows: DataFrame, year: int, month: int, days: int,
                keys: Sequence[str] = PRODUCT_KEYS, value: str = "issue_count",
                date_col: str = "issue_date") -> DataFrame:
    """Per series seen anywhere in ``rows``: the sum over days 1..``days`` of one month.

    0 when the series has no rows there; a series with a NULL key sums to 0.
    """
    d = F.col(date_col)
    in_window = (F.year(d) == year) & (F.month(d) == month) & (F.dayofmonth(d) <= days)
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(in_window, _masked_value(keys, value))), F.lit(0)).cast("bigint").alias("window_sum"),
        F.count(d).alias("_dated"),
    ).where(F.col("_dated") > 0).drop("_dated")


def _month_window_sums(rows: DataFrame, keys: Sequence[str], as_of: dt.date, windows: list[int],
                       history: int, value: str, date_col: str, with_row_counts: bool = False) -> DataFrame:
    """Stage 1: per series and months back (NULL when out of range), the sum of each window
    and ``_dated``, the rows with a valid date (rows without one fall in the NULL bucket)."""
    d = F.col(date_col)
    cur = as_of.year * 12 + as_of.month - 1
    back = F.lit(cur) - month_index(F.year(d), F.month(d))
    day = F.dayofmonth(d)
    in_range = (back >= 0) & (back <= history) & (day <= max(windows))
    v = _masked_value(keys, value)
    aggs = [F.sum(F.when(day <= w, v)).alias(f"s{w}") for w in windows] + [F.count(d).alias("_dated")]
    if with_row_counts:
        aggs += [F.count(F.when(day <= w, F.lit(1))).alias(f"n{w}") for w in windows]
    return (
        rows.select(*keys, d, F.col(value), F.when(in_range, back).alias("months_back"))
        .groupBy(*keys, "months_back")
        .agg(*aggs)
    )


def mtd_scores(rows: DataFrame, as_of: dt.date | str, keys: Sequence[str] = PRODUCT_KEYS,
               windows: Sequence[int] = DEFAULT_WINDOWS, history: int = DEFAULT_HISTORY,
               threshold: float = DEFAULT_THRESHOLD, value: str = "issue_count",
               date_col: str = "issue_date") -> DataFrame:
    """Score every series and active window at ``as_of``.

    ``rows`` carry the parsed ``date_col`` (NULL when malformed; such rows count for
    nothing and define no series) and the measure in ``value``.
    Output: ``keys``, ``window_days``, ``current_count``, ``hist_mean``, ``hist_std``,
    ``z_score``, ``pct_above_mean`` (rounded half to even to 2, 2, 2 and 1 decimals)
    and ``is_spike`` (unrounded z >= threshold). A series with a flat or all-zero
    history scores z = 0 and is never flagged; drops are never flagged.
    """
    as_of = as_date(as_of)
    active = active_windows(as_of, tuple(windows))
    stage1 = _month_window_sums(rows, keys, as_of, active, history, value, date_col)
    return scores_from_month_sums(stage1, active, keys, history, threshold)


def month_window_sums(rows: DataFrame, as_of: dt.date | str, keys: Sequence[str] = PRODUCT_KEYS,
                      windows: Sequence[int] = DEFAULT_WINDOWS, history: int = DEFAULT_HISTORY,
                      value: str = "issue_count", date_col: str = "issue_date") -> DataFrame:
    """Stage 1 of the detector on its own: per series and ``months_back`` (NULL outside
    ``0..history``), one sum column ``s<w>`` per active window. It is a plain grouped
    sum, so it also runs as a streaming aggregation."""
    as_of = as_date(as_of)
    return _month_window_sums(rows, keys, as_of, active_windows(as_of, tuple(windows)), history, value, date_col)


def scores_from_month_sums(stage1: DataFrame, active: Sequence[int], keys: Sequence[str] = PRODUCT_KEYS,
                           history: int = DEFAULT_HISTORY, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stage 2 and 3 of the detector: fold the month sums of each series into the current
    sum and exact history moments, then score every active window."""
    return moments_to_scores(month_sum_moments(stage1, active, keys), keys, history, threshold)


def month_sum_moments(stage1: DataFrame, active: Sequence[int], keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """One row ``m = struct(w, c, s1, s2)`` per series and active window, from its month sums."""
    kb = F.col("months_back")
    aggs = [F.sum("_dated").alias("_dated")]
    for w in active:
        s = F.col(f"s{w}")
        aggs += [
            F.coalesce(F.sum(F.when(kb == 0, s)), F.lit(0)).alias(f"c{w}"),
            F.coalesce(F.sum(F.when(kb >= 1, s)), F.lit(0)).alias(f"a{w}"),
            F.coalesce(F.sum(F.when(kb >= 1, s.cast("decimal(38,0)") * s)),
                       F.lit(0).cast("decimal(38,0)")).alias(f"b{w}"),
        ]
    # Series exist through rows with a valid date; the condition is on an aggregate,
    # so it stays above the aggregation.
    per_series = stage1.groupBy(*keys).agg(*aggs).where(F.col("_dated") > 0)
    per_window = F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"), F.col(f"c{w}").alias("c"), F.col(f"a{w}").alias("s1"),
                 F.col(f"b{w}").cast("decimal(38,0)").alias("s2"))
        for w in active
    ])).alias("m")
    return per_series.select(*keys, per_window)


def _mean_and_std(s1: Column, s2: Column, history: int) -> tuple[Column, Column]:
    """Mean and sample standard deviation of the history, from its moments."""
    std = F.coalesce(sample_std_from_moments(history, s1.cast("decimal(38,0)"), s2.cast("decimal(38,0)")),
                     F.lit(0.0)) if history > 1 else F.lit(0.0)
    return s1.cast("double") / F.lit(float(history)), std


def exact_z(c: Column, s1: Column, s2: Column, history: int = DEFAULT_HISTORY) -> Column:
    """The unrounded z-score of the current sum ``c`` against the history moments."""
    return z_score(c.cast("bigint"), *_mean_and_std(s1, s2, history))


def score_values(c: Column, s1: Column, s2: Column, history: int, threshold: float) -> dict[str, Column]:
    """Score expressions from the current sum ``c`` and the history moments ``s1``, ``s2``."""
    current = c.cast("bigint")
    mean, std = _mean_and_std(s1, s2, history)
    z = exact_z(c, s1, s2, history)
    return {
        "current_count": current,
        "hist_mean": round_half_even(mean, 2),
        "hist_std": round_half_even(std, 2),
        "z_score": round_half_even(z, 2),
        "pct_above_mean": round_half_even(pct_above_mean(current, mean), 1),
        "is_spike": is_spike(z, threshold),
    }


def moments_to_scores(exploded: DataFrame, keys: Sequence[str], history: int,
                      threshold: float) -> DataFrame:
    """Turn ``m = struct(w, c, s1, s2)`` rows into rounded score rows."""
    v = score_values(F.col("m.c"), F.col("m.s1"), F.col("m.s2"), history, threshold)
    return exploded.select(*keys, F.col("m.w").cast("int").alias("window_days"),
                           *[e.alias(name) for name, e in v.items()])


def mtd_scores_with_cutoff(rows: DataFrame, as_of: dt.date | str, included: Column,
                           keys: Sequence[str] = PRODUCT_KEYS, windows: Sequence[int] = DEFAULT_WINDOWS,
                           history: int = DEFAULT_HISTORY, threshold: float = DEFAULT_THRESHOLD,
                           value: str = "issue_count", date_col: str = "issue_date") -> DataFrame:
    """Scores on all rows (``*_now``) and on the rows where ``included`` holds (``*_then``)
    in one scan: every sum is kept twice, once unconditionally and once under the
    condition. ``present_then`` tells whether the series has any included row; when it
    has none its ``*_then`` values are NULL."""
    as_of = as_date(as_of)
    active = active_windows(as_of, tuple(windows))
    d = F.col(date_col)
    cur = as_of.year * 12 + as_of.month - 1
    back = F.lit(cur) - month_index(F.year(d), F.month(d))
    day = F.dayofmonth(d)
    in_range = (back >= 0) & (back <= history) & (day <= max(active))
    v = _masked_value(keys, value)
    inc = F.coalesce(included, F.lit(False))
    stage1 = (rows.select(*keys, day.alias("_day"), v.alias("_v"), inc.alias("_inc"),
                          F.when(in_range, back).alias("months_back"))
              .groupBy(*keys, "months_back")
              .agg(*[F.sum(F.when(F.col("_day") <= w, F.col("_v"))).alias(f"s{w}") for w in active],
                   *[F.sum(F.when((F.col("_day") <= w) & F.col("_inc"), F.col("_v"))).alias(f"t{w}")
                     for w in active],
                   F.count_if(F.col("_inc") & F.col("_day").isNotNull()).alias("_n_inc"),
                   F.count(F.col("_day")).alias("_dated")))
    kb = F.col("months_back")
    aggs = [F.sum("_n_inc").alias("_n_inc"), F.sum("_dated").alias("_dated")]
    for w in active:
        for p in ("s", "t"):
            x = F.col(f"{p}{w}")
            aggs += [
                F.coalesce(F.sum(F.when(kb == 0, x)), F.lit(0)).alias(f"{p}c{w}"),
                F.coalesce(F.sum(F.when(kb >= 1, x)), F.lit(0)).alias(f"{p}a{w}"),
                F.coalesce(F.sum(F.when(kb >= 1, x.cast("decimal(38,0)") * x)),
                           F.lit(0).cast("decimal(38,0)")).alias(f"{p}b{w}"),
            ]
    per_series = stage1.groupBy(*keys).agg(*aggs).where(F.col("_dated") > 0)
    exploded = per_series.select(*keys, (F.col("_n_inc") > 0).alias("present_then"), F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"),
                 *[F.col(f"{p}{q}{w}").alias(f"{p}{q}") for p in ("s", "t") for q in ("c", "a", "b")])
        for w in active])).alias("m"))
    now = score_values(F.col("m.sc"), F.col("m.sa"), F.col("m.sb"), history, threshold)
    then = score_values(F.col("m.tc"), F.col("m.ta"), F.col("m.tb"), history, threshold)
    p = F.col("present_then")
    return exploded.select(
        *keys, F.col("m.w").cast("int").alias("window_days"), "present_then",
        *[e.alias(f"{name}_now") for name, e in now.items()],
        *[F.when(p, e).alias(f"{name}_then") for name, e in then.items()])


def history_matrix(rows: DataFrame, as_of: dt.date | str, keys: Sequence[str] = PRODUCT_KEYS,
                   windows: Sequence[int] = DEFAULT_WINDOWS, history: int = DEFAULT_HISTORY,
                   value: str = "issue_count", date_col: str = "issue_date") -> DataFrame:
    """Dense grid: every series x active window x months back 0..history, absent cells 0.

    Each series' sums are gathered into a map of at most ``history + 1`` entries and
    read back densely, so the grid is generated per series, not by a join.
    """
    as_of = as_date(as_of)
    active = active_windows(as_of, tuple(windows))
    stage1 = _month_window_sums(rows, keys, as_of, active, history, value, date_col)
    kb = F.col("months_back")
    per_series = stage1.groupBy(*keys).agg(F.sum("_dated").alias("_dated"), *[
        F.map_from_entries(F.collect_list(F.when(kb.isNotNull(), F.struct(kb, F.col(f"s{w}"))))).alias(f"m{w}")
        for w in active
    ]).where(F.col("_dated") > 0)
    periods = [(w, k, *shift_month(as_of.year, as_of.month, k)) for w in active for k in range(history + 1)]
    cells = F.explode(F.array(*[
        F.struct(F.lit(w).alias("window_days"), F.lit(k).alias("months_back"),
                 F.lit(y).alias("period_year"), F.lit(m).alias("period_month"),
                 F.coalesce(F.element_at(F.col(f"m{w}"), F.lit(k)), F.lit(0)).cast("bigint").alias("window_sum"))
        for (w, k, y, m) in periods
    ])).alias("cell")
    return per_series.select(*keys, cells).select(*keys, "cell.*")


def trailing_baseline(rows: DataFrame, as_of: dt.date | str, keys: Sequence[str] = PRODUCT_KEYS,
                      windows: Sequence[int] = DEFAULT_WINDOWS, history: int = DEFAULT_HISTORY,
                      value: str = "issue_count", date_col: str = "issue_date") -> DataFrame:
    """Unrounded mean and sample standard deviation of the ``history`` previous months'
    window sums (absent months 0), and how many of those months hold rows in the window."""
    as_of = as_date(as_of)
    active = active_windows(as_of, tuple(windows))
    stage1 = _month_window_sums(rows, keys, as_of, active, history, value, date_col, with_row_counts=True)
    kb = F.col("months_back")
    aggs = [F.sum("_dated").alias("_dated")]
    for w in active:
        s = F.coalesce(F.col(f"s{w}"), F.lit(0))
        hist = kb >= 1
        aggs += [
            F.sum(F.when(hist, s)).alias(f"a{w}"),
            F.sum(F.when(hist, s.cast("decimal(38,0)") * s)).alias(f"b{w}"),
            F.count(F.when(hist & (F.col(f"n{w}") > 0), F.lit(1))).alias(f"r{w}"),
        ]
    per_series = stage1.groupBy(*keys).agg(*aggs).where(F.col("_dated") > 0)
    exploded = per_series.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"), F.coalesce(F.col(f"a{w}"), F.lit(0)).alias("s1"),
                 F.coalesce(F.col(f"b{w}"), F.lit(0)).cast("decimal(38,0)").alias("s2"),
                 F.col(f"r{w}").alias("r"))
        for w in active
    ])).alias("m"))
    std = F.coalesce(sample_std_from_moments(history, F.col("m.s1").cast("decimal(38,0)"), F.col("m.s2")),
                     F.lit(0.0)) if history > 1 else F.lit(0.0)
    return exploded.select(
        *keys,
        F.col("m.w").cast("int").alias("window_days"),
        (F.col("m.s1").cast("double") / F.lit(float(history))).alias("hist_mean"),
        std.alias("hist_std"),
        F.col("m.r").cast("int").alias("months_with_rows"),
    )


def split_spikes(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flagged rows and normal rows; together they partition the scores."""
    return scores.where(F.col("is_spike")), scores.where(~F.col("is_spike"))
