"""Monthly fact table, its baseline and the dashboard insights built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date, month_label
from spikewatch.functions.numeric import (
    above_one_std,
    current_spike_flag,
    round_half_away,
    sample_std_from_moments,
)
from spikewatch.operators.detect import moments_to_scores
from spikewatch.operators.windows import DEFAULT_WINDOWS, active_windows

PRODUCT_KEYS = ("product", "issue_type")
BUCKETS = DEFAULT_WINDOWS


def bucket_column(w: int) -> str:
    """Name of the cumulative day bucket for days 1..w."""
    return f"issues_day_01_{w:02d}"


def fact_columns(keys: Sequence[str] = PRODUCT_KEYS) -> list[str]:
    return ["issue_year", "issue_month", "month_label", *keys, "total_issues",
            *[bucket_column(w) for w in BUCKETS], "month_start", "month_end_observed"]


INSIGHT_COLUMNS = [
    "issue_year", "issue_month", "month_label", "product", "issue_type", "total_issues",
    *[bucket_column(w) for w in BUCKETS],
    "avg_monthly_issues", "stddev_monthly_issues", "max_monthly_issues", "min_monthly_issues",
    "z_score", "pct_above_mean", "is_current_spike", "is_above_1std",
]


def monthly_facts(staged: DataFrame, keys: Sequence[str] = PRODUCT_KEYS,
                  value: str = "issue_count", date_col: str = "issue_date") -> DataFrame:
    """One row per (year, month, keys) with rows: total, cumulative day 7/14/21/28 buckets,
    and the first and last observed dates (not calendar bounds).

    NULL keys form their own groups. A bucket sums ``count`` for days up to ``w`` and 0
    for later days, so it is NULL only when every term is NULL. One aggregation with
    map-side partial sums.
    """
    d = F.col(date_col)
    day = F.dayofmonth(d)
    v = F.col(value).cast("bigint")
    # Rows with a malformed date form groups with no dated row; they are dropped on an
    # aggregate condition, which stays above the aggregation, so the date is parsed once.
    grouped = (
        staged
        .select(F.year(d).alias("issue_year"), F.month(d).alias("issue_month"), *keys, d.alias("_d"),
                day.alias("_day"), v.alias("_v"))
        .groupBy("issue_year", "issue_month", *keys)
        .agg(
            F.sum("_v").alias("total_issues"),
            *[F.sum(F.when(F.col("_day") <= w, F.col("_v")).otherwise(F.lit(0))).alias(bucket_column(w))
              for w in BUCKETS],
            F.min("_d").alias("month_start"),
            F.max("_d").alias("month_end_observed"),
            F.count("_d").alias("_dated"),
        )
        .where(F.col("_dated") > 0)
    )
    return grouped.select(
        "issue_year", "issue_month",
        month_label(F.col("issue_year"), F.col("issue_month")).alias("month_label"),
        *keys, "total_issues", *[bucket_column(w) for w in BUCKETS], "month_start", "month_end_observed",
    )


def exclude_month(facts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Fact rows outside ``as_of``'s calendar month; later months stay."""
    d = as_date(as_of)
    return facts.where(~((F.col("issue_year") == d.year) & (F.col("issue_month") == d.month)))


def monthly_baseline(facts: DataFrame, as_of: dt.date | str, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Per key over all other months (no 18-month bound, no zero fill): mean and sample
    standard deviation of the monthly totals rounded half away from zero to 2 decimals,
    max, min, and the number of fact rows used. NULL totals are ignored; the deviation is
    NULL with fewer than two totals. Moments are exact integers, so the result does not
    depend on partitioning.
    """
    t = F.col("total_issues")
    agg = exclude_month(facts, as_of).groupBy(*keys).agg(
        F.count(t).alias("_n"),
        F.sum(t.cast("decimal(38,0)")).alias("_s1"),
        F.sum(t.cast("decimal(38,0)") * t).alias("_s2"),
        F.max(t).alias("max_monthly_issues"),
        F.min(t).alias("min_monthly_issues"),
        F.count(F.lit(1)).alias("months"),
    )
    mean = F.when(F.col("_n") > 0, F.col("_s1").cast("double") / F.col("_n").cast("double"))
    std = sample_std_from_moments(F.col("_n"), F.col("_s1"), F.col("_s2").cast("decimal(38,0)"))
    return agg.select(
        *keys,
        round_half_away(mean, 2).alias("avg_monthly_issues"),
        round_half_away(std, 2).alias("stddev_monthly_issues"),
        "max_monthly_issues", "min_monthly_issues", "months",
    )


def join_baseline(facts: DataFrame, baseline: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Left equi-join of fact rows with their key's baseline; keys without history, and
    NULL keys, keep NULL statistics."""
    b = baseline.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "avg_monthly_issues",
                        "stddev_monthly_issues", "max_monthly_issues", "min_monthly_issues")
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_b_{k}")
        cond = c if cond is None else cond & c
    return facts.join(b, cond, "left").drop(*[f"_b_{k}" for k in keys])


def join_current_scores(facts: DataFrame, scores: DataFrame, as_of: dt.date | str,
                        keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Left join that matches score rows to the ``as_of`` month's fact rows only, one to many
    (one fact row per matching window)."""
    d = as_date(as_of)
    sc = scores.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "z_score", "pct_above_mean", "is_spike")
    cond = (F.col("issue_year") == d.year) & (F.col("issue_month") == d.month)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    return facts.join(sc, cond, "left").drop(*[f"_s_{k}" for k in keys])


def insights(facts: DataFrame, scores: DataFrame, as_of: dt.date | str,
             keys: Sequence[str] = PRODUCT_KEYS, window: str = "all") -> DataFrame:
    """Every fact row with its key's baseline, the current month's scores and flags.

    Keys join with plain equality, so NULL keys match nothing. ``window="all"`` joins
    every active-window score of the key to its current-month row, repeating that row
    once per window; ``window="latest"`` joins only the widest active window, one row
    per month and key. ``is_current_spike`` is false without a match; ``is_above_1std``
    is ``total > avg + stddev`` on the rounded baseline, false when either is NULL.
    The joined sides (baseline per key, scores per key and window) are small; the
    planner broadcasts them when they are under the broadcast threshold.
    """
    d = as_date(as_of)
    if window not in ("all", "latest"):
        raise ValueError("window must be 'all' or 'latest'")
    sc = scores
    if window == "latest":
        sc = sc.where(F.col("window_days") == max(active_windows(d)))
    joined = join_current_scores(join_baseline(facts, monthly_baseline(facts, d, keys), keys), sc, d, keys)
    return joined.select(
        "issue_year", "issue_month", "month_label", *keys, "total_issues",
        *[bucket_column(w) for w in BUCKETS],
        "avg_monthly_issues", "stddev_monthly_issues", "max_monthly_issues", "min_monthly_issues",
        "z_score", "pct_above_mean",
        current_spike_flag(F.col("is_spike")).alias("is_current_spike"),
        above_one_std(F.col("total_issues"), F.col("avg_monthly_issues"),
                      F.col("stddev_monthly_issues")).alias("is_above_1std"),
    )


def dashboard_order(keys: Sequence[str] = PRODUCT_KEYS) -> list:
    """Newest month first, then keys ascending with NULLs last (binary string order); the
    windows of one month and key follow by falling z-score, spikes first."""
    return [F.col("issue_year").desc(), F.col("issue_month").desc(), *[F.col(k).asc_nulls_last() for k in keys],
            F.col("z_score").desc_nulls_last(), F.col("is_current_spike").desc()]


def ordered_insights(ins: DataFrame, limit: int | None = None, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Insights in dashboard order; with ``limit``, the first rows numbered 1..limit.

    The limit is a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    ordered = ins.orderBy(*dashboard_order(keys))
    if limit is None:
        return ordered
    top = ordered.limit(limit)
    w = Window.orderBy(*dashboard_order(keys))
    return top.withColumn("row_no", F.row_number().over(w))


def insights_fanout(ins: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Month and key combinations holding two or more insight rows; NULL keys group together."""
    return (ins.groupBy("issue_year", "issue_month", *keys)
            .agg(F.count(F.lit(1)).alias("insight_rows"))
            .where(F.col("insight_rows") >= 2))


def bucket_reconciliation(scores: DataFrame, facts: DataFrame, as_of: dt.date | str,
                          keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Each score row's current count against the current month's fact bucket for its window.

    ``bucket_value`` is NULL when the window is not a bucket, the fact row is absent or a key
    is NULL; ``matches`` treats a NULL bucket as 0.
    """
    d = as_date(as_of)
    cur = facts.where((F.col("issue_year") == d.year) & (F.col("issue_month") == d.month)).select(
        *[F.col(k).alias(f"_f_{k}") for k in keys], *[bucket_column(w) for w in BUCKETS])
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_f_{k}")
        cond = c if cond is None else cond & c
    j = scores.join(cur, cond, "left")
    bucket = F.lit(None).cast("bigint")
    for w in reversed(BUCKETS):
        bucket = F.when(F.col("window_days") == w, F.col(bucket_column(w))).otherwise(bucket)
    return j.select(
        *keys, "window_days", "current_count", bucket.alias("bucket_value"),
    ).withColumn("matches", F.col("current_count") == F.coalesce(F.col("bucket_value"), F.lit(0)))


def scores_from_facts(facts: DataFrame, as_of: dt.date | str, keys: Sequence[str] = PRODUCT_KEYS,
                      history: int = 18, threshold: float = 2.0,
                      only_series_seen_by_as_of: bool = False) -> DataFrame | None:
    """Detector scores read off the monthly fact buckets instead of the daily rows.

    When every active window is one of the fact buckets (``as_of`` on day 7 or later),
    a month's window sum is exactly its bucket, so the facts (months x series rows)
    replace a second scan of the daily feed. Returns None when a window is not a bucket.
    Series are all keys of the facts, or with ``only_series_seen_by_as_of`` those with a
    row dated on or before ``as_of``.
    """
    d = as_date(as_of)
    active = active_windows(d)
    if any(w not in BUCKETS for w in active):
        return None
    cur = d.year * 12 + d.month - 1
    back = F.lit(cur) - (F.col("issue_year") * 12 + F.col("issue_month") - 1)
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    if only_series_seen_by_as_of:
        facts = facts.where((F.col("month_start") <= F.lit(d)) | (back > 0))
    rows = facts.select(
        *keys, back.alias("kb"),
        *[F.when(present & (back >= 0) & (back <= history), F.coalesce(F.col(bucket_column(w)), F.lit(0)))
          .alias(f"s{w}") for w in active])
    kb = F.col("kb")
    aggs = []
    for w in active:
        s = F.col(f"s{w}")
        aggs += [
            F.coalesce(F.sum(F.when(kb == 0, s)), F.lit(0)).alias(f"c{w}"),
            F.coalesce(F.sum(F.when(kb >= 1, s)), F.lit(0)).alias(f"a{w}"),
            F.coalesce(F.sum(F.when(kb >= 1, s.cast("decimal(38,0)") * s)),
                       F.lit(0).cast("decimal(38,0)")).alias(f"b{w}"),
        ]
    per_series = rows.groupBy(*keys).agg(*aggs)
    exploded = per_series.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"), F.col(f"c{w}").alias("c"), F.col(f"a{w}").alias("s1"),
                 F.col(f"b{w}").cast("decimal(38,0)").alias("s2"))
        for w in active
    ])).alias("m"))
    return moments_to_scores(exploded, keys, history, threshold)
