"""What-if overlays and expected-rate enrichment of real daily counts, and the date spine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.numeric import round_half_away

SCENARIO_KEYS = ("product", "issue_type", "year", "month")


def resolve_scenarios(rules: DataFrame) -> DataFrame:
    """One multiplier per (product, issue type, year, month): the rule with the lowest
    ``rule_order`` wins; ``rules`` counts how many rules target the cell."""
    return rules.groupBy(*SCENARIO_KEYS).agg(
        F.min_by("multiplier", "rule_order").alias("multiplier"),
        F.min("rule_order").alias("winning_rule"),
        F.count(F.lit(1)).cast("int").alias("rules"),
    )


def apply_scenarios(rows: DataFrame, rules: DataFrame, date_col: str = "issue_date",
                    value: str = "issue_count") -> DataFrame:
    """Each row with the multiplier of the first rule matching its exact key and month
    (1.0 when none) and ``adjusted_count = value * multiplier`` (NULL stays NULL).

    The resolved rules hold one row per targeted cell; the planner broadcasts them when
    they are under the broadcast threshold.
    """
    m = resolve_scenarios(rules).select(
        F.col("product").alias("_sp"), F.col("issue_type").alias("_si"), F.col("year").alias("_sy"),
        F.col("month").alias("_sm"), F.col("multiplier").alias("_mult"))
    d = F.col(date_col)
    cond = ((F.col("product") == F.col("_sp")) & (F.col("issue_type") == F.col("_si"))
            & (F.year(d) == F.col("_sy")) & (F.month(d) == F.col("_sm")))
    joined = rows.join(m, cond, "left")
    mult = F.coalesce(F.col("_mult"), F.lit(1.0))
    return joined.select(*rows.columns, mult.alias("multiplier"),
                         (F.col(value).cast("double") * mult).alias("adjusted_count"))


def planted_counts(rows: DataFrame, rules: DataFrame, value: str = "issue_count") -> DataFrame:
    """Rows with ``value`` replaced by the scenario-scaled count rounded half up to an integer."""
    over = apply_scenarios(rows, rules, value=value)
    return over.select(*[c for c in rows.columns if c != value],
                       round_half_away(F.col("adjusted_count"), 0).cast("bigint").alias(value))


def expected_counts(rows: DataFrame, rates: DataFrame, keys: Sequence[str] = ("product", "issue_type"),
                    value: str = "issue_count") -> DataFrame:
    """Each row with its series' expected daily ``base_rate`` (NULL when no rate matches the
    exact key) and ``excess = value - base_rate``."""
    r = rates.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "base_rate").distinct()
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_r_{k}")
        cond = c if cond is None else cond & c
    j = rows.join(r, cond, "left")
    return j.select(*rows.columns, "base_rate", (F.col(value) - F.col("base_rate")).alias("excess"))


def calendar_spine(daily: DataFrame, products: DataFrame, issue_types: DataFrame,
                   start: dt.date, end: dt.date, date_col: str = "issue_date",
                   value: str = "issue_count") -> DataFrame:
    """Every date in [start, end] x catalogue product x catalogue issue type with the summed
    count, 0 where nothing was reported; non-catalogue keys appear nowhere.

    The key grid is generated from the two catalogues' value lists (one small aggregate)
    by ``explode`` rather than by a join; the daily rows are summed per cell first and
    then joined to the grid on the full cell key.
    """
    cat = (products.select(F.lit("p").alias("_k"), F.col("product").alias("_v"))
           .unionByName(issue_types.select(F.lit("i").alias("_k"), F.col("issue_type").alias("_v")))
           .where(F.col("_v").isNotNull())
           .groupBy().agg(F.array_sort(F.collect_set(F.when(F.col("_k") == "p", F.col("_v")))).alias("_ps"),
                          F.array_sort(F.collect_set(F.when(F.col("_k") == "i", F.col("_v")))).alias("_is")))
    grid = (cat.select(F.explode("_ps").alias("product"), "_is")
            .select("product", F.explode("_is").alias("issue_type"))
            .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("issue_date"), "product", "issue_type"))
    d = F.col(date_col)
    sums = (daily.where((d >= F.lit(start)) & (d <= F.lit(end)))
            .groupBy(d.alias("issue_date"), "product", "issue_type")
            .agg(F.sum(F.col(value).cast("bigint")).alias("_sum")))
    return (grid.join(sums, ["issue_date", "product", "issue_type"], "left")
            .select("issue_date", "product", "issue_type",
                    F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("issue_count")))


def uniform(*keys: Column | str) -> Column:
    """A number from 0 to 1 that follows from the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def poisson_chances(mean: Column) -> Column:
    """The chance of at most 0, 1, 2, ... events for a Poisson mean, up to nearly one.

    As many of these as lie at or below a uniform number make a Poisson number. Chances are
    built from their logarithms, so large means don't vanish.
    """
    most = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(mean) - F.ln(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["all"])).otherwise(
        F.array().cast("array<double>"))
