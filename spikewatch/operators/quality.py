"""Data-quality checks: not-null, accepted values, uniqueness, profiles and row quarantine.

Checks count failures instead of raising, so results can be recorded even when tests fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.dates import parse_iso_date


def total(c: Column) -> Column:
    """Sum of a column, zero for no rows."""
    return F.coalesce(F.sum(c), F.lit(0))


def unpivot_counts(agg_row: DataFrame, entries: Sequence[tuple[tuple[str, ...], str]],
                   label_cols: Sequence[str], value_col: str = "failures",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Turn one wide row of counters into one row per counter.

    ``entries`` pairs the label values of each output row with the counter column holding
    it; ``keep`` columns are repeated on every output row.
    """
    rows = F.explode(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in zip(label_cols, labels)], F.col(src).alias(value_col),
                 *[F.col(k) for k in keep])
        for labels, src in entries
    ])).alias("r")
    return agg_row.select(rows).select("r.*")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows holding NULL in each column (empty strings are not NULL), in one pass."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    out = unpivot_counts(agg, [((c,), f"_n{i}") for i, c in enumerate(cols)], ["column_name"], "null_rows",
                         keep=["total_rows"])
    return out.select("column_name", "null_rows", "total_rows", (F.col("null_rows") == 0).alias("passed"))


def catalogue_values(pairs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(column_name, value) rows of the accepted values of each checked column."""
    out = None
    for column_name, cat, cat_col in pairs:
        part = cat.select(F.lit(column_name).alias("column_name"), F.col(cat_col).alias("value")) \
            .where(F.col("value").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def accepted_value_violations(df: DataFrame, pairs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every non-NULL value of a checked column that is not exactly in its catalogue, with
    how many rows carry it. ``pairs`` is ``(column, catalogue, catalogue column)``.

    One scan: the checked columns are unpivoted, counted per value (partial aggregation
    collapses repeats before the shuffle) and the few distinct values are anti-joined with
    the catalogues.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c, _, _ in pairs
    ])).alias("cell")
    counted = (df.select(cells).select("cell.*").where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return counted.join(catalogue_values(pairs), ["column_name", "value"], "left_anti")


def key_duplicates(df: DataFrame, keys: Sequence[str], value: str = "issue_count",
                   loaded: str = "loaded_at") -> DataFrame:
    """Natural keys held by two or more rows: row count, distinct non-NULL values, whether
    two rows are exact copies, and the first and last load times.

    Exact copies are counted first with map-side partial aggregation, so a key or a
    group of copies holding a large share of the rows is collapsed before any shuffle;
    the per-key step then sees one row per distinct delivery.
    """
    all_cols = df.columns
    exact = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (exact.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"),
        F.count_distinct(F.col(value)).alias("distinct_counts"),
        (F.max("_copies") >= 2).alias("exact_repeat"),
        F.min(loaded).alias("first_loaded_at"),
        F.max(loaded).alias("last_loaded_at"),
    ).where(F.col("row_count") >= 2))


def profile(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: row count, malformed-date rows, valid date range and exact distinct counts.

    The feed is grouped once by account and series; distinct values are then counted among
    these groups, so that rows are not multiplied for each of the counts.
    """
    series = ["product", "issue_type"]
    groups = daily.select(parse_iso_date(F.col(date_col)).alias("_d"), "account_id", *series).groupBy("account_id", *series).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_d").isNull()).alias("bad"),
        F.min("_d").alias("first"), F.max("_d").alias("last"))
    return groups.agg(
        total(F.col("n")).alias("row_count"),
        total(F.col("bad")).alias("bad_date_rows"),
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        F.count_distinct("account_id").alias("distinct_accounts"),
        F.count_distinct("product").alias("distinct_products"),
        F.count_distinct("issue_type").alias("distinct_issue_types"),
        F.count_distinct(F.struct(*series)).alias("distinct_series"),
    )


def _in_catalogue(df: DataFrame, col: str, cat: DataFrame, cat_col: str, flag: str) -> DataFrame:
    marks = cat.select(F.col(cat_col).alias(f"_{flag}_v")).where(F.col(f"_{flag}_v").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))
    return df.join(marks, df[col] == marks[f"_{flag}_v"], "left").drop(f"_{flag}_v")


# Reason codes of the row rules, in the order they are checked.
REASON_CODES = ("bad_date", "null_product", "unknown_product", "null_issue_type",
                "unknown_issue_type", "null_count", "negative_count")


def quarantine_reasons(daily: DataFrame, products: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Every input row with ``reasons``: the sorted codes of the rules it breaks (empty if none).

    The catalogues are joined by value; the planner broadcasts them when their size is
    under the broadcast threshold and shuffles otherwise.
    """
    x = _in_catalogue(daily, "product", products, "product", "_okp")
    x = _in_catalogue(x, "issue_type", issue_types, "issue_type", "_oki")
    d = parse_iso_date(F.col("date"))
    checks: list[tuple[str, Column]] = [
        ("bad_date", d.isNull()),
        ("null_product", F.col("product").isNull()),
        ("unknown_product", F.col("product").isNotNull() & F.col("_okp").isNull()),
        ("null_issue_type", F.col("issue_type").isNull()),
        ("unknown_issue_type", F.col("issue_type").isNotNull() & F.col("_oki").isNull()),
        ("null_count", F.col("issue_count").isNull()),
        ("negative_count", F.col("issue_count") < 0),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]),
                                    lambda r: r.isNotNull()))
    return x.select(*daily.columns, reasons.alias("reasons"))


def series_inventory(rows: DataFrame, keys: Sequence[str], date_col: str = "issue_date") -> DataFrame:
    """Per series: rows with a valid date, exact distinct accounts among them, first and
    last dates. Rows may carry NULL dates; series without a dated row are dropped on an
    aggregate condition, so the date is parsed once per row."""
    d = F.col(date_col)
    return rows.groupBy(*keys).agg(
        F.count(d).alias("row_count"),
        F.count_distinct(F.when(d.isNotNull(), F.col("account_id"))).alias("accounts"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    ).where(F.col("row_count") > 0)
