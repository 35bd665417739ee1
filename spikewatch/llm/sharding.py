"""Shards of equal row counts along a Hilbert curve through document metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.operators.ranges import in_ranges, with_running

SHARDS = 16
BITS = 3
# Rows of one curve cell are ranked in this many independent groups.
CELL_GROUPS = 1024


def hilbert_positions(dimensions: int, bits: int) -> list[int]:
    """Position on the Hilbert curve of every cell of a grid with ``2**bits`` steps a side.

    Cells are numbered with the first dimension as the highest digits. Follows the transposed
    form of the curve: undo the rotations of each level, then Gray-decode.
    """
    def position(cell: int) -> int:
        x = [cell >> bits * (dimensions - 1 - d) & (1 << bits) - 1 for d in range(dimensions)]
        for level in range(bits - 1, 0, -1):
            low = (1 << level) - 1
            for d in range(dimensions):
                if x[d] >> level & 1:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[d]) & low
                    x[0], x[d] = x[0] ^ swap, x[d] ^ swap
        for d in range(1, dimensions):
            x[d] ^= x[d - 1]
        flip = 0
        for level in range(bits - 1, 0, -1):
            if x[-1] >> level & 1:
                flip ^= (1 << level) - 1
        digits = (f"{(v ^ flip):0{bits}b}" for v in x)
        return int("".join("".join(level) for level in zip(*digits, strict=True)), 2)

    return [position(c) for c in range(1 << dimensions * bits)]


def with_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with ``name``: in how many of its rows ``column`` is smaller; null is the smallest.

    This turns values of any length into numbers in the same order. Only distinct values are
    ranked, with their row counts.
    """
    values = df.groupBy(F.col(column).alias("__value")).agg(F.count(F.lit(1)).alias("__n")).withColumn("__all", F.lit(0))
    ranked = with_running(in_ranges(values, ["__value"], "values"), "__all", ["__value"], ["__n"])
    ranks = ranked.select("__value", F.col("__n_before").alias(name))
    return df.join(ranks, F.col(column).eqNullSafe(F.col("__value"))).drop("__value")


def quantised(df: DataFrame, dimensions: Sequence[Column], bits: int = BITS) -> list[Column]:
    """Each numeric dimension as one of ``2**bits`` steps that hold about equally many rows."""
    steps = 1 << bits
    shares = [i / steps for i in range(1, steps)]
    bounds = df.agg(*[F.percentile_approx(d, shares).alias(f"d{i}") for i, d in enumerate(dimensions)]).first()
    return [sum((F.when(d > b, 1).otherwise(0) for b in bounds[i] or []), F.lit(0)) for i, d in enumerate(dimensions)]


def shard_by_curve(df: DataFrame, dimensions: Sequence[Column], order_by: Sequence[str], shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """``df`` with ``curve`` (Hilbert position), ``shard`` and ``slot`` (place in it, from 0).

    Rows are sorted by the curve through their quantised ``dimensions`` (numeric, not null) and
    cut into runs whose row counts differ by one at most, so each shard covers a small box of
    every dimension and readers can skip it by its minima and maxima. Inside a curve cell rows
    follow a hash of ``order_by`` and then these columns.

    The rank of a row is the count of rows in earlier cells, plus those in earlier groups of
    its cell, plus its place in its group. Only counts are summed across groups, so a cell
    with a third of all rows is still ranked by many tasks. Repeated rows get a slot each;
    an empty table stays empty, and input columns named like the new ones are replaced. Pass
    narrow rows and join the result to wide ones.
    """
    cell = F.lit(0)
    for step in quantised(df, dimensions, bits):
        cell = cell * (1 << bits) + step
    curve = F.get(F.lit(hilbert_positions(len(dimensions), bits)), cell)
    group = ["__curve", "__group"]
    placed = df.withColumn("__curve", curve).withColumn("__group", F.pmod(F.xxhash64(*order_by), F.lit(CELL_GROUPS)))
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    cells = (sizes.groupBy("__curve").agg(F.sum("__n").alias("__cell_n"))
             .select("__curve", F.coalesce(F.sum("__cell_n").over(before.orderBy("__curve")), F.lit(0)).alias("__cell_start"),
                     F.sum("__cell_n").over(Window.partitionBy()).alias("__total")))
    groups = sizes.select(*group, F.coalesce(
        F.sum("__n").over(before.partitionBy("__curve").orderBy("__group")), F.lit(0)).alias("__group_start"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by)) - 1
    ranked = (placed.withColumn("__place", place).join(groups, group).join(cells, "__curve")
              .withColumn("__rank", F.col("__cell_start") + F.col("__group_start") + F.col("__place"))
              .withColumn("__shard", F.expr(f"int(__rank * {shards} div __total)")))
    start = F.expr(f"(__shard * __total + {shards - 1}) div {shards}")
    others = [F.col(f"`{c}`") for c in df.columns if c not in ("curve", "shard", "slot")]
    return ranked.select(*others, F.col("__curve").alias("curve"), F.col("__shard").alias("shard"),
                         (F.col("__rank") - start).alias("slot"))
