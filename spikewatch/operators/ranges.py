"""Running totals over sorted groups that are larger than one task may hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.sources.storage import stored

RANGE = "__range"


def in_ranges(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """``df`` stored in ranges of ``order_by``, with the number of each row's range.

    The rows are stored twice: Spark reads its input once more to choose the bounds of the
    ranges, and their numbers must not change between the steps that use them. Pass narrow rows.
    """
    ranged = stored(df, name).repartitionByRange(*order_by)
    return stored(ranged.withColumn(RANGE, F.spark_partition_id()), f"{name}-ranges")


def with_running(rows: DataFrame, group: str, order_by: Sequence[str | Column], sums: Sequence[str] = (),
                 xors: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``<column>_before`` and ``<column>_all`` for each of the named columns.

    They hold the sum (or exclusive or) over the earlier rows of the same ``group``, which is
    never null, and over the whole group. ``rows`` come from ``in_ranges``, whose order starts
    with ``group`` and then agrees with ``order_by``. A task sorts the rows of one range only;
    what lies before the range comes from one total for each range and group.
    """
    folds = {c: F.sum for c in sums} | {c: F.bit_xor for c in xors}

    def merged(column: str, a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b) if column in xors else a + b

    def before(column: str, value: str, order: Window) -> Column:
        return F.coalesce(folds[column](value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = rows.groupBy(RANGE, group).agg(*[f(c).alias(f"__{c}") for c, f in folds.items()])
    earlier, whole = Window.partitionBy(group).orderBy(RANGE), Window.partitionBy(group)
    totals = totals.select(RANGE, group, *[before(c, f"__{c}", earlier).alias(f"__{c}_before") for c in folds],
                           *[f(f"__{c}").over(whole).alias(f"{c}_all") for c, f in folds.items()])
    inside = Window.partitionBy(RANGE, group).orderBy(*order_by)
    own = rows.select("*", *[before(c, c, inside).alias(f"{c}_before") for c in folds])
    return own.join(totals, [RANGE, group]).select(
        *rows.drop(RANGE).columns, *[merged(c, F.col(f"{c}_before"), F.col(f"__{c}_before")).alias(f"{c}_before") for c in folds],
        *[f"{c}_all" for c in folds])
