"""A Merkle tree over a dataset: one digest for all of it, and a proof for every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.operators.ranges import in_ranges, with_running
from spikewatch.sources.storage import stored

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Levels at most that are climbed inside one window partition, which so holds up to 3**7 rows.
BLOCK_LEVELS = 7


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """SHA-256 of a row: each value behind its length in bytes, null as ``-``, so no two rows
    run together to the same input."""
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def _climb_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``block``, ``steps`` up to the block's top, and ``top`` on its first row.

    Each level stands on the first row of every node: the rows one and two widths before and
    after it are its neighbours, and its slot tells which of them are siblings. Where the last
    run is short, the rows after it are missing. First children then hash their run.
    """
    rows = nodes.withColumn("block", F.expr(f"place div {ARITY**levels}")).withColumn("top", F.col("digest"))
    order = Window.partitionBy("key", "block").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(levels):
        width = ARITY**level
        slot = F.expr(f"place div {width} % {ARITY}")
        left = [F.when(slot >= i, F.lag("top", i * width).over(order)) for i in range(ARITY - 1, 0, -1)]
        right = [F.when(slot + i < ARITY, F.lead("top", i * width).over(order)) for i in range(1, ARITY)]
        rows = rows.withColumn("run", F.when((F.col("n") > width) & (F.col("place") % width == 0), F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        parent = F.when(F.col("run").isNull(), F.col("top")).otherwise(F.sha2(F.concat("top", "run.right"), 256))
        rows = (rows.withColumn("top", F.when(F.col("place") % (ARITY * width) == 0, parent))
                .withColumn(f"step{level}", F.last("run", ignorenulls=True).over(so_far)))
    steps = F.filter(F.array(*[f"step{k}" for k in range(levels)]), lambda s: s.isNotNull())
    return rows.select(*nodes.columns, "block", "top", steps.alias("steps"))


def climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``steps`` (the siblings left and right of the path at every level) and ``top``.

    ``nodes`` is a stored table of ``key, place, n, digest`` and further columns: node ``place``
    of the ``n`` of tree ``key``. Blocks of a tree are climbed apart and their tops form the
    next, far smaller table, so no task holds a whole tree.
    """
    largest, levels = nodes.agg(F.max("n")).first()[0] or 0, 1
    if largest <= 1:
        none = F.array().cast("array<struct<left:string,right:string>>")
        return nodes.select("*", F.col("digest").alias("top"), none.alias("steps"))
    while levels < BLOCK_LEVELS and ARITY**levels < largest:
        levels += 1
    rows, width = _climb_blocks(nodes, levels), ARITY**levels
    tops = stored(rows.where(F.col("place") % width == 0).select(
        "key", F.col("block").alias("place"), F.ceil(F.col("n") / width).alias("n"), F.col("top").alias("digest")), "tops")
    above = climb(tops).select("key", F.col("place").alias("block"), F.col("steps").alias("more"), F.col("top").alias("end"))
    return rows.join(above, ["key", "block"]).select(
        *nodes.columns, F.col("end").alias("top"), F.concat("steps", "more").alias("steps"))


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the siblings on each row's way up.

    ``leaves`` has ``doc_id, source, leaf`` and narrow further columns, which are kept. The rows
    of a source, by doc_id and then leaf, form one tree; its runs of three nodes are hashed
    until one is left, the subroot. Subroots by source, null first, form the tree of the root.
    Repeated rows are leaves each; an empty table has no root and gives no rows.
    """
    # A prefix keeps null apart from the empty source, and before it.
    keyed = leaves.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("one", F.lit(1))
    ranged = in_ranges(keyed, ["key", "doc_id", "leaf"], "leaves")
    placed = stored(_placed(with_running(ranged, "key", ["doc_id", "leaf"], ["one"]), "leaf"), "placed-leaves")
    inside = climb(placed)
    tops = inside.where("place = 0").select(F.col("key").alias("source_key"), F.col("top").alias("subroot"))
    trees = in_ranges(tops.select("*", F.lit(0).alias("key"), F.lit(1).alias("one")), ["key", "source_key"], "subroots")
    roots = climb(stored(_placed(with_running(trees, "key", ["source_key"], ["one"]), "subroot"), "placed-subroots"))
    roots = roots.select(F.col("source_key").alias("key"), F.col("top").alias("root"), F.col("steps").alias("more"))
    return inside.join(roots, "key").select(
        *[F.col(f"`{c}`") for c in leaves.columns], F.col("top").alias("subroot"), "root", F.concat("steps", "more").alias("steps"))


def _placed(rows: DataFrame, digest: str) -> DataFrame:
    return (rows.withColumnsRenamed({"one_before": "place", "one_all": "n"}).drop("one")
            .withColumn("digest", F.col(digest)))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings on the way up, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def verify_copy(docs: DataFrame, copy: DataFrame, columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """Which documents of ``docs`` stand unchanged in ``copy``, by the Merkle tree of ``docs``.

    ``doc_id, leaf, subroot, root, proof_sha256`` describe the original; ``folded_root`` is the
    root that the copy's row leads to with the original siblings, and ``verified`` tells whether
    it is the true one. A document that the copy lacks has no folded root and isn't verified.
    Where a doc_id is repeated in the copy, its smallest leaf counts. Nulls in any column are
    values of their own.
    """
    copies = copy.groupBy(F.col("doc_id").alias("copy_id")).agg(F.min(leaf_digest(columns)).alias("copy_leaf"))
    leaves = docs.select("doc_id", "source", leaf_digest(columns).alias("leaf"))
    proofs = prove(leaves.join(copies, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").drop("copy_id"))
    folded = fold(F.col("copy_leaf"), F.col("steps"))
    return proofs.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("steps")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
