"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.ranges import in_ranges, with_running
from spikewatch.sources.storage import stored

# Expected copies are whole multiples of 2**-24, so running sums are exact.
_BITS = 24
# Random offsets that are tried for each source.
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (a stored table with ``size`` and ``weight``) with ``target``.

    Targets are in proportion to the weights and add up to ``share`` of all sizes. None is above
    ``most`` times its source's size: what a source can't take goes to the others by weight, in
    rounds. Sources without weight (null or not above zero) get nothing.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    limit = F.col("size") * most
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    level, full, before = 0.0, F.lit(False), -1
    while True:
        taken, free, n = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, weight)), F.count_if(full)).first()
        if not free or n == before:
            break
        level, before = (total - (taken or 0.0)) / free, n
        full = (weight > 0) & (weight * level >= limit)
    return sources.withColumn("target", F.when(full, limit).otherwise(weight * level))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 2, seed: int = 0) -> DataFrame:
    """How often each of ``docs`` (``doc_id, source, text``) is taken, as ``copies``.

    ``weights`` has a ``weight`` for each ``source``, null among them. Sizes count words.
    ``source_size`` and ``target`` are those of the row's source (see ``share_out``), and no
    document is taken more than ``most`` times.

    Systematic sampling: every document expects target / source_size copies. These are summed
    along the source, from its shortest to its longest document, behind one random offset,
    and a document is taken once for each whole number that its own part crosses. Neighbours
    are alike in size, so the words taken differ from the target by no more than about the
    longest document has; of ``OFFSETS`` random offsets the one that comes nearest is used.
    They follow from ``seed`` and the source, so reruns agree. Empty and null texts have size
    zero, repeated rows count each, and an empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    sized = stored(docs.select("doc_id", "source", key, word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("size"))
    given = weights.groupBy(key).agg(F.max("weight").alias("weight"))
    targets = share_out(stored(sources.join(given, "key", "left"), "sources"), share, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sized.join(targets.select("key", F.col("size").alias("source_size"), "target"), "key").withColumn(
        "part", F.floor(F.least(expected, F.lit(float(most))) * (1 << _BITS)))
    mixed = planned.withColumn("mixer", F.xxhash64(F.lit(seed), "doc_id"))
    order = ["size", "mixer", "doc_id"]
    ranged = in_ranges(mixed, ["key", *order], "mix")
    summed = stored(with_running(ranged, "key", order, ["part"]), "expected-copies")

    def copies(offset: Column) -> Column:
        start = F.col("part_before") + offset
        return F.shiftright(start + F.col("part"), _BITS) - F.shiftright(start, _BITS)

    first = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << _BITS))
    offsets = [F.pmod(first + (k << _BITS) // OFFSETS, F.lit(1 << _BITS)) for k in range(OFFSETS)]
    misses = summed.groupBy("key").agg(*[F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")).alias(f"o{k}")
                                         for k, o in enumerate(offsets)])
    tried = [F.struct(F.col(f"o{k}").alias("miss"), o.alias("offset")) for k, o in enumerate(offsets)]
    nearest = misses.select("key", F.array_min(F.array(*tried))["offset"].alias("offset"))
    return summed.join(nearest, "key").select("doc_id", "source", "size", "source_size", "target",
                                              copies(F.col("offset")).alias("copies"))


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as planned: each row once for every copy, all columns as they are.

    ``plan`` comes from ``plan_mix`` over the same documents, whose doc_ids are unique; rows
    without a doc_id are left out.
    """
    taken = plan.where("copies > 0").select(F.col("doc_id").alias("__id"), F.expr("sequence(1, copies)").alias("__copies"))
    return (docs.join(taken, F.col("doc_id") == F.col("__id")).withColumn("__copy", F.explode("__copies"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
