"""The prefix trie of conversations: which ones begin alike, and what sharing their turns saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.ranges import in_ranges, with_running
from spikewatch.sources.storage import stored

BLOCK_TURNS = 4
# Ids that end at one node are joined in stretches of about this many.
_ID_STRETCH = 4096
_NODE = ["a", "b", "depth"]


def _blocks(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each block of a conversation: its turns, its digest and what lies before it.

    A digest of several turns is the exclusive or of hashes that know their turn's place, in two
    lanes ``a`` and ``b``, so that of a prefix follows from those of its blocks.
    """
    text = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    turns = messages.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *text).alias("h1"), F.xxhash64(F.lit(2), *text).alias("h2"),
        F.length(text[1]).cast("long").alias("chars"), F.lit(1).alias("one"))
    order = ["turn", "h1", "h2"]
    placed = with_running(in_ranges(turns, ["conv_id", *order], "turns"), "conv_id", order, ["one"]).select(
        "conv_id", (F.col("one_before") + 1).alias("place"), "h1", "h2", "chars").select(
        "conv_id", "place", F.xxhash64("place", "h1").alias("a"), F.xxhash64("place", "h2").alias("b"), "chars")
    ids = messages.select("conv_id") if conversations is None else messages.select("conv_id").unionByName(
        conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    # Every conversation opens at the root, a turn without text that leaves the digest as it is.
    openings = ids.where("conv_id is not null").distinct().select(
        "conv_id", zero.alias("place"), zero.alias("a"), zero.alias("b"), zero.alias("chars"))
    blocks = placed.unionByName(openings).groupBy("conv_id", F.expr(f"place div {BLOCK_TURNS}").alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"),
        F.count(F.lit(1)).alias("length"), F.array_sort(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns"))
    ranged = in_ranges(blocks, ["conv_id", "block"], "blocks")
    return stored(with_running(ranged, "conv_id", ["block"], ["chars", "length"], ["a", "b"]), "placed-blocks")


def _nodes(blocks: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Trie nodes with the smallest conv_id and the sums of columns over their conversations.

    Conversations are grouped by whole blocks first. Where all that go on from a block's start
    share the next block, its turns are nodes as they stand. Only where blocks differ are
    their turns compared one by one.
    """
    start = ["a_before", "b_before", "block"]
    shared = blocks.groupBy(*start, "a", "b").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums],
        F.any_value("turns").alias("turns"), F.any_value("chars_before").alias("before"))
    shared = stored(shared, "shared-blocks")
    forks = stored(shared.groupBy(*start).agg((F.count(F.lit(1)) > 1).alias("fork")), "forks")

    def prefix(lane: str, n: Column | int) -> Column:
        return F.aggregate(F.slice("turns", 1, n), F.col(f"{lane}_before"), lambda h, t: h.bitwiseXOR(t[lane]))

    def node(turn: Column, i: Column) -> Column:
        return F.struct(
            prefix("a", i + 1).alias("a"), prefix("b", i + 1).alias("b"), turn["place"].alias("depth"),
            prefix("a", i).alias("parent_a"), prefix("b", i).alias("parent_b"), turn["chars"].alias("chars"),
            F.aggregate(F.slice("turns", 1, i), F.col("before"), lambda s, t: s + t["chars"]).alias("before"))

    turns = shared.join(forks, start).select("fork", "conv_id", *sums, F.explode(F.transform("turns", node)).alias("t"))
    turns = turns.select("fork", "t.*", "conv_id", *sums)
    same = [F.any_value(c).alias(c) for c in ("parent_a", "parent_b", "chars", "before")]
    refined = turns.where("fork").groupBy(*_NODE).agg(*same, F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
    return turns.where("not fork").drop("fork").unionByName(refined)


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose stretches come in order; only the hash is held."""
    key, sha = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, depth, ids in batch[[*_NODE, "ids"]].itertuples(index=False):
            if key != (a, b, depth):
                if key:
                    done.append((*key, sha.hexdigest()))
                key, sha = (a, b, depth), hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, sha.hexdigest())], columns=[*_NODE, "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids in rising order."""
    last = blocks.where("length_before + length = length_all").select(
        "conv_id", F.col("a_all").alias("a"), F.col("b_all").alias("b"), (F.col("length_all") - 1).alias("depth"))
    stretches = last.groupBy(*_NODE, F.expr(f"conv_id div {_ID_STRETCH}").alias("stretch")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return (stretches.repartition(*_NODE).sortWithinPartitions(*_NODE, "stretch")
            .mapInPandas(_digest_ids, "a long, b long, depth long, ends_sha256 string"))


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``messages`` (``conv_id, turn, role, text``).

    A node is a distinct sequence of first turns; the root has none. ``conv_id`` is the smallest
    conversation that begins so, and names the node together with ``depth``; ``parent_conv_id``
    names the parent. ``n_convs`` conversations begin so, ``n_children`` nodes follow and
    ``n_leaves`` of the nodes from here on have no child. ``saved_tokens`` counts characters:
    each text from here on, once for every conversation but the first that shares it.
    ``ends_sha256`` is a digest of the ids that end here.

    ``conversations`` may name further conversations, which have no turns. Null roles and texts
    are empty, null turn numbers come first, and turns of one number follow a hash of role and
    text. Messages without a conv_id belong to no conversation and are left out. Repeated rows
    are turns each, other columns are ignored, and without conversations there is no root.

    Sums over a subtree are sums over the conversations in it: each brings the characters of
    all its turns, and the smallest conversation of a node stands for that node alone. So no
    step walks the trie level by level.
    """
    blocks = _blocks(messages, conversations)
    nodes = stored(_nodes(blocks.withColumns({"n_convs": F.lit(1), "all_chars": F.col("chars_all")}),
                          ["n_convs", "all_chars"]), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"),
                                                (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "parents")
    # What each conversation adds to the trie: the nodes of which it is the smallest one.
    own = stored(nodes.groupBy("conv_id").agg(
        F.sum("chars").alias("own_chars"), F.count_if(F.col("n_children") == 0).alias("n_leaves"),
        F.min("before").alias("known_chars")), "own-nodes")
    added = _nodes(blocks.join(own, "conv_id"), ["own_chars", "n_leaves"]).select(*_NODE, "own_chars", "n_leaves")
    above = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                         F.col("conv_id").alias("parent_conv_id"))
    saved = (F.col("all_chars") - F.col("n_convs") * F.col("before")) - (
        F.col("own_chars") - (F.col("before") - F.col("known_chars")))
    return (nodes.join(added, _NODE).join(_ends(blocks), _NODE, "left").join(own.select("conv_id", "known_chars"), "conv_id")
            .join(above, ["parent_a", "parent_b", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
