"""SimHash fingerprints, linked by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.llm.components import connected_components
from spikewatch.llm.tables import in_small_batches
from spikewatch.sources.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
HASH_SEED = 42
# Cells of the index with more fingerprints than this are split into blocks of about this size.
CELL_ROWS = 4096
# Runs up to this length are compared row by row; longer ones are walked as a graph.
_SHORT_RUN = 64


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of non-white-space characters with A-Z in lower case. Texts with fewer
    words than a shingle count as one shingle; texts without words (and null) give zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = iter([b" ".join(tokens)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
        n = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        block = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column, as the signed long of the same 64 bits."""
    @F.pandas_udf(T.LongType())
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def segment_plan(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, radius)`` of each segment that has to be searched.

    If two fingerprints differ in at most ``max_bits`` bits, at least one segment differs in
    at most its radius (pigeonhole); segments with a negative radius are never needed.
    """
    if not 2 <= segments <= 16:
        raise ValueError("segments must be from 2 to 16")
    edges = [64 * i // segments for i in range(segments + 1)]
    small, extra = divmod(max_bits, segments)
    radii = [small if i <= extra else small - 1 for i in range(segments)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii, strict=False) if r >= 0]


def _index_rows(max_bits: int, segments: int):
    plan = segment_plan(max_bits, segments)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            for number, (first, width, radius) in enumerate(plan):
                part = (fps.view(np.uint64) >> np.uint64(first)) & np.uint64((1 << width) - 1)
                for flips in range(radius + 1):
                    for bits in combinations(range(width), flips):
                        mask = np.uint64(sum(1 << b for b in bits))
                        free = (part & mask) == 0
                        cell = (part[free] | mask).astype(np.int64) | np.int64(number << 32)
                        yield pd.DataFrame({"cell": cell, "fp": fps[free]})
    return rows


def _walk(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of each fingerprint to the first one of its component, without listing all pairs."""
    left, out = fps, []
    while left.size:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and left.size:
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            found = left[near]
            if found.size:
                left = left[~near]
                queue.extend(found)
                out.extend((int(root), int(f)) for f in found)
    return out


def _run_links(runs: np.ndarray, fps: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Verified links inside each run of equal ``runs`` values."""
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    lengths = np.diff(np.r_[starts, len(runs)])
    pairs: list[np.ndarray] = []
    for s, n in zip(starts[lengths > _SHORT_RUN], lengths[lengths > _SHORT_RUN], strict=True):
        if walked := _walk(np.unique(fps[s:s + n]), max_bits):
            pairs.append(np.array(walked, np.uint64))
    short = np.repeat(lengths <= _SHORT_RUN, lengths)
    for shift in range(1, int(lengths[lengths <= _SHORT_RUN].max(initial=1))):
        same = (runs[shift:] == runs[:-shift]) & short[shift:]
        a, b = fps[:-shift][same], fps[shift:][same]
        near = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
        pairs.append(np.stack([a[near], b[near]], axis=1))
    links = np.unique(np.concatenate(pairs), axis=0) if pairs else np.empty((0, 2), np.uint64)
    return pd.DataFrame(np.ascontiguousarray(links).view(np.int64), columns=["a", "b"])


def _find_links(max_bits: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rest[["cell", "i", "j"]].to_numpy()
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if changes.size:
                cut = int(changes[-1]) + 1
                yield linked(rest.iloc[:cut])
                rest = rest.iloc[cut:]
        if rest is not None and len(rest):
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["cell", "i", "j"]].to_numpy()
        runs = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])
        return _run_links(runs, rows["fp"].to_numpy(np.int64).view(np.uint64), max_bits)

    return find


def link_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (distinct longs ``fp``) within ``max_bits`` bits.

    Multi-index hashing: each segment of a fingerprint is entered in a table under every
    value of its small Hamming ball, and fingerprints that meet in a cell are compared in
    full. Two segments x and y always meet at ``x | y``, so only unset bits are flipped,
    which halves the ball. Cells larger than ``CELL_ROWS`` are split into blocks and each
    pair of blocks is compared in its own group, so no task holds a whole hot cell, and
    groups report a spanning set of links rather than all pairs.
    """
    cells = fps.select("fp").mapInPandas(_index_rows(max_bits, segments), "cell long, fp long")
    hot = (cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
           .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")))
    n = F.coalesce("blocks", F.lit(1))
    spread = (cells.join(hot, "cell", "left")
              .select("cell", "fp", F.pmod(F.xxhash64("fp"), n).cast("int").alias("own"),
                      F.explode(F.sequence(F.lit(0), n - 1)).alias("other"))
              .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp"))
    return (spread.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
            .mapInPandas(_find_links(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    segments: int = SEGMENTS) -> DataFrame:
    """``doc_id, fp, component_id, root`` for every row of ``docs`` (``doc_id``, ``text``).

    Rows belong together if a chain of fingerprints with at most ``max_bits`` differing bits
    joins them; ``component_id`` is the smallest doc_id of the chain and
    ``root`` its smallest fingerprint. Null and empty texts
    share the zero fingerprint, repeated rows are kept, null doc_ids never name a component
    that has another id, and other columns of ``docs`` are ignored. Copies are merged before
    the search, so a large group of equal texts costs one row there.
    """
    rows = stored(in_small_batches(docs).select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "simhash")
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(link_fingerprints(first, max_bits, segments))
    named = stored(first.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
                   .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "simhash-roots")
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(named.join(lowest, "root").select("fp", "root", "component_id"), "fp")
            .select("doc_id", "fp", "component_id", "root"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, that of its smallest doc_id.

    All columns are kept as they are. Of repeated rows one stays, and a component whose
    doc_ids are all null keeps one row too.

    Texts are read, not shuffled, as long as the planner can send the kept ids around. Only
    where a kept doc_id stands on several rows are those rows fingerprinted again and compared.
    """
    found = stored(near_duplicates(docs, words, max_bits), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp")
    first = found.groupBy("root").agg(F.min(order).alias("k")).select("k.doc_id", "k.fp")
    counts = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    kept = stored(first.join(counts.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).select(
        F.col("doc_id").alias("__kept_id"), F.col("fp").alias("__kept_fp"),
        (F.col("doc_id").isNull() | (F.col("n") > 1)).alias("repeated")), "kept")
    single = docs.join(kept.where("not repeated"), F.col("doc_id") == F.col("__kept_id"), "left_semi")
    repeated = kept.where("repeated").drop("repeated")
    if repeated.isEmpty():
        return single
    named = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("__kept_id")))
    same = named.where(fingerprint(F.col("text"), words) == F.col("__kept_fp")).dropDuplicates(["__kept_id", "__kept_fp"])
    return single.unionByName(same.select(*[F.col(f"`{c}`") for c in docs.columns]))
