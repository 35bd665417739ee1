"""Finding benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import in_small_batches
from spikewatch.sources.storage import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASH_FUNCTIONS = 48
# A block of items, which every task holds, has about this many rows and characters at most.
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 20_000_000
_SMALLEST_SIZE = 8
_SEGMENT = 1 << 13
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64
_EMPTY = np.uint32(0xFFFFFFFF)


def words_of(text: str | None) -> list[str]:
    """Lower-case words between white space."""
    return (text or "").lower().split()


def shingles_of(words: list[str], size: int) -> set[str]:
    """Distinct shingles; a text with fewer words is one shingle, one without words has none."""
    if len(words) <= size:
        return {" ".join(words)} if words else set()
    return set(map(" ".join, zip(*(words[i:] for i in range(size)), strict=False)))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                                  for b in (_BASE, pow(_BASE, -1, _WORD)))
        return self.up, self.down


_POWERS = _Powers()


def shingle_hashes(words: list[str], size: int) -> np.ndarray:
    """A 32-bit hash of every shingle in order, repeats included.

    A polynomial hash over running sums gives each shingle's value from the sums at its two
    ends, so the cost does not grow with the shingle's length.
    """
    if not words:
        return np.empty(0, np.uint32)
    raw = np.frombuffer(" ".join(words).encode("utf-8", "replace"), np.uint8)
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], dtype=np.uint64)]
    gaps = np.flatnonzero(raw == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(raw)]
    if len(words) > size:
        starts, ends = starts[:len(starts) - size + 1], ends[size - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(32)).astype(np.uint32)


def _multipliers(functions: int) -> np.ndarray:
    return (np.random.default_rng(7).integers(0, 1 << 31, functions, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


@dataclass
class ItemIndex:
    """MinHash tables of a block of benchmark items, one for each size class.

    An item with n distinct shingles belongs to the class of the next power of two. Items of
    the smallest class would resemble their windows too little, so ``short`` holds every
    shingle of theirs.
    """

    size: int
    functions: int
    item_ids: list = field(default_factory=list)
    shingles: list[set[str]] = field(default_factory=list)
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    short: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    @classmethod
    def build(cls, items: pd.DataFrame, size: int, functions: int) -> ItemIndex:
        out, entries, short = cls(size, functions), defaultdict(list), []
        factors = _multipliers(functions)
        for item_id, text in zip(items["item_id"], items["text"], strict=True):
            words = words_of(text)
            if shingles := shingles_of(words, size):
                if len(shingles) <= _SMALLEST_SIZE:
                    hashes = shingle_hashes(words, size)
                    short.append((hashes, np.full(len(hashes), len(out.item_ids))))
                    out._name(item_id, shingles)
                    continue
                least = (shingle_hashes(words, size)[None, :] * factors).min(axis=1)
                keys = least.astype(np.uint64) | (np.arange(functions, dtype=np.uint64) << np.uint64(32))
                entries[1 << (len(shingles) - 1).bit_length()].append((keys, np.full(functions, len(out.item_ids))))
                out._name(item_id, shingles)
        out.tables = {upper: cls._table(found) for upper, found in entries.items()}
        out.short = cls._table(short) if short else None
        return out

    def _name(self, item_id: object, shingles: set[str]) -> None:
        self.item_ids.append(None if pd.isna(item_id) else int(item_id))
        self.shingles.append(shingles)

    @staticmethod
    def _table(entries: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys, their items, and a filter on the upper bits of the hashes in the keys."""
        keys, owners = (np.concatenate(x) for x in zip(*entries, strict=True))
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[(keys & np.uint64(0xFFFFFFFF)) >> np.uint64(12)] = True
        return keys[order], owners[order], seen

    @staticmethod
    def _owners(table: tuple[np.ndarray, np.ndarray, np.ndarray], probe: np.ndarray) -> set[int]:
        keys, owners, _ = table
        first, last = np.searchsorted(keys, probe), np.searchsorted(keys, probe, "right")
        hits = {*zip(first[last > first].tolist(), last[last > first].tolist(), strict=True)}
        return {k for a, b in hits for k in owners[a:b].tolist()}

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of the document.

        The window for a class of items up to u shingles has 2u shingles and starts at every
        u-th, so a passage of that size lies in one of them whole. Its similarity to the item
        is then at least a fifth, however long the document is.
        """
        found: set[int] = set()
        if self.short:
            found |= self._owners(self.short, hashes[self.short[2][hashes >> np.uint32(12)]])
        if not self.tables:
            return found
        factors = _multipliers(self.functions)
        levels: dict[int, list[np.ndarray]] = defaultdict(list)
        wanted = sorted(self.tables)
        for i in range(0, len(hashes), _SEGMENT):
            part = hashes[i:i + _SEGMENT]
            part = np.pad(part, (0, -len(part) % _SMALLEST_SIZE), mode="edge")
            minima = part[None, 0::_SMALLEST_SIZE] * factors
            for k in range(1, _SMALLEST_SIZE):
                np.minimum(minima, part[None, k::_SMALLEST_SIZE] * factors, out=minima)
            levels[_SMALLEST_SIZE].append(minima)
        if not levels:
            return found
        minima, upper = np.concatenate(levels[_SMALLEST_SIZE], axis=1), _SMALLEST_SIZE
        while True:
            if upper in self.tables:
                windows = np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
                row, column = np.nonzero(self.tables[upper][2][windows >> np.uint32(12)])
                probe = windows[row, column].astype(np.uint64) | (row.astype(np.uint64) << np.uint64(32))
                found |= self._owners(self.tables[upper], probe)
            if upper >= wanted[-1]:
                return found
            if minima.shape[1] % 2:
                minima = np.pad(minima, ((0, 0), (0, 1)), constant_values=_EMPTY)
            minima, upper = np.minimum(minima[:, 0::2], minima[:, 1::2]), upper * 2

    def search(self, text: str | None, least: float) -> tuple[list, list[float]]:
        """Item ids and exact containments of the items held by a text."""
        words = words_of(text)
        possible = self.candidates(shingle_hashes(words, self.size)) if words and self.item_ids else ()
        ids, shares = [], []
        if possible:
            own = shingles_of(words, self.size)
            for k in sorted(possible):
                share = len(self.shingles[k] & own) / len(self.shingles[k])
                if share >= least:
                    ids.append(self.item_ids[k])
                    shares.append(share)
        return ids, shares


def _matcher(docs: DataFrame, index: ItemIndex, least: float):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("item_ids array<bigint>, containments array<double>")
    def match(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.search(t, least) for t in texts]
        return pd.DataFrame({"item_ids": [f[0] for f in found], "containments": [f[1] for f in found]})

    return match


def _indexes(items: DataFrame, words: int, functions: int) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size, each read and indexed when it is asked for."""
    items = items.select("item_id", "text")
    n, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / BLOCK_ITEMS), math.ceil(chars / BLOCK_CHARS))
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toPandas()
        yield ItemIndex.build(block, words, functions)


def contaminated_pairs(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT,
                       words: int = SHINGLE_WORDS, functions: int = HASH_FUNCTIONS) -> DataFrame:
    """``doc_id, item_id, containment`` for every document that holds a benchmark item.

    The containment is the share of the item's distinct word shingles that the document has,
    at least ``min_containment``. An item shorter than a shingle is found only where it is the
    whole text: a few words stand in clean texts by chance. Items (``item_id``, ``text``)
    without words are never found, repeated items are found each, and null texts hold nothing.
    The items are a query set in blocks of bounded size. Each block has its own pass over the
    documents, so a task never holds more than one.
    """
    docs = in_small_batches(docs).select("doc_id", "text")
    passes = []
    for index in _indexes(items, words, functions):
        found = docs.select("doc_id", _matcher(docs, index, min_containment)(F.col("text")).alias("found"))
        passes.append(found.select("doc_id", F.explode(F.arrays_zip("found.item_ids", "found.containments")).alias("f"))
                      .select("doc_id", F.col("f.item_ids").alias("item_id"), F.col("f.containments").alias("containment")))
    return reduce(DataFrame.unionAll, passes)


def drop_contaminated(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT,
                      words: int = SHINGLE_WORDS, functions: int = HASH_FUNCTIONS) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, as ``contaminated_pairs`` finds them.

    With several blocks of items, what one pass keeps is written and read by the next.
    """
    kept = None
    for index in _indexes(items, words, functions):
        kept = in_small_batches(docs) if kept is None else stored(kept, "without-benchmark")
        kept = kept.where(F.size(_matcher(kept, index, min_containment)(F.col("text"))["item_ids"]) == 0)
    return kept
