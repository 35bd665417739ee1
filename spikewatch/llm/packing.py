"""Packing documents into token windows with an order-preserving dynamic programme."""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spikewatch.llm.tables import in_small_batches

WINDOW_TOKENS = 4096
END_TOKEN = 2
# Costs of a cut, in tokens of padding: inside a document after a sentence, and inside a long sentence.
SENTENCE_CUT = 4
WORD_CUT = 24
# Only stretches without a sentence end that are longer than this part of a window get other
# possible cuts.
LONG_SENTENCE = 1 / 32
_FILL_STEP = 32
# Windows planned together; all but the last are then final.
_PLANNED_WINDOWS = 64
_CACHED_WORDS = 100_000
_WORD_END = "</w>"
# The word separator used here, and white space to str.split that is none to the tokenizer.
_ODD_CHARACTERS = "\0\x1c\x1d\x1e\x1f"
_SENTENCE_ENDS = (".</w>", "!</w>", "?</w>", "!!</w>", "...</w>")


def _byte_letters() -> dict[int, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones stand for
    themselves, the others for the letters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: 256 + i for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts for a lower-casing byte-level tokenizer with word ends.

    Such a tokenizer drops white space and never joins words across it, so distinct words are
    tokenized once and remembered, and new ones go through ``tiktoken`` together: the same
    vocabulary, with a zero byte in place of the word-end mark. The ids are the tokenizer's own.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        bytes_of = {chr(b): bytes([b]) for b in range(256)} | {chr(c): bytes([b]) for b, c in _byte_letters().items()}
        ranks = {b"".join(map(bytes_of.__getitem__, t.removesuffix(_WORD_END))) + b"\0" * t.endswith(_WORD_END): i
                 for t, i in vocabulary.items() if t not in special and t != chr(_byte_letters()[0])}
        self._last = np.zeros(max(vocabulary.values()) + 2, bool)
        self._last[[i for t, i in vocabulary.items() if t.endswith(_WORD_END)]] = True
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                       mergeable_ranks=ranks | {b"\0": max(vocabulary.values()) + 1})
        steps = json.loads(self._tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self._split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self._words: dict[str, bytes] = {}
        self.sentence_ends = np.zeros(len(self._last), bool)
        self.sentence_ends[[vocabulary[t] for t in _SENTENCE_ENDS if t in vocabulary]] = True

    def _learn(self, words: list[str]) -> None:
        pieces = [w if w.isalpha() else "\0".join(self._split(w)) for w in words]
        ids = np.array(self._fast.encode_ordinary("\0".join(pieces) + "\0"), "<u4")
        piece_ends = np.flatnonzero(self._last[ids]) + 1
        ends = (piece_ends[np.cumsum([p.count("\0") + 1 for p in pieces]) - 1] * 4).tolist()
        raw = ids.tobytes()
        self._words.update(zip(words, [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def __call__(self, text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
            plain = not any(c in text for c in _ODD_CHARACTERS)
        except UnicodeEncodeError:
            plain = False
        if not plain:  # composed letters and other scripts take the tokenizer's own way
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        words = text.lower().split()
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        if missing := list(set(words).difference(self._words)):
            self._learn(missing)
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; loading it takes seconds, so tasks that follow each other share it."""
    return WordTokenizer(path)


def plan_cuts(points: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """Positions in ``points`` at which to cut so that padding plus penalties are least.

    The last window is left open: it costs nothing, as more documents or smaller sequences
    follow in its place.

    ``points`` ascend from the start to the end of a token stream, no two neighbours further
    apart than ``capacity``. The best cost up to a point is the least, over earlier points
    within reach, of that point's cost plus the padding of the window between them. As the
    reach only moves forward, a queue that stays sorted holds the candidates and every point
    enters and leaves it once.
    """
    at, extra = points.tolist(), penalties.tolist()
    n = len(at)
    cost, previous = [0] * n, [0] * n
    queue = deque([(at[0], 0)])
    for j in range(1, n - 1):
        here = at[j]
        while here - at[queue[0][1]] > capacity:
            queue.popleft()
        best, i = queue[0]
        cost[j] = best + capacity - here + extra[j]
        previous[j] = i
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    open_from = int(np.searchsorted(points, at[-1] - capacity))
    previous[-1] = min(range(open_from, n - 1), key=cost.__getitem__)
    cuts, j = [], n - 1
    while j:
        cuts.append(j)
        j = previous[j]
    return cuts[::-1]


def _cut_points(ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of a stream of documents that end at ``ends``, with their penalties."""
    sentences = np.flatnonzero(sentence_ends[ids]) + 1
    points = np.unique(np.concatenate([[0], sentences, ends]))
    gaps, step = np.flatnonzero(np.diff(points) > LONG_SENTENCE * capacity), min(_FILL_STEP, capacity)
    fill = [np.arange(points[g] + step, points[g + 1], step) for g in gaps]
    points = np.unique(np.concatenate([points, *fill]))
    penalties = np.where(np.isin(points, ends), 0, np.where(np.isin(points, sentences), SENTENCE_CUT, WORD_CUT))
    return points, penalties


class _Packer:
    """Packs the documents of one partition as they come."""

    def __init__(self, capacity: int, sentence_ends: np.ndarray, first_sequence: int) -> None:
        self.capacity, self.sentence_ends, self.next_sequence = capacity, sentence_ends, first_sequence
        self.parts: list[tuple[object, int, int, np.ndarray]] = []  # doc_id, ids before, doc_tokens, ids
        self.tokens = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)

    def pack(self, last: bool) -> pd.DataFrame:
        """The windows that are final; what follows them is kept for the next call."""
        stream = np.concatenate([p[3] for p in self.parts])
        ends = np.cumsum([len(p[3]) for p in self.parts])
        points, penalties = _cut_points(stream, ends, self.sentence_ends, self.capacity)
        cuts = points[plan_cuts(points, penalties, self.capacity)].tolist()
        if last:
            # The rest of the partition is cut into powers of two, which need no padding.
            at, end = (cuts[-2] if len(cuts) > 1 else 0), cuts.pop()
            cuts += [at := at + (1 << (end - at).bit_length() - 1) for _ in range((end - at).bit_count())]
        else:
            cuts.pop()
        rows, bounds = [], np.union1d(cuts, ends[ends <= cuts[-1]]).astype(int).tolist()
        window_starts = [0, *cuts]
        owners, windows = np.searchsorted(ends, [0, *bounds[:-1]], "right"), np.searchsorted(cuts, [0, *bounds[:-1]], "right")
        for start, stop, k, w in zip([0, *bounds[:-1]], bounds, owners.tolist(), windows.tolist(), strict=True):
            doc_id, before, doc_tokens, ids = self.parts[k]
            rows.append((self.next_sequence + w, start - window_starts[w], doc_id,
                         before + start - (int(ends[k]) - len(ids)), stop - start, doc_tokens,
                         stream[start:stop].astype("<u4").tobytes()))
        self.next_sequence += len(cuts)
        self._keep_from(cuts[-1], ends)
        return pd.DataFrame(rows, columns=["sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"])

    def _keep_from(self, cut: int, ends: np.ndarray) -> None:
        first = int(np.searchsorted(ends, cut, "right"))
        kept = self.parts[first:]
        if kept:
            doc_id, before, doc_tokens, ids = kept[0]
            used = cut - (int(ends[first]) - len(ids))
            kept[0] = (doc_id, before + used, doc_tokens, ids[used:].copy())
        self.parts, self.tokens = kept, sum(len(p[3]) for p in kept)


def _pack_partition(tokenizer_path: str, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = shared_tokenizer(tokenizer_path)
        packer = _Packer(capacity, encode.sentence_ends, TaskContext.get().partitionId() << 32)
        end = np.array([END_TOKEN], np.uint32)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                packer.add(None if doc_id is pd.NA else doc_id, np.concatenate([encode(text or ""), end]))
                if packer.tokens >= _PLANNED_WINDOWS * capacity:
                    yield packer.pack(last=False)
        if packer.parts:
            yield packer.pack(last=True)
    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = WINDOW_TOKENS) -> DataFrame:
    """Token sequences of at most ``capacity`` tokens, one row for each piece of a document.

    Documents (``doc_id``, ``text``) keep their stored order. Each is tokenized whole and
    closed with ``END_TOKEN``; null and empty texts give that token alone, and control strings in
    a text are ordinary text. Windows are cut at document or sentence ends (and inside sentences
    longer than ``LONG_SENTENCE`` of a window) where padding plus cut costs are least, and the rest of a
    partition into powers of two. Columns: ``sequence_id``, ``offset`` of the piece in it,
    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens`` and ``ids``, the tokens as little-endian unsigned 32-bit numbers. Every
    partition packs its own run of documents, so nothing is shuffled, and a task holds
    some ``_PLANNED_WINDOWS`` windows or one document. Repeated rows are packed each.
    """
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        _pack_partition(tokenizer_path, capacity),
        "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary")
