"""Document quality from supervised subword embeddings, trained with numpy."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spikewatch.llm.tables import in_small_batches

# The classifier is fitted on at most this many labelled documents, and of each label on no
# more documents than have this many characters together (one document may go beyond).
TRAINING_ROWS = 1_500
TRAINING_CHARS = 16_000_000
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 5
LEARNING_RATE = 0.5
GRAM_SIZES = (2, 3, 4)
KEEP_SCORE = 0.3
_CACHED_WORDS = 100_000
_GROUP_LETTERS = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def subword_hashes(words: list[str]) -> np.ndarray:
    """Hashes of the words (first column) and of their character n-grams, with marks at both ends.

    ``words`` are all of one length; a row for each. A rolling hash gives every n-gram's value
    from the sums at its two ends.
    """
    n = len(words[0]) + 2
    letters = np.array([f"<{w}>" for w in words], f"<U{n}").view(np.uint32).reshape(-1, n).astype(np.uint64)
    sums = np.zeros((len(words), n + 1), np.uint64)
    for j in range(n):
        sums[:, j + 1] = sums[:, j] * _BASE + letters[:, j] + np.uint64(1)
    grams = [sums[:, size:] - sums[:, :-size] * np.uint64(pow(int(_BASE), size, 1 << 64))
             for size in GRAM_SIZES if size < n]
    return np.concatenate([sums[:, -1:], *grams], axis=1)


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    """The bucket, and so the vector, that belongs to a hash."""
    return ((hashes ^ hashes >> np.uint64(31)) * _BASE >> np.uint64(40)).astype(np.int64) % BUCKETS


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all neighbouring words, from those of the words in order."""
    return words[:-1] * _PAIR + words[1:]


def by_length(words: Iterable[str]) -> Iterator[list[str]]:
    """Words in groups of one length and of bounded size."""
    groups: dict[int, list[str]] = defaultdict(list)
    for w in words:
        groups[len(w)].append(w)
    for n, group in groups.items():
        step = max(1, _GROUP_LETTERS // (n + 2))
        yield from (group[i:i + step] for i in range(0, len(group), step))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares. Every word and every pair of neighbouring
    words carries the same weight; a word's is shared out between itself and its n-grams."""
    words = (text or "").split()
    counts, hashes = Counter(words), {}
    ids, shares = [np.empty(0, np.int64)], [np.empty(0)]
    for group in by_length(counts):
        found = subword_hashes(group)
        hashes.update(zip(group, found[:, 0].tolist(), strict=True))
        ids.append(bucket_of(found).ravel())
        shares.append(np.repeat([counts[w] / found.shape[1] for w in group], found.shape[1]))
    pairs = pair_hashes(np.array([hashes[w] for w in words], np.uint64))
    distinct, place = np.unique(np.concatenate([*ids, bucket_of(pairs)]), return_inverse=True)
    weights = np.bincount(place, np.concatenate([*shares, np.ones(len(pairs))]), len(distinct))
    return distinct, (weights / max(1, len(words) + len(pairs))).astype(np.float32)


@dataclass
class QualityModel:
    """A linear softmax over averaged vectors, folded into one logit for each bucket."""

    bucket_logits: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._hashes, self._logits = np.empty(0, np.uint64), np.empty(0)

    def _learn(self, words: set[str]) -> None:
        for group in by_length(words):
            found = subword_hashes(group)
            self._place.update(zip(group, range(len(self._place), len(self._place) + len(group)), strict=True))
            self._hashes = np.r_[self._hashes, found[:, 0]]
            self._logits = np.r_[self._logits, self.bucket_logits[bucket_of(found)].mean(axis=1)]

    def score(self, texts: Iterable[str | None]) -> list[float]:
        """Probability of each text that it is good."""
        split = [(t or "").split() for t in texts]
        if len(self._place) > _CACHED_WORDS:
            self._forget()
        self._learn({w for words in split for w in words}.difference(self._place))
        logits = np.full(len(split), self.bias)
        for i, words in enumerate(split):
            if words:
                at = np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
                pairs = self.bucket_logits[bucket_of(pair_hashes(self._hashes[at]))]
                logits[i] += (self._logits[at].sum() + pairs.sum(dtype=float)) / (len(words) + len(pairs))
        return (1 / (1 + np.exp(-np.clip(logits, -50, 50)))).tolist()


def train(texts: list[str | None], labels: list[int], seed: int = 0) -> QualityModel:
    """Fit vectors and softmax with stochastic gradient descent, one document at a time.

    Without both labels in the sample the model gives every text the sample's share of good
    documents (one half for an empty sample).
    """
    good = (sum(labels) + 0.5) / (len(labels) + 1)
    prior = float(np.log(good / (1 - good)))
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), prior)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((2, DIMENSIONS), np.float32)
    bias = np.array([0.0, prior], np.float32)
    examples = [features(t) for t in texts]
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(examples)):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            ids, shares = examples[k]
            mean = shares @ vectors[ids]
            scores = out @ mean + bias
            p = np.exp(scores - scores.max())
            error = p / p.sum()
            error[labels[k]] -= 1
            back = error @ out
            out -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
            # Shares are small; scaled to unit length they move the vectors like single words do.
            vectors[ids] -= np.outer(shares * (rate / max(1e-6, float(np.sqrt(shares @ shares)))), back)
    return QualityModel(vectors @ (out[1] - out[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> QualityModel:
    """Fit on a fixed pseudo-random sample of the labelled documents, whatever their length.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); null labels are left out. Of
    documents with several rows or labels each combination may be drawn.
    """
    drawn = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    order = [F.xxhash64("doc_id"), "doc_id", "text"]
    before = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(
        Window.partitionBy("quality").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").withColumn("before", before)
    sample = found.where(F.coalesce("before", F.lit(0)) < chars).orderBy(*order, "quality").limit(rows).toPandas()
    return train(sample["text"].tolist(), sample["quality"].astype(int).tolist())


def quality_score(docs: DataFrame, model: QualityModel, text: Column) -> Column:
    """The model's score of ``text``, a column of ``docs``; empty and null texts get the bias alone."""
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        found = [s for i in range(0, len(texts), 500) for s in shared.value.score(texts[i:i + 500])]
        return pd.Series(found, dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, model: QualityModel, least: float = KEEP_SCORE) -> DataFrame:
    """``docs`` without the documents that score below ``least``."""
    return docs.where(quality_score(docs, model, F.col("text")) >= least)
