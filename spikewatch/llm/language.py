"""Language identification from piece probabilities summed over all segmentations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import in_small_batches
from spikewatch.sources.storage import stored

# Piece probabilities are fitted on at most this many whole documents of each language.
TRAINING_ROWS = 400
ROUNDS = 3
UNKNOWN = "und"
_SMOOTHING = 0.1
_RARE = 1e-7
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CACHED_LETTERS = 2_000_000
_LETTERS_AT_ONCE = 200_000
_SPACE = "▁"
_WORDS = re.compile(r"[^\W\d_]+")


def load_pieces(path: str) -> frozenset[str]:
    """Pieces of a public sentencepiece vocabulary that consist of letters, lower-cased."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return frozenset(p for p in pieces if p.removeprefix(_SPACE).isalpha())


def words_of(text: str | None) -> Counter:
    """Lower-case letter runs with their counts."""
    return Counter(_WORDS.findall((text or "").lower()))


class PieceTable:
    """Finds the pieces of many words at once, by a rolling hash of their letters."""

    def __init__(self, pieces: frozenset[str]) -> None:
        self.pieces = sorted(pieces)
        self.missing, self.letter = len(self.pieces), len(self.pieces) + 1  # rows for what is no piece
        self._longest = max(map(len, self.pieces), default=1)
        hashes = np.array([self._hashes(np.array([[*map(ord, p)]], np.uint64))[0, -1] for p in self.pieces], np.uint64)
        self._order = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._order]

    @staticmethod
    def _hashes(letters: np.ndarray) -> np.ndarray:
        """Hash of each row's first 0, 1, 2, ... letters."""
        sums = np.zeros((letters.shape[0], letters.shape[1] + 1), np.uint64)
        for j in range(letters.shape[1]):
            sums[:, j + 1] = sums[:, j] * _BASE + letters[:, j] + np.uint64(1)
        return sums

    def _rows(self, hashes: np.ndarray, otherwise: int) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of ``hashes``, and which columns hold a piece at all."""
        if not self.pieces:
            return np.full(hashes.shape, otherwise, np.int32), np.zeros(hashes.shape[1], bool)
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        found = self._sorted[at] == hashes
        return np.where(found, self._order[at], np.int32(otherwise)), found.any(axis=0)

    def spans(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """``start, end, table rows`` of every stretch that is a piece in one of ``words``,
        which are all of one length; by rising end. Single letters always count."""
        n = len(words[0]) + 1
        letters = np.array([_SPACE + w for w in words], f"<U{n}").view(np.uint32).reshape(-1, n)
        sums = self._hashes(letters.astype(np.uint64))
        longest, by_size = min(self._longest, n), []
        powers = np.cumprod(np.full(longest, _BASE), dtype=np.uint64)
        for size in range(1, longest + 1):
            hashes = sums[:, size:] - sums[:, :-size] * powers[size - 1]
            by_size.append(self._rows(hashes, self.letter if size == 1 else self.missing))
        for end in range(1, n + 1):
            for size, (rows, known) in enumerate(by_size[:end], 1):
                if size == 1 or known[end - size]:
                    yield end - size, end, rows[:, end - size]


def _by_length(words: Iterable[str]) -> Iterator[list[str]]:
    """Words in groups of one length, of a bounded number of letters unless a word alone has more."""
    groups: dict[int, list[str]] = defaultdict(list)
    for w in words:
        groups[len(w)].append(w)
    for length, group in groups.items():
        step = max(1, _LETTERS_AT_ONCE // length)
        yield from (group[i:i + step] for i in range(0, len(group), step))


def expected_pieces(words: dict[str, int], table: PieceTable, logs: np.ndarray) -> np.ndarray:
    """How often each piece is expected in counted ``words``, over all segmentations.

    ``logs`` holds the log probability of each table row. All sums are of logarithms, so words
    may have any length.
    """
    expected = np.zeros(len(logs))
    for group in _by_length(words):
        counts, end = np.array([words[w] for w in group], float), len(group[0]) + 1
        spans = list(table.spans(group))
        forward, backward = np.full((2, end + 1, len(group)), -np.inf)
        forward[0] = backward[end] = 0.0
        for i, j, rows in spans:
            forward[j] = np.logaddexp(forward[j], forward[i] + logs[rows])
        for i, j, rows in reversed(spans):
            backward[i] = np.logaddexp(backward[i], logs[rows] + backward[j])
        for i, j, rows in spans:
            share = np.exp(forward[i] + logs[rows] + backward[j] - forward[end])
            expected += np.bincount(rows, counts * share, len(logs))
    return expected


def _log_chances(expected: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities from expected counts of the pieces, with the rows for what is no piece."""
    smooth = expected + _SMOOTHING
    return np.r_[np.log(smooth / max(_SMOOTHING, smooth.sum())), -np.inf, np.log(_RARE)]


@dataclass
class LanguageModel:
    """Log probabilities of the pieces of one vocabulary, a column for each language."""

    languages: list[str]
    table: PieceTable
    logs: np.ndarray
    _words: dict[str, np.ndarray] = field(default_factory=dict)
    _letters: int = 0

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Log probability of words of one length in each language, summed over segmentations."""
        end = len(words[0]) + 1
        forward = np.full((end + 1, len(words), len(self.languages)), -np.inf)
        forward[0] = 0.0
        for i, j, rows in self.table.spans(words):
            forward[j] = np.logaddexp(forward[j], forward[i] + self.logs[rows])
        return forward[end].copy()

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share of the probability.

        Shares are the geometric mean over words, so they do not reach one merely because a
        text is long. Ties go to the first language by name. Texts without letters are
        ``und`` with score zero, and so is every text if no language was learned.
        """
        counted = [words_of(t) for t in texts]
        if self._letters > _CACHED_LETTERS:
            self._words.clear()
            self._letters = 0
        for group in _by_length({w for c in counted for w in c}.difference(self._words)):
            self._words.update(zip(group, self.log_likelihoods(group), strict=True))
            self._letters += len(group) * len(group[0])
        return [self._best(c) for c in counted]

    def _best(self, counts: Counter) -> tuple[str, float]:
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        n = np.fromiter(counts.values(), float, len(counts))
        mean = n @ np.array([self._words[w] for w in counts]) / n.sum()
        share = np.exp(mean - mean.max())
        best = int(np.argmax(mean))
        return self.languages[best], float(share[best] / share.sum())


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` over the whole texts of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = words_of(text)
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    found = in_small_batches(docs).select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected_by_language(words: DataFrame, table: PieceTable, logs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Expected piece counts of each language; the words stay in Spark's tasks."""
    shared = words.sparkSession.sparkContext.broadcast((table, logs))

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, logs = shared.value
        sums = {k: np.zeros(len(v)) for k, v in logs.items()}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                sums[lang] += expected_pieces(dict(zip(part["word"], part["n"], strict=True)), table, logs[lang])
        for lang, expected in sums.items():
            piece = np.flatnonzero(expected[:table.missing])
            yield pd.DataFrame({"lang": lang, "piece": piece, "n": expected[piece]})

    found = (words.mapInPandas(expect, "lang string, piece int, n double")
             .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    out = {k: np.zeros(table.missing) for k in logs}
    for lang, part in found.groupby("lang"):
        out[lang][part["piece"]] = part["n"]
    return out


def fit(docs: DataFrame, pieces: frozenset[str], rows: int = TRAINING_ROWS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit by expectation maximisation on a fixed pseudo-random sample of each non-null ``lang``.

    Only ``lang``, ``text`` and, to draw the sample, a hash of the text are used. The drawn
    texts are read whole, whatever their length. They and their words stay in Spark's tasks;
    its driver gets one number for each piece and language. Languages whose texts have no
    letter are not learned.
    """
    usable = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("lang", "text", F.xxhash64("text").alias("h")))
    # The lowest hash of each of ``rows`` classes: pre-aggregated, and repeated texts count once.
    drawn = usable.groupBy("lang", F.pmod("h", F.lit(rows))).agg(F.min("h").alias("h")).select("lang", "h")
    sample = usable.join(F.broadcast(drawn), ["lang", "h"]).dropDuplicates(["lang", "h"])
    words = stored(count_words(sample), "language-words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    table = PieceTable(pieces)
    logs = {k: _log_chances(np.zeros(table.missing)) for k in languages}
    for _ in range(rounds if languages else 0):
        logs = {k: _log_chances(v) for k, v in _expected_by_language(words, table, logs).items()}
    return LanguageModel(languages, table, np.stack([logs[k] for k in languages], axis=1)
                         if languages else np.empty((table.missing + 2, 0)))


def language_of(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """``lang_pred, score`` of ``text``, a column of ``docs``.

    Texts that are null or have no letter give ``und`` with score zero.
    """
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [f for i in range(0, len(texts), 500) for f in shared.value.predict(texts[i:i + 500])]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
