"""I-Match fingerprints: hashes of a document's terms of middling frequency."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms in the lexicon occur in at least and at most these shares of the documents.
LEAST_SHARE = 0.002
MOST_SHARE = 0.05
# One lexicon subset for each entry: it keeps one in so many terms. Sparse subsets suit long
# documents, dense ones short documents.
SUBSETS = (3,) * 6 + (20,) * 12 + (64,) * 12 + (200,) * 10


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-case runs of letters and digits in a text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


@dataclass
class Lexicon:
    """Hashes of the terms that fingerprints are made of."""

    terms: list[int]

    def holds(self, term: Column) -> Column:
        """Whether a term's hash is in the lexicon, looked up in as many slots as there are terms."""
        slots: list[list[int]] = [[] for _ in self.terms or [0]]
        for t in self.terms:
            slots[t % len(slots)].append(t)
        table = F.from_json(F.lit(json.dumps(slots)), "array<array<bigint>>")  # folded to a constant
        return F.exists(F.get(table, F.pmod(term, F.lit(len(slots))).cast("int")), lambda t: t == term)


def build_lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Lexicon:
    """The lexicon of ``docs`` (``text``): terms by document frequency over all rows.

    All terms between the bounds are kept and reach Spark's driver. The lower bound limits their
    number whatever the corpus size, to the mean number of terms in a document divided by
    ``least``. Null texts count as documents without terms.
    """
    n = docs.count()
    terms = (docs.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(max(2.0, least * n), max(2.0, most * n))))
    return Lexicon(sorted(r["term"] for r in terms.select("term").collect()))


def with_fingerprint(df: DataFrame, text: str, name: str, lexicon: Lexicon) -> DataFrame:
    """``df`` with the I-Match fingerprint of column ``text`` as column ``name``.

    The document's terms that are in the lexicon are sorted, and each random subset of the
    lexicon gives eight hex digits: a hash of those of its terms that the document has, or
    ``-`` if there are none. The parts are joined by dots. A document without a term in any
    subset has one part, a hash of all its terms, so it matches only texts of the same terms.
    """
    raw, known = f"__{name}_terms", f"__{name}_known"
    found = df.withColumn(raw, term_hashes(F.col(text))).withColumn(
        known, F.array_sort(F.filter(raw, lexicon.holds)))

    def part(number: int, rate: int) -> Column:
        own = F.filter(known, lambda t: F.pmod(F.xxhash64(t, F.lit(number)), F.lit(rate)) == 0)
        return F.xxhash64(own)

    empty = F.xxhash64(F.array().cast("array<bigint>"))
    parts = F.transform(F.array(*[part(k, r) for k, r in enumerate(SUBSETS)]),
                        lambda h: F.when(h == empty, F.lit("-")).otherwise(_digits(h)))
    whole = _digits(F.xxhash64(F.array_sort(raw)))
    blank = ".".join("-" for _ in SUBSETS)
    return (found.withColumn(name, F.concat_ws(".", parts))
            .withColumn(name, F.when(F.col(name) == blank, whole).otherwise(F.col(name))).drop(raw, known))


def _digits(h: Column) -> Column:
    return F.lower(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts of two fingerprints, among the parts that are not empty in both."""
    pairs = F.filter(F.arrays_zip(F.split(a, r"\.").alias("a"), F.split(b, r"\.").alias("b")),
                     lambda p: (p["a"] != "-") | (p["b"] != "-"))
    same = F.size(F.filter(pairs, lambda p: p["a"].eqNullSafe(p["b"])))
    return F.when(a == b, 1.0).otherwise(F.coalesce(same / F.nullif(F.size(pairs), F.lit(0)), F.lit(0.0)))
