"""Finding secrets by patterns, and by character Markov models of random strings and identifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: pattern, its group for the value, and the shortest value. ``access`` and ``hex`` take
# whole runs, so a length inside the pattern finds the same matches as one checked afterwards.
PATTERNS = {
    "assign": (_ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MODEL_KIND = "random"
# Strings that the models judge: at least this long, with letters and digits.
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
_IDENTIFIER = r"(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]{5,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Log-likelihood ratio for each character from which a string counts as random.
LEAST_RATIO = 0.5
_SMOOTHING = 0.5
_BACKOFF = 5.0
TRAINING_STRINGS = 50_000
MASK = "[secret]"

_SPANS = "array<struct<start:int,place:int,end:int,kind:string,value:string>>"


def pattern_spans(text: Column, kind: str, place: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches whose ``group`` has ``least`` characters or more.

    ``start`` and ``end`` count code points, end exclusive. The pieces between matches and the
    matches themselves, laid end to end, give the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        end = first + F.length(piece["match"])
        span = F.struct(first.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(
            state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    pieces = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(none)


def rule_spans(text: Column) -> Column:
    """Spans of all fixed patterns."""
    return F.concat(*[pattern_spans(text, kind, place, *rule) for place, (kind, rule) in enumerate(PATTERNS.items())])


def labelled_strings(docs: DataFrame, most: int = TRAINING_STRINGS) -> DataFrame:
    """``value, secret``: examples for the models, drawn from the documents themselves.

    Values that the fixed patterns find are secrets, identifiers beside them are not. Up to
    ``most`` distinct strings of each sort are taken, in hash order.
    """
    text = F.coalesce("text", F.lit(""))
    secrets = docs.select(F.explode(rule_spans(text)).alias("s")).select(F.col("s.value").alias("value"))
    names = docs.select(F.explode(F.regexp_extract_all(text, F.lit(_IDENTIFIER), F.lit(0))).alias("value"))

    def drawn(strings: DataFrame, secret: bool) -> DataFrame:
        lowest = F.min_by("value", F.xxhash64("value"))
        return strings.groupBy(F.pmod(F.xxhash64("value"), F.lit(most))).agg(lowest.alias("value")).select("value", F.lit(secret).alias("secret"))

    return drawn(secrets, True).unionByName(drawn(names, False))


def train(samples: DataFrame) -> list[float]:
    """Log ratio of every character pair, ``ALPHABET`` by ``ALPHABET``, from ``value, secret`` rows.

    Each model is a first-order Markov chain. The chain of random strings is mixed with a
    uniform one, as a secret may use any characters. Without samples both chains are uniform.
    """
    n = len(ALPHABET)
    pairs = samples.select("secret", F.explode(F.when(F.length("value") > 1, F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2))))).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.where(
        F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").count().collect()}
    def chain(secret: bool) -> list[float]:
        """Chances of each pair's second character after its first; rare firsts lean on overall counts."""
        overall = {b: sum(counts.get((secret, a + b), 0) for a in ALPHABET) + _SMOOTHING for b in ALPHABET}
        total = sum(overall.values())
        after = {a: sum(counts.get((secret, a + b), 0) for b in ALPHABET) for a in ALPHABET}
        return [(counts.get((secret, a + b), 0) + _BACKOFF * overall[b] / total) / (after[a] + _BACKOFF)
                for a in ALPHABET for b in ALPHABET]

    return [math.log((random + 1 / n) / 2 / name) for random, name in zip(chain(True), chain(False), strict=True)]


def randomness(value: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    ratios, n = F.lit(table), len(ALPHABET)

    def place(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1

    total = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                        lambda s, i: s + F.get(ratios, place(i) * n + place(i + 1)))
    return total / (F.length(value) - 1)


def find_secrets(docs: DataFrame, table: list[float], name: str = "spans",
                 least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with a column ``name``: ``start, place, end, kind, value`` of every secret, by start.

    All fixed patterns' matches are there, in the order of ``PATTERNS`` where they start
    together; the models add strings of kind ``random`` that overlap none of them. Null and
    empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("__rules", rule_spans(text)).withColumn(
        "__strings", pattern_spans(text, MODEL_KIND, len(PATTERNS), _CANDIDATE))
    new = F.filter("__strings", lambda s: ~F.exists("__rules", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"]))
                   & (randomness(s["value"], table) >= least_ratio))
    return rows.withColumn(name, F.array_sort(F.concat("__rules", new))).drop("__rules", "__strings")


def mask_secrets(docs: DataFrame, table: list[float], mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by one mask.

    ``n_chars``, where there is such a column, is counted anew for changed texts. No row goes.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        pieces = F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(gap, F.lit(mask)))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), pieces.alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring("text", state["at"] + 1, F.length("text")))

    changed = F.size("__spans") > 0
    found = find_secrets(docs, table, "__spans").withColumn(
        "__text", F.when(changed, F.aggregate("__spans", start, step, rest)).otherwise(F.col("text")))
    new = {"text": F.col("__text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("__text").cast("long")).otherwise(F.col("n_chars"))
    return found.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
