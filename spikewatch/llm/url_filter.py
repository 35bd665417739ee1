"""Judging urls by rules, and by naive Bayes over the words of host and path."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.sources.storage import stored


ALLOW, BLOCK = "allow", "block"
# Words that mark a page's text as unwanted; the classifier learns which urls such pages have.
SEED_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "jackpot", "loans", "payday", "pills",
              "poker", "porn", "replica", "slots", "spam", "viagra", "warez", "xxx")
SMOOTHING = 1.0
_NUMBER, _OTHER = "#", "?"
_WORD_END = "</w>"
_LONGEST_WORD = 20
_LETTER_COST = 16.0
_RUNS = re.compile(r"[a-z]+|[0-9]+|[^\W\d_a-z]+")
_CACHED_HOSTS = 100_000


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``(verdict, "host/path")`` that fits, as a struct ``rule, verdict``, else null.

    A rule fits its host and all subdomains if the path starts with the rule's path. Of
    rules of one length the first listed wins.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def load_words(path: str) -> dict[str, float]:
    """Costs (negative log probabilities) of the whole words in a public tokenizer's vocabulary.

    Merges are listed from frequent to rare, so a word's place stands for its rank.
    """
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    words = sorted((i, w) for t, i in vocabulary.items()
                   if t.endswith(_WORD_END) and (w := t.removesuffix(_WORD_END)).isascii() and w.isalpha())
    scale = math.log(sum(1 / r for r in range(1, len(words) + 1)))
    return {w: math.log(r) + scale for r, (_, w) in enumerate(words, 1) if len(w) > 1 or w in "ai"}


@dataclass
class Segmenter:
    """Splits names into words by the cheapest path through a unigram model."""

    costs: dict[str, float]
    _hosts: dict[str, list[str]] = field(default_factory=dict)

    def split(self, run: str) -> list[str]:
        """Words of a run of letters (Viterbi); letters that fit no word are ``?``."""
        best, back = [0.0], [0]
        for j in range(1, len(run) + 1):
            options = [(best[i] + self.costs.get(run[i:j], _LETTER_COST if j - i == 1 else math.inf), i)
                       for i in range(max(0, j - _LONGEST_WORD), j)]
            cost, i = min(options)
            best.append(cost)
            back.append(i)
        words, j = [], len(run)
        while j:
            word = run[back[j]:j]
            words.append(word if word in self.costs else _OTHER)
            j = back[j]
        return words[::-1]

    def tokens(self, text: str) -> list[str]:
        """Words of a host or path; numbers become one token, other scripts another."""
        if (known := self._hosts.get(text)) is None:
            if len(self._hosts) > _CACHED_HOSTS:
                self._hosts.clear()
            known = self._hosts[text] = [t for run in _RUNS.findall(text.lower()) for t in (
                self.split(run) if run.isascii() and run.isalpha() else [_NUMBER if run.isdecimal() else _OTHER])]
        return known


def url_tokens(spark: SparkSession, segmenter: Segmenter, host: Column, path: Column) -> Column:
    """Struct ``host_words, path_words`` of segmented names."""
    shared = spark.sparkContext.broadcast(segmenter)

    @F.pandas_udf("host_words array<string>, path_words array<string>")
    def split(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"host_words": [shared.value.tokens(h) for h in hosts],
                             "path_words": [shared.value.tokens(p) for p in paths]})

    return split(host, path)


def names_seed(html: Column, seeds: Sequence[str] = SEED_WORDS) -> Column:
    """Whether the visible text of a page has one of the words; false for null."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return F.coalesce(text.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, seeds))})\b"), F.lit(False))


def fit_bayes(pages: DataFrame) -> tuple[dict[str, float], float, float]:
    """Token log-odds, log-odds of an unseen token, and prior log-odds of an unwanted page.

    ``pages`` has ``words`` (an array) and ``unwanted``. Counts cover every page, are aggregated
    before they are shuffled, and number at most the dictionary's words.
    """
    marked = pages.select("words", F.col("unwanted").cast("int").alias("bad"))
    bad_pages, all_pages = marked.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count(F.lit(1))).first()
    counts = (marked.select("bad", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect())
    size = len(counts) + 1
    bad = sum(r["bad"] for r in counts) + SMOOTHING * size
    good = sum(r["n"] - r["bad"] for r in counts) + SMOOTHING * size
    unseen = math.log(good / bad)
    odds = {r["word"]: math.log((r["bad"] + SMOOTHING) / (r["n"] - r["bad"] + SMOOTHING)) + unseen for r in counts}
    return odds, unseen, math.log((bad_pages + SMOOTHING) / (all_pages - bad_pages + SMOOTHING))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], words_path: str,
               seeds: Sequence[str] = SEED_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict, unwanted`` for every row of ``pages`` (``page_id, url, html``).

    The longest fitting rule decides; without one, pages that naive Bayes finds more likely
    unwanted than wanted are blocked. ``unwanted`` is that probability. It is learned from pages
    whose text names one of ``seeds``, so words of their urls count, listed or not. Null urls and those
    without ``://`` have no words and are judged by the prior. Repeated rows are kept and
    other columns ignored.
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          names_seed(F.col("html"), seeds).alias("unwanted"))
    split = url_tokens(spark, Segmenter(load_words(words_path)), F.col("host"), F.col("path"))
    # Names are split and texts searched once; what follows reads the result.
    worded = stored(parsed.withColumn("split", split).select(
        "page_id", "host", "path", "unwanted", F.concat("split.host_words", "split.path_words").alias("words")), "url-words")
    odds, unseen, prior = fit_bayes(worded)
    shared = spark.sparkContext.broadcast(odds)

    @F.pandas_udf("double")
    def probability(words: pd.Series) -> pd.Series:
        logits = [prior + sum(shared.value.get(w, unseen) for w in ws) for ws in words]
        return pd.Series([1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in logits], dtype="float64")

    judged = worded.select("page_id", "host", "path", probability("words").alias("unwanted"),
                           matching_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    own = F.when(F.col("unwanted") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), "unwanted")
