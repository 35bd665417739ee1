"""The corpus operators applied to whole tables; each job takes ``(spark, folder of the tables)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import (
    chat_tree,
    decontamination,
    language,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    term_fingerprint,
    url_filter,
)
from spikewatch.llm.tables import read
from spikewatch.operators.ranges import in_ranges, with_running
from spikewatch.sources.storage import stored

# Hosts and paths with a fixed verdict; the longest fitting rule decides.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Weights of the sources in the document mix, by turns in the order of their names.
SOURCE_WEIGHTS = (3, 1, 2)


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontamination.contaminated_pairs(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Turn and loss-text digests of every conversation, read back from its token tree."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    back = chat_tree.read_conversations(chat_tree.format_conversations(messages, ranks), ranks)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards that are narrow in language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    for name in ("lang", "source"):
        docs = stored(sharding.with_rank(docs, name, f"{name}_rank"), "ranked-documents")
    placed = sharding.shard_by_curve(
        docs, [F.col("lang_rank"), F.col("source_rank"), F.col("size")], ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of one document in five are held out."""
    docs = read(spark, tables_dir, "documents")
    model = quality.fit(docs, read(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                         quality.quality_score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one document in four is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.fit(docs.where(~held_out), language.load_pieces(vocabulary("piece_bpe_32k.model")))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the smallest doc_id it is linked to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def compare_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``edits`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, the doc_id of an unrelated
    document; the lexicon comes from ``docs``. ``near_edited`` should be high, ``near_next`` low.
    """
    lexicon = term_fingerprint.build_lexicon(docs)
    marked = edits.select("doc_id", "next_id", "text", "edited", F.length("text").cast("long").alias("n_chars"),
                          F.sha2("edited", 256).alias("edited_sha256"))
    for text, name in (("text", "fingerprint"), ("edited", "edited_fingerprint")):
        marked = term_fingerprint.with_fingerprint(marked, text, name, lexicon)
    marked = stored(marked.drop("text", "edited"), "edits")
    others = (marked.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint")))
    return marked.join(others, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        term_fingerprint.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        term_fingerprint.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    packed = packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != secret_scan.MODEL_KIND)
    return found.select("doc_id", *map(number, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES, vocabulary("word_bpe_49k.json"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix one and a half times the corpus."""
    docs = read(spark, tables_dir, "documents")
    sources = docs.select("source").distinct().select(
        "source", F.col("source").isNull().alias("unnamed"), F.lit(0).alias("all"), F.lit(1).alias("one"))
    order = ["unnamed", "source"]
    numbered = with_running(in_ranges(sources, order, "source-names"), "all", order, ["one"])
    weights = numbered.select("source", F.get(F.lit(list(SOURCE_WEIGHTS)), F.expr(
        f"int(one_before % {len(SOURCE_WEIGHTS)})")).alias("weight"))
    plan = mixing.plan_mix(docs, weights, share=1.5)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
