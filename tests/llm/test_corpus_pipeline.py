"""The whole chain on small made-up tables, odd rows included."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from spikewatch.llm import quality
from spikewatch.llm.tables import BATCH_ROWS, in_small_batches

WORDS = "lorem ipsum dolor sit amet consectetur elit sed tempor magna aliqua minim veniam quis nostrud".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randint(0, 60)) + "." * (r.random() < 0.1) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch_dir):
    good = {i: prose(i, 120) for i in range(60)}
    poor = {i: " ".join(["buy!!! now$$$ click<<"] * 30) + f" {i}" for i in range(100, 130)}
    leak = prose(999, 40)
    odd = {200: None, 201: "", 202: " \n ", 203: good[3], 204: good[3] + " end", 205: f"{prose(205, 50)} {leak} {prose(206, 50)}",
           206: prose(207, 60) + " password=Zx81kkqPw0", 207: prose(208, 9000)}
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else "s", None if t is None else len(t))
            for i, t in {**good, **poor, **odd}.items()]
    rows += [rows[5], rows[5], (None, prose(300, 50), "xx", "s", 1), (None, None, None, None, None)]  # repeated and unnamed rows
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1) for i in range(0, 60, 2)] + [(i, 0) for i in range(100, 130, 2)] + [(3, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_chain_keeps_clean_documents_and_only_those(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        result.write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
        kept[name] = Counter(r["doc_id"] for r in docs.collect())
    clean = set(range(60))
    assert clean <= set(kept["quality classifier"]) and not set(range(100, 130)) & set(kept["quality classifier"])
    single = kept["near duplicates"]
    assert clean <= set(single) and max(single.values()) == 1 and not {203, 204} & set(single)
    assert 205 in single and 205 not in kept["benchmark decontamination"] and clean <= set(kept["benchmark decontamination"])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert "Zx81kkqPw0" not in texts[206] and texts[7] == prose(7, 120)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(texts)


def test_chain_on_no_documents(spark, folder, scratch_dir):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_long_documents_teach_the_classifier(spark):
    texts = [(i, f"{'good' if i % 2 else 'poor'} {prose(i, 3000)}") for i in range(8)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    model = quality.fit(docs, labels, chars=10_000)  # less than one document has
    assert abs(model.bias) < 1 and model.bucket_logits.any()


def test_features_and_scores_equal_a_plain_loop():
    texts = ["one two two one", "ä", "", None, prose(1, 50)]
    model = quality.train([prose(i, 30) + " x" * (i % 2) for i in range(20)], [i % 2 for i in range(20)])
    for text, score in zip(texts, model.score(texts), strict=True):
        words, total = (text or "").split(), Counter()
        for w in words:
            grams = [int(b) for b in quality.bucket_of(quality.subword_hashes([w]))[0]]
            marked = f"<{w}>"
            assert len(grams) == 1 + sum(max(0, len(marked) - n + 1) for n in quality.GRAM_SIZES if n < len(marked))
            for g in grams:
                total[g] += 1 / len(grams)
        for a, b in zip(words, words[1:], strict=False):
            pair = quality.pair_hashes(quality.np.array([quality.subword_hashes([x])[0, 0] for x in (a, b)]))
            total[int(quality.bucket_of(pair)[0])] += 1
        n = max(1, 2 * len(words) - 1)
        ids, shares = quality.features(text)
        assert dict(zip(ids.tolist(), shares.tolist(), strict=True)) == pytest.approx({k: v / n for k, v in total.items()})
        logit = model.bias + sum(v / n * float(model.bucket_logits[k]) for k, v in total.items())
        assert score == pytest.approx(1 / (1 + quality.np.exp(-logit)), abs=1e-6)


def test_texts_go_to_python_in_small_batches(spark):
    in_small_batches(spark.range(1))
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) == BATCH_ROWS
    assert os.path.exists(corpus_pipeline.__file__)
