"""Dataset manifest, conversation trie and source mix against plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spikewatch.llm import merkle, mixing, prefix_trie

DOCS = "doc_id long, source string, lang string, n_chars long, text string, key string, place long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# manifest

def plain_tree(digests):
    """Top of a tree, and the siblings (left, right) on the way up from every leaf."""
    steps, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        tops, above = [], []
        for i in range(0, len(digests), 3):
            run = digests[i:i + 3]
            for j in range(len(run)):
                for leaf in owners[i + j]:
                    steps[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            tops.append(sha("".join(run)))
            above.append(sum(owners[i:i + 3], []))
        digests, owners = tops, above
    return digests[0], steps


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 4, "": 1, "a": 30, "b": 27, "é": 2, "c": 10}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 101, source, None if n % 5 else "xx", n, None if n % 9 == 0 else f"t{n}\nü", "k", 1))
    changed = {r[0] for r in rows[::4]}
    copy = [(*r[:4], "other" if r[0] in changed else r[4], *r[5:]) for r in rows if r[0] != rows[2][0]]
    found = merkle.verify_copy(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(copy, DOCS))
    got = {r["doc_id"]: r for r in found.collect()}
    tops = []
    for source in [None, "", "a", "b", "c", "é"]:
        tops.append(plain_tree([plain_leaf(r) for r in sorted(x for x in rows if x[1] == source)])[0])
    root, above = plain_tree(tops)
    assert len(got) == len(rows)
    for source, top, rest in zip([None, "", "a", "b", "c", "é"], tops, above, strict=True):
        mine = sorted((x for x in rows if x[1] == source), key=lambda r: r[0])
        for row, steps in zip(mine, plain_tree([plain_leaf(r) for r in mine])[1], strict=True):
            r = got[row[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (plain_leaf(row), top, root)
            assert r["proof_sha256"] == sha("".join(a + b for a, b in steps + rest))
            assert r["verified"] == (row[0] not in changed and row[0] != rows[2][0])
            assert (r["folded_root"] is None) == (row[0] == rows[2][0])


def test_manifest_of_odd_tables(spark):
    one = spark.createDataFrame([(None, None, None, None, None, None, None)], DOCS)
    row = merkle.verify_copy(one, one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("-----") and row["verified"]
    assert row["proof_sha256"] == sha("")
    assert merkle.verify_copy(one.limit(0), one).collect() == []
    repeated = one.unionByName(one).unionByName(one)
    assert [r["verified"] for r in merkle.verify_copy(repeated, one).collect()] == [True] * 3


# conversation trie; all turns are made up for the test

def plain_trie(talks):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        same = members[node]
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = sum(saved[k] for k in below[node]) + ((len(same) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(same) if len(talks[c]) == len(node))
        out.add((min(same), len(node), min(members[node[:-1]]) if node else None, len(same), len(below[node]),
                 leaves[node], saved[node], sha(ends)))
    return out


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_equals_plain_prefixes(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(prefix_trie, "_ID_STRETCH", 5)
    r = random.Random(8)
    talks = {c: [(r.choice(["user", ""]), r.choice(["a", "bé🙂", ""])) for _ in range(r.randint(1, 9))] for c in range(-3, 60)}
    talks |= {c: talks[1] for c in range(100, 130)} | {c: [*talks[2], ("user", f"{c}")] for c in range(200, 210)}
    talks[300] = [("user", str(i)) for i in range(50)]
    rows = [(c, None if i == 0 else i, a or None, b or None, "x") for c, turns in talks.items() for i, (a, b) in enumerate(turns)]
    messages = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")],
                                     "conv_id long, turn long, role string, text string, depth string").repartition(4)
    silent = spark.createDataFrame([(-9,), (7,), (None,)], "conv_id long")
    got = [tuple(x) for x in prefix_trie.prefix_trie(messages, silent).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks | {-9: []})


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).collect() == []
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(none, spark.range(2).select(F.col("id").alias("conv_id"))).collect()] == [
        (0, 0, None, 2, 0, 1, 0)]


# source mix

def mix_rows(seed=1):
    r = random.Random(seed)
    sizes = {"a": 400, "b": 300, "tiny": 3, None: 200, "": 100}
    rows = [(s, " ".join(["w"] * min(900, int(r.paretovariate(0.9) * 5)))) for s, n in sizes.items() for _ in range(n)]
    return [(i, s, t, "x", 5) for i, (s, t) in enumerate(rows)] + [(None, "a", None, "x", 5), (-1, "a", "", "x", 5)]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(mix_rows(), "doc_id long, source string, text string, key string, part long").repartition(6)
    weights = {"a": 1.0, "b": 4.0, "tiny": 50.0, None: 1.0}
    plan = mixing.plan_mix(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), share=1.2)
    rows = plan.collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 2 for r in rows)
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert target[""] == 0 and target["tiny"] == 2 * size["tiny"]
    assert sum(target.values()) == pytest.approx(1.2 * sum(size.values()))
    free = [s for s in ("a", "b", None) if target[s] < 2 * size[s]]
    assert free and len({round(target[s] / weights[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 0.02 * max(target[s], 1) for s in target)
    again = mixing.plan_mix(docs.repartition(3), spark.createDataFrame(list(weights.items()), "source string, weight double"), share=1.2)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    copies = {r["doc_id"]: r["copies"] for r in rows if r["doc_id"] is not None and r["copies"]}
    mixed = mixing.mixed(docs, plan)
    assert mixed.columns == docs.columns and Counter(r["doc_id"] for r in mixed.collect()) == copies


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame(mix_rows()[:5], "doc_id long, source string, text string, key string, part long")
    none = spark.createDataFrame([], "source string, weight double")
    assert {r["copies"] for r in mixing.plan_mix(docs, none).collect()} == {0}
    assert mixing.plan_mix(docs.limit(0), none).collect() == []
    empty = docs.withColumn("text", F.lit(None).cast("string"))
    assert {r["size"] for r in mixing.plan_mix(empty, docs.select("source", F.lit(1).alias("weight"))).collect()} == {0}
