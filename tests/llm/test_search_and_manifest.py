"""Ranked search, vector search and the Merkle manifest against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from popreg.llm import merkle, ranked_search, vector_search

DOCS = "doc_id long, source string, text string, item string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def texts(seed, count):
    r = random.Random(seed)
    words = ["alpha", "Beta", "GAMMA", "delta7", "épée", "Épée", "東京", "x", "İz", "omega", "rare1", "rare2"]
    weights = [20, 15, 10, 8, 5, 4, 4, 3, 2, 2, 1, 1]
    return ["".join(w + r.choice([" ", "-", "\n", "_", "..."]) for w in r.choices(words, weights, k=r.randrange(1, 60)))
            for _ in range(count)]


def ranked_by_definition(docs, items, k=10):
    found = {i: Counter(TERM.findall((t or "").translate(SMALL))) for i, t in docs}
    number = sum(bool(c) for c in found.values())
    length = sum(c.total() for c in found.values())
    rows = set()
    for item, text in items:
        total = Counter()
        for term, times in Counter(TERM.findall((text or "").translate(SMALL))).items():
            holding = [i for i, c in found.items() if term in c]
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * len(holding) + 1)))
            for i in holding:
                m = 100 - 75 + 75 * found[i].total() * number // length
                tf = found[i][term]
                total[i] += times * weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in total.items() if s > 0)[:k]
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


def test_ranked_search_equals_brute_force(spark):
    docs = list(enumerate(texts(1, 150)))
    docs += [(200 + i, docs[3][1]) for i in range(40)]  # a group of copies, larger than the result
    docs += [(900, None), (901, ""), (902, " .-_"), (903, "alpha " * 50_000)]
    items = [(i, t) for i, t in enumerate(texts(2, 20))] + [(50, None), (51, "unheard words"), (52, docs[3][1])]
    frame = spark.createDataFrame([(i, "s", t, "clash", 0) for i, t in docs], DOCS).repartition(7)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {tuple(r) for r in ranked_search.search(frame, benchmark).collect()}
    assert got == ranked_by_definition(docs, items)
    assert ranked_search.search(frame.limit(0), benchmark).count() == 0
    assert ranked_search.search(frame, benchmark.limit(0)).count() == 0


def test_item_blocks_and_text_ids_do_not_change_the_ranking(spark, monkeypatch):
    docs, items = list(enumerate(texts(3, 60))), list(enumerate(texts(4, 9)))
    named = spark.createDataFrame([(f"d{i:03}", t) for i, t in docs] + [(None, "")], "name string, body string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 500)
    got = {(r.item_id, r.rank, int(r.doc_id[1:]), r.score)
           for r in ranked_search.search(named, benchmark, doc_id="name", text="body").collect()}
    assert got == ranked_by_definition(docs, items)


def test_sums_beyond_the_exact_range_of_doubles_are_cut():
    r = np.random.default_rng(5)
    corpus = ranked_search.Corpus(10 ** 9, 10 ** 12, {b"t%d" % i: 1 + i for i in range(40)})
    items = [[b"t%d" % i for i in range(40) for _ in range(int(r.integers(1, 60_000)))]]
    tile, = ranked_search.item_tiles(items, corpus)
    assert len(tile.cuts) > 2
    table = r.integers(0, ranked_search.TOP_IMPACT, (5, len(tile.columns))).astype(float)
    want = [sum(int(w) * int(x) for w, x in zip(tile.weights[0], row)) for row in table]
    assert ranked_search.scores(tile, table)[0].tolist() == want


def nearest_by_definition(vectors, asked, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    rows = set()
    for q in asked:
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                      if i != q and len(v) == len(whole[q]))[:k]
        rows |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("spread", [0.1, 0.5, 40.0])  # up to ranges that the cells only approximate
def test_vector_search_equals_brute_force(spark, spread):
    r = np.random.default_rng(7)
    vectors = [(i, r.normal(0, spread, 6).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[20][1]) for i in range(60)]  # equal vectors, more than a result holds
    vectors += [(500 + i, [0.0] * 6) for i in range(5)] + [(600 + i, [1.0, 2.0]) for i in range(3)] + [(700, [])]
    bad = [(800, None), (820, [None] * 6), (840, [float("nan")] * 6), (860, [float("inf")] * 6), (880, [1e30] * 6)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors + bad + vectors[:2]],
                                  "vec_id long, embedding array<double>, score int")
    got = vector_search.search(frame, F.col("vec_id") % 20 == 0, k=8).collect()
    want = nearest_by_definition(vectors, [i for i, _ in vectors if i % 20 == 0], 8)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert vector_search.search(frame.limit(0), F.lit(True)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_definition(nodes):
    """(root, siblings left and right of each leaf by level)."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            run = nodes[start:start + 16]
            for slot in range(len(run)):
                for leaf in under[start + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        under = [[leaf for part in under[s:s + 16] for leaf in part] for s in runs]
        nodes = [sha(*nodes[s:s + 16]) for s in runs]
    return nodes[0], paths


def test_manifest_equals_a_tree_built_by_hand(spark):
    sizes = {None: 3, "": 1, "a": 17, "b": 300, "é": 16, "Z": 2} | {f"s{i}": 1 for i in range(20)}
    rows = [(s, f"Text {n} of {s}") for s, n in sizes.items() for n in range(n)]
    rows = [(i, s, None if i % 50 == 7 else t * (20_000 if i == 30 else 1)) for i, (s, t) in enumerate(rows)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], DOCS).repartition(5)

    def leaf(i, source, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)])

    altered = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    found = merkle.manifest(docs, ["doc_id", "source", "text"], received={"text": altered}).collect()
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_by_definition([leaf(*r) for r in rows if r[1] == s]) for s in groups]
    root, tops = tree_by_definition([t[0] for t in trees])
    want = set()
    for source, (subroot, paths), top in zip(groups, trees, tops):
        for (i, _, text), path in zip([r for r in rows if r[1] == source], paths):
            node = leaf(i, source, text.upper() if text and i % 3 == 0 else text)
            for left, right in path + top:
                node = sha(left, node, right)
            proof = sha(*[left + right for left, right in path + top])
            want.add((i, leaf(i, source, text), subroot, root, proof, node, node == root))
    assert len(found) == len(rows) and {tuple(r) for r in found} == want


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "a", "", 0)] * 2 + [(None, None, None, "", 0)], DOCS)
    found = merkle.manifest(docs, ["doc_id", "text"]).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    one, = merkle.manifest(docs.filter("doc_id is null"), ["doc_id", "text"]).collect()
    assert one.leaf == one.subroot == one.root == sha("-", "-") and one.proof_sha256 == sha()
    assert merkle.manifest(docs.limit(0), ["doc_id"]).count() == 0
