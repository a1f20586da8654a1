"""Operators that compare documents, on small corpora with known duplicates."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from popreg.llm import sharding, simhash
from popreg.operators.linkage import components_of_edges


def test_fingerprint_by_definition():
    text = "One two\tTHREE four four four"
    w = ["one", "two", "three", "four", "four", "four"]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(b" \n") == simhash.fingerprint(None) == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_linked_fingerprints_equal_brute_force(spark, distance):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(40)}
    centre = r.getrandbits(64)
    for _ in range(150):  # one crowded neighbourhood, beyond the size whose pairs are listed
        v = centre
        for _ in range(r.choice([1, 1, 2, 4])):
            v ^= 1 << r.randrange(64)
        values.add(v)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    root = {s: s for s in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in signed:
        for b in signed:
            if a < b and (signed[a] ^ signed[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    edges = simhash.linked_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), distance)
    got = {r.id: r.component for r in components_of_edges(edges).collect()}
    assert {s: got.get(s, s) for s in signed} == {s: find(s) for s in signed}


def shingles(line):
    return {line[i:i + 5] for i in range(len(line) - 4)}


def sentence_runs(text):
    """(words, start, end) of every run of a text whose sentences have at most 15 words, by definition."""
    places = [(m.start(), m.end()) for m in re.finditer(r"[a-z0-9]+", text.lower())]
    cuts = [k for k in range(len(places)) if not k or re.search(r"[.!?]\s|\n", text[places[k - 1][1]:places[k][0]])]
    cuts.append(len(places))
    found = set()
    for a in cuts:
        found |= {(a, min(b for b in cuts if b >= a + 20))} if a + 20 <= len(places) else set()
        found |= {(max(b for b in cuts if b <= a - 20), a)} if a >= 20 else set()
    starts = [s for s, _ in places] + [len(text)]
    return [(tuple(text.lower()[s:e] for s, e in places[a:b]), starts[a], starts[b]) for a, b in sorted(found)]


def test_differencing_balances_and_keeps_all():
    sizes = [8, 7, 6, 5, 4]
    sets = sharding.differencing([(0, []), (s, [i])] for i, s in enumerate(sizes))
    assert sorted(s for s, _ in sets) == [14, 16]
    assert sorted(i for _, nested in sets for i in sharding.members(nested)) == [0, 1, 2, 3, 4]
