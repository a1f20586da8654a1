"""Record linkage, the migration chain and the sketches against exact computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from popreg.functions import birth
from popreg.operators import linkage
from popreg.plans import census, statistics
from popreg.sources import read_table
from tests.conftest import scale_dir


def _union_find(pairs_by_key):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in pairs_by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(set)
    for x in list(parent):
        comps[find(x)].add(x)
    return {x: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for x in c}


def test_chain_of_links_is_one_cluster(spark):
    df = spark.createDataFrame([(1, "k1"), (2, "k1"), (2, "k2"), (3, "k2"), (4, "k3"), (5, "k4"), (5, "k3"),
                                (6, "k9")], "id long, key string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in
           linkage.clusters(linkage.memberships(df, "id", {"k": F.col("key")})).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_linked_clusters_match_union_find(spark, data):
    rows = read_table(spark, scale_dir(data), "citizens").select(
        "uid", "national_id", "first_name", "last_name", "birth_date", "mother_first", "father_first").distinct()
    keys = defaultdict(set)
    for r in rows.toLocalIterator():
        if r["national_id"] is not None:
            keys[("n", r["national_id"])].add(r["uid"])
        name = (r["first_name"], r["last_name"], r["birth_date"], r["mother_first"], r["father_first"])
        if all(v is not None for v in name):
            keys[("p",) + name].add(r["uid"])
    want = _union_find(keys)
    got = {r["uid"]: (r["cluster_id"], r["cluster_size"])
           for r in statistics.linked_record_clusters(spark, scale_dir(data)).collect()}
    assert got == want


def test_stationary_shares_match_power_iteration(spark):
    flows = census.migration_flows(spark, scale_dir("sf0.01")).filter(
        F.col("reg_city").isNotNull() & F.col("address_city").isNotNull()).collect()
    cities = sorted({r["reg_city"] for r in flows} | {r["address_city"] for r in flows})
    ix = {c: i for i, c in enumerate(cities)}
    m = np.zeros((len(cities), len(cities)))
    for r in flows:
        m[ix[r["reg_city"]], ix[r["address_city"]]] += r["n"]
    out = m.sum(axis=1)
    x = out / out.sum()
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), np.eye(len(cities)))
    for _ in range(1000):
        nxt = x @ p
        done = np.max(np.abs(nxt - x)) < 1e-12
        x = nxt
        if done:
            break
    got = {r["city"]: r for r in statistics.migration_stationary_shares(spark, scale_dir("sf0.01")).collect()}
    assert set(got) == set(cities)
    for c in cities:
        assert math.isclose(got[c]["stationary_share"], x[ix[c]], abs_tol=1e-9)
    assert math.isclose(sum(r["initial_share"] for r in got.values()), 1.0, rel_tol=1e-9)
    assert math.isclose(sum(r["stationary_share"] for r in got.values()), 1.0, rel_tol=1e-9)


def _ages(spark, directory):
    df = read_table(spark, directory, "citizens").select("uid", "reg_city", "birth_date").distinct()
    df = df.withColumn("age", birth.age("birth_date")).filter(F.col("age") <= 150)
    return [(r["reg_city"], r["age"]) for r in df.collect()]


def _rank_ok(values, v, target, tol):
    s = sorted(values)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return ranks and any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_sketches_within_stated_error(spark, data):
    directory = scale_dir(data)
    ages = _ages(spark, directory)
    all_ages = [a for _, a in ages]
    for r in statistics.approx_age_quantiles(spark, directory).collect():
        assert _rank_ok(all_ages, r["approx_age"], math.ceil(r["q"] * len(all_ages)), 0.005 * len(all_ages))
    by_city = defaultdict(list)
    for c, a in ages:
        by_city[c].append(a)
    for r in statistics.approx_median_age_by_city(spark, directory).collect():
        vals = by_city[r["reg_city"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["approx_median_age"], math.ceil(len(vals) / 2), 0.01 * len(vals))
    exact = {r["reg_city"]: r["distinct_surnames"]
             for r in census.surname_diversity_by_city(spark, directory).collect()}
    est = {r["reg_city"]: r["approx_distinct"]
           for r in statistics.approx_distinct_surnames_by_city(spark, directory).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[c] - exact[c]) / exact[c] if exact[c] else est[c] for c in exact]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    people = read_table(spark, directory, "citizens").select("uid", "last_name").distinct().collect()
    counts = Counter(r["last_name"] for r in people if r["last_name"] is not None)
    total = sum(counts.values())
    top = {r["last_name"]: r["approx_n"] for r in statistics.approx_top_surnames(spark, directory).collect()}
    for name, n in counts.items():
        if n >= 0.005 * total:
            assert name in top and abs(top[name] - n) <= 0.1 * n
        if n < 0.0025 * total:
            assert name not in top


def test_long_chain_converges_to_its_minimum(spark):
    # A chain 0-1-2-...-199 linked pairwise through keys, ids shuffled.
    import random

    ids = list(range(200))
    random.Random(11).shuffle(ids)
    rows = [(ids[i], f"k{i}") for i in range(199)] + [(ids[i + 1], f"k{i}") for i in range(199)]
    df = spark.createDataFrame(rows, "id long, key string")
    comp = linkage.connected_components(df)
    got = {r["id"]: r["component"] for r in comp.collect()}
    assert set(got) == set(range(200)) and set(got.values()) == {0}
