"""Naive Bayes on aggregated counts against Spark MLlib and a brute-force scorer."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from popreg.operators import naive_bayes as nb


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    feats = ["A", "B", "C", "D", "E", ""]
    labels = ["x", "y", "z", "w"]
    out = []
    for i in range(n):
        f = rnd.choice(feats[: rnd.randint(2, 6)])
        lab = labels[(feats.index(f) + rnd.randint(0, 2)) % 4] if rnd.random() < 0.8 else rnd.choice(labels)
        split = "train" if rnd.random() < 0.7 else rnd.choice(["valid", "test"])
        out.append((i, f, lab, split))
    # A label that only occurs outside training, and a feature value seen only in test.
    out.append((n, "A", "only_test", "test"))
    out.append((n + 1, "ZZ", "x", "test"))
    return out


@pytest.fixture(scope="module")
def fitted(spark):
    rows = spark.createDataFrame(_rows(), "uid long, f string, lab string, split string")
    counts = nb.aggregate_rows(rows, "f", "lab")
    model = nb.fit(counts, "f", "lab", k=3)
    return rows, counts, model


def test_parameters_match_mllib(spark, fitted):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import OneHotEncoder

    rows, _, model = fitted
    # Placeholders keep MLlib's encoder away from the empty category name.
    data = rows.withColumn("f2", F.when(F.col("f") == "", "<empty>").otherwise(F.col("f")))
    vocab = {r["value"]: r["idx"] for r in model.features.collect()}
    lab_idx = {r["value"]: r["idx"] for r in model.labels.collect()}
    coded = data.withColumn("fi", F.create_map(*[x for k, v in vocab.items() for x in (F.lit(k), F.lit(float(v)))])
                            [F.col("f")]).withColumn(
        "li", F.create_map(*[x for k, v in lab_idx.items() for x in (F.lit(k), F.lit(float(v)))])[F.col("lab")])
    enc = OneHotEncoder(inputCols=["fi"], outputCols=["features"], dropLast=True).fit(coded)
    train = enc.transform(coded).filter(F.col("split") == "train")
    ml = NaiveBayes(modelType="multinomial", smoothing=1.0, labelCol="li").fit(train)
    ours = {(r["label_idx"], r["slot"]): r["log_prob"] for r in nb.parameters(model).collect()}
    present = sorted({r["label_idx"] for r in model.classes.collect()})
    pi = ml.pi.toArray()
    theta = ml.theta.toArray()
    # MLlib numbers the classes present in training 0..C-1 in label order.
    for row, c in enumerate(present):
        assert math.isclose(ours[(c, -1)], pi[row], rel_tol=1e-12)
        for j in range(model.n_slots):
            assert math.isclose(ours[(c, j)], theta[row][j], rel_tol=1e-12)


def _brute_force(spark, model, feature_value):
    classes = model.classes.collect()
    cells = {(r["label_idx"], r["slot"]): r["n_cj"] for r in model.cells.collect()}
    vocab = {r["value"]: r["idx"] for r in model.features.collect()}
    j = vocab[feature_value]
    d = model.n_slots
    scores = []
    for c in classes:
        if j == d:
            s = c["prior"]
        else:
            s = c["prior"] * (cells.get((c["label_idx"], j), 0) + 1.0) / (c["t_c"] + d)
        scores.append((s, c["label_idx"], c["label"]))
    total = sum(s for s, _, _ in scores)
    ranked = sorted(scores, key=lambda e: (-e[0], e[1]))
    return [lab for _, _, lab in ranked], ranked[0][0] / total


def test_rankings_match_brute_force(spark, fitted):
    _, _, model = fitted
    got = {r["value"]: ([e["label"] for e in r["ranked"]], r["ranked"][0]["score"] / r["norm"])
           for r in nb.value_rankings(model).collect()}
    for value, (labels, prob) in got.items():
        want_labels, want_prob = _brute_force(spark, model, value)
        assert labels == want_labels[: model.k]
        assert math.isclose(prob, want_prob, rel_tol=1e-12)


def test_evaluation_counts_hits(spark, fitted):
    rows, counts, model = fitted
    res = {(r["split"], r["k"]): r for r in nb.evaluate(model, counts, [("test", [1, 2, 3])]).collect()}
    ranked = {r["value"]: [e["label"] for e in r["ranked"]] for r in nb.value_rankings(model).collect()}
    test = [r for r in rows.collect() if r["split"] == "test"]
    for k in (1, 2, 3):
        hits = sum(1 for r in test if r["lab"] in ranked[r["f"]][:k])
        assert res[("test", k)]["hits"] == hits
        assert res[("test", k)]["n"] == len(test)
    assert res[("test", 1)]["hits"] <= res[("test", 2)]["hits"] <= res[("test", 3)]["hits"]
    # The label never seen in training is never predicted.
    scored = nb.predict(model, rows.filter(F.col("split") == "test"))
    assert Counter(r["prediction"] for r in scored.collect())["only_test"] == 0


def test_saved_model_scores_the_same(spark, fitted, tmp_path):
    rows, counts, model = fitted
    nb.save(model, str(tmp_path / "model"))
    again = nb.load(spark, str(tmp_path / "model"))
    spec = [("valid", [1]), ("test", [1, 2, 3])]
    a = sorted(tuple(r) for r in nb.evaluate(model, counts, spec).collect())
    b = sorted(tuple(r) for r in nb.evaluate(again, counts, spec).collect())
    assert a == b


def test_single_feature_value_scores_by_prior(spark):
    rows = spark.createDataFrame([(i, "only", "x" if i % 3 else "y", "train" if i < 20 else "test")
                                  for i in range(30)], "uid long, f string, lab string, split string")
    counts = nb.aggregate_rows(rows, "f", "lab")
    model = nb.fit(counts, "f", "lab", k=2)
    assert model.n_slots == 0
    ranked = nb.rankings(model).collect()[0]
    assert [e["label"] for e in ranked["ranked"]] == ["x", "y"]
    res = {r["k"]: r["hits"] for r in nb.evaluate(model, counts, [("test", [1, 2])]).collect()}
    assert res[2] == 10 and res[1] == sum(1 for i in range(20, 30) if i % 3)
