"""Chi-square from cell counts against MLlib and the full-table formula."""

from __future__ import annotations

import math

from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest

from popreg.operators.chisquare import chi_square_independence

CELLS = [("a", "x", 30), ("a", "y", 5), ("b", "x", 10), ("b", "z", 8), ("c", "y", 12), ("c", "z", 1),
         ("c", None, 4)]


def test_matches_full_table_and_mllib(spark):
    df = spark.createDataFrame(CELLS, "a string, b string, n long")
    got = chi_square_independence(df, "a", "b").collect()[0]
    rows = sorted({a for a, _, _ in CELLS})
    cols = sorted({b for _, b, _ in CELLS}, key=lambda v: (v is None, v or ""))
    obs = {(a, b): n for a, b, n in CELLS}
    total = sum(obs.values())
    rt = {a: sum(n for (x, _), n in obs.items() if x == a) for a in rows}
    ct = {b: sum(n for (_, y), n in obs.items() if y == b) for b in cols}
    stat = sum((obs.get((a, b), 0) - rt[a] * ct[b] / total) ** 2 / (rt[a] * ct[b] / total) for a in rows for b in cols)
    assert got["n"] == total and got["dof"] == (len(rows) - 1) * (len(cols) - 1)
    assert math.isclose(got["statistic"], stat, rel_tol=1e-12)
    # MLlib's test on one row per person gives the same statistic and p-value.
    code_a = {a: float(i) for i, a in enumerate(rows)}
    code_b = {b: float(i) for i, b in enumerate(cols)}
    people = [(code_a[a], Vectors.dense([code_b[b]])) for a, b, n in CELLS for _ in range(n)]
    ml = ChiSquareTest.test(spark.createDataFrame(people, ["label", "features"]), "features", "label").collect()[0]
    assert math.isclose(got["statistic"], ml.statistics[0], rel_tol=1e-9)
    assert math.isclose(got["p_value"], ml.pValues[0], rel_tol=1e-9, abs_tol=1e-15)


def test_single_row_has_p_one(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 4)], "a string, b string, n long")
    got = chi_square_independence(df, "a", "b").collect()[0]
    assert got["dof"] == 0 and got["p_value"] == 1.0 and got["statistic"] == 0.0
