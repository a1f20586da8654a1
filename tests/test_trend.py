"""Trend fits against MLlib's elastic net and NumPy's least squares."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from popreg.operators.trend import elastic_net_line, least_squares_by_group


def test_elastic_net_matches_mllib(spark):
    years = list(range(1950, 2000))
    births = [int(200 + 3.5 * (y - 1950) + ((y * 7919) % 23) - 11) for y in years]
    df = spark.createDataFrame(list(zip(years, births)), "birth_year int, births long")
    slope, intercept = elastic_net_line(df, "birth_year", "births")
    feats = VectorAssembler(inputCols=["birth_year"], outputCol="features").transform(df)
    ml = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, labelCol="births").fit(feats)
    assert math.isclose(slope, ml.coefficients[0], rel_tol=1e-9)
    assert math.isclose(intercept, ml.intercept, rel_tol=1e-9)


def test_least_squares_by_group_matches_polyfit(spark):
    pts = [("g", x, 2.0 * x + 1 + (x % 3) * 0.1) for x in range(10)] + [("one", 5, 3.0), ("one", 5, 4.0)]
    df = spark.createDataFrame(pts, "grp string, x long, y double")
    got = {r["grp"]: r for r in least_squares_by_group(df, ["grp"], "x", "y").collect()}
    xs = [p[1] for p in pts if p[0] == "g"]
    ys = [p[2] for p in pts if p[0] == "g"]
    slope, intercept = np.polyfit(xs, ys, 1)
    assert math.isclose(got["g"]["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["g"]["intercept"], intercept, rel_tol=1e-9)
    assert got["one"]["slope"] is None and got["one"]["intercept"] is None and got["one"]["n"] == 2
