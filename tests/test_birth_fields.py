"""Birth-date parsing and age bands on hand-built odd dates."""

from __future__ import annotations

from pyspark.sql import functions as F

from popreg.functions import birth
from popreg.operators import persons as P

DATES = [
    ("31/2/1949", "2", 1949, 60),     # impossible day still gives a year
    ("4//1983", "", 1983, 26),        # empty month token
    ("1970", None, None, None),       # no second part
    (None, None, None, None),
    ("1/1/ 1970", "1", None, None),   # a space is not a digit
    ("1/13/2010", "13", 2010, -1),    # future birth, month 13
    ("06/06/1330", "06", 1330, 679),  # zero-padded month, implausible year
    ("1/1/abc", "1", None, None),
    ("1/1/", "1", None, None),
    ("1/1/0001970", "1", 1970, 39),   # leading zeros are digits
    ("1/1/1234567890", "1", None, None),  # ten digits is too long
    ("1/1/1970/extra", "1", 1970, 39),
]


def test_birth_fields(spark):
    df = spark.createDataFrame([(i, d) for i, (d, *_) in enumerate(DATES)], "uid long, birth_date string")
    got = {r["uid"]: (r["birth_month"], r["birth_year"], r["age"]) for r in P.with_birth_fields(df).collect()}
    for i, (_, month, year, age) in enumerate(DATES):
        assert got[i] == (month, year, age), DATES[i]


def test_age_bands_and_order(spark):
    ages = [None, -3, 0, 18, 19, 28, 29, 38, 39, 48, 49, 59, 60, 61, 150, 700]
    want = ["others", "others", "0-18", "0-18", "19-28", "19-28", "29-38", "29-38", "39-48", "39-48",
            "49-59", "49-59", ">60", ">60", ">60", ">60"]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    rows = df.select(birth.age_band("age").alias("b")).withColumn("o", birth.age_band_order("b")).collect()
    assert [r["b"] for r in rows] == want
    order = {r["b"]: r["o"] for r in rows}
    assert [order[b] for b in ["0-18", "19-28", "29-38", "39-48", "49-59", ">60", "others"]] == list(range(1, 8))


def test_plausible_filter_keeps_negative_ages(spark):
    df = spark.createDataFrame([(1, "1/1/2010"), (2, "1/1/1858"), (3, "1/1/1859"), (4, None)],
                               "uid long, birth_date string")
    kept = P.filter_plausible_age(P.with_birth_fields(df)).select("uid").orderBy("uid").collect()
    assert [r.uid for r in kept] == [1, 3]


def test_keyed_split_is_repeatable_and_complete(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "uid")
    a = P.split_rows(df).collect()
    b = P.split_rows(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {s: sum(1 for r in a if r.split == s) for s in ("train", "valid", "test")}
    assert sum(counts.values()) == 5000
    assert 0.65 < counts["train"] / 5000 < 0.75 and 0.07 < counts["valid"] / 5000 < 0.13


def test_keyed_uniform_matches_python_md5(spark):
    import hashlib

    df = spark.createDataFrame([(10000001,), (42,)], "uid long")
    got = {r.uid: r.u for r in P.sample_rows(df, fraction=1.0).collect()}
    for uid, u in got.items():
        h = int(hashlib.md5(f"sample:2021:{uid}".encode()).hexdigest()[:8], 16)
        assert u == h / 2 ** 32
    assert P.sample_rows(df.filter(F.lit(False)), 0.5).count() == 0
