"""Distributed numbering and prefix scans against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from popreg.operators.ranking import dense_index, exclusive_prefix, top_k_per_group


def test_dense_index_numbers_in_order_across_partitions(spark):
    rnd = random.Random(3)
    rows = [(f"v{i:05d}", rnd.randint(1, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "value string, n long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = dense_index(df, [F.desc("n"), F.asc("value")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_idx = sorted(got, key=lambda r: r["idx"])
    assert [r["idx"] for r in by_idx] == list(range(len(rows)))
    assert [(r["value"], r["n"]) for r in by_idx] == want


def test_numbering_with_further_columns_and_separate_partitions(spark):
    from popreg.session import fresh_work_dir

    df = spark.range(60_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        path = fresh_work_dir(spark, "numbered")
        dense_index(df, [F.asc("key")]).write.parquet(path)
        assert df.orderBy("key").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = spark.read.parquet(path).orderBy("key").select("idx").collect()
    assert [r["idx"] for r in got] == list(range(60_000))


def test_exclusive_prefix_min_and_max(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, v long").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        lo = {r["t"]: r["m"] for r in exclusive_prefix(df, [F.asc("t")], "v", "m", "min").collect()}
        hi = {r["t"]: r["m"] for r in exclusive_prefix(df, [F.desc("t")], "v", "m", "max").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    vals = dict(rows)
    for t in range(3000):
        before = [vals[s] for s in range(t)]
        after = [vals[s] for s in range(t + 1, 3000)]
        assert lo[t] == (min(before) if before else None)
        assert hi[t] == (max(after) if after else None)


def test_top_k_per_group_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 2), ("g", None, 2), ("g", "c", 1), ("h", "z", 1)],
                               "g string, key string, n long")
    got = sorted((r["g"], r["rank"], r["key"]) for r in
                 top_k_per_group(df, ["g"], [F.desc("n"), F.asc_nulls_last("key")], 3).collect())
    assert got == [("g", 1, "a"), ("g", 2, "b"), ("g", 3, None), ("h", 1, "z")]
