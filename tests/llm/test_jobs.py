"""The corpus jobs on small tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from popreg.llm import main_text, queries, secrets, sharding
from popreg.session import materialise

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_groups_of_many_buckets_are_balanced(spark):
    r = random.Random(43)
    sizes = {f"k{i}": r.randint(1, 2000) for i in range(900)}
    groups = spark.createDataFrame(list(sizes.items()), "key string, size long")
    placed = dict(sharding.assign_shards(groups, 8, buckets=5).collect())
    assert set(placed) == set(sizes)
    total = [sum(sizes[k] for k, s in placed.items() if s == shard) for shard in range(8)]
    assert max(total) - min(total) <= 20


def test_long_texts_reach_python_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 9_000, 1, 1).select(F.repeat(F.lit("x"), 2_000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = [r.size for r in materialise(texts.mapInArrow(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) >= 18_000_000 and max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
