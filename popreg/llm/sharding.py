"""Shards of nearly equal size from groups that must stay together.

Documents with equal texts form a group, which goes to one shard whole.  The
groups are dealt by Karmarkar-Karp differencing: every group starts as a
partition of its own with one filled and otherwise empty sets; then the two
partial partitions with the largest spread are combined, the largest set of
one with the smallest of the other, until one partition is left.

It runs in two levels, so that no task sees all groups.  First the groups of
each of many buckets are combined into one partial partition whose sets are
already nearly equal; then those few partitions - one per bucket - are
combined in the same way.  Sizes are in UTF-8 bytes of the text, plus one.

Defined results for odd input: a null text counts as empty, so its size is 1
and it is grouped with empty texts; repeated rows each get a slot; a group
larger than a fair share fills its shard alone as far as possible; further
columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.joins import join_spread
from popreg.session import materialise

SHARDS = 8
#: Documents to a bucket, about: one task combines the groups of one bucket.
BUCKET = 1 << 16
#: Slots are numbered in this many runs per shard.
_RUNS = 1 << 12


def differencing(partitions: Iterable[list[tuple[int, list]]]) -> list[tuple[int, list]]:
    """Combine partial partitions into one; each is a list of sets (size, members).

    Members are lists nested pairwise, so that joining two sets takes constant
    time; :func:`members` lists them.
    """
    heap = []
    for number, sets in enumerate(partitions):
        ordered = sorted(sets, key=lambda s: s[0])
        heap.append((ordered[0][0] - ordered[-1][0], number, ordered))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        joined = sorted(((x + y, [p, q] if p and q else p or q) for (x, p), (y, q) in zip(a, reversed(b))),
                        key=lambda s: s[0])
        heapq.heappush(heap, (joined[0][0] - joined[-1][0], number, joined))
        number += 1
    return heap[0][2] if heap else []


def members(nested: list) -> Iterator[object]:
    """The members of a set built by :func:`differencing`."""
    stack = [nested]
    while stack:
        for x in stack.pop():
            if isinstance(x, list):
                stack.append(x)
            else:
                yield x


def _alone(size: int, member: object, shards: int) -> list[tuple[int, list]]:
    return [(0, [])] * (shards - 1) + [(size, [member])]


def assign_shards(groups: DataFrame, shards: int = SHARDS, buckets: int = 1) -> DataFrame:
    """(key, shard) for groups (key: string, size: bigint), combined in ``buckets`` tasks and then as a whole."""
    spark = groups.sparkSession
    schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("part", T.IntegerType()),
                           T.StructField("key", T.StringType()), T.StructField("size", T.LongType())])

    def combine(bucket: pd.DataFrame) -> pd.DataFrame:
        ordered = bucket.sort_values("key")
        sets = differencing(_alone(s, k, shards) for k, s in zip(ordered["key"], ordered["size"].tolist()))
        size_of = dict(zip(ordered["key"], ordered["size"]))
        rows = [(bucket["bucket"].iloc[0], part, key, size_of[key])
                for part, (_, nested) in enumerate(sets) for key in members(nested)]
        return pd.DataFrame(rows, columns=schema.names)

    dealt = groups.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    parts = materialise(dealt.groupBy("bucket").applyInPandas(combine, schema), "shard-parts")
    # Bounded: one row per bucket and shard.
    sums = parts.groupBy("bucket", "part").agg(F.sum("size").alias("size")).orderBy("bucket", "part").collect()
    by_bucket: dict[int, dict[int, int]] = {}
    for bucket, part, size in sums:
        by_bucket.setdefault(bucket, {})[part] = size
    final = differencing([(own.get(p, 0), [(bucket, p)]) for p in range(shards)] for bucket, own in by_bucket.items())
    rows = [(bucket, part, shard) for shard, (_, nested) in enumerate(final) for bucket, part in members(nested)]
    places = spark.createDataFrame(rows, "bucket long, part int, shard int")
    return parts.join(F.broadcast(places), on=["bucket", "part"]).select("key", "shard")


def shard_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; slots count from 0 in each shard without gaps."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = materialise(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.sha2(content, 256).alias("key")), "shard-rows")
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    # The number of buckets follows from the documents alone, so the same documents always get the same shards.
    places = assign_shards(groups, shards, 1 + rows.count() // BUCKET)
    placed = materialise(join_spread(rows, places, "key", F.col("doc_id")).withColumn(
        "run", F.pmod(F.xxhash64("doc_id"), F.lit(_RUNS))), "shard-placed")
    # Bounded: one row per shard and run.
    counts = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "key")) - 1
    return (placed.withColumn("within", within).join(F.broadcast(offsets), on=["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot")))
