"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A document's fingerprint has a bit set where more than half of its word
shingles' XXH64 values have it set.  Documents are linked when their
fingerprints differ in at most ``max_distance`` bits, and linked documents
form components.

Pairs are found by the pigeonring principle.  A fingerprint is a ring of 16
segments.  If two fingerprints differ in at most d bits, then from some
segment on, every chain of l consecutive segments differs in at most l*d/16
bits.  For the first segments that budget is below one, so they must be
equal: fingerprints are grouped by these segments, once from every start.
Within a group the longer chains are held to their budgets before the full
Hamming distance is taken.

Copies share one fingerprint and are compared once.  A group of more than
``PAIRS_UP_TO`` different fingerprints is linked without listing its pairs:
two fingerprints are within distance 2 exactly if some value lies within one
bit of both, so linking each to the values around it gives the same
components.

Defined results for odd input: a null text, or one without words, has
fingerprint 0 and is linked like any other; a text with fewer words than a
shingle is one shingle; repeated rows each get a result row; further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.joins import join_spread, keep_ids
from popreg.operators.linkage import components_of_edges
from popreg.session import materialise

WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SEGMENTS = 16
PAIRS_UP_TO = 64
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(parts)) - 1
    spans = zip(starts[:len(parts) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    counts, total = np.zeros(64, np.int64), len(parts) - last
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, total)
    for i in range(0, total, _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's bits are those of a signed bigint."""
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(np.array([fingerprint(t, words) for t in part], np.uint64).view(np.int64))

    hashed = F.pandas_udf(of, T.LongType())(F.col(text).cast("binary"))
    return docs.select(F.col(doc_id).alias("doc_id"), hashed.alias("fingerprint"))


def _rotated(value: Column, segments: Column) -> Column:
    bits = segments * F.lit(64 // SEGMENTS)
    return F.call_function("shiftleft", value, bits).bitwiseOR(
        F.when(bits == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", value, F.lit(64) - bits)))


def _within_budgets(difference: Column, max_distance: int) -> Column:
    """Every chain from the first segment on differs in no more bits than its share."""
    ok = F.bit_count(difference) <= max_distance
    for length in range(SEGMENTS - 1, 0, -1):
        chain = F.shiftrightunsigned(difference, 64 - length * 64 // SEGMENTS)
        ok = (F.bit_count(chain) <= length * max_distance // SEGMENTS) & ok
    return ok


def _around(value: Column, max_distance: int) -> Column:
    """Values such that two fingerprints share one exactly if they are within ``max_distance`` (1 or 2)."""
    flips = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    if max_distance == 1:
        return F.array(*[F.struct(F.lit(i).alias("bit"), value.bitwiseOR(f).alias("value"))
                         for i, f in enumerate(flips)])
    return F.array(*[F.struct(F.lit(0).alias("bit"), v.alias("value"))
                     for v in [value, *[value.bitwiseXOR(f) for f in flips]]])


def linked_fingerprints(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (hi, lo) that connect the different values of column ``fingerprint`` within ``max_distance``."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    equal = -(-SEGMENTS // max_distance) - 1
    starts = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start")
    turned = _rotated(F.col("fingerprint"), F.col("start"))
    prefix = F.shiftrightunsigned(turned, 64 - equal * 64 // SEGMENTS)
    dealt = values.select("fingerprint", starts).select(
        F.shiftleft(prefix, 4).bitwiseOR(F.col("start").cast("long")).alias("chain"), "fingerprint")
    groups = materialise(dealt.groupBy("chain").agg(
        F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
        .filter("n > 1"), "simhash-groups")
    members = materialise(dealt.join(groups.filter("n > 2").select("chain", "n"), on="chain"), "simhash-members")
    few = members.filter(F.col("n") <= PAIRS_UP_TO).select("chain", "fingerprint")
    pairs = (few.select("chain", F.col("fingerprint").alias("lo"))
             .join(few.select("chain", F.col("fingerprint").alias("hi")), on="chain").filter("lo < hi")
             .unionByName(groups.filter("n = 2").select("chain", "lo", "hi")))
    start = F.col("chain").bitwiseAND(F.lit(SEGMENTS - 1)).cast("int")
    difference = _rotated(F.col("lo").bitwiseXOR(F.col("hi")), start)
    near = pairs.withColumn("difference", difference).filter(_within_budgets(F.col("difference"), max_distance))
    many = members.filter(F.col("n") > PAIRS_UP_TO).select("fingerprint").distinct()
    around = many.select("fingerprint", F.explode(_around(F.col("fingerprint"), max_distance)).alias("shared"))
    # A shared value has at most 65 fingerprints around it.
    lows = around.groupBy("shared").agg(F.min("fingerprint").alias("lo"), F.collect_set("fingerprint").alias("all"))
    stars = lows.select("lo", F.explode("all").alias("hi")).filter("lo < hi")
    return near.select("hi", "lo").unionByName(stars.select("hi", "lo")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the
    document's own included.
    """
    marked = materialise(fingerprints(docs, doc_id, text, words), "simhash-fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = components_of_edges(linked_fingerprints(values.select("fingerprint"), max_distance))
    root = F.coalesce(F.col("component"), F.col("fingerprint"))
    placed = values.join(parts.withColumnRenamed("id", "fingerprint"), on="fingerprint", how="left").select(
        "fingerprint", root.alias("root"), "first_id")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    table = placed.select("fingerprint", "root").join(smallest, on="root").select("fingerprint", "component_id")
    return join_spread(marked, table, "fingerprint", F.col("doc_id")).select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, with all their columns, that have the smallest id of their component."""
    found = near_duplicates(docs, doc_id, text, words, max_distance)
    ids = found.select(F.col("component_id").alias(doc_id)).distinct()
    return keep_ids(docs, ids, doc_id)
