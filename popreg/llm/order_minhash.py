"""Order MinHash fingerprints: likeness of texts in the sense of edit distance.

Plain MinHash compares sets of k-mers and cannot see their order or number.
Here the i-th occurrence of a k-mer counts as an element of its own.  For
each of ``SKETCHES`` hash functions the ``TUPLE`` elements with the smallest
values are selected, put back in text order and hashed together.  Two texts
agree in a tuple only if they share those k-mers in the same order, so the
share of equal tuples falls as texts are edited, moved around or repeated.

A fingerprint is the tuples' 16-bit hashes as a hexadecimal string; equal
texts have equal fingerprints.  Defined results for odd input: a null text is
empty; the fingerprint of an empty text is all zeros; a text shorter than a
k-mer is one k-mer; likeness is 1 for equal fingerprints and is not below 0.

:func:`edit_response` shows what the fingerprints make of a known edit: it
replaces the second half of every document by text of the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.words import mix
from popreg.session import materialise

KMER = 8
TUPLE = 2
SKETCHES = 32
_FACTORS = np.random.default_rng(23).integers(1 << 30, 1 << 31, (SKETCHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 13


def _elements(text: str) -> np.ndarray:
    """A hash for each k-mer and its occurrence number, in text order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(codes) < KMER:
        codes = np.concatenate([codes, np.zeros(KMER - len(codes), np.uint64)])
    n = len(codes) - KMER + 1
    value = np.zeros(n, np.uint64)
    for i in range(KMER):
        value = value * _BASE + codes[i:i + n]
    value = mix(value)
    # One sort brings equal k-mers together in text order: positions take the lowest bits.
    bits = np.uint64(int(n).bit_length())
    place = np.arange(n, dtype=np.uint64)
    packed = np.sort(((value >> bits) << bits) | place)
    again = np.concatenate([[False], (packed[1:] >> bits) == (packed[:-1] >> bits)])
    if again.any():
        occurrence = place - np.maximum.accumulate(np.where(again, np.uint64(0), place))
        repeats = np.flatnonzero(again)
        at = (packed[repeats] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        value[at] = mix(value[at] + occurrence[repeats] * _BASE)
    return value


def fingerprint(text: str | None) -> str:
    """The fingerprint of one whole text."""
    if not text:
        return "0000" * SKETCHES
    value = _elements(text)
    short = (value >> np.uint64(32)).astype(np.uint32)
    best = np.zeros((SKETCHES, 0), np.int64)  # positions of the smallest elements so far
    for begin in range(0, len(value), _CHUNK):
        scores = short[begin:begin + _CHUNK] * _FACTORS
        own = []
        for _ in range(min(TUPLE, scores.shape[1])):
            at = scores.argmin(axis=1)
            own.append(at + begin)
            scores[np.arange(SKETCHES), at] = np.uint32(2**32 - 1)
        best = np.concatenate([best, np.stack(own, axis=1)], axis=1)
        if best.shape[1] > TUPLE:
            order = np.argsort(short[best] * _FACTORS, axis=1, kind="stable")[:, :TUPLE]
            best = np.take_along_axis(best, order, axis=1)
    best.sort(axis=1)
    hashes = np.zeros(SKETCHES, np.uint64)
    for column in value[best].T:
        hashes = mix(hashes * _BASE + column)
    return (hashes >> np.uint64(48)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of equal tuples, corrected for those that agree by chance."""
    equal = np.count_nonzero(np.frombuffer(bytes.fromhex(a), ">u2") == np.frombuffer(bytes.fromhex(b), ">u2"))
    return max(0.0, (equal / SKETCHES - 2.0 ** -16) / (1 - 2.0 ** -16))


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text of a column."""
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(fingerprint, na_action=None).astype(object)
    return F.pandas_udf(of, T.StringType())(text)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _response(doc_id: object, text: str, own: str, following: str, its: str) -> tuple:
    changed = edited(text, following)
    after = fingerprint(changed)
    return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), own, after,
            float(likeness(own, after)), float(likeness(own, its)))


def edit_response(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness.

    The edited text ends with the start of the next document in descending
    order of ``doc_id`` (null last, ties by text; the first follows the
    last).  Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited text), near_next
    (to the next document).

    One range shuffle puts neighbours side by side.  Only the first and the
    last document of each partition are matched afterwards.
    """
    result = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()), T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()), T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType())])
    edge = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("first_text", T.StringType()),
                         T.StructField("last_text", T.StringType())])
    names = [*result.names, *edge.names]

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for part in parts:
            rows = []
            ids = part["doc_id"].astype(object).where(part["doc_id"].notna(), None)
            for i, t in zip(ids, part["text"]):
                now = (i, t or "", fingerprint(t))
                if last is not None:
                    rows.append((*_response(*last, *now[1:]), None, None, None))
                first, last = first or now, now
            yield pd.DataFrame(rows, columns=names, dtype=object)
        if last is not None:
            ends = (last[0], len(last[1]), None, last[2], None, None, None,
                    TaskContext.get().partitionId(), first[1], last[1])
            yield pd.DataFrame([ends], columns=names, dtype=object)

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = [F.desc_nulls_last("doc_id"), F.asc("text")]
    found = materialise(ordered.repartitionByRange(F.desc_nulls_last("doc_id")).sortWithinPartitions(*order)
                        .mapInPandas(scan, T.StructType([*result, *edge])), "edit-response")
    ends = found.filter(F.col("part").isNotNull())
    # One small number per partition decides which partition follows which.
    by_part = Window.orderBy("part")
    follows = ends.select("part").withColumn("next_part", F.coalesce(
        F.lead("part").over(by_part), F.min("part").over(Window.partitionBy(F.lit(1)))))
    heads = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    pairs = ends.join(follows, on="part").join(heads, on="next_part").select("doc_id", "last_text", "following")

    def close(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids = part["doc_id"].astype(object).where(part["doc_id"].notna(), None)
            yield pd.DataFrame([_response(i, t, fingerprint(t), f, fingerprint(f))
                                for i, t, f in zip(ids, part["last_text"], part["following"])],
                               columns=result.names, dtype=object)

    return found.filter(F.col("part").isNull()).select(*result.names).unionByName(pairs.mapInPandas(close, result))
