"""Fuzzy line deduplication: one line stays of all that are nearly the same.

Lines are compared as sets of character shingles: every run of ``SHINGLE``
characters, white space included, so lines of all scripts are compared alike.
The steps:

1. MinHash signatures: a line's shingle hashes lie on a circle, and each of
   ``BANDS * ROWS`` fixed points takes the next one.  A line that occurs many times
   in a task is reduced to one signature before the shuffle.
2. Banding: lines that agree in all ``ROWS`` values of a band are candidates.
   With a similarity of 0.8 a pair is missed less than once in a thousand.
   Candidates go if a sketch of ``SKETCH`` bits proves that too many shingles differ, or, as
   long lines fill the sketch, if their signatures differ in more than ``DIFFERING`` values;
   of similar ones the latter happens to less than one pair in 100,000.
3. Verification by the Jaccard similarity of the whole sets.  Each line is
   first compared with the smallest line id of each of its band values, which
   connects most lines of a large group; then all pairs of candidates that are not
   connected yet are compared, in blocks of ``BLOCK`` lines.
4. Connected components of the verified links (Large-Star / Small-Star).

Of each component the first occurrence in order of (doc_id, line) stays.

Defined results for odd input: a null text stays null; lines of fewer than
``LEAST_CHARS`` characters, blank ones included, are never removed; white
space around a line is ignored; rows with the same id count as one document;
further columns are kept, but one with the name of the count of removed lines
is replaced by it; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popreg.operators.linkage import components_of_edges
from popreg.session import discard, materialise

SIMILARITY = 0.8
LEAST_CHARS = 20
BANDS, ROWS = 14, 4
SHINGLE = 5
#: Lines of a band value that one group of a join compares with all its others.
BLOCK = 4096
#: Signature values in which candidates may differ; compared by four bits each.
DIFFERING = 24
#: Places of a line's sketch, each odd or even by the number of shingles that fall on it.
SKETCH = 512
#: Characters whose shingles are hashed and sorted together.
TOGETHER = 1 << 17
#: Tables of at most this many small rows are sent to every task instead of shuffling the texts to them.
BROADCAST_ROWS = 1_000_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                    np.uint64)
#: Where on the circle of 32-bit hashes each signature value is looked up.
_POINTS = np.random.default_rng(5).integers(0, 1 << 32, BANDS * ROWS, np.uint64)
_CODES = [f"c{i}" for i in range(ROWS)]
_SKETCHES = [f"s{i}" for i in range(SKETCH // 64)]
_BANDS = [f"b{i}" for i in range(BANDS // 2)]
_SIGNED = ["line_id", "n", *_BANDS, *_CODES, *_SKETCHES]


def _shingles(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(max(len(line) - SHINGLE + 1, 1))}


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, place, line, line_id) for every line that is long enough."""
    split = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("place", "raw"))
    edged = [at(F.lit(c)) for c in " \t\r" for at in (F.col("raw").startswith, F.col("raw").endswith)]
    # Trimming walks through the whole line, so only lines that need it are trimmed.
    trimmed = F.when(reduce(Column.__or__, edged), F.btrim("raw", F.lit(" \t\r"))).otherwise(F.col("raw"))
    line = split.select("doc_id", "place", trimmed.alias("line"))
    return line.filter(F.length("line") >= LEAST_CHARS).withColumn("line_id", F.xxhash64("line"))


def _sized(table: DataFrame) -> DataFrame:
    """Broadcast a written table if its row count is small; else Spark shuffles both sides."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _sign(points: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of ``_SIGNED`` after the id, for lines that stand one after another in ``points``."""
    n_lines, mixed = len(offsets) - 1, np.zeros(len(points) - SHINGLE + 1, np.uint64)
    for place, factor in enumerate(_FACTORS):
        mixed += points[place:len(mixed) + place] * factor
    for factor in _FACTORS[:2]:
        mixed ^= mixed >> np.uint64(32)
        mixed *= factor
    line = np.repeat(np.arange(n_lines, dtype=np.uint64), np.diff(offsets))[:len(mixed)]
    within = np.ones(len(points), bool)
    for place in range(1, SHINGLE):  # shingles that would reach into the next line
        within[offsets[1:] - place] = False
    keys = (line << np.uint64(32) | mixed >> np.uint64(32))[within[:len(mixed)]]
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    starts = np.arange(n_lines + 1, dtype=np.uint64) << np.uint64(32)
    ends = np.searchsorted(keys, starts)
    found = np.searchsorted(keys, starts[:-1, None] | _POINTS)
    found = np.where(found == ends[1:, None], ends[:-1, None], found)
    values = (keys[found] & np.uint64(0xFFFFFFFF)).reshape(n_lines, ROWS, BANDS)

    bands = np.zeros((n_lines, BANDS), np.uint64)
    for row in range(ROWS):
        bands = (bands ^ values[:, row]) * _FACTORS[row]
        bands ^= bands >> np.uint64(32)
    codes = np.bitwise_or.reduce((values & np.uint64(15)) << np.arange(0, 4 * BANDS, 4, dtype=np.uint64), axis=2)
    places = (keys >> np.uint64(32)) * np.uint64(SKETCH) + (keys & np.uint64(SKETCH - 1))
    odd = np.bincount(places.astype(np.int64), minlength=n_lines * SKETCH).astype(np.uint8) & 1
    sketch = np.packbits(odd).view(np.uint64).reshape(n_lines, SKETCH // 64)
    halves = bands.astype(np.uint32).view(np.uint64)
    return [np.diff(ends), *halves.T, *codes.T, *sketch.T]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coded = batch.column("coded").cast(pa.large_binary())
        offsets = np.frombuffer(coded.buffers()[1], np.int64)[coded.offset:coded.offset + len(coded) + 1] // 4
        start = 0
        while start < len(coded):
            end = max(int(np.searchsorted(offsets, offsets[start] + TOGETHER, "right")) - 1, start + 1)
            points = np.frombuffer(coded.buffers()[2], ">u4", offsets[end] - offsets[start], 4 * offsets[start])
            columns = _sign(points.astype(np.uint64), offsets[start:end + 1] - offsets[start])
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_id").slice(start, end - start),
                 *[pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns]], names=_SIGNED)
            start = end


def _signatures(lines: DataFrame) -> DataFrame:
    """(line_id, bands, code): the band values of every line, and what :func:`_close` compares."""
    coded = lines.select("line_id", F.encode("line", "UTF-32").alias("coded"))
    signed = coded.mapInArrow(_signed, ", ".join(f"{c} long" for c in _SIGNED))
    once = signed.groupBy("line_id").agg(*[F.max(c).alias(c) for c in _SIGNED[1:]])

    bands = [half.bitwiseOR(F.lit(number << 32)) for number, half in enumerate(_halves([F.col(c) for c in _BANDS]))]
    return once.select("line_id", F.array(*bands).alias("bands"), F.struct(*_SIGNED[1:]).alias("code"))


def _halves(longs: list[Column]) -> list[Column]:
    return [half for c in longs for half in (c.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(c, 32))]


def _first_shared(a: str, b: str) -> Column:
    """Number of the first band in which two lines agree."""
    differ = _halves([F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in _BANDS])
    return F.coalesce(*[F.when(half == 0, F.lit(number)) for number, half in enumerate(differ)])


def _close(a: str, b: str, similarity: float) -> Column:
    """Whether two lines may be similar: few odd places of their sketches and signature values differ."""
    def differing(row: int) -> Column:
        bits = F.col(f"{a}.c{row}").bitwiseXOR(F.col(f"{b}.c{row}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x1111111111111111)))

    # Each place that differs stands for at least one shingle that only one of the lines has.
    # One more is allowed, as two shingles of a line may have one hash.
    apart = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCHES)
    most = (1 - similarity) / (1 + similarity) * (F.col(f"{a}.n") + F.col(f"{b}.n")) + 1
    return (apart <= most) & (sum(differing(r) for r in range(ROWS)) <= DIFFERING)


def _similar(a: Column, b: Column, similarity: float) -> Column:
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(left, right):
            x, y = _shingles(one.as_py()), _shingles(other.as_py())
            shared = len(x & y)
            found.append(shared >= similarity * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())
    return F.arrow_udf(of, "boolean")(F.make_valid_utf8(a), F.make_valid_utf8(b))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (hi, lo) whose lines are similar."""
    both = (pairs.join(texts.select(F.col("line_id").alias("lo"), F.col("line").alias("a")), on="lo")
            .join(texts.select(F.col("line_id").alias("hi"), F.col("line").alias("b")), on="hi"))
    return both.filter(_similar(F.col("a"), F.col("b"), similarity)).select("hi", "lo")


def links(lines: DataFrame, similarity: float = SIMILARITY, connecting: bool = False) -> DataFrame:
    """Edges (hi, lo) between different lines of at least the given Jaccard similarity.

    With ``connecting``, edges between lines that others connect may be left out.
    """
    signed = materialise(_signatures(lines), "line-signatures")
    banded = signed.select("line_id", F.explode("bands").alias("band"))
    groups = materialise(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("lo"))
                         .filter("n > 1"), "line-groups")
    members = materialise(banded.join(groups, on="band"), "line-members")
    codes = materialise(signed.select("line_id", "code").join(members.select("line_id").distinct(), on="line_id",
                                                              how="left_semi"), "line-codes")
    discard(signed, groups)
    pairs = (members.filter("lo < line_id").select("lo", F.col("line_id").alias("hi")).distinct()
             .join(codes.select(F.col("line_id").alias("lo"), F.col("code").alias("a")), on="lo")
             .join(codes.select(F.col("line_id").alias("hi"), F.col("code").alias("b")), on="hi"))
    pairs = materialise(pairs.filter(_close("a", "b", similarity)).select("hi", "lo"), "line-pairs")
    found = materialise(_verified(pairs, _texts(lines, pairs), similarity), "line-links")
    parts = members.filter("n > 2").select("line_id", "band", F.col("line_id").alias("part"))
    if connecting:
        known = components_of_edges(found).withColumnRenamed("id", "line_id")
        parts = parts.join(known, on="line_id", how="left").select(
            "line_id", "band", F.coalesce("component", "part").alias("part"))
    more = materialise(_between_parts(parts, codes, similarity), "line-pairs")
    rest = materialise(_verified(more, _texts(lines, more), similarity), "line-links")
    discard(members, codes, pairs, more)
    return found.unionByName(rest).distinct()


def _texts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """(line_id, line) of the lines in the pairs."""
    wanted = materialise(pairs.select(F.explode(F.array("hi", "lo")).alias("line_id")).distinct(), "line-wanted")
    found = lines.select("line_id", "line").join(_sized(wanted), on="line_id", how="left_semi").dropDuplicates(["line_id"])
    return materialise(found, "line-texts")  # joined twice, but searched for once


def _between_parts(parts: DataFrame, codes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (hi, lo) of close lines that share a band value but not their ``part``."""
    # Of two lines in different parts, one at least is outside the largest part of their band value.
    parts = materialise(parts, "line-parts")
    sizes = (parts.groupBy("band", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("band")
             .agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.sum("size").alias("n"),
                  F.count(F.lit(1)).alias("parts")).filter("parts > 1"))
    lines = materialise(parts.join(sizes, on="band").select(
        "line_id", "band", "part", (F.col("part") != F.col("largest")).alias("outside"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")).join(codes, on="line_id"), "line-unsettled")
    a = lines.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("a")
    b = lines.filter("outside").withColumn("block", F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int")).alias("b")
    found = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.part") != F.col("b.part")) & (~F.col("a.outside") | (F.col("a.line_id") < F.col("b.line_id")))
                   & _close("a.code", "b.code", similarity)
                   # Lines that share several band values are listed once.
                   & (F.shiftright("a.band", 32) == _first_shared("a.code", "b.code")))
    return found.select(F.greatest("a.line_id", "b.line_id").alias("hi"), F.least("a.line_id", "b.line_id").alias("lo"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, places): the lines of each document, counted from 0, that repeat an earlier line."""
    lines = _lines(docs, doc_id, text)
    places = materialise(lines.select("doc_id", "place", "line_id"), "line-places")
    parts = components_of_edges(links(lines, similarity, connecting=True)).withColumnRenamed("id", "line_id")
    seen = places.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
    root = F.coalesce("component", "line_id")
    known = materialise(seen.join(parts, on="line_id", how="left").withColumn("root", root)
                        .select("line_id", "root", "n", "first"), "line-known")
    kept = (known.groupBy("root").agg(F.sum("n").alias("total"), F.min("first").alias("kept"))
            .filter("total > 1").select("root", "kept"))
    table = materialise(known.join(kept, on="root").select("line_id", "kept"), "line-kept")
    again = places.join(_sized(table), on="line_id").filter(
        ~F.struct("doc_id", "place").eqNullSafe(F.col("kept")))
    return again.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                removed: str = "lines_removed") -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and the number of those lines in ``removed``."""
    places = materialise(repeated_lines(docs, doc_id, text, similarity), "line-repeats").select(
        F.col("doc_id").alias("__id"), F.col("places").alias("__places"))
    joined = docs.join(_sized(places), docs[doc_id].eqNullSafe(F.col("__id")), "left")
    split = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("__places"))
    # As the variable of an outer function the lines are split once, not for every line.
    rest = F.transform(F.array(split), lambda lines: F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))[0]
    return joined.withColumns({
        text: F.when(F.col("__places").isNull() | F.col(text).isNull(), F.col(text)).otherwise(rest),
        removed: F.coalesce(F.size("__places"), F.lit(0))}).drop("__id", "__places")
