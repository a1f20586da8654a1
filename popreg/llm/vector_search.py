"""Exact top-k search by inner product with a vector-approximation file.

Vectors are made whole numbers (``scale`` steps to 1), so scores are exact.
Equal vectors are searched once: of each class of equal vectors only the
``k + 1`` smallest ids can be among anyone's ``k`` results.

1. The approximation file holds, for every distinct vector, the number of its
   cell in each dimension, one byte each; ``CELLS`` cells of equal width span the
   dimension's whole range.
2. Scan: queries meet the cells in blocks, and cells bound each inner product
   from both sides.  A block hands on what may be among its ``k + 1``
   best: all whose upper bound reaches the ``k + 1``-th best lower bound.
3. Exact vectors are read in order of the upper bound (that is, of the least
   possible distance): first ``k + 1`` for each query, then only those whose bound still
   reaches the worst score found.  Then the result is certain.

Where the range of a dimension fits the cells, as for normalised vectors, each cell holds one
whole number; both bounds are the score then, and of equal scores the smaller ids
are handed on.

Defined results for odd input: vectors that are null or hold null, NaN or
infinite components take no part, nor do those with a component beyond
``LARGEST`` steps, whose scores would not fit a 64-bit integer; vectors of different length
are not compared; repeated rows count once; a query finds every
other id, also with an equal vector; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popreg.llm.joins import join_spread
from popreg.session import materialise

SCALE = 64
CELLS = 256
LARGEST = 1 << 26
#: Distinct vectors and distinct queries in one block of the scan, at most.
VECTOR_BLOCK, QUERY_BLOCK = 131_072, 32_768
#: Blocks on each side at least, so that small tables are scanned in parallel too.
LEAST_BLOCKS = 4
#: Scores that a task computes at once.
TILE_SCORES = 4_000_000
#: Groups over which the ids of one vector are first ranked.
SALTS = 32


def _points(vectors: DataFrame, wanted: Column, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(id, asked, point, key): usable vectors as whole numbers, with a digest that equal ones share."""
    steps = F.transform(F.col(vector), lambda x: x.cast("double") * scale)
    usable = F.forall(steps, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))
    rows = vectors.select(F.col(vec_id).alias("id"), F.coalesce(wanted, F.lit(False)).alias("asked"),
                          F.when(usable, F.transform(steps, lambda x: F.floor(x))).alias("point"))
    return rows.filter(F.col("point").isNotNull()).withColumn(
        "key", F.md5(F.array_join(F.col("point").cast("array<string>"), ",").cast("binary")))


def _least_ids(points: DataFrame, n: int) -> DataFrame:
    """(key, ids): the ``n`` smallest ids of each class, first chosen in groups as a class may be large."""
    rows = points.select("key", "id").distinct().withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    for group in (["key", "salt"], ["key"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("id"))))
        rows = rows.filter(F.col("rank") <= n)
    # Ids stand in order of their ranks.
    ranked = F.sort_array(F.collect_list(F.struct("rank", "id")))
    return rows.groupBy("key").agg(F.transform(ranked, lambda r: r.id).alias("ids"))


def _grid(classes: DataFrame) -> tuple[list[int], list[int]]:
    """Lowest value and cell width of each dimension, over all vectors."""
    ends = (classes.select(F.posexplode("point")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
            .orderBy("pos").collect())
    return [r.low for r in ends], [-(-(r.high - r.low + 1) // CELLS) for r in ends]


def _matrix(column: pa.ChunkedArray, rows: int, dtype: type) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy().astype(dtype)
    return flat.reshape(rows, len(flat) // rows)


def scanner(lows: list[int], widths: list[int], n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a block of approximated vectors with a block of queries.

    The result has, for each query, the vectors that may be among the block's
    ``n`` best, with both bounds of their inner product.
    """
    empty = pa.table({"query": pa.array([], pa.string()), "key": pa.array([], pa.string()),
                      "bound": pa.array([], pa.float64())})

    def scan(cells: pa.Table, queries: pa.Table) -> pa.Table:
        if not cells.num_rows or not queries.num_rows:
            return empty
        # In order of their smallest ids, so that the first of equal vectors wins.
        cells = cells.take(pc.sort_indices(cells, [("first_id", "ascending")], null_placement="at_start"))
        low, width = (np.array(v, float) for v in (lows, widths))
        codes = _matrix(cells["cells"], cells.num_rows, float) + CELLS // 2
        dims = codes.shape[1]
        half = (width[:dims] - 1) / 2
        middle = codes * width[:dims] + low[:dims] + half
        asked = _matrix(queries["point"], queries.num_rows, float)
        largest = np.abs(middle).max(axis=0, initial=0)
        step = max(TILE_SCORES // cells.num_rows, 1)
        found, owner, bounds, errors = [], [], [], []
        for start in range(0, len(asked), step):
            tile = asked[start:start + step]
            size = np.abs(tile) @ largest
            # Doubles are exact up to 2^53; beyond, rounding widens the bounds.
            error = np.abs(tile) @ half + np.where(size < 2 ** 53, 0, size * 1e-12)
            scores = tile @ middle.T
            for i, (row, wrong) in enumerate(zip(scores, error), start):
                if len(row) <= n:
                    kept = np.arange(len(row))
                else:
                    last = np.partition(row, -n)[-n]
                    if wrong:
                        kept = np.flatnonzero(row + wrong >= last - wrong)
                    else:
                        above = np.flatnonzero(row > last)
                        kept = np.concatenate([above, np.flatnonzero(row == last)[:n - len(above)]])
                found.append(kept)
                owner.append(np.full(len(kept), i))
                bounds.append(row[kept] + wrong)
        return pa.table({"query": queries["key"].take(pa.array(np.concatenate(owner))),
                         "key": cells["key"].take(pa.array(np.concatenate(found))),
                         "bound": pa.array(np.concatenate(bounds))})
    return scan


def _candidates(classes: DataFrame, n: int) -> DataFrame:
    """(query, key, bound): what the cells leave of all vectors for each distinct query."""
    lows, widths = _grid(classes)
    low, width = (F.array(*[F.lit(v).cast("long") for v in values]).cast("array<long>") for values in (lows, widths))
    cell = F.transform("point", lambda x, i: (F.floor((x - F.get(low, i)) / F.get(width, i)) - CELLS // 2).cast("tinyint"))
    file = materialise(classes.select("key", F.get("ids", F.lit(0)).alias("first_id"), cell.alias("cells")), "vector-cells")
    asked = classes.filter("asked").select("key", "point")
    sizes = classes.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    blocks = max(-(-sizes[0] // VECTOR_BLOCK), LEAST_BLOCKS)
    wards = max(-(-sizes[1] // QUERY_BLOCK), LEAST_BLOCKS)

    def dealt(rows: DataFrame, size_of: str, own: str, own_count: int, other: str, other_count: int):
        return rows.withColumns({"dims": F.size(size_of), own: F.pmod(F.xxhash64("key"), F.lit(own_count)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))}
                                ).groupBy("dims", "block", "ward")

    left = dealt(file, "cells", "block", blocks, "ward", wards)
    right = dealt(asked, "point", "ward", wards, "block", blocks)
    return left.cogroup(right).applyInArrow(scanner(lows, widths, n), "query string, key string, bound double")


def _read_exact(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    """The candidates with their ``ids`` and exact ``score``."""
    queries = classes.filter("asked").select(F.col("key").alias("query"), F.col("point").alias("asked_point"))
    pairs = candidates.join(queries, on="query").join(classes.select("key", "ids", "point"), on="key")
    products = F.zip_with("asked_point", "point", lambda a, b: a * b)
    return pairs.select("query", "key", "ids",
                        F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score"))


def search(vectors: DataFrame, wanted: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
           scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that is ``wanted``, the ``k`` others with the largest inner product."""
    n = k + 1  # a query may find itself
    points = materialise(_points(vectors, wanted, vec_id, vector, scale), "vector-points")
    first = points.groupBy("key").agg(F.first("point").alias("point"), F.bool_or("asked").alias("asked"))
    classes = materialise(first.join(_least_ids(points, n), on="key"), "vector-classes")
    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
    candidates = materialise(_candidates(classes, n).withColumn("place", F.row_number().over(by_bound)),
                             "vector-candidates")
    nearest = materialise(_read_exact(candidates.filter(F.col("place") <= n), classes), "vector-nearest")
    worst = nearest.groupBy("query").agg(F.min("score").alias("worst"))
    open_ones = candidates.filter(F.col("place") > n).join(worst, on="query").filter("bound >= worst")
    exact = nearest.unionByName(_read_exact(open_ones.select("query", "key"), classes))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    ranked = (exact.select("query", "score", F.explode("ids").alias("id"))
              .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n))
    lists = ranked.groupBy(F.col("query").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    asked = points.filter("asked").select("key", F.col("id").alias("query_id")).distinct()
    others = F.slice(F.filter("found", lambda r: ~r.id.eqNullSafe(F.col("query_id"))), 1, k)
    return (join_spread(asked, lists, "key", F.col("query_id"))
            .select("query_id", F.posexplode(others).alias("place", "r"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("r.id").alias("vec_id"), "r.score"))
