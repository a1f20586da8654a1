"""Ranked lexical search: the best documents of a corpus for each of a set of items.

A document's score for an item is the sum, over the item's terms, of the term's
weight (the rarer in the corpus, the higher) times its impact in the document
(growing with its occurrences, less so in long documents).  All are whole
numbers, so scores do not depend on the order of summation.

The sums are dense matrix products.  Items are cut into tiles of
``TILE_ITEMS``; a tile's own terms are its compact vocabulary.  For a tile of
documents, the impacts of these terms times the items' weights give all scores
at once with BLAS in double precision.  A product's columns are cut so that no
partial sum reaches 2^53; so every partial sum is exact, and the parts are added
as 64-bit integers.  Each task keeps the ``k`` best documents of every item over
its tiles, of equal scores those with the smallest ids; Spark ranks what the
tasks found.

The documents are read twice and never shuffled: once for the corpus counts,
once for the scores.  Items are sent to the tasks in blocks of bounded size, with
a pass over the documents each.

Defined results for odd input: a null text or one without letters and digits has
no term, takes no part in the counts and is never found; items without a term
that occurs in the corpus have no rows; repeated documents are each ranked, equal
scores by id, null ids first; repeated items are each searched, and items with
the same id are told apart by the order in which they are read; empty tables give no rows;
further columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from popreg.session import materialise

#: Characters of items that one pass over the documents searches for.
PASS_CHARS = 2_000_000
TILE_ITEMS = 256
#: Impacts (documents times terms) in one document tile.
TILE_CELLS = 2_000_000
#: Groups over which the candidates of one item are first ranked.
SALTS = 32
EXACT = 1 << 53
#: No impact is larger, as one occurrence more always counts for less.
TOP_IMPACT = 1_000_000
# Letters A-Z become small, other ASCII characters except digits and small letters part the terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the documents that hold each wanted term."""

    documents: int
    length: int
    holding: dict[bytes, int]


class ItemTile(NamedTuple):
    """Items with their compact vocabulary: ``weights`` has a row for each item, a column for each term."""

    first: int
    columns: dict[bytes, int]
    weights: np.ndarray
    cuts: list[int]


def count_terms(docs: DataFrame, wanted: set[bytes]) -> Corpus:
    """Corpus counts over all texts of ``docs`` (column ``text``); ``wanted`` bounds what reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                documents += bool(found)
                length += len(found)
                holding.update(wanted.intersection(found))
        # Two counts that belong to no term stand under texts that are none.
        rows = [(b" documents", documents), (b" length", length), *holding.items()]
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in rows], pa.binary()),
                                          pa.array([n for _, n in rows], pa.int64())], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = {bytes(r.term): r.n for r in rows.collect()}
    return Corpus(sums.pop(b" documents", 0), sums.pop(b" length", 0), sums)


def weight(corpus: Corpus, term: bytes) -> int:
    return math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * corpus.holding[term] + 1)))


def item_tiles(items: list[list[bytes]], corpus: Corpus, tile_items: int = TILE_ITEMS) -> list[ItemTile]:
    """The weight matrices of the items, given as lists of terms; terms that no document holds have no column."""
    tiles = []
    for first in range(0, len(items), tile_items):
        counts = [Counter(t for t in item if t in corpus.holding) for item in items[first:first + tile_items]]
        columns = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        weights = np.zeros((len(counts), len(columns)))
        for row, count in enumerate(counts):
            for term, times in count.items():
                weights[row, columns[term]] = times * weight(corpus, term)
        # A part of the product ends before the largest possible sum of an item reaches 2^53.
        cuts, room = [0], np.zeros(len(counts))
        for column in range(len(columns)):
            most = weights[:, column] * TOP_IMPACT
            room += most
            if room.max(initial=0) >= EXACT:
                cuts.append(column)
                room = most
        tiles.append(ItemTile(first, columns, weights, [*cuts, len(columns)]))
    return tiles


def impacts(docs: list[Counter], lengths: list[int], columns: dict[bytes, int], corpus: Corpus) -> np.ndarray:
    """Impact of each term (column) in each document (row)."""
    table = np.zeros((len(docs), len(columns)))
    for row, (count, length) in enumerate(zip(docs, lengths)):
        found = [t for t in count if t in columns] if len(count) < len(columns) else [t for t in columns if t in count]
        if found:
            tf = np.array([count[t] for t in found], np.int64)
            norm = 25 + 75 * length * corpus.documents // corpus.length
            table[row, [columns[t] for t in found]] = 1_000_000_000 * tf // (1000 * tf + 8 * norm)
    return table


def scores(tile: ItemTile, table: np.ndarray) -> np.ndarray:
    """Exact scores of the tile's items (rows) in the documents of an impact table."""
    total = np.zeros((len(tile.weights), len(table)), np.int64)
    for start, end in zip(tile.cuts, tile.cuts[1:]):
        total += (tile.weights[:, start:end] @ table[:, start:end].T).astype(np.int64)
    return total


class Best:
    """The ``k`` best documents seen so far of each item of a tile; of equal scores the smallest ids."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)  # no lower score can enter an item's list
        self.kept: list[list[tuple[int, bool, Any]]] = [[] for _ in range(items)]

    def add(self, total: np.ndarray, ids: pa.Array) -> None:
        """Take in the scores of all items (rows) in the documents ``ids``."""
        if total.shape[1] >= self.k:
            np.maximum(self.least, np.partition(total, -self.k, axis=1)[:, -self.k], out=self.least)
        item, doc = np.nonzero(total >= self.least[:, None])
        names = dict(zip(np.unique(doc).tolist(), ids.take(pa.array(np.unique(doc))).to_pylist()))
        starts = np.searchsorted(item, np.arange(len(total) + 1))
        for i in np.unique(item).tolist():
            found = doc[starts[i]:starts[i + 1]].tolist()
            self.kept[i] += [(-s, names[d] is not None, names[d]) for s, d in zip(total[i, found].tolist(), found)]
            self.kept[i] = sorted(self.kept[i])[:self.k]
            if len(self.kept[i]) == self.k:
                self.least[i] = max(self.least[i], -self.kept[i][-1][0])


def _search(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """(item, doc_id, score) candidates: every task's best documents of every item."""
    corpus = count_terms(docs, set().union(*items))
    tiles = item_tiles(items, corpus)
    wanted = set(corpus.holding)
    step = max(TILE_CELLS // max((len(t.columns) for t in tiles), default=1), 1) if wanted else 1

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(len(t.weights), k) for t in tiles]
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                words = [terms(t.as_py()) for t in part.column(1)]
                counts = [Counter(t for t in w if t in wanted) for w in words]
                lengths = [len(w) for w in words]
                for tile, kept in zip(tiles, found):
                    kept.add(scores(tile, impacts(counts, lengths, tile.columns, corpus)), part.column(0))
        for tile, kept in zip(tiles, found):
            rows = [(tile.first + i, name, -score) for i, own in enumerate(kept.kept) for score, _, name in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], id_type),
                 pa.array([r[2] for r in rows], pa.int64())], ["item", "doc_id", "score"])

    schema = T.StructType([T.StructField("item", T.LongType()), docs.schema["doc_id"],
                           T.StructField("score", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each item.  They are first chosen in groups, so no task ranks all of an item's."""
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    salted = found.withColumn("salt", F.pmod(F.xxhash64("doc_id", "score"), F.lit(SALTS)))
    some = salted.withColumn("rank", F.row_number().over(Window.partitionBy("item", "salt").orderBy(*order)))
    return (some.filter(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
            .filter(F.col("rank") <= k).drop("salt"))


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[tuple[list[Any], list[list[bytes]]]]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id), F.col(item_text)).toLocalIterator():
        ids.append(row[0])
        texts.append(terms(row[1]))
        size += len(row[1] or "")
        if size >= PASS_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item with a score above 0."""
    spark = docs.sparkSession
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = T.StructType([T.StructField("item", T.LongType()),
                          T.StructField("item_id", items.schema[item_id].dataType)])
    results = None
    for ids, texts in _blocks(items, item_id, item_text):
        named = F.broadcast(spark.createDataFrame(list(enumerate(ids)), names))  # one block of items
        one = (_ranked(_search(columns, texts, k), k).join(named, on="item")
               .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
        # From the second block on, each pass is written before the next block of items is read.
        results = one if results is None else materialise(results, "items-ranked").unionByName(one)
    if results is None:
        return columns.limit(0).select(F.lit(None).cast(names["item_id"].dataType).alias("item_id"),
                                       F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return results
