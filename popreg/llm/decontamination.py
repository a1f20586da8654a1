"""Benchmark decontamination: find test items that appear inside documents.

An item is found in a document when at least ``threshold`` of its distinct
word shingles occur in the document (its *containment*).  A short item inside
a long document has a tiny Jaccard similarity with it, so plain MinHash would
miss it.  The search therefore partitions items by size: items of L to 2L-1
shingles are compared with documents cut into blocks of L shingles.  An item
and a block that meet are then of like size, and for each of ``permutations``
MinHash functions an item with containment 0.8 shares its minimum with some
block with a probability of at least 0.4 - whether its shingles lie together
or far apart.  With 32 functions less than one contained item in ten million
is missed.  Every candidate is verified with the exact shingle strings of the
whole document, so nothing below the threshold is reported.

An item of fewer than ``words`` words has one shingle, its whole sequence of
words, which is looked up among all runs of as many words.

Documents are never shuffled.  The items are sent to the tasks in blocks of
bounded size, each with a pass over the documents.

Defined results for odd input: a null or empty text contains nothing; an item
without letters and digits has no word and is never found; repeated
documents and repeated items are each reported; ids may be null; further
columns are ignored (and kept by :func:`remove_contaminated`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.words import Words, batches, exact_shingles, shingles, words_of
from popreg.session import materialise

WORDS = 5
THRESHOLD = 0.8
PERMUTATIONS = 32
#: Characters of test items that one pass over the documents searches for.
PASS_CHARS = 8_000_000
_FACTORS = np.random.default_rng(17).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex(NamedTuple):
    """Test items with their signatures by size class.

    A class has, for each permutation, the items' minima in order, the item
    of each, and a table that marks the low bits of all minima.  ``short`` has
    the hashes, in order, and numbers of items with fewer words than a shingle,
    by their number of words; ``sizes`` the words in a shingle of each item.
    """

    ids: list[Any]
    texts: list[str]
    classes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    sizes: list[int]
    permutations: int
    words: int
    threshold: float


def build_index(items: list[tuple[Any, str | None]], words: int = WORDS, threshold: float = THRESHOLD,
                permutations: int = PERMUTATIONS) -> ItemIndex:
    """Size-partitioned MinHash signatures of (id, text) items."""
    texts = [(t or "").lower() for _, t in items]
    split = words_of(texts)
    counts = np.bincount(split.text, minlength=len(texts))
    short = {}
    for size in range(1, words):
        owner, hashes = shingles(split, size)
        own = counts[owner] == size
        if own.any():
            order = np.argsort(hashes[own], kind="stable")
            short[size] = hashes[own][order], owner[own][order]
    owner, hashes = shingles(split, words)
    by_class: dict[int, list[tuple[int, np.ndarray]]] = {}
    found, starts = np.unique(owner, return_index=True)  # shingles stand in order of their items
    for i, part in zip(found.tolist(), np.split(hashes, starts[1:])):
        own = np.unique(part)
        by_class.setdefault(len(own).bit_length() - 1, []).append((i, own))
    classes = {}
    for level, members in by_class.items():
        numbers = np.array([i for i, _ in members])
        classes[level] = []
        for factor in _FACTORS[:permutations]:
            minima = np.array([(own * factor).min() for _, own in members], np.uint64)
            order = np.argsort(minima, kind="stable")
            marks = np.zeros(1 << (len(members).bit_length() + 7), bool)
            marks[minima & np.uint64(len(marks) - 1)] = True
            classes[level].append((minima[order], numbers[order], marks))
    return ItemIndex([i for i, _ in items], texts, classes, short, np.minimum(counts, words).tolist(),
                     permutations, words, threshold)


def _candidates(index: ItemIndex, owner: np.ndarray, hashes: np.ndarray) -> set[tuple[int, int]]:
    """(text, item) pairs that share a MinHash minimum in some block."""
    found: set[tuple[int, int]] = set()
    if not len(owner):
        return found
    place = np.arange(len(owner)) - np.searchsorted(owner, owner, side="left")
    steps, level, text = [], 0, owner
    for up in sorted(index.classes):  # blocks of one class are joined into those of the next
        starts = np.flatnonzero(place % (1 << (up - level)) == 0)
        place, text, level = place[starts] >> (up - level), text[starts], up
        steps.append((starts, text, index.classes[up]))
    for p, factor in enumerate(_FACTORS[:index.permutations]):
        minima = hashes * factor
        for starts, text, signatures in steps:
            minima = np.minimum.reduceat(minima, starts)
            known, items, marks = signatures[p]
            maybe = np.flatnonzero(marks[minima & np.uint64(len(marks) - 1)])
            value = minima[maybe]
            low, high = np.searchsorted(known, value, side="left"), np.searchsorted(known, value, side="right")
            for b, lo, hi in zip(text[maybe].tolist(), low.tolist(), high.tolist()):
                found.update((b, i) for i in items[lo:hi].tolist())
    return found


def _short_candidates(index: ItemIndex, split: Words) -> set[tuple[int, int]]:
    """(text, item) pairs of items shorter than a shingle that occur as a run of words."""
    found: set[tuple[int, int]] = set()
    for size, (known, items) in index.short.items():
        owner, hashes = shingles(split, size)
        maybe = np.flatnonzero(np.isin(hashes, known))
        low, high = (np.searchsorted(known, hashes[maybe], side=side).tolist() for side in ("left", "right"))
        for text, lo, hi in zip(owner[maybe].tolist(), low, high):
            found.update((text, i) for i in items[lo:hi].tolist())
    return found


def search(index: ItemIndex, texts: Iterable[str | None]) -> Iterator[tuple[int, int, float]]:
    """(text number, item number, containment) of every item found, in text order."""
    exact: dict[int, set[str]] = {}
    for first, lowered in batches(list(texts)):
        split = words_of(lowered)
        pairs = sorted(_candidates(index, *shingles(split, index.words)) | _short_candidates(index, split))
        last, by_size = -1, {}
        for text, item in pairs:
            if text != last:
                last, by_size = text, {}
            size = index.sizes[item]
            if size not in by_size:
                by_size[size] = exact_shingles(lowered[text], size)
            if item not in exact:
                exact[item] = exact_shingles(index.texts[item], size)
            share = len(exact[item] & by_size[size]) / len(exact[item])
            if share >= index.threshold:
                yield first + text, item, share


def _item_blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[Any, str]]]:
    block, size = [], 0
    for row in items.select(F.col(item_id), F.col(item_text)).toLocalIterator():
        block.append((row[0], row[1] or ""))
        size += len(block[-1][1])
        if size >= PASS_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _passes(frame: DataFrame, items: DataFrame, item_id: str, item_text: str,
            step: Callable[[DataFrame, ItemIndex], DataFrame], words: int, threshold: float) -> Iterator[DataFrame]:
    for block in _item_blocks(items, item_id, item_text):
        yield step(frame, build_index(block, words, threshold))


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", words: int = WORDS,
               threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, containment): every test item found in every document."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType),
                           T.StructField("item_id", items.schema[item_id].dataType),
                           T.StructField("containment", T.DoubleType())])
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def step(frame: DataFrame, index: ItemIndex) -> DataFrame:
        def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                ids = part["doc_id"].astype(object).where(part["doc_id"].notna(), None).tolist()
                hits = list(search(index, part["text"]))
                yield pd.DataFrame({"doc_id": pd.Series([ids[t] for t, _, _ in hits], dtype=object),
                                    "item_id": pd.Series([index.ids[i] for _, i, _ in hits], dtype=object),
                                    "containment": pd.Series([c for _, _, c in hits], dtype=float)})
        return frame.mapInPandas(scan, schema)

    found = None
    for one in _passes(columns, items, item_id, item_text, step, words, threshold):
        # From the second block on, each pass is written before the next block of items is read.
        found = one if found is None else materialise(found, "items-found").unionByName(one)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, in which no test item is found."""
    def step(frame: DataFrame, index: ItemIndex) -> DataFrame:
        def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                keep = np.ones(len(part), bool)
                keep[[t for t, _, _ in search(index, part)]] = False
                yield pd.Series(keep)
        return frame.filter(F.pandas_udf(clean, T.BooleanType())(F.col(text)))

    for block in _item_blocks(items, item_id, item_text):
        docs = step(docs, build_index(block, words, threshold))
    return docs
