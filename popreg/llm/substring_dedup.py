"""Substring deduplication: passages that repeat are kept once.

Texts are cut into sentences, and sentences of more than ``LONGEST`` words
further: of every ``LONGEST`` consecutive words in one, at the word with the
smallest hash.  Equal passages are therefore cut alike, whatever surrounds
them.  From each cut on, and back from each cut, the shortest run of sentences
with at least ``WORDS`` words is hashed; it always has several.  Every passage
of more than ``2 * LONGEST + WORDS`` words holds a whole run, also one that
starts and ends within sentences.  Runs with the same words are found over all
documents at once.  The document with the smallest id that has a run keeps it;
in every other document, and where it recurs within one, its sentences are
removed whole.

A word is a run of letters and digits; in scripts without spaces between
words each character is one.  Positions count code points; a span reaches to
the start of the word that follows it.  Defined results for odd input: a null
or empty text has no runs; a text with fewer words than a run is never
changed; case, punctuation and white space are ignored; rows with the same id
count as one document; an empty table gives an empty result; further columns
are kept, but one with the name of the result's own column gives way to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.words import BATCH_CHARS, mix, words_of
from popreg.session import materialise

WORDS = 20
LONGEST = 15
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _lower(text: str) -> str:
    """``text`` in lower case, with every character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join([x if len(x := c.lower()) == 1 else c for c in text])


@cache
def _marks() -> np.ndarray:
    """1 for a mark that ends a sentence before white space, 2 for one that always does, 4 for white space."""
    marks = np.zeros(0x110000, np.uint8)
    marks[[ord(c) for c in ".!?…"]] = 1
    marks[[ord(c) for c in "\n。！？"]] = 2
    marks[[c for c in range(0x3001) if chr(c).isspace()]] |= 4
    return marks


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


def _sliding(pick: Callable[..., np.ndarray], x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    if len(x) < width:
        return x[:0]
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[:len(x) - width + size], x[width - size:])


def _cuts(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Words at which a sentence or a part of a long one starts, and the number of words; ``sentence`` numbers each."""
    n = len(hashes)
    start = np.concatenate([[True], sentence[1:] != sentence[:-1]])
    if n >= LONGEST:
        whole = np.zeros(n + LONGEST - 1, np.uint64)
        own = sentence[:n - LONGEST + 1] == sentence[LONGEST - 1:]
        size = np.bincount(sentence)[sentence[:n - LONGEST + 1]]
        whole[LONGEST - 1:n] = np.where(own & (size > LONGEST), _sliding(np.minimum, hashes, LONGEST), 0)
        # A word is the smallest of some window if the largest of its windows' minima is its own hash.
        start |= _sliding(np.maximum, whole, LONGEST) == hashes
    return np.append(np.flatnonzero(start), n)


def runs(texts: Sequence[str | None], words: int = WORDS) -> pd.DataFrame:
    """Every run of the texts: ``text`` (its place in ``texts``), ``run`` (hash), ``start``, ``end``, ``again``.

    ``again`` is true for all but the first of the runs of one text that are equal.
    """
    lowered = [_lower(t or "") for t in texts]
    split = words_of(lowered)
    n = len(split.hash)
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    offset = (np.cumsum(lengths + 1) - lengths - 1)[split.text]
    marks = _marks()[codes]
    ends = (marks & 2 > 0) | (marks & 1 > 0) & np.append(marks[1:] & 4 > 0, True)
    # Every text ends with a line end, so no sentence reaches into the next text.
    sentence = np.concatenate([[0], np.cumsum(ends)])[split.start + offset]
    cuts = _cuts(split.hash, np.unique(sentence, return_inverse=True)[1]) if n else np.zeros(1, np.int64)
    last = np.searchsorted(cuts, cuts + words)
    first = np.searchsorted(cuts, cuts - words, side="right") - 1
    on, back, every = last < len(cuts), first >= 0, np.arange(len(cuts))
    pairs = np.unique(np.concatenate([every[on] * len(cuts) + last[on], first[back] * len(cuts) + every[back]]))
    i, j = cuts[pairs // len(cuts)], cuts[pairs % len(cuts)]
    within = split.text[i] == split.text[j - 1] if n else np.zeros(0, bool)
    i, j = i[within], j[within]
    # A run's hash is a difference of sums over the words before its end and its start.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(split.hash * _powers(_BASE, n), dtype=np.uint64)])
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)
    text = split.text[i]
    next_start = np.append(split.start, 0)[j]
    same = np.append(split.text, -1)[j] == text
    found = pd.DataFrame({"text": text, "run": mix((total[j] - total[i]) * inverse[i]).view(np.int64),
                          "start": split.start[i].astype(np.int32),
                          "end": np.where(same, next_start, lengths[text]).astype(np.int32)})
    return found.assign(again=found.duplicated(["text", "run"]))


_RUN = T.StructType([T.StructField("run", T.LongType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("again", T.BooleanType())])


def _all_runs(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), *_RUN])

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            # About BATCH_CHARS characters at a time; a longer text makes a batch alone.
            batch = part["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
            for _, own in part.groupby(batch.astype("int64"), sort=False):
                found = runs(own["text"].tolist(), words)
                found.insert(0, "doc_id", own["doc_id"].to_numpy()[found.pop("text")])
                yield found

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(scan, schema)


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   words: int = WORDS) -> DataFrame:
    """(doc_id, first_doc_id, start, end) of every run that the document ``first_doc_id`` keeps."""
    every = _all_runs(docs, doc_id, text, words)
    # Written, so that the join below shuffles both sides and Spark can split a passage that many documents share.
    repeated = materialise(every.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc_id")).filter("n > 1").drop("n"), "runs-repeated")
    return every.join(repeated, on="run").filter(
        F.col("again") | ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))).select(
        "doc_id", "first_doc_id", "start", "end")


def _without(text: str, spans: np.ndarray) -> str:
    out, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at:
            out.append(text[at:start])
        at = max(at, end)
    return "".join([*out, text[at:]]).strip()


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   words: int = WORDS, kept_in: str = "kept_in") -> DataFrame:
    """The documents that lose text, with the rest of it, and in ``kept_in`` the ids of those that keep it."""
    spans = repeated_spans(docs, doc_id, text, words).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_set(F.struct("start", "end")).alias("__spans"), F.collect_set("first_doc_id").alias(kept_in))

    def rest(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, own in parts:
            yield pd.Series([_without(t or "", s) for t, s in zip(texts, own)], dtype=object)

    cut = F.pandas_udf(rest, T.StringType())(F.col(text), F.col("__spans"))
    return docs.drop(kept_in).join(spans, F.col(doc_id).eqNullSafe(F.col("__id"))).withColumn(text, cut).drop(
        "__id", "__spans")
