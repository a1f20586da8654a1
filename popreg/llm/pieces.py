"""Encode text as SentencePiece pieces, and decode it, with the N best segmentations.

The pieces that match a text form a lattice, and each path through it is a
segmentation whose score is the sum of its pieces' scores.  A forward Viterbi
pass finds the best score of reaching every position.  Those scores are exact
heuristics for an A-star search backward from the end: it always extends the
path with the best possible total, so it meets the segmentations in order of
score and visits nothing that the first N do not need.

No piece reaches over the start of a word or a line break, so the lattice of
a text is a chain of small ones.  Each different word is searched once and
kept for later texts; the best combinations over a whole text follow from
the words' score differences.

Encoding loses nothing: characters without a piece become their UTF-8 bytes,
so decoding returns the exact text.  Defined results for odd input: a null
text has null pieces; an empty text has none; texts are encoded whole; among
equal scores the order is always the same; an empty table stays empty; further
columns are kept.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Different words whose segmentations a worker keeps.
KEPT_WORDS = 3 << 18
#: Texts whose segmentations are handed on together, as ids take more memory than text.
FRAME_TEXTS = 256
_SPACE = "▁"
#: Word characters that are not letters, for a regular expression's set: digits, powers, fractions, indices.
_NUMERAL = r"\d_\u00b2\u00b3\u00b9\u00bc-\u00be\u2070-\u209f\u2460-\u24ff"
_ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                         T.StructField("other_ids", T.ArrayType(T.ArrayType(T.IntegerType()))),
                         T.StructField("scores", T.ArrayType(T.DoubleType())),
                         T.StructField("exact", T.BooleanType())])


class Vocabulary(NamedTuple):
    """Pieces (spaces written as such) with id and score, the ids of the 256 bytes, and the score of a byte."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    byte_score: float

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file with byte pieces, on the driver."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        byte_ids = {model.id_to_piece(i): i for i in every if model.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no pieces for bytes, so it cannot encode every text")
        pieces = {model.id_to_piece(i).replace(_SPACE, " "): (i, model.get_score(i)) for i in every
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        lowest = min((s for _, s in pieces.values() if s > -1e8), default=0.0)
        return cls(pieces, tuple(byte_ids[f"<0x{b:02X}>"] for b in range(256)), lowest - 10)


def default_model() -> str:
    """The byte-fallback model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class KnownWords(dict[str, int]):
    """Numbers of the words searched so far; a new word is searched when it is looked up.

    For each number there is the ``ids`` of the best segmentation, its score, and how
    much less the next ones score.  Words that were not seen since ``earlier``
    words were set aside are forgotten with those.
    """

    def __init__(self, encoder: Encoder, earlier: KnownWords | None = None):
        self.encoder, self.earlier = encoder, earlier
        self.ids: list[bytes] = []
        self.scores = np.zeros(1 << 10)
        self.gaps = np.zeros((1 << 10, encoder.best - 1))

    def __missing__(self, word: str) -> int:
        number = len(self.ids)
        if number == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros(number)])
            self.gaps = np.concatenate([self.gaps, np.zeros((number, self.gaps.shape[1]))])
        known = self.earlier.get(word) if self.earlier else None
        if known is not None:
            self.ids.append(self.earlier.ids[known])
            self.scores[number], self.gaps[number] = self.earlier.scores[known], self.earlier.gaps[known]
        else:
            best, ids, others = self.encoder.search(word)
            self.ids.append(array("i", ids).tobytes())
            self.scores[number] = best
            self.gaps[number] = np.inf
            self.gaps[number, :len(others)] = [less for less, _ in others]
        self[word] = number
        return number


class Encoder:
    """Segments texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary, best: int = 2):
        self.vocabulary, self.best = vocabulary, best
        self.characters = frozenset(p for p in vocabulary.pieces if len(p) == 1)
        self.matches = ahocorasick.Automaton()
        for piece, (number, score) in vocabulary.pieces.items():
            self.matches.add_word(piece, (len(piece), (number,), score))
        self.matches.make_automaton()
        # The finest cut that no piece reaches over.
        for words in (rf" *[^\W{_NUMERAL}]+| *(?:[^\w \n]|[{_NUMERAL}])+| +|\n",
                      r" *[^ \n]+| +|\n", r" *[^ ]+| +", r"(?s:.+)"):
            self.words = re.compile(words).findall
            if all(len(self.words(piece)) == 1 for piece in vocabulary.pieces):
                break
        self.known = KnownWords(self)

    def search(self, word: str) -> tuple[float, list[int], list[tuple[float, list[int]]]]:
        """Best score and pieces of ``word``, then the next best ones with how much less they score."""
        arcs = self.matches.iter(word)  # (last character, (length, ids, score)), by end
        if not self.characters >= set(word):
            arcs = [*arcs, *((i, self._as_bytes(c)) for i, c in enumerate(word) if c not in self.characters)]
            arcs.sort(key=lambda arc: arc[0])
        # Positions are numbered by the character before them, so the start, -1, is the last of each list.
        reach = [float("-inf")] * len(word) + [0.0]
        into: list[list[tuple[float, int, tuple[int, ...], float]]] = [[] for _ in word]
        for last, (length, ids, score) in arcs:  # forward: the best score of reaching each position
            start = last - length
            total = reach[start] + score
            into[last].append((total, start, ids, score))
            if total > reach[last]:
                reach[last] = total
        # Backward: a queued arc stands for a segmentation with exactly that score, so only as many
        # as are still wanted can matter.
        found: list[tuple[float, list[int]]] = []
        end = len(word) - 1
        queue: list[tuple[float, int, int, float, list]] = [(reach[end], 0, end, 0.0, [])]
        made = 0
        while queue and len(found) < self.best:
            total, _, at, behind, path = queue.pop()
            room = self.best - len(found) - 1
            while at >= 0:
                arcs = into[at]
                if len(arcs) > 1:
                    arcs.sort(reverse=True)
                if room:
                    for through, start, ids, score in arcs[1:]:
                        if len(queue) >= room:
                            if through + behind <= queue[0][0]:
                                break
                            del queue[0]
                        made -= 1
                        insort(queue, (through + behind, made, start, behind + score, [*path, ids]))
                _, at, ids, score = arcs[0]
                path.append(ids)
                behind += score
            found.append((total, [i for ids in reversed(path) for i in ids]))
        best, ids = found[0]
        return best, ids, [(best - score, other) for score, other in found[1:]]

    def _as_bytes(self, character: str) -> tuple[int, tuple[int, ...], float]:
        raw = character.encode("utf-8", "surrogatepass")
        return 1, tuple([self.vocabulary.byte_ids[b] for b in raw]), self.vocabulary.byte_score * len(raw)

    def encode(self, text: str) -> tuple[np.ndarray, list[np.ndarray], list[float]]:
        """Ids of the best segmentation of ``text``, those of the next ones, and the scores of all in order."""
        if len(self.known) >= KEPT_WORDS // 2:
            self.known.earlier = None
            self.known = KnownWords(self, self.known)
        words = self.words(" " + text) if text else []
        known = self.known
        numbers = list(map(known.__getitem__, words))
        places = np.array(numbers, np.int64)
        less: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]  # with the words that differ from the best
        if self.best > 1 and words:  # only the words whose next score is closest can matter
            gaps = known.gaps[places]
            closest = [gaps[:, 0].argmin()] if self.best == 2 else np.argsort(gaps[:, 0], kind="stable")[:self.best - 1]
            for i in closest:
                less = sorted([*less, *((a + b, (*chosen, (i, k))) for a, chosen in less
                                        for k, b in enumerate(gaps[i].tolist()) if b < np.inf)])[:self.best]
        total = float(known.scores[places].sum())
        parts = list(map(known.ids.__getitem__, numbers))
        others = []
        for _, chosen in less[1:]:
            other = list(parts)
            for i, k in chosen:
                other[i] = array("i", self.search(words[i])[2][k][1]).tobytes()
            others.append(np.frombuffer(b"".join(other), np.int32))
        return np.frombuffer(b"".join(parts), np.int32), others, [total - x for x, _ in less]

    def nbest(self, text: str) -> list[tuple[float, list[int]]]:
        """The best segmentations of ``text`` as (score, ids), in order."""
        chosen: list[tuple[float, list[list[int]]]] = [(0.0, [])]
        for word in self.words(" " + text) if text else ():
            best, ids, others = self.search(word)
            chosen = sorted(((score + best - less, [*path, own]) for score, path in chosen
                             for less, own in [(0.0, ids), *others]), key=lambda x: -x[0])[:self.best]
        return [(score, [i for ids in path for i in ids]) for score, path in chosen]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a segmentation."""
        if not len(ids):
            return ""
        return b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "surrogatepass")[1:]

    @property
    def bytes_of(self) -> dict[int, bytes]:
        if "_bytes_of" not in self.__dict__:
            self._bytes_of = {i: p.encode("utf-8", "surrogatepass") for p, (i, _) in self.vocabulary.pieces.items()}
            self._bytes_of |= {i: bytes([b]) for b, i in enumerate(self.vocabulary.byte_ids)}
        return self._bytes_of


_encoders: dict[tuple[str, int], Encoder] = {}


def _encoder(name: str, vocabulary: Vocabulary, best: int) -> Encoder:
    """This worker's encoder, which keeps its words from task to task."""
    if (name, best) not in _encoders:
        _encoders[name, best] = Encoder(vocabulary, best)
    return _encoders[name, best]


def _lists(parts: Sequence[Sequence | None], values: pa.Array | None = None) -> pa.Array:
    """An Arrow array of lists, None being null; ``values`` are all items in a row if they are not integers."""
    if values is None:
        values = pa.array(np.concatenate([np.empty(0, np.int32), *[p for p in parts if p is not None]]))
    ends = np.cumsum([0, *[0 if p is None else len(p) for p in parts]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([p is None for p in parts], pa.bool_()))


def encoded(text: Column, model_file: str | None = None, best: int = 2) -> Column:
    """A struct for each text: ``ids`` of the best segmentation, ``other_ids`` of the next ones.

    ``scores`` has those of all ``best`` segmentations in order.  The field ``exact`` says whether decoding the ids gives the text again.
    """
    name = model_file or default_model()
    vocabulary = Vocabulary.load(name)

    def row(encoder: Encoder, text: str | None) -> tuple:
        if text is None:
            return None, None, None, None
        ids, others, scores = encoder.encode(text)
        return ids, others, scores, encoder.decode(ids) == text

    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(name, vocabulary, best)
        for part in parts:
            for start in range(0, len(part), FRAME_TEXTS):
                # Texts become Python strings one at a time.
                ids, others, scores, exact = zip(*[row(encoder, t.as_py()) for t in part.slice(start, FRAME_TEXTS)])
                other_ids = _lists(others, _lists([i for own in others for i in own or ()]))
                yield pa.StructArray.from_arrays([_lists(ids), other_ids, pa.array(scores, pa.list_(pa.float64())),
                                                  pa.array(exact, pa.bool_())], _ENCODED.names)
    return F.arrow_udf(of, _ENCODED)(text)


def decoded(ids: Column, model_file: str | None = None) -> Column:
    """The texts of a column of piece ids."""
    name = model_file or default_model()
    vocabulary = Vocabulary.load(name)

    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(name, vocabulary, 1)
        for part in parts:
            yield pd.Series([None if i is None else encoder.decode(i) for i in part], dtype=object)
    return F.pandas_udf(of, T.StringType())(ids)
