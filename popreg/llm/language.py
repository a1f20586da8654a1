"""Language identification in two steps: the family first, then the language within it.

Related languages share most of their letter sequences, so one flat model
spends its weights on telling families apart.  Here one set of linear support
vector machines separates the families, and each family has machines of its
own, one for every pair of its languages, that learn only what tells those
two apart.  Features are the frequencies of letter trigrams (word boundaries
included) of the whole text, hashed to ``FEATURES`` columns, so a prediction
is a mean of weights over the text and costs the same for any length.

The model is fitted on at most ``SAMPLE`` different texts of each language,
those with the smallest hashes; everything else covers all rows.

Defined results for odd input: a null text, or one without a letter, gets
language ``und`` with score 0; rows without a label are not learned from; with
one known language every text with a letter gets it with score 1, and with
none every text gets ``und``; further columns are ignored or kept.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.words import batches

#: Languages of one family, by ISO 639-1 code.  Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it la pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
UNDETERMINED = "und"
SAMPLE = 1_000
#: Tasks that merge the hashes which all others found smallest.
MERGES = 16
FEATURES = 1 << 15
#: Texts whose prediction is less certain than this are rejected by :func:`keep_identified`.
LEAST_SCORE = 0.3
_SCALE = 25.0
_STEPS = 80
_RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


class Model(NamedTuple):
    """Machines as (first class, second class, column of ``weights``); a positive margin means the first."""

    families: dict[str, list[str]]
    between: list[tuple[str, str, int]]
    within: dict[str, list[tuple[str, str, int]]]
    weights: np.ndarray
    bias: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Each character's code if it is a letter, else that of a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def _trigrams(lowered: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the trigrams of all texts end to end, and where each text's begin.

    A trigram that reaches into the next text has column ``FEATURES``, which weighs nothing.
    """
    codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 2)])[:-1]
    space = letters == 32
    keep = ~(space & np.concatenate([[False], space[:-1]]))
    keep[first] = True
    begin = (np.cumsum(keep) - 1)[first]
    c = np.concatenate([letters[keep], np.full(2, 32, np.uint32)]).astype(np.uint64)
    mixed = ((c[:-2] << np.uint64(42)) ^ (c[1:-1] << np.uint64(21)) ^ c[2:]) * np.uint64(0x9E3779B97F4A7C15)
    columns = (mixed >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int32)
    ends = np.concatenate([begin[1:], [len(columns)]])
    columns[ends - 1] = FEATURES
    columns[np.maximum(ends - 2, begin)] = FEATURES
    return columns, begin


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss on (columns, frequencies) rows, by accelerated gradient descent."""
    columns = np.concatenate([c for c, _ in rows])
    value = np.concatenate([v for _, v in rows])
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(c) for c, _ in rows])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    w, bias, ahead, bias_ahead = np.zeros(FEATURES + 1), 0.0, np.zeros(FEATURES + 1), 0.0
    size = np.bincount(owner, value * value, len(rows)).max() + 1
    rate, decay = 0.5 / size, 1e-4
    for step in range(_STEPS):
        slack = np.maximum(0, 1 - y * (np.bincount(owner, value * ahead[columns], len(rows)) + bias_ahead))
        pull = 2 * share * slack * y
        new = ahead + rate * (np.bincount(columns, value * pull[owner], FEATURES + 1) - decay * ahead)
        new_bias = bias_ahead + rate * pull.sum()
        speed = step / (step + 3)
        ahead, bias_ahead = new + speed * (new - w), new_bias + speed * (new_bias - bias)
        w, bias = new, new_bias
    w[FEATURES] = 0
    return w, bias


def fit(labelled: Sequence[tuple[str, str]], families: Mapping[str, str] = FAMILIES) -> Model:
    """A model from (text, language) rows."""
    family_of = {code: name for name, codes in families.items() for code in codes.split()}
    langs = np.array([lang for _, lang in labelled], dtype=object)
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    rows = []
    for _, lowered in batches([text for text, _ in labelled]):
        columns, begin = _trigrams(lowered)
        for own in np.split(columns, begin[1:]):
            own, count = np.unique(own[own != FEATURES], return_counts=True)
            rows.append((own, (_SCALE * count / max(count.sum(), 1)).astype(np.float32)))
    member = {f: np.isin(langs, own) for f, own in groups.items()}
    weights, bias = [np.zeros(FEATURES + 1)], [0.0]

    def machine(first: np.ndarray, second: np.ndarray) -> int:
        chosen = np.flatnonzero(first | second)
        w, b = _fit([rows[i] for i in chosen], first[chosen])
        weights.append(w)
        bias.append(b)
        return len(weights) - 1

    between = [(a, b, machine(member[a], member[b])) for a, b in combinations(groups, 2)]
    within = {f: [(a, b, machine(langs == a, langs == b)) for a, b in combinations(own, 2)]
              for f, own in groups.items()}
    return Model(groups, between, within, np.array(weights, np.float32).T.copy(), np.array(bias))


def _vote(classes: Sequence[str], machines: list[tuple[str, str, int]], margins: np.ndarray) -> np.ndarray:
    """For each text and class, the mean certainty with which its machines prefer it."""
    if len(classes) == 1:
        return np.ones((len(margins), 1))
    votes, place = np.zeros((len(margins), len(classes))), {c: i for i, c in enumerate(classes)}
    for a, b, k in machines:
        sure = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -50, 50)))
        votes[:, place[a]] += sure
        votes[:, place[b]] += 1 - sure
    return votes / (len(classes) - 1)


def predict(model: Model, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
    """The language and the certainty (0 to 1) of each text."""
    langs, scores = [], []
    for _, lowered in batches(texts):
        columns, begin = _trigrams(lowered)
        counts = np.add.reduceat(columns != FEATURES, begin, dtype=np.int64)
        sums = np.stack([np.add.reduceat(model.weights[:, k][columns], begin, dtype=np.float64)
                         for k in range(model.weights.shape[1])], axis=1)
        margins = _SCALE * sums / np.maximum(counts, 1)[:, None] + model.bias
        lettered = np.array([any(map(str.isalpha, t)) for t in lowered], bool)
        families = list(model.families)
        if not families:
            lettered[:] = False
        family = _vote(families, model.between, margins) if families else np.zeros((len(lowered), 1))
        best = family.argmax(axis=1)
        lang, score = np.full(len(lowered), UNDETERMINED, object), np.zeros(len(lowered))
        for f, name in enumerate(families):
            own = np.flatnonzero(lettered & (best == f))
            votes = _vote(model.families[name], model.within[name], margins[own])
            pick = votes.argmax(axis=1)
            lang[own] = np.array(model.families[name], object)[pick]
            score[own] = family[own, f] * votes[np.arange(len(own)), pick]
        langs += lang.tolist()
        scores.append(score)
    return langs, np.concatenate(scores) if scores else np.zeros(0)


def _grouped(rows: Sequence[tuple[str, int]]) -> dict[str, list[int]]:
    own: dict[str, list[int]] = {}
    for name, value in rows:
        own.setdefault(name, []).append(value)
    return own


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE,
          families: Mapping[str, str] = FAMILIES) -> Model:
    """Fit on at most ``sample`` different texts of each language, those with the smallest hashes."""
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))

    def smallest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, np.ndarray] = {}
        for part in parts:
            for name, own in part.groupby("lang")["hash"]:
                kept[name] = np.unique(np.append(kept.get(name, np.zeros(0, np.int64)), own.to_numpy()))[:sample]
        for name, own in kept.items():
            yield pd.DataFrame({"lang": name, "hash": own})

    # Each task passes on at most ``sample`` hashes of a language; the last MERGES tasks bound what arrives here.
    hashes = known.select("lang", "hash").mapInPandas(smallest, "lang string, hash long")
    merged = hashes.repartition(MERGES, "hash").mapInPandas(smallest, "lang string, hash long").collect()
    last = [(name, max(heapq.nsmallest(sample, own))) for name, own in _grouped(merged).items()]
    if not last:
        return fit([], families)
    chosen = F.lit(False)
    for name, limit in last:
        chosen = chosen | ((F.col("lang") == name) & (F.col("hash") <= limit))
    rows = known.filter(chosen).dropDuplicates(["lang", "hash"]).orderBy("lang", "hash").collect()
    return fit([(r["text"], r["lang"]) for r in rows], families)


def identified(model: Model, text: Column) -> Column:
    """A struct of the text's language (``lang``) and certainty (``score``)."""
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            langs, scores = predict(model, part.tolist())
            yield pd.DataFrame({"lang": langs, "score": scores})
    return F.pandas_udf(of, _RESULT)(text)


def keep_identified(docs: DataFrame, model: Model, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents, with all their columns, whose language the model recognises."""
    found = identified(model, F.col(text))
    return docs.withColumn("__found", found).filter(
        (F.col("__found.lang") != UNDETERMINED) & (F.col("__found.score") >= least_score)).drop("__found")
