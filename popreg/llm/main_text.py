"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

Each leaf block of a page is part of the article or not.  The model scores
both labels from the elements above the block, the words of their class and
id names, and the form of the text, and scores each pair of neighbouring
labels, since an article's blocks stand together.  Viterbi decoding finds the
best labels of the whole page at once.

The model is trained on ``TRAINING_PAGES`` labelled pages (see
:mod:`popreg.llm.page_layouts`), or on labelled pages of your own.

Defined results for odd input: a null or empty page, or one without article,
has the empty text; broken markup is read as browsers do; pages are read
whole and nothing of the article is shortened; an empty table gives an empty
result; further columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.llm.page_blocks import Block, blocks, features
from popreg.llm.page_layouts import labelled_pages

TRAINING_PAGES = 2_000
_STEPS = 120
_DECAY = 2e-4


class Model(NamedTuple):
    """Weight of each feature for the article against the rest, and of each pair of labels."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]
    start: tuple[float, float]


def _sum_exp(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=1)
    return top + np.log(np.exp(x - top[:, None]).sum(axis=1))


def train(pages: Iterable[tuple[list[Block], list[bool]]]) -> Model:
    """Maximum likelihood with L2 decay, all pages at once, by Adam steps on the exact gradient."""
    pages = [(b, y) for b, y in pages if b]
    index: dict[str, int] = {}
    rows, columns, row = [], [], 0
    for found, _ in pages:
        for block in found:
            own = [index.setdefault(f, len(index)) for f in features(block)]
            columns += own
            rows += [row] * len(own)
            row += 1
    rows, columns = np.array(rows), np.array(columns)
    lengths = np.array([len(y) for _, y in pages])
    count, longest = len(pages), int(lengths.max())
    inside = np.arange(longest) < lengths[:, None]  # pages as rows, blocks as columns
    y = np.zeros((count, longest), np.int64)
    y[inside] = np.concatenate([np.array(own, np.int64) for _, own in pages])
    pair = inside[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pair], y[:, 1:][pair]), 1)
    size = len(index)
    theta, mean, spread = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    for step in range(1, _STEPS + 1):
        w, moves, start = theta[:size], theta[size:size + 4].reshape(2, 2), theta[size + 4:]
        score = np.zeros((count, longest, 2))
        score[inside, 1] = np.bincount(rows, w[columns], row)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0] + start
        for t in range(1, longest):
            both = forward[:, t - 1, :, None] + moves
            forward[:, t] = np.where(inside[:, t, None], score[:, t] + np.stack(
                [_sum_exp(both[:, :, k]) for k in (0, 1)], axis=1), forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            both = moves + (score[:, t + 1] + backward[:, t + 1])[:, None, :]
            backward[:, t] = np.where(inside[:, t + 1, None], np.stack(
                [_sum_exp(both[:, k]) for k in (0, 1)], axis=1), 0)
        total = _sum_exp(forward[:, -1])
        chance = np.exp(forward + backward - total[:, None, None])
        joint = np.exp(forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :]
                       - total[:, None, None, None])
        gradient = np.concatenate([
            np.bincount(columns, (y - chance[:, :, 1])[inside][rows], size),
            (seen - joint[pair].sum(axis=0)).ravel(),
            np.bincount(y[:, 0], minlength=2) - chance[:, 0].sum(axis=0)]) / count - _DECAY * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    moves = theta[size:size + 4].tolist()
    return Model({f: float(theta[i]) for f, i in index.items()}, ((moves[0], moves[1]), (moves[2], moves[3])),
                 tuple(theta[size + 4:].tolist()))


def default_model() -> Model:
    return train(labelled_pages(TRAINING_PAGES))


def labels(model: Model, found: list[Block]) -> list[bool]:
    """The best labels of a page's blocks (Viterbi)."""
    if not found:
        return []
    (stay_out, enter), (leave, stay_in) = model.moves
    weight = model.weights.get
    back, out, main = [], 0.0, 0.0
    for i, block in enumerate(found):
        own = sum([weight(f, 0.0) for f in features(block)])
        if i:
            back.append((main + leave > out + stay_out, main + stay_in >= out + enter))
            out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in) + own
        else:
            out, main = model.start[0], model.start[1] + own
    path = [main >= out]
    for from_main in reversed(back):
        path.append(from_main[path[-1]])
    return path[::-1]


def extract(model: Model, html: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    found = blocks(html)
    return " ".join(b.text for b, main in zip(found, labels(model, found)) if main)


def main_text(html: Column, model: Model | None = None) -> Column:
    """The main text of each page of a column."""
    model = model or default_model()

    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([extract(model, page) for page in part], dtype=object)
    return F.pandas_udf(of, T.StringType())(html)
