"""Words of many texts at once, as NumPy arrays of positions and hashes.

A word is a run of letters and digits, compared in lower case; in scripts
without spaces between words each character is a word.  The texts of
a batch are laid end to end and hashed together, so the work per character
is a few vector operations whatever the lengths of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

#: Characters laid end to end at a time; a longer text makes a batch alone.
BATCH_CHARS = 1 << 20
#: First and last characters of scripts without spaces: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words in text order: owning text, start and end in the lower-case text, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@cache
def _in_word() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@cache
def _alone() -> np.ndarray:
    """Whether a character is a word by itself; digits of all scripts form runs."""
    alone = np.zeros(0x110000, bool)
    for first, last in UNSPACED:
        alone[first:last + 1] = [chr(c).isalpha() for c in range(first, last + 1)]
    return alone


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (splitmix64's finish)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _character_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_known_powers.get(base, ())) < n:
        out = np.full(max(n, 2 * BATCH_CHARS), base, np.uint64)
        out[0] = 1
        _known_powers[base] = np.multiply.accumulate(out)
    return _known_powers[base][:n]


def batches(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in lower case (null: empty), in runs of about ``BATCH_CHARS``, with each run's first index."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append((text or "").lower())
        size += len(run[-1])
        if size >= BATCH_CHARS:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def words_of(lowered: Sequence[str]) -> Words:
    """All words of lower-case texts."""
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1  # a separator after each
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inside = _in_word()[codes]
    alone = _alone()[codes]
    # Each text ends with a separator, so the last character is in no word.
    cut = np.concatenate([[True], ~inside[:-1] | alone[:-1] | alone[1:]])
    start = np.flatnonzero(inside & cut)
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:])) + 1
    values = _character_values()[codes] * _powers(_BASE, len(codes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    text = np.searchsorted(offsets, start, side="right") - 1
    hashes = mix((total[end] - total[start]) * _powers(_INVERSE, len(codes))[start])
    return Words(text, start - offsets[text], end - offsets[text], hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(owning text, hash) of every run of ``size`` words that lies within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = words.text[:n] == words.text[size - 1:]
    value = np.zeros(n, np.uint64)
    for i in range(size):
        value = value * np.uint64(_BASE) + words.hash[i:i + n]
    return words.text[:n][whole], mix(value[whole])


def exact_shingles(lowered: str, size: int) -> set[str]:
    """The distinct runs of ``size`` words of one lower-case text, as strings."""
    w = words_of([lowered])
    parts = [lowered[s:e] for s, e in zip(w.start.tolist(), w.end.tolist())]
    return {" ".join(parts[i:i + size]) for i in range(len(parts) - size + 1)}
