"""Segmented regression: the periods in which a trend is a straight line, for each group.

All cuts of a group's points into consecutive segments are compared by dynamic
programming; the number of segments is chosen by an information
criterion, n ln(sse / n) + 3 k ln(n).  A group's points are its yearly counts, so one group is
small however many rows were counted; groups are fitted in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_POINTS = 10
#: A smaller sum of squares counts as a perfect fit.
PERFECT = 1e-9


def _lines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line of the points from each start (row) to each end (column), inclusive."""
    n = len(x)
    table = np.full((n, n), np.inf)
    # Whole numbers of any size: a perfect line has exactly no residuals.
    x, y = (np.array([int(v) for v in values], object) for values in (x - x[0], y))
    for start in range(n):
        a, b = x[start:], y[start:]
        m = np.arange(1, n - start + 1).astype(object)
        sx, sy = np.cumsum(a), np.cumsum(b)
        xx, yy, xy = m * np.cumsum(a * a) - sx * sx, m * np.cumsum(b * b) - sy * sy, m * np.cumsum(a * b) - sx * sy
        table[start, start:] = [float((p * q - r * r) / (c * p)) if p else 0.0 for p, q, r, c in zip(xx, yy, xy, m)]
    return table


def best_cut(x: np.ndarray, y: np.ndarray, least: int = LEAST_POINTS) -> list[int]:
    """Where each segment starts, for points in order of ``x``."""
    n = len(x)
    table = _lines(x, y)
    cost, origin, results = table[0].copy(), [], []
    for k in range(1, max(n // least, 1) + 1):
        if k > 1:
            if k == 2:
                cost[:least - 1] = np.inf
            # The last segment starts after ``end`` of the segments before it.
            through = cost[:-1, None] + table[1:, :]
            late = np.arange(n)[None, :] - np.arange(n - 1)[:, None] < least
            through[late] = np.inf
            origin.append(through.argmin(axis=0) + 1)
            cost = through.min(axis=0)
        results.append(cost[-1])
    perfect = [k for k, sse in enumerate(results, 1) if sse < PERFECT]
    k = perfect[0] if perfect else min(
        range(1, len(results) + 1), key=lambda k: n * np.log(results[k - 1] / n) + 3 * k * np.log(n))
    starts, end = [], n - 1
    for back in reversed(origin[:k - 1]):
        starts.append(int(back[end]))
        end = starts[-1] - 1
    return [0, *reversed(starts)]


def trend_segments(points: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """(group, segment, from_year, to_year, n_years, slope, intercept) for the best cut of each group's (x, y) points.

    Slope and intercept are null for a single point.
    """
    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(x)
        xs, ys = frame[x].to_numpy(np.int64), frame[y].to_numpy(np.int64)
        starts = best_cut(xs, ys)
        rows = []
        for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(xs)]), 1):
            slope = intercept = None
            if b - a > 1:
                middle, level = xs[a:b].mean(), ys[a:b].mean()
                slope = ((xs[a:b] - middle) * (ys[a:b] - level)).sum() / ((xs[a:b] - middle) ** 2).sum()
                intercept = level - slope * middle
            rows.append((frame[group].iloc[0], number, xs[a], xs[b - 1], b - a, slope, intercept))
        return pd.DataFrame(rows, columns=["g", "segment", "from_year", "to_year", "n_years", "slope", "intercept"]
                            ).rename(columns={"g": group})

    kind = points.schema[group].dataType.simpleString()
    return points.select(group, x, y).groupBy(group).applyInPandas(
        fit, f"{group} {kind}, segment int, from_year int, to_year int, n_years long, slope double, intercept double")
