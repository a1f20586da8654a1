"""Trend lines: elastic-net and least-squares fits of counts on years."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def elastic_net_line(points: DataFrame, x: str, y: str, reg: float = 0.3,
                     l1_ratio: float = 0.8) -> tuple[float, float]:
    """Slope and intercept of a one-feature elastic-net fit, in closed form.

    With standardised features (as Spark MLlib's ``LinearRegression`` fits
    them), the single coefficient is soft-thresholded correlation::

        slope = sign(r) * max(|r| - l1*reg/sy, 0) / (1 + (1-l1)*reg/sy) * sy/sx

    where sx, sy are population standard deviations and r the correlation;
    the slope is 0 when either deviation is 0.  Only the five moments leave
    the cluster.
    """
    m = points.agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.stddev_pop(x).alias("sx"),
                   F.stddev_pop(y).alias("sy"), F.corr(x, y).alias("r"), F.count(F.lit(1)).alias("n")).first()
    if not m["n"]:
        return 0.0, 0.0
    mx, my, sx, sy, r = (m["mx"], m["my"], m["sx"] or 0.0, m["sy"] or 0.0, m["r"])
    if sx == 0 or sy == 0 or r is None or math.isnan(r):
        slope = 0.0
    else:
        shrunk = max(abs(r) - l1_ratio * reg / sy, 0.0) / (1 + (1 - l1_ratio) * reg / sy)
        slope = math.copysign(shrunk, r) * sy / sx
    return slope, my - slope * mx


def least_squares_by_group(points: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group.

    Returns group columns, n (points), slope, intercept; both are null when
    the group's x values do not vary (fewer than two distinct x).
    """
    return points.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
    )
