"""Sketch-based summaries that trade exactness for one cheap pass.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep fixed-size sketches per group that merge map-side,
so their cost does not grow with the number of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ``value`` per group (relative std. error ``rsd``).

    Repeated rows do not change a distinct count, so no de-duplication
    shuffle is needed.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"))


def approx_median_by(df: DataFrame, group: str, value: str,
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and an approximate median (a value of the group) per group."""
    return df.groupBy(group).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
    )


def approx_quantiles(df: DataFrame, value: str, qs: list[float],
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """(q, approx_value) for each probability in ``qs``; rank error about N / accuracy."""
    est = df.agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("x"))
    return est.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.x").alias("approx_value"))


def heavy_hitters(df: DataFrame, value: str, share: float) -> DataFrame:
    """Values held by at least ``share`` of the non-null rows: (value, n).

    Counts are a single grouped aggregate with map-side combining; their sum
    is a subquery on the same shuffled counts, so the rows are read once.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(share) * counts.agg(F.sum("n")).scalar())
