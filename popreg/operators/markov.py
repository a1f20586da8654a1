"""Long-run shares of a population moving by a fixed transition matrix.

The matrix is kept as a sparse (src, dst, p) DataFrame and the state vector
as (city, share).  Instead of one Spark job per step, the n-th state is
``x0 * P^n`` computed by binary exponentiation: about log2(n) squarings and
at most as many vector products, each a join on the shared index and a
grouped sum.  Every power is checkpointed, so its plan does not double with
each squaring and a lost executor recomputes one product at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transition_matrix(flows: DataFrame, src: str, dst: str, weight: str = "n") -> DataFrame:
    """Row-normalised (src, dst, p); states that only occur as ``dst`` get p(j, j) = 1."""
    out = flows.groupBy(src).agg(F.sum(weight).alias("__out"))
    p = (flows.join(out, on=src)
         .select(F.col(src).alias("src"), F.col(dst).alias("dst"), (F.col(weight) / F.col("__out")).alias("p")))
    sinks = (flows.select(F.col(dst).alias("src")).distinct()
             .join(out.select(F.col(src).alias("src")), on="src", how="left_anti")
             .select("src", F.col("src").alias("dst"), F.lit(1.0).alias("p")))
    return p.unionByName(sinks)


def _mat_mul(a: DataFrame, b: DataFrame) -> DataFrame:
    left = a.select("src", F.col("dst").alias("mid"), F.col("p").alias("pa"))
    right = b.select(F.col("src").alias("mid"), "dst", F.col("p").alias("pb"))
    return (left.join(right, on="mid").groupBy("src", "dst")
            .agg(F.sum(F.col("pa") * F.col("pb")).alias("p")))


def _vec_mul(x: DataFrame, m: DataFrame) -> DataFrame:
    return (x.join(m.select(F.col("src").alias("state"), "dst", "p"), on="state")
            .groupBy(F.col("dst").alias("state")).agg(F.sum(F.col("share") * F.col("p")).alias("share")))


def propagate(x0: DataFrame, matrix: DataFrame, steps: int) -> DataFrame:
    """State after ``steps`` transitions of ``x0`` (state, share) by ``matrix``."""
    x = x0.select("state", "share")
    power = matrix.checkpoint()
    n = steps
    while n > 0:
        if n & 1:
            x = _vec_mul(x, power).checkpoint()
        n >>= 1
        if n:
            power = _mat_mul(power, power).checkpoint()
    return x
