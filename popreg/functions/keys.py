"""Keyed hashing for repeatable samples and splits.

A person's membership in a sample or split must not depend on partitioning
or row order, so it is derived from the key alone: u is the first 8 hex
digits of MD5('<purpose>:<seed>:<key>') read as an unsigned integer over 2^32,
a uniform number in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(purpose: str, seed: int, key: str | Column) -> Column:
    """Uniform [0, 1) number from MD5 of ``purpose:seed:key``."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def split_label(u: Column, weights: tuple[float, ...] = (0.7, 0.1, 0.2),
                names: tuple[str, ...] = ("train", "valid", "test")) -> Column:
    """Label of the cumulative-weight range that u falls in."""
    expr = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w
        bound = round(bound, 12)
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
