"""Counting and ranking helpers shared by the named questions.

Ties are always broken by the key in code-point order (Spark compares strings
by their UTF-8 bytes, which orders by code point), so every ranking is
deterministic.  Per-group rankings use ``row_number`` over a window
partitioned by the group; Catalyst turns a ``rank <= k`` filter into a
``WindowGroupLimit`` that keeps only k rows per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popreg.session import materialise


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key combination (partial aggregation runs before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first k rows in ``order`` (a TakeOrderedAndProject), with their rank."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # The window sees at most k rows: the limit above bounds it.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order``, with their rank from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def by_count_then_key(count_col: str, key: str, nulls_last: bool = True) -> list[Column]:
    """Order by count descending, then key ascending (nulls last)."""
    key_order = F.asc_nulls_last(key) if nulls_last else F.asc_nulls_first(key)
    return [F.desc(count_col), key_order]


def dense_index(df: DataFrame, order: Sequence[Column], index_col: str = "idx") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without a single-task window.

    The rows are range-partitioned by a global sort; each partition numbers
    its own rows and adds the count of all rows in earlier partitions (one
    small per-partition count table).  This keeps large vocabularies spread
    over the cluster instead of ranking them in one task.
    """
    tag = "__part"
    # Written once: sorting again could cut the rows into other partitions.
    sorted_df = materialise(df.orderBy(*order).withColumn(tag, F.spark_partition_id()), "sorted")
    counts = sorted_df.groupBy(tag).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition of the sort: bounded by the partition count.
    offsets = counts.select(
        tag, (F.sum("__rows").over(Window.orderBy(tag)) - F.col("__rows")).alias("__offset"))
    local = F.row_number().over(Window.partitionBy(tag).orderBy(*order)) - 1
    return (sorted_df.withColumn("__local", local)
            .join(F.broadcast(offsets), on=tag)
            .withColumn(index_col, (F.col("__offset") + F.col("__local")).cast("int"))
            .drop(tag, "__local", "__offset"))


def exclusive_prefix(df: DataFrame, order: Sequence[Column], value: str, out: str, how: str = "min") -> DataFrame:
    """Minimum or maximum of ``value`` over all rows strictly before each row in ``order``.

    A distributed scan: rows are range-partitioned by a global sort, each
    partition takes its running extreme, and the extreme of all earlier
    partitions (one small row per partition) is folded in.  Rows tied in
    ``order`` should be reduced to one row first when ties must not see
    each other.
    """
    agg = F.min if how == "min" else F.max
    fold = F.least if how == "min" else F.greatest
    tag = "__part"
    s = materialise(df.orderBy(*order).withColumn(tag, F.spark_partition_id()), "sorted")
    local = agg(value).over(Window.partitionBy(tag).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    per_part = s.groupBy(tag).agg(agg(value).alias("__pext"))
    # One row per partition of the sort: bounded by the partition count.
    before = per_part.select(tag, agg("__pext").over(
        Window.orderBy(tag).rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    return (s.withColumn("__local", local).join(F.broadcast(before), on=tag, how="left")
            .withColumn(out, fold(F.col("__local"), F.col("__before")))
            .drop(tag, "__local", "__before"))
