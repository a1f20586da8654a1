"""Joins and choices that stay even when one key or id holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups over which the rows of one key are dealt.
SALTS = 16


def join_spread(rows: DataFrame, table: DataFrame, key: str, spread_by: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the one row per ``key`` of ``table``.

    The rows of a key are dealt over ``SALTS`` groups by ``spread_by``, and
    the table's row goes to each group that exists, so the rows of a common
    key are never gathered in one task.
    """
    dealt = rows.withColumn("__salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    wanted = dealt.select(key, "__salt").distinct().join(table, on=key)
    return dealt.join(wanted, on=[key, "__salt"], how=how).drop("__salt")


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """One row of ``docs`` for every id of ``ids`` (distinct values of ``id_col``, null included).

    Where several rows have the same id, one of them stays: only those few
    rows are compared.
    """
    counted = docs.groupBy(F.col(id_col).alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
    wanted = counted.join(ids.select(F.col(id_col).alias("__wanted")),
                          F.col("__id").eqNullSafe(F.col("__wanted")), "left_semi")
    kept = docs.join(wanted, docs[id_col].eqNullSafe(F.col("__id"))).drop("__id")
    return kept.filter("__n = 1").drop("__n").unionByName(
        kept.filter("__n > 1").dropDuplicates([id_col]).drop("__n"))
