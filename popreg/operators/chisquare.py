"""Pearson's chi-square test of independence from cell counts.

With E = R x C / N for row total R, column total C and grand total N,
``sum (O - E)^2 / E`` over every cell of the full table, zero cells
included, equals ``N * sum(O^2 / (R x C)) - N`` over the non-zero cells
only.  So the test needs just the observed cells and their marginals: no
rows x columns table is ever built, and no row is expanded per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popreg.functions.stats import chi_square_upper_tail


def chi_square_independence(cells: DataFrame, a: str, b: str, weight: str = "n") -> DataFrame:
    """(n, n_a, n_b, statistic, dof, p_value) of the table given by its non-zero cells.

    ``cells`` holds one row per (a, b) with its count in ``weight``; nulls in
    ``a`` or ``b`` are categories of their own.
    """
    c = cells.select(F.col(a).alias("__a"), F.col(b).alias("__b"), F.col(weight).cast("double").alias("__o"))
    # Marginals are grouped sums joined back, so a category's cells need not meet in one task.
    rows = c.groupBy(F.col("__a").alias("__ka")).agg(F.sum("__o").alias("__r"))
    columns = c.groupBy(F.col("__b").alias("__kb")).agg(F.sum("__o").alias("__c"))
    joined = (c.join(rows, F.col("__a").eqNullSafe(F.col("__ka")))
              .join(columns, F.col("__b").eqNullSafe(F.col("__kb"))))
    parts = (joined.agg(F.sum("__o").alias("n"),
                        F.sum(F.col("__o") * F.col("__o") / (F.col("__r") * F.col("__c"))).alias("s"))
             .unionByName(rows.agg(F.count(F.lit(1)).alias("n_a")), allowMissingColumns=True)
             .unionByName(columns.agg(F.count(F.lit(1)).alias("n_b")), allowMissingColumns=True))
    totals = parts.agg(*[F.max(name).alias(name) for name in ("n", "s", "n_a", "n_b")])
    dof = ((F.col("n_a") - 1) * (F.col("n_b") - 1)).cast("bigint")
    stat = F.greatest(F.col("n") * F.col("s") - F.col("n"), F.lit(0.0))
    return totals.select(
        F.col("n").cast("bigint").alias("n"), F.col("n_a"), F.col("n_b"),
        stat.alias("statistic"), dof.alias("dof"),
    ).withColumn("p_value", chi_square_upper_tail(F.col("statistic"), F.col("dof")))
