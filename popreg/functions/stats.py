"""Statistical column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X ~ chi-square(dof); 1 when dof is 0.

    Uses the regularized upper incomplete gamma function Q(dof/2, stat/2) of
    Apache Commons Math, which ships with Spark, evaluated on the JVM.
    """
    q = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / 2.0),
        (statistic.cast("double") / 2.0),
    ).cast("double")
    return F.when(dof <= 0, F.lit(1.0)).otherwise(q)
