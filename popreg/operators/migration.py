"""Migration between registration place and current address.

A person has moved city when ``reg_city`` differs from ``address_city`` and
moved district when ``reg_district`` differs from ``address_district``;
districts compare by name alone, so a move between same-named districts of
two cities is no district move.  Comparison is null-safe: null against a
value differs, null against null is equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popreg.functions import birth
from popreg.operators.ranking import count_by


def _moved(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def _migration_aggs():
    return [
        F.count(F.lit(1)).alias("population"),
        F.count_if(_moved("reg_city", "address_city")).alias("cross_city"),
        F.count_if(_moved("reg_district", "address_district")).alias("cross_district"),
    ]


def _with_shares(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "cross_city_share": F.try_divide(F.col("cross_city").cast("double"), F.col("population")),
        "cross_district_share": F.try_divide(F.col("cross_district").cast("double"), F.col("population")),
    })


def migration_rates(persons: DataFrame) -> DataFrame:
    """One row: population, cross-city and cross-district counts and shares."""
    return _with_shares(persons.agg(*_migration_aggs())).select(
        "population", "cross_city", "cross_city_share", "cross_district", "cross_district_share")


def migration_by(persons: DataFrame, key) -> DataFrame:
    """Cross-city and cross-district shares within each group of ``key``."""
    return _with_shares(persons.groupBy(key).agg(*_migration_aggs()))


def district_migration_by_city(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    return migration_by(persons, city).select(city, "population", "cross_city_share", "cross_district_share")


def migration_by_age_group(persons: DataFrame) -> DataFrame:
    banded = persons.withColumn("age_group", birth.age_band("age"))
    return migration_by(banded, "age_group").select(
        "age_group", "population", "cross_city_share", "cross_district_share")


def migration_flows(persons: DataFrame) -> DataFrame:
    """Persons per (reg_city, address_city) pair; a null city is a city of its own."""
    return count_by(persons, ["reg_city", "address_city"])


def net_migration(persons: DataFrame) -> DataFrame:
    """Per city: registered, resident, inflow, outflow and net migration.

    Each person contributes one row to its registration city (outflow when it
    lives elsewhere) and one to its address city (inflow when registered
    elsewhere); a single grouped aggregate then adds them up, with no join.
    Null cities are left out.
    """
    moved = _moved("reg_city", "address_city").cast("int")
    sides = F.explode(F.array(
        F.struct(F.col("reg_city").alias("city"), F.lit(1).alias("reg"), F.lit(0).alias("res"),
                 F.lit(0).alias("inflow"), moved.alias("outflow")),
        F.struct(F.col("address_city").alias("city"), F.lit(0).alias("reg"), F.lit(1).alias("res"),
                 moved.alias("inflow"), F.lit(0).alias("outflow"))))
    rows = persons.select(sides.alias("s")).select("s.*").filter(F.col("city").isNotNull())
    return (rows.groupBy("city").agg(
        F.sum("reg").cast("bigint").alias("registered"), F.sum("res").cast("bigint").alias("residents"),
        F.sum("inflow").cast("bigint").alias("inflow"), F.sum("outflow").cast("bigint").alias("outflow"))
        .withColumn("net", F.col("inflow") - F.col("outflow")))
