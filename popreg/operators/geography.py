"""Population density and validation of the city area table.

The area table is a dimension keyed by exact city name.  Joins against it
are plain equi-joins: adaptive execution broadcasts it at runtime when its
measured size is under the broadcast threshold, and falls back to a
shuffle join otherwise, so no size is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popreg.operators.demographics import city_population, top_cities


def _density(population: str = "population", area: str = "area_km2"):
    a = F.col(area)
    return F.when(a.isNull() | (a == 0), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col(population).cast("double"), a))


def population_density(persons: DataFrame, areas: DataFrame, n: int = 10) -> DataFrame:
    """Density of the n most populous cities: (city_rank, city, population, area_km2, density).

    A city without an area row, with a null area or a zero area gets a null
    density; it never fails the job.
    """
    top = top_cities(persons, n)
    # The preserved side of an outer join cannot be broadcast; the area
    # table is the build side, broadcast by adaptive execution only when its
    # measured size is under the threshold.
    joined = top.join(areas.select("city", "area_km2"), on="city", how="left")
    return joined.select("city_rank", "city", "population", "area_km2",
                         _density().alias("density"))


def density_all_cities(persons: DataFrame, areas: DataFrame, city: str = "reg_city") -> DataFrame:
    """Density of every city with residents: (city, population, area_km2, density)."""
    pop = city_population(persons, city).withColumnRenamed(city, "city")
    joined = pop.join(areas.select("city", "area_km2"), on="city", how="left")
    return joined.select("city", "population", "area_km2", _density().alias("density"))


def city_area_coverage(persons: DataFrame, areas: DataFrame, city: str = "reg_city") -> DataFrame:
    """Cities whose area is missing, null or not positive, and areas nobody lives in."""
    pop = city_population(persons, city).withColumnRenamed(city, "city")
    a = areas.select("city", "area_km2", F.lit(True).alias("has_row"))
    joined = pop.join(a, on="city", how="full")
    issue = (F.when(F.col("population").isNull(), F.lit("unused"))
             .when(F.col("has_row").isNull(), F.lit("missing"))
             .when(F.col("area_km2").isNull(), F.lit("null"))
             .when(F.col("area_km2") <= 0, F.lit("not_positive")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("city", F.coalesce(F.col("population"), F.lit(0)).cast("bigint").alias("population"),
                    "issue"))
