"""Statistical tests, sketches, record linkage and migration dynamics of the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.operators import approx, chisquare, linkage, markov, misspellings
from popreg.operators import demographics as demo
from popreg.operators import persons as P
from popreg.operators.ranking import count_by
from popreg.session import checkpoint_root
from popreg.sources import read_table

_DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def _citizens(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "citizens")


def surname_city_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of city against surname on the top-three cells of the ten largest cities.

    Only those (at most 30) cells are observed; every other combination of
    their cities and surnames counts as zero, which biases the test toward
    dependence.  Kept as the register's original question asked it.
    """
    people = P.distinct_persons(_citizens(spark, data_dir), ["reg_city", "last_name"])
    cells = demo.ranked_in_top_cities(people, 10, "last_name", 3)
    return chisquare.chi_square_independence(cells, "city", "last_name").select(
        "n", "statistic", "dof", "p_value")


def full_surname_city_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of registration city against surname over all persons and cells."""
    people = P.distinct_persons(_citizens(spark, data_dir), ["reg_city", "last_name"])
    people = people.filter(F.col("reg_city").isNotNull() & F.col("last_name").isNotNull())
    cells = count_by(people, ["reg_city", "last_name"])
    res = chisquare.chi_square_independence(cells, "reg_city", "last_name")
    return res.select("n", F.col("n_a").alias("n_cities"), F.col("n_b").alias("n_surnames"),
                      "statistic", "dof", "p_value")


def approx_distinct_surnames_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct surnames per registration city (about 1% standard error)."""
    return approx.approx_distinct_by(_citizens(spark, data_dir), "reg_city", "last_name")


def approx_median_age_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age per registration city, plausible ages only."""
    people = P.persons_with_age(_citizens(spark, data_dir), ["reg_city"], plausible_only=True)
    return approx.approx_median_by(people, "reg_city", "age").select(
        "reg_city", "n", F.col("approx_median").cast("int").alias("approx_median_age"))


def approx_top_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surnames held by at least 0.5% of persons with a surname, with their counts."""
    people = P.distinct_persons(_citizens(spark, data_dir), ["last_name"])
    return approx.heavy_hitters(people, "last_name", 0.005).select(
        "last_name", F.col("n").cast("double").alias("approx_n"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age deciles of the plausible-age population."""
    people = P.persons_with_age(_citizens(spark, data_dir), plausible_only=True)
    return approx.approx_quantiles(people, "age", _DECILES).select(
        "q", F.col("approx_value").cast("int").alias("approx_age"))


_NAME_KEY = ("first_name", "last_name", "birth_date", "mother_first", "father_first")


def linked_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records linked by a shared national id or an exact name, parents and birth date match."""
    checkpoint_root(spark)
    people = P.distinct_persons(_citizens(spark, data_dir), ["national_id", *_NAME_KEY])
    name_key = F.when(F.greatest(*[F.col(c).isNull() for c in _NAME_KEY]) == F.lit(False),
                      F.to_json(F.array(*[F.col(c) for c in _NAME_KEY])))
    members = linkage.memberships(people, "uid", {"nid": F.col("national_id"), "name": name_key})
    return linkage.clusters(members).select(F.col("id").alias("uid"), "cluster_id", "cluster_size")


def misspelt_record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of records that differ by one typing error in a name or the birth date."""
    columns = ["first_name", "last_name", "mother_first", "father_first", "birth_date"]
    return misspellings.misspelt_links(_citizens(spark, data_dir), columns)


def national_id_clusters_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster size: clusters, persons in them and their share of the register."""
    sizes = linked_record_clusters(spark, data_dir).groupBy("cluster_size").agg(F.count(F.lit(1)).alias("n_persons"))
    everyone = _citizens(spark, data_dir).select("uid").distinct().agg(F.count(F.lit(1)).alias("everyone"))
    return sizes.join(F.broadcast(everyone)).select(
        "cluster_size", (F.col("n_persons") / F.col("cluster_size")).cast("bigint").alias("n_clusters"), "n_persons",
        (F.col("n_persons") / F.col("everyone")).alias("register_share"))


def migration_stationary_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run city shares if today's registration-to-address flows repeated (1,000 steps)."""
    checkpoint_root(spark)
    people = P.persons_with_age(_citizens(spark, data_dir), ["reg_city", "address_city"], plausible_only=True)
    people = people.filter(F.col("reg_city").isNotNull() & F.col("address_city").isNotNull())
    flows = count_by(people, ["reg_city", "address_city"]).checkpoint()
    matrix = markov.transition_matrix(flows, "reg_city", "address_city")
    reg = flows.groupBy(F.col("reg_city").alias("state")).agg(F.sum("n").alias("r"))
    total = reg.agg(F.sum("r")).first()[0] or 0
    states = matrix.select(F.col("src").alias("state")).distinct()
    x0 = (states.join(reg, on="state", how="left")
          .select("state", F.try_divide(F.coalesce(F.col("r"), F.lit(0)).cast("double"),
                                        F.lit(float(total))).alias("share")))
    final = markov.propagate(x0, matrix, 1000)
    return (x0.withColumnRenamed("share", "initial_share")
            .join(final.withColumnRenamed("share", "stationary_share"), on="state", how="left")
            .select(F.col("state").alias("city"), "initial_share",
                    F.coalesce(F.col("stationary_share"), F.lit(0.0)).alias("stationary_share")))
