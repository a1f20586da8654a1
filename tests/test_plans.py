"""Plan properties and invariants of the named jobs."""

from __future__ import annotations

import pytest

from popreg.plans import benchmarks, census, models, statistics
from tests.conftest import scale_dir

PERSON_JOBS = [census.top_surnames_by_city, census.population_density, census.letter_frequency,
               census.age_distribution, census.migration_rates, census.mean_age_by_city,
               census.top_district_by_city, census.surname_diversity_by_city, census.oldest_person_by_city,
               statistics.full_surname_city_chi_square, models.city_from_district, benchmarks.parse_timing_logs,
               benchmarks.vector_add_checksum]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PERSON_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(census.city_population(spark, scale_dir("sf0.01")))
    assert "ReadSchema: struct<uid:bigint,reg_city:string>" in plan


def test_age_bands_sum_to_persons(spark):
    d = scale_dir("odd")
    bands = census.age_distribution(spark, d).collect()
    persons = census.record_counts(spark, d).collect()[0]["n_persons"]
    assert sum(r["n"] for r in bands) == persons


def test_split_is_disjoint_and_complete(spark):
    d = scale_dir("odd")
    split = census.split_citizens(spark, d)
    plausible = census.plausible_age_citizens(spark, d)
    assert split.count() == split.select("uid").distinct().count() == plausible.count()


def test_top_k_accuracy_never_falls(spark):
    rows = sorted(models.top_k_accuracy(spark, scale_dir("odd")).collect(), key=lambda r: r["k"])
    hits = [r["hits"] for r in rows]
    assert hits == sorted(hits) and [r["k"] for r in rows] == [1, 2, 3, 4, 5]


def test_results_do_not_depend_on_partitioning(spark):
    d = scale_dir("sf0.01")
    a = sorted(tuple(r) for r in census.top_surnames_by_city(spark, d).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in census.top_surnames_by_city(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_surnames_of_a_city_are_not_ranked_in_one_task(spark):
    assert "Window" not in _plan(census.surname_diversity_by_city(spark, scale_dir("sf0.01")))
