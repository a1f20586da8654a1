"""The report tables agree with the individual jobs they summarise."""

from __future__ import annotations

import math

from popreg.plans import census, reports
from popreg.sources import read_table
from tests.conftest import scale_dir


def test_census_report_matches_jobs(spark):
    d = scale_dir("sf0.01")
    residents = read_table(spark, d, "citizens").distinct()
    rep = reports.census_questions(residents).collect()
    by_q = {}
    for r in rep:
        by_q.setdefault(r["question"], []).append(r)
    old = census.oldest_man(spark, d).collect()[0]
    assert by_q["oldest_man"][0]["value"] == old["birth_year"]
    ratio = census.gender_ratio(spark, d).collect()[0]
    got = {r["item"]: r["value"] for r in by_q["gender_ratio"]}
    assert got["males"] == ratio["males"] and math.isclose(got["ratio"], ratio["ratio"])
    bands = {r["age_group"]: r["n"] for r in census.age_distribution(spark, d).collect()}
    assert {r["item"]: r["value"] for r in by_q["age_distribution"]} == bands
    tops = {(r["city"], r["rank"]): (r["last_name"], r["n"]) for r in census.top_surnames_by_city(spark, d).collect()}
    assert {(r["grp"], r["rank"]): (r["item"], r["value"]) for r in by_q["top_surnames_by_city"]} == tops
    assert len(by_q["surname_city_chi_square"]) == 3


def test_models_report_has_every_section(spark):
    rows = reports.register_models_report(spark, scale_dir("sf0.001")).collect()
    sections = {r["question"] for r in rows}
    assert sections == {"record_counts", "sample", "population_density", "migration_rates", "city_from_district",
                        "gender_from_first_name", "surname_from_city", "birth_trend"}
    test = sorted((r["rank"], r["value"]) for r in rows if r["question"] == "city_from_district" and r["grp"] == "test")
    assert [k for k, _ in test] == [1, 2, 3, 4, 5]
    assert [v for _, v in test] == sorted(v for _, v in test)


def test_census_report_counts_repeated_records_once(spark, tmp_path):
    from popreg.sources.dump import write_dump

    d = scale_dir("odd")
    write_dump(read_table(spark, d, "citizens"), str(tmp_path / "dump"))
    rows = reports.census_questions_from_dump(spark, str(tmp_path / "dump")).collect()
    ratio = census.gender_ratio(spark, d).collect()[0]
    got = {r["item"]: r["value"] for r in rows if r["question"] == "gender_ratio"}
    assert (got["males"], got["females"]) == (ratio["males"], ratio["females"])
