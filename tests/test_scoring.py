"""Scoring persons with saved models.  All persons are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from popreg.operators import naive_bayes as nb
from popreg.plans.models import score_persons

PERSONS = "uid long, address_district string, address_city string, first_name string, gender string"


@pytest.fixture
def model_dirs(spark, tmp_path):
    city = [("d1", "A", "train", 6), ("d1", "B", "train", 1), ("d2", "B", "train", 2), ("d3", "A", "test", 1)]
    gender = [("n1", "K", "train", 3), ("n2", "E", "train", 2), ("n3", "E", "train", 2)]
    for name, feature, label, counts in (("city", "address_district", "address_city", city),
                                         ("gender", "first_name", "gender", gender)):
        path = str(tmp_path / name)
        frame = spark.createDataFrame(counts, f"{feature} string, {label} string, split string, n long")
        nb.save(nb.fit(frame, feature, label, model_dir=path), path, tables=False)
    return str(tmp_path / "city"), str(tmp_path / "gender")


def test_scores_come_from_the_saved_model_and_unknown_values_from_the_priors(spark, model_dirs):
    people = spark.createDataFrame([(1, "d1", "A", "n1", "E"), (2, "d2", "B", "n2", "E"), (3, "nowhere", "A", "", ""),
                                    (4, "d3", None, None, "E")], PERSONS)
    got = {r.uid: r for r in score_persons(spark, people, *model_dirs).collect()}
    # By hand: priors 7/11 and 4/11; two slots, as d3 is the last of three districts.
    d1 = {"A": 7 / 11 * 7 / 8, "B": 4 / 11 * 2 / 5}
    d2 = {"A": 7 / 11 * 1 / 8, "B": 4 / 11 * 3 / 5}
    assert (got[1].predicted_city, got[2].predicted_city) == ("A", "B")
    assert got[1].city_probability == pytest.approx(d1["A"] / sum(d1.values()))
    assert got[2].city_probability == pytest.approx(d2["B"] / sum(d2.values()))
    for unknown in (3, 4):  # not in the vocabulary, and the dropped value
        assert (got[unknown].predicted_city, got[unknown].city_probability) == ("A", pytest.approx(7 / 11))
        assert (got[unknown].predicted_gender, got[unknown].gender_probability) == ("E", pytest.approx(5 / 9))
    assert [(got[i].city_agrees, got[i].gender_agrees) for i in (1, 2, 3, 4)] == [
        (True, False), (True, True), (True, False), (False, True)]
    portions = [score_persons(spark, people.filter(F.col("uid") % 2 == part), *model_dirs) for part in (0, 1)]
    assert sorted(map(tuple, portions[0].unionByName(portions[1]).collect())) == sorted(map(tuple, got.values()))
