"""Misspelt records, trend breaks, surname sketches and name rankings against brute force.  All names are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from popreg.operators import demographics as demo
from popreg.operators.misspellings import _varied, misspelt_links
from popreg.operators.trend_breaks import best_cut, trend_segments
from popreg.plans.sketches import add_deliveries, surnames_so_far
from popreg.sources.tables import CITIZEN_TEXT_COLUMNS


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_links_equal_brute_force(spark):
    r = random.Random(4)
    names = ["", "A", "AA", "AAB", "ABA", "ŞULE", "SULE", "ŞULE ", "ULE", "𝒜B", "ÇB", "B"]
    people = [(i, r.choice(names), r.choice(["X", "XY"]), r.choice(["1", "12", None])) for i in range(400)]
    want = set()
    for a, b in itertools.combinations(people, 2):
        differing = [i for i in (1, 2, 3) if a[i] != b[i]]
        if None not in a + b and len(differing) == 1 and one_edit(a[differing[0]], b[differing[0]]):
            i = differing[0]
            want.add((a[0], b[0], ("", "first", "last", "born")[i], a[i], b[i]))
    frame = spark.createDataFrame(people + people[:9], "uid long, first string, last string, born string")
    got = misspelt_links(frame, ["first", "last", "born"]).collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_records_are_compared_by_one_narrow_row(spark):
    columns = ["first", "last", "born"]
    frame = spark.createDataFrame([(1, "A", "X", "1"), (2, "B", "X", "1"), (3, "A", "Y", "1")],
                                  "uid long, first string, last string, born string")
    found = _varied(frame, columns, "first", "uid")
    assert {(row.id, row.value) for row in found.collect()} == {(1, "A"), (2, "B")}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The names and dates that stay the same are hashed before the only shuffle.
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def squares(x, y):
    if len(set(x)) < 2:
        return 0.0
    slope, intercept = np.polyfit(x, y, 1)
    return float(((y - slope * x - intercept) ** 2).sum())


@pytest.mark.parametrize("seed", range(4))
def test_cuts_equal_exhaustive_search(seed):
    r = np.random.default_rng(seed)
    x = np.sort(r.choice(np.arange(1900, 1960), 16, replace=False))
    y = r.integers(0, 50, 16) + (x > 1930) * 40
    n, best = len(x), {}
    for k in range(1, n // 4 + 1):
        for cut in itertools.combinations(range(1, n), k - 1):
            ends = [0, *cut, n]
            if k == 1 or min(np.diff(ends)) >= 4:
                sse = sum(squares(x[a:b], y[a:b]) for a, b in zip(ends, ends[1:]))
                best[k] = min(best.get(k, (math.inf, None)), (sse, ends[:-1]))
    score = {k: n * math.log(sse / n) + 3 * k * math.log(n) for k, (sse, _) in best.items()}
    assert best_cut(x, y, least=4) == best[min(score, key=score.get)][1]


def test_planted_breaks_are_found(spark):
    rows = [("a", year, 5 * (year - 1900) if year < 1930 else 1000 - 3 * (year - 1900)) for year in range(1900, 1960)]
    rows += [("one", 1950, 7)] + [("two", year, 4) for year in (1950, 1980)]
    points = spark.createDataFrame(rows, "city string, year int, births long")
    got = {(r.city, r.segment): r for r in trend_segments(points, "city", "year", "births").collect()}
    assert set(got) == {("a", 1), ("a", 2), ("one", 1), ("two", 1)}
    first, second = got["a", 1], got["a", 2]
    assert (first.from_year, first.to_year, first.n_years, second.from_year, second.to_year) == (1900, 1929, 30, 1930, 1959)
    assert (first.slope, second.slope) == (pytest.approx(5), pytest.approx(-3))
    assert got["one", 1].slope is None and (got["two", 1].slope, got["two", 1].intercept) == (0, 4)


def test_surname_sketches_grow_with_deliveries(spark, tmp_path):
    days = [dt.datetime(2009, 1, d, h) for d, h in ((1, 1), (1, 5), (3, 1), (4, 1))]

    def line(uid, surname):
        return "\t".join([str(uid), *[surname if c == "last_name" else "x" for c in CITIZEN_TEXT_COLUMNS]])

    def deliver(number, name, surnames, folder):
        lines = [(name, days[0], days[number], i, line(i, s)) for i, s in enumerate(surnames)] or [(name, days[0], days[number], 1, "#")]
        spark.createDataFrame(lines, "file_name string, extracted_at timestamp, delivered_at timestamp, line_no int, line string"
                              ).write.mode("append").parquet(str(tmp_path / folder))

    people = [(i, *[f"N{i % 500}" if c == "last_name" else "x" for c in CITIZEN_TEXT_COLUMNS]) for i in range(900)]
    spark.createDataFrame(people + [(9999, *[None] * 16)], "uid long, " + ", ".join(f"{c} string" for c in CITIZEN_TEXT_COLUMNS)
                          ).write.parquet(str(tmp_path / "people"))
    deliver(0, "a", [f"N{i}" for i in range(400, 700)], "all")
    deliver(1, "b", [], "all")
    deliver(0, "a", [f"N{i}" for i in range(400, 700)], "first")
    add = [str(tmp_path / "people"), str(tmp_path / "first"), str(tmp_path / "out")]
    add_deliveries(spark, *add)
    deliver(2, "a", [f"N{i}" for i in range(400, 700)], "all")   # delivered again
    deliver(3, "c", ["", "NEW"], "all")
    add[:2] = [str(tmp_path / "no-longer-read"), str(tmp_path / "all")]
    for _ in range(2):  # the second time there is nothing new
        got = {(r.file_name, r.delivered_at): (r.approx_surnames, r.approx_total)
               for r in surnames_so_far(add_deliveries(spark, *add)).collect()}
        want = {("a", days[0]): (300, 700), ("b", days[1]): (0, 700), ("a", days[2]): (300, 700), ("c", days[3]): (1, 701)}
        assert set(got) == set(want)
        assert all(got[k] == pytest.approx(want[k], rel=0.05) for k in want)


def test_earlier_ranks_beyond_the_first_are_counted(spark):
    names = {1980: {"A": 1, "B": 5, "C": 5, "D": 4, "E": 3}, 1990: {"A": 9, "C": 2, "NEW": 2, "E": 1}, 2010: {"A": 1}}
    rows = [("K", decade + 3, name) for decade, counts in names.items() for name, n in counts.items() for _ in range(n)]
    persons = spark.createDataFrame(rows, "gender string, birth_year int, first_name string")
    got = {(r.decade, r["rank"]): (r.first_name, r.n, r.previous_rank) for r in demo.first_name_trends(persons, k=3).collect()}
    assert got == {(1980, 1): ("B", 5, None), (1980, 2): ("C", 5, None), (1980, 3): ("D", 4, None),
                   (1990, 1): ("A", 9, 5), (1990, 2): ("C", 2, 2), (1990, 3): ("NEW", 2, None), (2010, 1): ("A", 1, None)}


def test_typical_values_have_hand_computed_scores(spark):
    rows = [("X", "a")] * 6 + [("X", "b")] * 2 + [("Y", "a")] * 2 + [("Y", "b")] * 2 + [("Y", None)] * 9
    got = {(r.reg_city, r["rank"]): (r.last_name, r.n, r.expected, r.score)
           for r in demo.characteristic_values(spark.createDataFrame(rows, "reg_city string, last_name string")).collect()}
    assert got == {("X", 1): ("a", 6, pytest.approx(8 * 8 / 12), pytest.approx(6 * math.log(6 / (64 / 12)))),
                   ("Y", 1): ("b", 2, pytest.approx(4 * 4 / 12), pytest.approx(2 * math.log(2 / (16 / 12))))}
