"""Versions and monthly accounts on hand-written change files.  All persons are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from popreg.operators.history import population_balance, record_history
from popreg.sources.tables import CITIZEN_TEXT_COLUMNS

SNAPSHOT = "uid long, " + ", ".join(f"{c} string" for c in CITIZEN_TEXT_COLUMNS)
RECORDS = "file_name string, line_no int, extracted_at timestamp, delivered_at timestamp, " + SNAPSHOT


def fields(city, surname="A", misc=""):
    return [{"address_city": city, "last_name": surname, "misc": misc}.get(c, "x") for c in CITIZEN_TEXT_COLUMNS]


def day(month, number):
    return dt.datetime(2009, month, number)


def change(uid, at, city, line=1, name="f", delivered=None, **more):
    return (name, line, at, delivered or at, uid, *fields(city, **more))


@pytest.fixture
def tables(spark):
    snapshot = [(1, *fields("X", misc=None)), (2, *fields("X")), (3, *fields(None)), (1, *fields("X", misc=None))]
    changes = [
        change(1, day(1, 5), "X"),                                # equals the snapshot but for null and empty
        change(1, day(3, 5), "Y", delivered=day(3, 5)),
        change(1, day(2, 5), "Z", delivered=day(4, 1)),           # delivered late, valid between
        change(1, day(3, 5), "Y", delivered=day(5, 1)),           # delivered again
        change(2, day(2, 1), "Y"), change(2, day(2, 20), "X"),    # there and back within a month
        change(4, day(2, 3), "Y", line=1), change(4, day(2, 3), "Z", line=2),   # the later line counts
        change(4, day(5, 1), "Z", surname="B"),                   # changes, but does not move
    ]
    return spark.createDataFrame(snapshot, SNAPSHOT), spark.createDataFrame(changes, RECORDS)


def test_versions_follow_extract_times(tables):
    got = {(r.uid, r.version): (r.valid_from, r.valid_to, r.address_city, r.last_name)
           for r in record_history(*tables).collect()}
    assert got == {
        (1, 1): (None, day(2, 5), "X", "A"), (1, 2): (day(2, 5), day(3, 5), "Z", "A"), (1, 3): (day(3, 5), None, "Y", "A"),
        (2, 1): (None, day(2, 1), "X", "A"), (2, 2): (day(2, 1), day(2, 20), "Y", "A"), (2, 3): (day(2, 20), None, "X", "A"),
        (3, 1): (None, None, None, "A"),
        (4, 1): (day(2, 3), day(5, 1), "Z", "A"), (4, 2): (day(5, 1), None, "Z", "B"),
    }


def test_accounts_balance_each_month(tables):
    got = {(r.month.month, r.city): (r.opening, r.registered, r.moved_in, r.moved_out, r.closing)
           for r in population_balance(*tables).collect()}
    assert got == {
        (1, ""): (1, 0, 0, 0, 1), (1, "X"): (2, 0, 0, 0, 2),
        (2, ""): (1, 0, 0, 0, 1), (2, "X"): (2, 0, 0, 1, 1), (2, "Z"): (0, 1, 1, 0, 2),
        (3, ""): (1, 0, 0, 0, 1), (3, "X"): (1, 0, 0, 0, 1), (3, "Y"): (0, 0, 1, 0, 1), (3, "Z"): (2, 0, 0, 1, 1),
        (4, ""): (1, 0, 0, 0, 1), (4, "X"): (1, 0, 0, 0, 1), (4, "Y"): (1, 0, 0, 0, 1), (4, "Z"): (1, 0, 0, 0, 1),
        (5, ""): (1, 0, 0, 0, 1), (5, "X"): (1, 0, 0, 0, 1), (5, "Y"): (1, 0, 0, 0, 1), (5, "Z"): (1, 0, 0, 0, 1),
    }


def test_without_changes_there_are_no_months(tables):
    snapshot, changes = tables
    assert population_balance(snapshot, changes.limit(0)).count() == 0
    assert record_history(snapshot, changes.limit(0)).count() == 3


def test_whole_rows_are_shuffled_once(spark):
    versions = record_history(spark.createDataFrame([], SNAPSHOT), spark.createDataFrame([], RECORDS))
    # One shuffle for the winners among the change records, one for all versions.
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
