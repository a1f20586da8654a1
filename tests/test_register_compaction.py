"""Compaction of the register: one complete base at any time, and late files still lose.  All persons are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from popreg.operators import persons
from popreg.sources import deltas as src
from popreg.streaming.register_deltas import RegisterChangeStream
from tests.test_streaming import SCHEMA, _drop, _line, _person


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def job(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    people = [(u, *{**_person(u, "X"), "misc": None}.values()) for u in (1, 2, 3)]
    spark.createDataFrame(people + people[:1], SCHEMA).write.parquet(path)
    job = RegisterChangeStream(spark, path, str(tmp_path / "in") + "/*", str(tmp_path / "work"))
    days = [dt.datetime(2009, 1, d) for d in range(1, 9)]
    job.deliveries = iter([
        [("c.tsv", days[3], days[3], 1, _line(1, "Y")), ("c.tsv", days[3], days[3], 2, _line(4, "Z"))],
        [("a.tsv", days[1], days[5], 1, _line(1, "OLD")), ("a.tsv", days[1], days[5], 2, _line(2, "W"))],
        [("c.tsv", days[3], days[6], 1, _line(1, "Y")), ("d.tsv", days[6], days[6], 1, _line(1, "V"))],
    ])

    def deliver(number):
        _drop(spark, next(job.deliveries), src.RAW_DELTA_SCHEMA, str(tmp_path / "in" / f"d{number}"), number)
        job.start().awaitTermination()
    job.deliver = deliver
    return job


def cities(job):
    return {r.uid: r.address_city for r in job.snapshot().collect()}


def test_compaction_changes_no_answer_and_late_files_lose(job):
    job.deliver(0)
    before = rows(job.snapshot())
    assert rows(job.compact()) == before == rows(job.snapshot())
    record = job.register.latest()
    assert rows(job.compact()) == before and job.register.latest() == record  # nothing new, nothing written
    job.deliver(1)
    assert cities(job) == {1: "Y", 2: "W", 3: "X", 4: "Z"}  # uid 1 keeps the later extract
    job.deliver(2)
    assert rows(job.compact()) == rows(job.snapshot())
    assert cities(job) == {1: "V", 2: "W", 3: "X", 4: "Z"}
    assert job.snapshot().filter("uid = 3 and misc is null").count() == 1
    assert {r.address_city: r.population for r in job.city_population().collect()} == dict.fromkeys("VWXZ", 1)


@pytest.mark.parametrize("stop", ["before the data is complete", "before the switch", "after the switch"])
def test_a_stop_leaves_one_complete_base(job, monkeypatch, stop):
    job.deliver(0)
    first = rows(job.compact())
    job.deliver(1)
    want = rows(job.snapshot())
    with monkeypatch.context() as patched:
        table = type(job.register)
        commit = table._commit

        def stopped(self, *args):
            if stop == "after the switch":
                commit(self, *args)
            raise KeyboardInterrupt
        if stop == "before the data is complete":
            patched.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", stopped)
        else:
            patched.setattr(table, "_commit", stopped)
        with pytest.raises((KeyboardInterrupt, TypeError)):
            job.compact()
    base = rows(job.register.read().select(*job.snapshot().columns))
    assert base == (want if stop == "after the switch" else first)
    assert rows(job.snapshot()) == want == rows(job.compact())


def test_micro_batches_do_not_read_the_register(job, monkeypatch):
    monkeypatch.setattr(RegisterChangeStream, "_base", lambda self: pytest.fail("a batch read the register"))
    job.deliver(0)
    job.deliver(1)


def test_only_rows_of_repeated_persons_are_compared_whole(job, monkeypatch):
    frame = type(job.spark.range(1))
    compared, distinct = [], frame.distinct
    with monkeypatch.context() as patched:
        patched.setattr(frame, "distinct", lambda df: compared.append(df.count()) or distinct(df))
        assert [r[0] for r in rows(job.compact())] == [1, 2, 3]
    assert compared == [2]  # of four rows, both copies of uid 1


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_copies_are_removed_as_by_distinct(spark, monkeypatch, most):
    monkeypatch.setattr(persons, "BROADCAST_UIDS", most)
    people = spark.createDataFrame([(1, "A"), (1, "A"), (1, None), (2, "B"), (None, "C"), (None, "C"), (None, "D")],
                                   "uid long, last_name string")
    assert sorted(map(str, persons.without_copies(people).collect())) == sorted(map(str, people.distinct().collect()))
