"""Streaming jobs over small, test-built file sequences: restarts, retries and late rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from popreg.operators.deltas import merge_snapshot
from popreg.sources import deltas as src
from popreg.sources.tables import CITIZEN_COLUMNS, CITIZEN_TEXT_COLUMNS
from popreg.streaming import benchmark_runs as runs_stream
from popreg.streaming import timing_logs as logs_stream
from popreg.streaming.register_deltas import RegisterChangeStream

SCHEMA = "uid long, " + ", ".join(f"{c} string" for c in CITIZEN_TEXT_COLUMNS)


def _person(uid, city, surname="A"):
    v = {c: f"{c}{uid}" for c in CITIZEN_TEXT_COLUMNS}
    v.update(address_city=city, last_name=surname)
    return v


def _line(uid, city, surname="A"):
    v = _person(uid, city, surname)
    return "\t".join([str(uid)] + [v[c] for c in CITIZEN_TEXT_COLUMNS])


def _drop(spark, rows, schema, folder, order):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    stamp = time.time() - 1000 + order
    for root, _, files in os.walk(folder):
        for f in files:
            os.utime(os.path.join(root, f), (stamp, stamp))


def test_register_stream_restart_and_retry(spark, tmp_path):
    snap_path = str(tmp_path / "snapshot")
    people = [(u, *_person(u, "X").values()) for u in (1, 2, 3)]
    spark.createDataFrame(people + people[:1], SCHEMA).write.parquet(snap_path)
    e1, e2, e3 = (dt.datetime(2009, m, 1) for m in (1, 2, 3))
    deliveries = [
        [("b.tsv", e2, e2, 1, _line(1, "Y")), ("b.tsv", e2, e2, 2, "junk line")],
        [("c.tsv", e3, e3, 1, _line(4, "Z")), ("c.tsv", e3, e3, 2, _line(2, "Y"))],
        [("a.tsv", e1, e3 + dt.timedelta(days=2), 1, _line(1, "OLD")),      # late file, older extract
         ("b.tsv", e2, e3 + dt.timedelta(days=3), 1, _line(1, "Y"))],       # redelivery
    ]
    incoming = tmp_path / "incoming"
    job = RegisterChangeStream(spark, snap_path, str(incoming) + "/*", str(tmp_path / "work"))
    _drop(spark, deliveries[0], src.RAW_DELTA_SCHEMA, str(incoming / "d0"), 0)
    job.start().awaitTermination()
    for i in (1, 2):
        _drop(spark, deliveries[i], src.RAW_DELTA_SCHEMA, str(incoming / f"d{i}"), i)
    job.start().awaitTermination()
    all_raw = spark.createDataFrame([r for d in deliveries for r in d], src.RAW_DELTA_SCHEMA)
    want = merge_snapshot(spark.read.parquet(snap_path).select(*CITIZEN_COLUMNS).distinct(),
                          src.records(src.classify_lines(all_raw)))
    got = job.snapshot()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    pops = {r["address_city"]: r["population"] for r in job.city_population().collect()}
    assert pops == {"X": 1, "Y": 2, "Z": 1}
    assert {r["reason"] for r in job.quarantine().collect()} == {"field_count"}
    # A micro-batch retried after a failure replaces its own output.
    batch = spark.createDataFrame(deliveries[1], src.RAW_DELTA_SCHEMA)
    job._process(batch, 1)
    assert sorted(map(tuple, job.snapshot().collect())) == sorted(map(tuple, want.collect()))
    assert {r["address_city"]: r["population"] for r in job.city_population().collect()} == pops


RUN_SCHEMA = runs_stream.RUN_SCHEMA


def _run(run_id, device, start, logged, real):
    return (run_id, "h", device, 10, real, 0.1, 0.1, 100, start, logged)


def test_hourly_stats_late_rule_across_batches(spark, tmp_path):
    t = dt.datetime(2021, 5, 1, 10, 0)
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    batches = [
        [_run(1, "CPU", t, t + m, 1.0), _run(2, "CPU", t + 3 * h, t + 2 * m, 3.0),
         _run(3, "CPU", t + h, t + 2 * m, 2.0)],                       # same log time as run 2: not late
        [_run(4, "GPU", t + h, t + 3 * m, 4.0), _run(4, "GPU", t + h, t + 3 * m, 4.0),   # late, copies
         _run(5, "GPU", t + 2 * h + 30 * m, t + 4 * m, None), _run(6, "CPU", t + 3 * h, t + 5 * m, 5.0)],
    ]
    incoming = tmp_path / "runs"
    work = str(tmp_path / "work")
    _drop(spark, batches[0], RUN_SCHEMA, str(incoming / "b0"), 0)
    runs_stream.start_hourly_stats(spark, str(incoming) + "/*", work).awaitTermination()
    _drop(spark, batches[1], RUN_SCHEMA, str(incoming / "b1"), 1)
    runs_stream.start_hourly_stats(spark, str(incoming) + "/*", work).awaitTermination()
    got = {(r["window_start"], r["device"]): (r["runs"], r["mean_real_s"], r["max_real_s"])
           for r in runs_stream.hourly_stats_table(spark, work).collect()}
    assert got == {
        (t, "CPU"): (1, 1.0, 1.0),
        (t + h, "CPU"): (1, 2.0, 2.0),
        (t + 3 * h, "CPU"): (2, 4.0, 5.0),
        (t + 2 * h, "GPU"): (1, None, None),
    }
    dropped = sum(r["dropped_late"] for r in runs_stream.dropped_late_rows(spark, work).collect())
    assert dropped == 1
    final = {(r["window_start"], r["device"]) for r in runs_stream.finalized_windows(spark, work).collect()}
    assert (t, "CPU") in final and (t + 3 * h, "CPU") not in final


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_runs_logged_at_one_instant_do_not_see_each_other(spark, tmp_path, files_per_batch):
    t, h = dt.datetime(2021, 5, 1, 10, 0), dt.timedelta(hours=1)
    files = [[_run(1, "CPU", t, t, 1.0)], [_run(2, "CPU", t + 5 * h, t + h, 2.0)], [_run(3, "CPU", t, t + h, 3.0)],
             [_run(4, "CPU", t, t + 2 * h, 4.0)]]
    for i, rows in enumerate(files):
        _drop(spark, rows, RUN_SCHEMA, str(tmp_path / "runs" / f"b{i}"), i)
    work = str(tmp_path / "work")
    runs_stream.start_hourly_stats(spark, str(tmp_path / "runs") + "/*", work, files_per_batch).awaitTermination()
    got = {r["window_start"]: r["runs"] for r in runs_stream.hourly_stats_table(spark, work).collect()}
    assert got == {t: 2, t + 5 * h: 1}  # only run 4 is late


def test_latest_timings_stream_keeps_newest_start(spark, tmp_path):
    t = dt.datetime(2021, 5, 1)
    d = dt.timedelta(days=1)
    batches = [[_run(1, "CPU", t + d, t + d, 1.0), _run(2, "CPU", t, t + d, 9.0)],
               [_run(3, "CPU", t - d, t + 2 * d, 5.0), _run(4, "CPU", t + 2 * d, t + 2 * d, None)]]
    incoming = tmp_path / "runs"
    work = str(tmp_path / "work")
    for i, b in enumerate(batches):
        _drop(spark, b, RUN_SCHEMA, str(incoming / f"b{i}"), i)
        runs_stream.start_latest_timings(spark, str(incoming) + "/*", work).awaitTermination()
    rows = runs_stream.latest_timings_table(spark, work).collect()
    assert [(r["run_id"], r["real_s"]) for r in rows] == [(1, 1.0)]


def test_log_stream_parses_each_file_once(spark, tmp_path):
    incoming = tmp_path / "logs"
    text = "\nCPU Vector Length: 10 Sum: 5\n\nreal\t0m1.500s\n"
    for i in range(3):
        folder = incoming / f"f{i}"
        folder.mkdir(parents=True)
        (folder / f"log{i}.txt").write_text(text, encoding="utf-8")
        if i == 1:
            logs_stream.start(spark, str(incoming) + "/*", str(tmp_path / "out"),
                              str(tmp_path / "ckpt")).awaitTermination()
    logs_stream.start(spark, str(incoming) + "/*", str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    rows = sorted((r["log_file"], r["seconds"]) for r in logs_stream.read_parsed(spark, str(tmp_path / "out")).collect())
    assert rows == [("log0.txt", 1.5), ("log1.txt", 1.5), ("log2.txt", 1.5)]


def test_many_small_logs_are_one_batch(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for i in range(40):
        (tmp_path / "logs" / f"{i}.txt").write_text("CPU Vector Length: 10 Sum: 5\n\nreal\t0m1.500s\n", encoding="utf-8")
    query = logs_stream.start(spark, str(tmp_path / "logs"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [40]
    assert logs_stream.read_parsed(spark, str(tmp_path / "out")).count() == 40


def test_micro_batches_fit_shuffles_to_their_size(spark, tmp_path, monkeypatch):
    seen = []
    write = runs_stream.write_batch
    monkeypatch.setattr(runs_stream, "write_batch", lambda df, *args, **more: (
        seen.append(df.sparkSession.conf.get("spark.sql.adaptive.enabled")), write(df, *args, **more)))
    t = dt.datetime(2021, 5, 1)
    _drop(spark, [_run(1, "CPU", t, t, 1.0)], RUN_SCHEMA, str(tmp_path / "runs" / "b0"), 0)
    runs_stream.start_hourly_stats(spark, str(tmp_path / "runs") + "/*", str(tmp_path / "work")).awaitTermination()
    assert seen and set(seen) == {"true"}
