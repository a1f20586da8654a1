"""Loading logs and recorded runs into one history, and vector pairs with their rejects.  The runs are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from popreg.operators.benchmarks import latest_measured
from popreg.plans.benchmarks import add_vector_pairs, load_runs
from popreg.sources.versions import VersionedTable

T = dt.datetime(2021, 5, 1)
DAY = dt.timedelta(days=1)
LOGS = "log_file string, host string, written_at timestamp, content string"
RUNS = "run_id long, host string, device string, vector_length long, real_s double, started_at timestamp"


def block(device, length, seconds=None):
    return f"\n{device} Vector Length: {length} Sum: 5\n\n" + (f"real\t0m{seconds}s\n" if seconds else "")


@pytest.fixture
def load(spark, tmp_path):
    def run(name, logs, runs=()):
        spark.createDataFrame(logs, LOGS).write.parquet(str(tmp_path / f"logs-{name}"))
        spark.createDataFrame(list(runs), RUNS).write.parquet(str(tmp_path / f"runs-{name}"))
        history = load_runs(spark, str(tmp_path / f"logs-{name}"), str(tmp_path / f"runs-{name}"), str(tmp_path / "out"))
        latest = {(r.host, r.device, r.vector_length): (r.runs, r.source, r.measured_at, r.seconds)
                  for r in latest_measured(history).collect()}
        rejects = VersionedTable(spark, str(tmp_path / "out" / "rejects")).read()
        return latest, {(r.log_file, r.line_no, r.reason) for r in rejects.collect()}
    return run


def test_history_over_both_sources_and_repeated_loads(load):
    text = block("CPU", 10, 1.5) + block("GPU", 10)
    logs = [("b.txt", "h", T + DAY, text), ("a_copy.txt", "h", T + 3 * DAY, text), ("c.txt", "g", T, text)]
    runs = [(1, "h", "CPU", 10, 2.5, T + DAY), (1, "h", "CPU", 10, 2.5, T + DAY), (2, "h", "CPU", 10, None, T + 9 * DAY),
            (3, "h", "GPU", 10, 3.5, T)]
    latest, rejects = load("first", logs, runs)
    want = {("h", "CPU", 10): (2, "log", T + DAY, 1.5), ("h", "GPU", 10): (1, "history", T, 3.5),
            ("g", "CPU", 10): (1, "log", T, 1.5)}
    assert latest == want
    assert rejects == {("b.txt", 6, "missing_time"), ("c.txt", 6, "missing_time")}
    assert load("again", logs, runs) == (want, rejects)
    latest, more = load("later", [("d.txt", "h", T + 5 * DAY, block("CPU", 10, 4.5)), ("e.txt", "h", T + 6 * DAY, text)])
    assert latest == want | {("h", "CPU", 10): (3, "log", T + 5 * DAY, 4.5)} and more == rejects


def test_vector_sums_and_rejects_are_written_together(spark, tmp_path):
    pairs = [(1, [1.0, 2.0], [3.0, None]), (2, [1.0], [1.0, 2.0]), (3, None, [1.0])]
    spark.createDataFrame(pairs, "pair_id long, a array<float>, b array<float>").write.parquet(str(tmp_path / "pairs"))
    sums = add_vector_pairs(spark, str(tmp_path / "pairs"), str(tmp_path / "out"))
    assert sorted(map(tuple, sums.collect())) == [(1, 0, 4.0), (1, 1, None)]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "rejects")).collect())) == [
        (2, "length_mismatch"), (3, "a_null")]
