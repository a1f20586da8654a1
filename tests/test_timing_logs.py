"""Parsing benchmark console logs."""

from __future__ import annotations

import datetime as dt

from popreg.plans.benchmarks import log_cost_lines
from popreg.sources import timing_logs as logs

# A made-up log: a build message on top, a run over a minute, extra spaces, an
# error line where the blank line belongs, a negative wrapped sum and a
# truncated last block.
LOG = (
    "nvcc warning: something\n"
    "\n"
    "CPU Vector Length: 1000000 Sum: 98844890\n"
    "\n"
    "real\t0m0.121s\n"
    "user\t0m0.068s\n"
    "sys\t0m0.047s\n"
    "\n"
    "GPU  Vector Length:  200000000  Sum: -1681306471\n"
    "\n"
    "real\t1m5.123s\n"
    "user\t0m8.264s\n"
    "sys\t0m1.015s\n"
    "\n"
    "GPU Vector Length: 5000000 Sum: 494988385\n"
    "CUDA error: out of memory\n"
    "real\t0m0.581s\n"
    "\n"
    "CPU Vector Length: 2000000 Sum:\n"
    "\n"
    "real\t0m0.177s\n"
    "\n"
    "CPU Vector Length: 50000000 Sum: 652956522\n"
    "\n"
)


def test_parse_blocks(spark):
    df = spark.createDataFrame([("a.txt", LOG)], "log_file string, content string")
    rows = sorted(tuple(r) for r in logs.parse_timing_logs(df).collect())
    assert rows == [
        ("a.txt", 3, "CPU", 1000000, 98844890, 0.121),
        ("a.txt", 9, "GPU", 200000000, -1681306471, 65.123),
        ("a.txt", 15, "GPU", 5000000, 494988385, 0.581),
        ("a.txt", 19, "CPU", 2000000, None, 0.177),
    ]
    gaps = logs.missing_times(df).collect()[0]
    assert (gaps["headers"], gaps["timed"], gaps["missing"]) == (5, 4, 1)


def test_read_folder_matches_table(spark, tmp_path):
    (tmp_path / "one.txt").write_text(LOG, encoding="utf-8")
    (tmp_path / "one_copy.txt").write_text(LOG, encoding="utf-8")
    folder = logs.read_log_folder(spark, str(tmp_path))
    assert sorted(r.log_file for r in folder.select("log_file").collect()) == ["one.txt", "one_copy.txt"]
    parsed = logs.parse_timing_logs(folder.select("log_file", "content"))
    assert parsed.count() == 8


def test_cost_lines_take_last_run(spark):
    t0 = dt.datetime(2021, 5, 1)
    text_old = "\nCPU Vector Length: 10 Sum: 1\n\nreal\t0m9.000s\n\nCPU Vector Length: 20 Sum: 1\n\nreal\t0m2.000s\n"
    text_new = "\nCPU Vector Length: 10 Sum: 1\n\nreal\t0m1.000s\n"
    df = spark.createDataFrame([("old.txt", t0, text_old), ("new.txt", t0 + dt.timedelta(days=1), text_new)],
                               "log_file string, written_at timestamp, content string")
    row = log_cost_lines(df).collect()[0]
    assert row["device"] == "CPU" and row["n"] == 2
    assert abs(row["slope_per_1e7"] - 0.1 * 1e7) < 1e-6 and abs(row["intercept"] - 0.0) < 1e-9


def test_names_with_spaces_and_signs_and_long_files(spark, tmp_path):
    run = "\nCPU Vector Length: 10 Sum: 5\n\nreal\t0m0.5s\nuser\t0m0.1s\nsys\t0m0.1s"
    (tmp_path / "run 1+a%.txt").write_text(run * 10_000)
    rows = logs.parse_timing_logs(logs.read_log_folder(spark, str(tmp_path)))
    assert {r["log_file"] for r in rows.select("log_file").distinct().collect()} == {"run 1+a%.txt"}
    assert rows.count() == 10_000
