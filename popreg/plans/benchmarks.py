"""Jobs over the vector-addition benchmark: logs, run history and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.operators import benchmarks as bench
from popreg.session import fresh_work_dir
from popreg.sources import read_table
from popreg.sources import timing_logs as logs
from popreg.sources.tables import table_path
from popreg.sources.versions import VersionedTable


def parse_timing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per timed run found in the raw console logs."""
    parsed = logs.parse_timing_logs(read_table(spark, data_dir, "timing_logs").select("log_file", "content"))
    return parsed.select("log_file", "line_no", "device", "vector_length", "printed_sum", "seconds")


def log_cost_lines(log_table: DataFrame) -> DataFrame:
    """Cost line per device from whole-text logs (log_file, written_at, content).

    The last run per device and vector length wins (ordered by written_at,
    then log_file, then line_no); each device is fitted on its own lengths.
    """
    runs = logs.parse_timing_logs(log_table.select("log_file", "written_at", "content"))
    latest = bench.latest_runs(runs, group=("device", "vector_length"),
                               order=("written_at", "log_file", "line_no"), keep=("seconds",), value="seconds")
    return bench.cost_lines(latest, y="seconds")


def benchmark_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost line per device from the raw timing logs table."""
    return log_cost_lines(read_table(spark, data_dir, "timing_logs"))


def cost_lines_from_log_folder(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cost line per device from a folder of log files, read as whole texts."""
    return log_cost_lines(logs.read_log_folder(spark, log_dir))


def load_runs(spark: SparkSession, logs_path: str, runs_path: str, out_dir: str) -> DataFrame:
    """Add the log files and recorded runs at the given paths to the run history below ``out_dir``; the history.

    One parse of the logs gives both tables, ``history`` and ``rejects`` (headers
    without a time).  Each is merged with what earlier loads have written and
    replaced in one step.  Copies of a log are known by host and content and
    recorded runs by their id, so loading the same input again changes nothing.
    """
    found = bench.logged_runs(spark.read.parquet(logs_path)).persist()
    recorded = bench.recorded_runs(spark.read.parquet(runs_path))
    timed = found.filter("seconds is not null").select(*bench.HISTORY_COLUMNS).unionByName(recorded)
    missing = found.filter("seconds is null").withColumn("reason", F.lit("missing_time"))
    tables = {"history": (timed, bench.RUN_KEY), "rejects": (missing.select(*bench.REJECT_COLUMNS), bench.LINE_KEY)}
    for name, (rows, key) in tables.items():
        table = VersionedTable(spark, f"{out_dir}/{name}")
        if table.latest():
            rows = rows.unionByName(table.read())
        table.replace(bench.earliest_copies(rows, key))
    found.unpersist()
    return VersionedTable(spark, f"{out_dir}/history").read()


def load_logs_into_run_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of runs and latest timing per host, device and vector length over raw logs and recorded runs."""
    out_dir = out_dir or fresh_work_dir(spark, "run-history")
    return bench.latest_measured(load_runs(spark, table_path(data_dir, "timing_logs"),
                                           table_path(data_dir, "benchmark_runs"), out_dir))


def add_vector_pairs(spark: SparkSession, pairs_path: str, out_dir: str) -> DataFrame:
    """Write ``sums``, one row per element of every accepted pair, and ``rejects`` below ``out_dir``; the sums."""
    pairs = spark.read.parquet(pairs_path)
    bench.rejected_pairs(pairs).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    bench.add_vectors(pairs).write.mode("overwrite").parquet(f"{out_dir}/sums")
    return spark.read.parquet(f"{out_dir}/sums")


def _runs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "benchmark_runs")


def latest_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest timing per host, device and vector length."""
    return bench.latest_runs(_runs(spark, data_dir))


def cost_line_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares cost line per device over the latest runs."""
    return bench.cost_lines(bench.latest_runs(_runs(spark, data_dir)))


def device_speedup_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU against GPU mean wall time per vector length."""
    return bench.device_speedup(bench.latest_runs(_runs(spark, data_dir)))


def suspect_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose printed checksum is missing or impossible."""
    return bench.suspect_checksums(_runs(spark, data_dir))


def add_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise float sums of every accepted vector pair."""
    return bench.add_vectors(read_table(spark, data_dir, "vector_pairs"))


def vector_add_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, total and null count of every accepted pair's sum vector."""
    return bench.vector_checksums(read_table(spark, data_dir, "vector_pairs"))


def rejected_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector pairs that cannot be added, with the reason."""
    return bench.rejected_pairs(read_table(spark, data_dir, "vector_pairs"))


def timing_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: headers found, headers timed and headers whose time is missing."""
    return logs.missing_times(read_table(spark, data_dir, "timing_logs").select("log_file", "content"))


def device_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector length beyond which the GPU's cost line beats the CPU's (or the reverse)."""
    return bench.crossover(bench.cost_lines(bench.latest_runs(_runs(spark, data_dir))))


def slow_outlier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs taking more than twice the median wall time of their device and vector length."""
    return bench.slow_outliers(_runs(spark, data_dir))
