"""Vector-addition benchmark: run history, cost lines and the arithmetic itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popreg.operators.trend import least_squares_by_group
from popreg.sources.timing_logs import header_lines, run_seconds

NS_PER_1E7 = 10_000_000
MAX_ELEMENT = 99


def latest_runs(runs: DataFrame, group: tuple[str, ...] = ("host", "device", "vector_length"),
                order: tuple[str, ...] = ("started_at", "run_id"),
                keep: tuple[str, ...] = ("run_id", "real_s", "started_at"),
                value: str = "real_s") -> DataFrame:
    """The latest run per group: greatest ``order`` tuple wins; null ``value`` ignored.

    ``max_by`` over a struct key is an ordinary aggregate, reduced map-side,
    so exact repeated rows and hot groups cost nothing extra.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), ordering).alias("w")
    return (runs.filter(F.col(value).isNotNull()).groupBy(*group).agg(best)
            .select(*group, *[F.col(f"w.{c}").alias(c) for c in keep]))


#: A log run is known by its log's host and content and its line, a recorded run by its id.
LINE_KEY = ("host", "content_id", "line_no")
RUN_KEY = (*LINE_KEY, "run_id")
HISTORY_COLUMNS = ("host", "device", "vector_length", "source", "measured_at", "seconds", "log_file", "line_no",
                   "content_id", "run_id")
REJECT_COLUMNS = ("host", "log_file", "line_no", "reason", "measured_at", "content_id")


def logged_runs(logs: DataFrame) -> DataFrame:
    """Every header of the logs (log_file, host, written_at, content); ``seconds`` is null where its time is missing.

    Of logs with the same host and content only the earliest is parsed.
    """
    named = logs.select("log_file", "host", F.col("written_at").alias("measured_at"), "content",
                        F.sha2("content", 256).alias("content_id"))
    first = named.groupBy("host", "content_id").agg(F.min(F.struct("measured_at", "log_file")).alias("first"))
    kept = first.select("host", "content_id", "first.*")
    headers = header_lines(named.join(kept, on=["host", "content_id", "measured_at", "log_file"], how="left_semi"))
    return headers.withColumns({"seconds": run_seconds(F.col("below")), "source": F.lit("log"),
                                "run_id": F.lit(None).cast("bigint")}).drop("below")


def recorded_runs(runs: DataFrame) -> DataFrame:
    """The recorded runs with a wall time as rows of the run history."""
    none = {"log_file": "string", "line_no": "int", "content_id": "string"}
    named = runs.filter(F.col("real_s").isNotNull()).select(
        "*", F.lit("history").alias("source"), F.col("started_at").alias("measured_at"), F.col("real_s").alias("seconds"),
        *[F.lit(None).cast(t).alias(c) for c, t in none.items()])
    return named.select(*HISTORY_COLUMNS)


def earliest_copies(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the one measured first, at equal times from the first log file."""
    others = [c for c in rows.columns if c not in key]
    first = F.min_by(F.struct(*others), F.struct("measured_at", "log_file")).alias("w")
    return rows.groupBy(*key).agg(first).select(*key, "w.*").select(*rows.columns)


def latest_measured(history: DataFrame) -> DataFrame:
    """Per host, device and vector length: number of runs, and the latest with its source.

    At equal times a log run comes before a recorded one, then the last log file and line or the greatest run id.
    """
    order = F.struct("measured_at", F.col("source") == "log", "log_file", "line_no", "run_id")
    return history.groupBy("host", "device", "vector_length").agg(
        F.count(F.lit(1)).alias("runs"), F.max_by(F.struct("source", "measured_at", "seconds"), order).alias("w")
    ).select("host", "device", "vector_length", "runs", "w.*")


def cost_lines(points: DataFrame, x: str = "vector_length", y: str = "real_s",
               device: str = "device") -> DataFrame:
    """Least-squares cost line per device: (device, n, intercept, slope_per_1e7)."""
    fit = least_squares_by_group(points, [device], x, y)
    return fit.select(device, "n", "intercept", (F.col("slope") * NS_PER_1E7).alias("slope_per_1e7"))


def device_speedup(latest: DataFrame) -> DataFrame:
    """CPU against GPU mean wall time per vector length where both were measured."""
    d = F.col("device")
    per_len = latest.groupBy("vector_length").agg(
        F.avg(F.when(d == "CPU", F.col("real_s"))).alias("cpu_mean"),
        F.avg(F.when(d == "GPU", F.col("real_s"))).alias("gpu_mean"),
    )
    return (per_len.filter(F.col("cpu_mean").isNotNull() & F.col("gpu_mean").isNotNull())
            .select("vector_length", "cpu_mean", "gpu_mean",
                    F.when(F.col("cpu_mean") != 0, F.col("gpu_mean") / F.col("cpu_mean")).alias("gpu_over_cpu"),
                    (F.col("gpu_mean") < F.col("cpu_mean")).alias("gpu_faster")))


def suspect_checksums(runs: DataFrame) -> DataFrame:
    """Runs whose printed sum is missing, negative or above 198 x length (integer overflow)."""
    s = F.col("printed_sum")
    reason = (F.when(s.isNull(), F.lit("missing"))
              .when(s < 0, F.lit("negative"))
              .when(s > F.col("vector_length") * (2 * MAX_ELEMENT), F.lit("too_large")))
    # Rows sharing a run_id are exact copies: a distinct over the projection keeps one.
    return (runs.select("run_id", "host", "device", "vector_length", "printed_sum")
            .distinct()
            .withColumn("reason", reason).filter(F.col("reason").isNotNull()))


def _accepted(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.size("a") == F.size("b")))


def rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that cannot be added: (pair_id, reason) with reason a_null, b_null or length_mismatch."""
    reason = (F.when(F.col("a").isNull(), F.lit("a_null"))
              .when(F.col("b").isNull(), F.lit("b_null"))
              .when(F.size("a") != F.size("b"), F.lit("length_mismatch")))
    return pairs.select("pair_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _sum_vector() -> F.Column:
    """C = A + B element by element in single precision (null when either is null)."""
    return F.zip_with("a", "b", lambda x, y: (x + y).cast("float"))


def add_vectors(pairs: DataFrame) -> DataFrame:
    """One row per element of every accepted pair: (pair_id, pos, c)."""
    return (_accepted(pairs).select("pair_id", F.posexplode(_sum_vector()).alias("pos", "c"))
            .select("pair_id", F.col("pos").cast("int").alias("pos"), F.col("c").cast("float").alias("c")))


def vector_checksums(pairs: DataFrame) -> DataFrame:
    """Length, double-precision total and null count of every accepted pair's sum.

    Computed per row with array higher-order functions: no explode, no shuffle.
    """
    c = _sum_vector()
    total = F.aggregate(c, F.lit(0.0).cast("double"),
                        lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
    return _accepted(pairs).select(
        "pair_id",
        F.size("a").cast("bigint").alias("length"),
        total.alias("total"),
        F.size(F.filter(c, lambda x: x.isNull())).cast("bigint").alias("null_elements"),
    )


def crossover(lines: DataFrame, a: str = "CPU", b: str = "GPU") -> DataFrame:
    """Vector length where the cost lines of devices ``a`` and ``b`` cross.

    With y = intercept + slope x per device, the lines meet at
    x* = (intercept_b - intercept_a) / (slope_a - slope_b).  Returns one row:
    crossover_length (null when the lines are parallel or a line is
    missing) and faster_above, the device that is faster beyond it.
    """
    d = F.col("device")
    both = lines.agg(
        F.max(F.when(d == a, F.col("intercept"))).alias("ia"), F.max(F.when(d == a, F.col("slope_per_1e7"))).alias("sa"),
        F.max(F.when(d == b, F.col("intercept"))).alias("ib"), F.max(F.when(d == b, F.col("slope_per_1e7"))).alias("sb"))
    x = F.try_divide((F.col("ib") - F.col("ia")) * NS_PER_1E7, F.col("sa") - F.col("sb"))
    faster = (F.when(F.col("sa") > F.col("sb"), F.lit(b)).when(F.col("sb") > F.col("sa"), F.lit(a)))
    return both.select(F.when(F.col("sa") != F.col("sb"), x).alias("crossover_length"),
                       faster.alias("faster_above"))


def slow_outliers(latest_or_runs: DataFrame, factor: float = 2.0, accuracy: int = 10_000) -> DataFrame:
    """Runs slower than ``factor`` times the median wall time of their device and length.

    The medians come from a mergeable quantile sketch per (device,
    vector_length), so a configuration with very many runs never gathers its
    times in one task; runs are then matched to their medians by an
    equi-join on the small per-configuration table.
    """
    runs = latest_or_runs.filter(F.col("real_s").isNotNull()).select(
        "run_id", "host", "device", "vector_length", "real_s").distinct()
    medians = runs.groupBy("device", "vector_length").agg(
        F.percentile_approx("real_s", 0.5, accuracy).alias("median_s"))
    return (runs.join(medians, on=["device", "vector_length"])
            .filter(F.col("real_s") > F.col("median_s") * factor)
            .select("run_id", "host", "device", "vector_length", "real_s", "median_s",
                    F.try_divide(F.col("real_s"), F.col("median_s")).alias("ratio")))
