"""Streams over benchmark runs landing as Parquet files in logged-at order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from popreg.operators.ranking import exclusive_prefix
from popreg.session import discard, materialise
from popreg.streaming.batches import adaptive, read_batches, write_batch

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("vector_length", T.LongType()),
    T.StructField("real_s", T.DoubleType()),
    T.StructField("user_s", T.DoubleType()),
    T.StructField("sys_s", T.DoubleType()),
    T.StructField("printed_sum", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

GROUP = ["host", "device", "vector_length"]
WINNER = ["run_id", "real_s", "started_at"]


def _source(spark: SparkSession, run_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(RUN_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(run_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# --- latest timing per host, device and vector length ------------------------------------------

_LATEST_SCHEMA = T.StructType([RUN_SCHEMA[c] for c in GROUP + WINNER])


def start_latest_timings(spark: SparkSession, run_dir: str, work_dir: str, files_per_batch: int = 4,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the latest run per group with a stateful streaming aggregation.

    The state store holds one winner per group (greatest started_at, then
    run_id, null real_s ignored), so a run logged late still replaces an
    older winner and an older run logged late never does.  In update mode
    each micro-batch emits only the groups whose winner changed; they are
    written under the batch id, and :func:`latest_timings_table` takes each
    group's row from its latest batch.
    """
    runs = _source(spark, run_dir, files_per_batch).filter(F.col("real_s").isNotNull())
    best = F.max_by(F.struct(*[F.col(c) for c in WINNER]), F.struct("started_at", "run_id")).alias("w")
    latest = runs.groupBy(*GROUP).agg(best).select(*GROUP, *[F.col(f"w.{c}").alias(c) for c in WINNER])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/updates", batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return _trigger(writer, available_now).start()


def latest_timings_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current winners: each group's row from the last batch that updated it."""
    updates = read_batches(spark, f"{work_dir}/updates", _LATEST_SCHEMA)
    best = F.max_by(F.struct(*[F.col(c) for c in WINNER]), F.col("batch_id")).alias("w")
    return updates.groupBy(*GROUP).agg(best).select(*GROUP, *[F.col(f"w.{c}").alias(c) for c in WINNER])


# --- hourly statistics with a late-row rule ---------------------------------------------------

LATENESS = "1 hour"
_KEPT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("device", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("real_s", T.DoubleType()),
    T.StructField("window_day", T.DateType()),
])
_PROGRESS_SCHEMA = T.StructType([
    # In microseconds: the newest logged_at, the greatest started_at of all rows, and that of the rows
    # logged strictly before the newest logged_at.
    T.StructField("newest_logged", T.LongType()), T.StructField("greatest", T.LongType()),
    T.StructField("greatest_before", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("dropped_late", T.LongType()),
])
_FINAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("device", T.StringType()),
    T.StructField("runs", T.LongType()), T.StructField("mean_real_s", T.DoubleType()),
    T.StructField("max_real_s", T.DoubleType()),
])


def _micros(value: int | None) -> Column:
    return F.timestamp_micros(F.lit(value).cast("long"))


def _running_max_before(rows: DataFrame, newest: int | None, greatest: int | None,
                        greatest_before: int | None) -> DataFrame:
    """Add ``threshold``: the greatest started_at of rows logged strictly earlier.

    Rows of a micro-batch are first reduced to one row per logged_at value
    (so rows logged at the same instant do not see each other); a
    distributed exclusive prefix maximum over those is joined back and
    combined with what earlier batches carry over.  A row logged at the
    newest instant of those batches sees only their rows logged before it.
    """
    per_time = rows.groupBy("logged_at").agg(F.max("started_at").alias("m"))
    running = exclusive_prefix(per_time, [F.asc("logged_at")], "m", "in_batch", "max").select("logged_at", "in_batch")
    carried = F.when(F.col("logged_at") > _micros(newest), _micros(greatest)).otherwise(_micros(greatest_before))
    return (rows.join(running, on="logged_at")
            .withColumn("threshold", F.greatest(F.col("in_batch"), carried)).drop("in_batch"))


def _window_stats(kept: DataFrame) -> DataFrame:
    # Copies of a run are identical, so a distinct over the kept columns counts each run once.
    per_run = kept.select("run_id", "device", "window_start", "real_s").distinct()
    return per_run.groupBy("window_start", "device").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("real_s").alias("mean_real_s"), F.max("real_s").alias("max_real_s"))


def start_hourly_stats(spark: SparkSession, run_dir: str, work_dir: str, files_per_batch: int = 4,
                       available_now: bool = True) -> StreamingQuery:
    """Hourly run statistics per device by start time, dropping late runs.

    A run is late when its started_at is more than one hour earlier than the
    greatest started_at among runs logged strictly before it, whatever the
    micro-batch boundaries.  Per batch the job writes (under its batch id):
    the kept runs, its progress (what later batches compare with, and late
    rows dropped) and the windows that became final, i.e. those ending an hour
    before the greatest start that every later run is compared with.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = read_batches(spark, f"{work_dir}/progress", _PROGRESS_SCHEMA, before=batch_id)
        newest, greatest, before = progress.agg(
            F.max("newest_logged"), F.max("greatest"), F.max("greatest_before")).first()
        rows = materialise(batch.distinct(), "arrived-runs")
        marked = _running_max_before(rows, newest, greatest, before)
        late = F.col("started_at") < F.col("threshold") - F.expr(f"INTERVAL {LATENESS}")
        marked = marked.withColumn("late", F.coalesce(late, F.lit(False)))
        marked = materialise(marked, "marked-runs")
        kept = marked.filter(~F.col("late")).select(
            "run_id", "device", F.date_trunc("hour", "started_at").alias("window_start"), "real_s",
            F.to_date("started_at").alias("window_day"))
        # Partitioned by day, so closing windows reads only the days that can close.
        write_batch(kept, f"{work_dir}/kept", batch_id, partition_by=["window_day"])
        stats = marked.agg(F.unix_micros(F.max("logged_at")).alias("newest"), F.count(F.lit(1)).alias("rows"),
                           F.unix_micros(F.max("started_at")).alias("greatest"),
                           F.count_if("late").alias("dropped_late")).first()

        def largest(*values: int | None) -> int | None:
            return max([v for v in values if v is not None], default=None)

        new_newest = largest(newest, stats["newest"])
        earlier = marked.filter(F.col("logged_at") < _micros(new_newest)).agg(F.unix_micros(F.max("started_at"))).first()[0]
        new_before = largest(before, earlier, greatest if newest is not None and new_newest > newest else None)
        progress_row = spark.createDataFrame(
            [(new_newest, largest(greatest, stats["greatest"]), new_before, stats["rows"], stats["dropped_late"])],
            _PROGRESS_SCHEMA)
        if new_before is not None:
            all_kept = read_batches(spark, f"{work_dir}/kept", _KEPT_SCHEMA).filter(F.col("batch_id") <= batch_id)
            watermark = _micros(new_before) - F.expr(f"INTERVAL {LATENESS}")
            done = all_kept.filter((F.col("window_day") <= F.to_date(watermark))
                                   & (F.col("window_start") + F.expr("INTERVAL 1 hour") <= watermark))
            if before is not None:
                old_wm = _micros(before) - F.expr(f"INTERVAL {LATENESS}")
                done = done.filter((F.col("window_day") >= F.to_date(old_wm))
                                   & (F.col("window_start") + F.expr("INTERVAL 1 hour") > old_wm))
            write_batch(_window_stats(done), f"{work_dir}/final", batch_id)
        write_batch(progress_row, f"{work_dir}/progress", batch_id)
        discard(rows, marked)

    def process_adaptively(batch: DataFrame, batch_id: int) -> None:
        with adaptive(batch.sparkSession):
            process(batch, batch_id)

    writer = (_source(spark, run_dir, files_per_batch).writeStream.foreachBatch(process_adaptively)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return _trigger(writer, available_now).start()


def hourly_stats_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Statistics of every window seen so far, finalized or still open."""
    kept = read_batches(spark, f"{work_dir}/kept", _KEPT_SCHEMA)
    return _window_stats(kept).select("window_start", "device", "runs", "mean_real_s", "max_real_s")


def finalized_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Windows written as final: no later run can change them."""
    return read_batches(spark, f"{work_dir}/final", _FINAL_SCHEMA).drop("batch_id")


def dropped_late_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Late rows dropped per micro-batch."""
    return read_batches(spark, f"{work_dir}/progress", _PROGRESS_SCHEMA).select("batch_id", "rows", "dropped_late")
