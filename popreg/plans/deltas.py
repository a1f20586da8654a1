"""Jobs over the delivered change files of the register.

``ingest_changes`` and ``upsert_changes`` are the batch entry points a data
team schedules: they take input and output locations, write typed tables and
return what they wrote.  The remaining jobs report on deliveries and on what
the merge changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.operators import deltas as ops
from popreg.operators import history
from popreg.session import fresh_work_dir
from popreg.sources import read_table
from popreg.sources import deltas as src
from popreg.sources.tables import CITIZEN_COLUMNS, CITIZEN_TEXT_COLUMNS, table_path


def ingest_changes(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Validate raw change lines at ``raw_path`` and write two tables under ``out_dir``.

    ``records`` holds every valid record line typed by the fixed 17-field
    schema; ``quarantine`` holds every other line with its file, line number
    and reason.  Both are replaced on a re-run.  Returns the records table.
    """
    raw = spark.read.schema(src.RAW_DELTA_SCHEMA).parquet(raw_path)
    # Both outputs come from one parse of the lines, kept until both are written.
    classified = src.classify_lines(raw).persist()
    src.records(classified).write.mode("overwrite").parquet(f"{out_dir}/records")
    src.quarantine(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    classified.unpersist()
    return spark.read.schema(src.RECORD_SCHEMA).parquet(f"{out_dir}/records")


def upsert_changes(spark: SparkSession, snapshot_path: str, raw_path: str, out_dir: str) -> DataFrame:
    """Merge the change lines at ``raw_path`` into the snapshot at ``snapshot_path``.

    Lines are validated and quarantined as by :func:`ingest_changes`; the
    merged snapshot is written to ``<out_dir>/snapshot`` (replaced on a
    re-run) and returned as read back.  The output never depends on the order
    or repetition of deliveries.
    """
    recs = ingest_changes(spark, raw_path, out_dir)
    snapshot = spark.read.parquet(snapshot_path)
    merged = ops.merge_snapshot(snapshot.select(*CITIZEN_COLUMNS), recs)
    merged.write.mode("overwrite").parquet(f"{out_dir}/snapshot")
    return spark.read.parquet(f"{out_dir}/snapshot")


def build_history(spark: SparkSession, snapshot_path: str, raw_path: str, out_dir: str) -> DataFrame:
    """Write every version of every person's record to ``<out_dir>/history``; the table as read back.

    Lines are validated and quarantined as by :func:`ingest_changes`.
    """
    recs = ingest_changes(spark, raw_path, out_dir)
    versions = history.record_history(spark.read.parquet(snapshot_path), recs)
    versions.write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.schema(versions.schema).parquet(f"{out_dir}/history")


def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "register_deltas")


def _records(spark, data_dir) -> DataFrame:
    return src.parse_change_lines(_raw(spark, data_dir))[0]


def _snapshot(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "citizens")


def ingest_register_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change records of the delivered files, typed by the 17-field schema."""
    out = fresh_work_dir(spark, "ingest")
    return ingest_changes(spark, table_path(data_dir, "register_deltas"), out)


def upsert_register_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with all delivered changes merged, newest extract winning."""
    out = fresh_work_dir(spark, "upsert")
    return upsert_changes(spark, table_path(data_dir, "citizens"), table_path(data_dir, "register_deltas"), out)


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every person's record, with the time from and to which it was valid."""
    return build_history(spark, table_path(data_dir, "citizens"), table_path(data_dir, "register_deltas"),
                         fresh_work_dir(spark, "history"))


def city_population_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accounts of each city: opening population, registrations, moves in and out, closing population."""
    return history.population_balance(_snapshot(spark, data_dir), _records(spark, data_dir))


def surname_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose surname the merge changed."""
    return ops.surname_changes(ops.changed_persons(
        _snapshot(spark, data_dir), _records(spark, data_dir), ["last_name"], ["gender"]))


def address_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose address city the merge changed."""
    return ops.address_moves(ops.changed_persons(
        _snapshot(spark, data_dir), _records(spark, data_dir), ["address_city"], ["address_district"]))


def delta_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register column, persons whose value the merge changed."""
    return ops.field_changes(ops.changed_persons(_snapshot(spark, data_dir), _records(spark, data_dir)))


def new_registrations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons new through the change files, per registration city."""
    return ops.new_registrations(_snapshot(spark, data_dir), _records(spark, data_dir))


def delta_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: lines, accepted records, quarantined lines, updates, new persons."""
    return ops.file_summary(_raw(spark, data_dir), read_table(spark, data_dir, "citizens").select("uid"))


def late_delta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after a later-extracted file had arrived."""
    return ops.late_files(_raw(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries were identical."""
    return ops.redelivered(_raw(spark, data_dir))


def quarantined_delta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change line that is not a valid record, with its reason."""
    return src.parse_change_lines(_raw(spark, data_dir))[1]


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The register as :func:`export_citizens` wrote it, equal in every column.

    A folder name cannot hold an empty city, so Spark reads it back as null;
    a registration city is never null, so every such null is an empty city.
    """
    schema = T.StructType([T.StructField("uid", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in CITIZEN_TEXT_COLUMNS]])
    back = spark.read.schema(schema).parquet(out_dir)
    return back.withColumn("reg_city", F.coalesce("reg_city", F.lit(""))).select(*CITIZEN_COLUMNS)


def export_citizens(spark: SparkSession, snapshot_path: str, out_dir: str) -> DataFrame:
    """Write the de-duplicated snapshot partitioned by registration city; rows per city.

    A rebalance hint lets adaptive execution split a city holding a large
    share of persons over several writers and merge small cities, instead
    of one task per city.  The folder is replaced on a re-run.
    """
    snapshot = spark.read.parquet(snapshot_path).select(*CITIZEN_COLUMNS).distinct()
    (snapshot.hint("rebalance", "reg_city")
     .write.mode("overwrite").partitionBy("reg_city").parquet(out_dir))
    return read_export(spark, out_dir).groupBy("reg_city").agg(F.count(F.lit(1)).alias("rows_written"))


def export_citizens_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot written as a folder partitioned by registration city; rows per city."""
    return export_citizens(spark, table_path(data_dir, "citizens"), fresh_work_dir(spark, "export"))
