"""Surname summaries of each delivery, so that distinct surnames are estimated without rereading files.

Each delivered change file gets a HyperLogLog sketch of its surnames, and so
does the snapshot.  Sketches are small, can be merged and are kept as a
table: a new delivery adds its rows and nothing older is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popreg.session import fresh_work_dir
from popreg.sources.deltas import classify_lines, records
from popreg.sources.tables import table_path
from popreg.sources.versions import VersionedTable

#: 2^14 registers: a standard error of about 0.7 %.
PRECISION = 14


def _sketch(name: str):
    return F.hll_sketch_agg(F.when(F.col(name) != "", F.col(name)), F.lit(PRECISION)).alias("surnames")


def add_deliveries(spark: SparkSession, snapshot_path: str, raw_path: str, out_dir: str) -> DataFrame:
    """Add a sketch for each delivery at ``raw_path`` that the table below ``out_dir`` lacks; the table.

    The snapshot has the row without a file name; it is read the first time only.
    """
    table = VersionedTable(spark, f"{out_dir}/surname_sketches")
    raw = spark.read.parquet(raw_path)
    if table.latest():
        known = table.read()
        raw = raw.join(F.broadcast(known.select("file_name", "delivered_at")), on=["file_name", "delivered_at"], how="left_anti")
    else:
        first = spark.read.parquet(snapshot_path).agg(_sketch("last_name"))
        known = first.select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp").alias("delivered_at"),
                             "surnames")
    lines = classify_lines(raw)
    named = records(lines).select("file_name", "delivered_at", "last_name")
    # Deliveries without a valid record have an empty sketch.
    all_files = raw.select("file_name", "delivered_at", F.lit(None).cast("string").alias("last_name")).distinct()
    new = named.unionByName(all_files).groupBy("file_name", "delivered_at").agg(_sketch("last_name"))
    return table.replace(known.unionByName(new))


def surnames_so_far(sketches: DataFrame) -> DataFrame:
    """Per delivery: distinct surnames in it, and in the snapshot and all deliveries up to its time.

    Only sketches are read.  They are merged by day first, so one task merges the days and
    others the deliveries within each day.
    """
    day = F.to_date("delivered_at").alias("day")
    days = sketches.groupBy(day).agg(F.hll_union_agg("surnames").alias("of_day"))
    earlier = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("day", F.hll_union_agg("of_day").over(earlier).alias("before"))
    so_far = Window.partitionBy("day").orderBy("delivered_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = sketches.filter("file_name is not null").select("*", day).withColumn(
        "within", F.hll_union_agg("surnames").over(so_far))
    total = F.hll_sketch_estimate(F.hll_union("before", "within"))
    return within.join(before, on="day").select(
        "file_name", "delivered_at", F.hll_sketch_estimate("surnames").cast("double").alias("approx_surnames"),
        total.cast("double").alias("approx_total"))


def surname_sketches_by_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct surnames of each delivery, and of the register up to it, from stored sketches."""
    return surnames_so_far(add_deliveries(spark, table_path(data_dir, "citizens"), table_path(data_dir, "register_deltas"),
                                          out_dir or fresh_work_dir(spark, "surname-sketches")))
