"""Parquet tables of the register and the benchmark.

Each table is one Parquet dataset named ``<data_dir>/<name>.parquet``.  The
schema is carried by Parquet; column pruning and filter push-down reach the
scan because every job selects its columns declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 17 fields of the register dump, in dump order (field 0 is the record id).
CITIZEN_COLUMNS = [
    "uid", "national_id", "first_name", "last_name", "mother_first", "father_first",
    "gender", "birth_city", "birth_date", "reg_city", "reg_district", "address_city",
    "address_district", "neighborhood", "street_address", "door_no", "misc",
]
CITIZEN_TEXT_COLUMNS = CITIZEN_COLUMNS[1:]

TABLES = ("citizens", "register_deltas", "city_areas", "timing_logs", "benchmark_runs",
          "vector_pairs")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))
