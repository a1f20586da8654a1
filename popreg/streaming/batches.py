"""Helpers for per-batch, idempotent table writes and their merged reads."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.session import setting


def adaptive(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark fit shuffles to the size of a micro-batch; a stream's session has that switched off."""
    return setting(spark, "spark.sql.adaptive.enabled", "true")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace the output of micro-batch ``batch_id`` under ``table_dir``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/batch_id={batch_id}")


def last_batch(spark: SparkSession, table_dir: str) -> int:
    """The last micro-batch whose output is complete, -1 without any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    done = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch_id=*/_SUCCESS")) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in done), default=-1)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batches written so far (optionally only those before ``before``), with ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*")
        df = df.select(*full.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df
