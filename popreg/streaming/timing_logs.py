"""Parse benchmark log files as they land in a folder.

Each file is read whole (``wholetext``) and parsed on arrival exactly as the
batch parser does.  Parsed runs go to a Parquet file sink, whose commit log
together with the source's file log in the checkpoint gives exactly-once
output across stops and restarts.

Logs are small, so a micro-batch takes thousands of them; its fixed cost would
otherwise outweigh the parsing.  Each core writes one file of runs per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popreg.sources import timing_logs as logs

PARSED_COLUMNS = ["log_file", "line_no", "device", "vector_length", "printed_sum", "seconds"]


def start(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str,
          files_per_batch: int = 10_000, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``log_dir`` into the Parquet table ``out_dir``."""
    # Spark looks up the files of a batch in one task each, unless told otherwise for as long as the stream runs.
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * cores))
    files = session.readStream.option("maxFilesPerTrigger", files_per_batch).text(log_dir, wholetext=True)
    named = files.select(logs.file_name(F.input_file_name()).alias("log_file"),
                         F.col("value").alias("content"))
    parsed = logs.parse_timing_logs(named).select(*PARSED_COLUMNS)
    parsed = parsed.coalesce(cores)
    writer = (parsed.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The runs parsed so far (the sink's committed files only)."""
    return spark.read.parquet(out_dir).select(*PARSED_COLUMNS)
