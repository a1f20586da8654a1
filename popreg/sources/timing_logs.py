"""Console logs of the vector-addition benchmark.

A log repeats a block per run::

    <blank line>
    CPU Vector Length: 1000000 Sum: 98844890
    <blank line>
    real\t0m0.121s
    user\t0m0.068s
    sys\t0m0.047s

A header is a line whose first word is exactly ``CPU`` or ``GPU`` and whose
fourth word is an integer (the vector length); the sixth word, when an
integer, is the printed checksum.  The run's wall time is on the line exactly
two below the header when that line reads ``real <minutes>m<seconds>s``;
minutes count, so ``1m5.000s`` is 65 seconds.  Words are separated by runs
of white space.

Parsing works on each file's whole text with array functions: the lines are
split once and paired with the lines two below them by position, so the work
grows with the length of a file and nothing is shuffled.  Files are parsed in parallel; one file is
one row, so the work spreads over many files, as benchmark logs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INT = r"\A[+-]?[0-9]+\z"
_TIME = r"\A([0-9]+)m([0-9]+(?:\.[0-9]*)?)s\z"
DEVICES = ("CPU", "GPU")


def _words(line: Column) -> Column:
    stripped = F.regexp_replace(line, r"\A\s+|\s+\z", "")
    return F.split(stripped, r"\s+")


def _int_word(words: Column, i: int) -> Column:
    w = F.get(words, i)
    return F.when(w.rlike(_INT), w.try_cast("bigint"))


def file_name(path: Column) -> Column:
    """The plain name of a file from the percent-encoded path that Spark reports."""
    last = F.element_at(F.split(path, "/"), -1)
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Whole-text log files of a folder: (log_file, written_at, content).

    ``log_file`` is the file name and ``written_at`` the file's modification
    time.  Each file is one row, read in parallel across files.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(
        file_name(F.col("_metadata.file_path")).alias("log_file"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("content"),
    )


def header_lines(logs: DataFrame) -> DataFrame:
    """Every header line with the line two below it.

    Columns: the input columns except ``content``, plus line_no (from 1),
    device, vector_length, printed_sum, below (text of the line two below, or
    null past the end of the file).
    """
    lines = F.split(F.col("content"), "\n", -1)
    keep = [c for c in logs.columns if c != "content"]
    # Each line with the line two below it, paired once for the whole file.
    pairs = F.arrays_zip(lines, F.slice(lines, 3, F.size(lines)))
    each = logs.select(*keep, F.posexplode(pairs).alias("at", "pair")).select(
        *keep, (F.col("at") + 1).alias("line_no"), F.col("pair").getField("0").alias("line"),
        F.col("pair").getField("1").alias("below"))
    w = _words(F.col("line"))
    hdr = each.filter(F.get(w, 0).isin(*DEVICES) & F.get(w, 3).rlike(_INT))
    return hdr.select(
        *keep,
        F.col("line_no").cast("int").alias("line_no"),
        F.get(w, 0).alias("device"),
        _int_word(w, 3).alias("vector_length"),
        _int_word(w, 5).alias("printed_sum"),
        "below",
    )


def run_seconds(below: Column) -> Column:
    """Seconds of a ``real <m>m<s>s`` line, or null when the line is anything else."""
    w = _words(below)
    t = F.get(w, 1)
    ok = (F.get(w, 0) == "real") & t.rlike(_TIME)
    minutes = F.regexp_extract(t, _TIME, 1).try_cast("double")
    seconds = F.regexp_extract(t, _TIME, 2).try_cast("double")
    return F.when(ok, minutes * 60.0 + seconds)


def parse_timing_logs(logs: DataFrame) -> DataFrame:
    """One row per header with a time: input columns but content, then
    line_no, device, vector_length, printed_sum, seconds."""
    hdr = header_lines(logs).withColumn("seconds", run_seconds(F.col("below")))
    return hdr.filter(F.col("seconds").isNotNull() & F.col("vector_length").isNotNull()).drop("below")


def missing_times(logs: DataFrame) -> DataFrame:
    """Per log file: headers, headers with a time, headers whose time is missing."""
    hdr = header_lines(logs).withColumn("seconds", run_seconds(F.col("below")))
    return hdr.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("headers"),
        F.count("seconds").alias("timed"),
        F.count_if(F.col("seconds").isNull()).alias("missing"),
    )
