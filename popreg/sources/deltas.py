"""Delivered change files of the register.

Each row of the raw table is one text line of a change file, with the file's
name, its extract time and the time this copy was delivered.  A record line
holds the 17 dump fields joined by tabs (no quoting, no trimming).  The
schema is fixed and declared here; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popreg.sources.tables import CITIZEN_COLUMNS, CITIZEN_TEXT_COLUMNS

N_FIELDS = len(CITIZEN_COLUMNS)
_UID = r"\A[0-9]{1,18}\z"

RAW_DELTA_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("extracted_at", T.TimestampType(), False),
    T.StructField("delivered_at", T.TimestampType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

RECORD_SCHEMA = T.StructType(
    [RAW_DELTA_SCHEMA["file_name"], RAW_DELTA_SCHEMA["line_no"], RAW_DELTA_SCHEMA["extracted_at"],
     RAW_DELTA_SCHEMA["delivered_at"], T.StructField("uid", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), False) for c in CITIZEN_TEXT_COLUMNS])

QUARANTINE_SCHEMA = T.StructType([
    RAW_DELTA_SCHEMA["file_name"], RAW_DELTA_SCHEMA["line_no"], RAW_DELTA_SCHEMA["extracted_at"],
    RAW_DELTA_SCHEMA["delivered_at"], T.StructField("reason", T.StringType(), False),
    RAW_DELTA_SCHEMA["line"],
])


def _fields(line: Column) -> Column:
    """Split on every tab, keeping empty fields, after removing one trailing CR."""
    return F.split(F.regexp_replace(line, "\r\\z", ""), "\t", -1)


def classify_lines(raw: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reason`` (null for a valid record) to raw change lines."""
    f = _fields(F.col("line"))
    stripped = F.regexp_replace(F.col("line"), "\r\\z", "")
    reason = (F.when(stripped == "", F.lit("blank"))
              .when(stripped.startswith("#"), F.lit("comment"))
              .when(F.size(f) != N_FIELDS, F.lit("field_count"))
              .when(F.get(f, 0) == F.lit("uid"), F.lit("header"))
              .when(~F.get(f, 0).rlike(_UID), F.lit("bad_uid")))
    return raw.withColumn("fields", f).withColumn("reason", reason)


def records(classified: DataFrame) -> DataFrame:
    """Valid record lines as typed rows: metadata, uid, then the 16 text fields verbatim."""
    f = F.col("fields")
    text = [F.get(f, i + 1).alias(c) for i, c in enumerate(CITIZEN_TEXT_COLUMNS)]
    return (classified.filter(F.col("reason").isNull())
            .select("file_name", "line_no", "extracted_at", "delivered_at",
                    F.get(f, 0).cast("bigint").alias("uid"), *text))


def quarantine(classified: DataFrame) -> DataFrame:
    """Every other line with its reason."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "extracted_at", "delivered_at", "reason", "line"))


def parse_change_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantined lines) of a raw change-line table."""
    c = classify_lines(raw)
    return records(c), quarantine(c)
