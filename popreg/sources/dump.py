"""The register's tab-separated text dump.

One person per line, 17 fields joined by tabs, no header, no quoting and no
trimming.  A line of any other width (blank lines, comments, truncated or
merged records) is dropped silently; a field holding a double quote is
kept as it is; trailing empty fields count.  Empty fields stay empty
strings: the dump has no null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.sources.tables import CITIZEN_COLUMNS


def read_dump(spark: SparkSession, path: str, columns: Sequence[str] = CITIZEN_COLUMNS, sep: str = "\t",
              id_field: int = 0) -> DataFrame:
    """Lines of exactly ``len(columns)`` fields as rows; the ``id_field`` becomes bigint ``uid``.

    The text source splits files across tasks by byte ranges, so a large
    dump is read in parallel; the width check is a filter on the split array.
    """
    n = len(columns)
    f = F.split(F.col("value"), sep, -1)
    rows = spark.read.text(path).select(f.alias("f")).filter(F.size("f") == n)
    out = []
    for i, c in enumerate(columns):
        v = F.get(F.col("f"), i)
        out.append((v.try_cast("bigint") if i == id_field else v).alias("uid" if i == id_field else c))
    return rows.select(*out)


def write_dump(df: DataFrame, path: str, columns: Sequence[str] = CITIZEN_COLUMNS, sep: str = "\t") -> None:
    """Write rows as a dump: fields joined by ``sep``, nulls as empty fields; replaces ``path``."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)
