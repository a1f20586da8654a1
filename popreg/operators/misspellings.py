"""Pairs of records that differ by one typing error in one field.

Two texts are one edit apart when leaving out one character at the same place
makes them equal (a replaced character), or when leaving out a character of
one gives the other (an added one).  So records meet on shortened forms of the field,
together with all their other fields, and no record is compared with all that
share a name.

Most records share their other fields with nobody.  Each field is looked at on its
own, with the other fields as a 128-bit hash, and only records whose others occur with a
second text are kept and shortened.  So one narrow row per record is shuffled at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popreg.session import materialise


_GROUP = ["code", "check"]


def one_edit_pairs(values: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, a, b) for all distinct texts ``value`` of a group that are one edit apart."""
    # Each text as it is, at place 0, and without the character at every other place.
    forms = values.select(*group, "value", F.explode(F.sequence(F.lit(0), F.length("value"))).alias("place")).withColumn(
        "form", F.expr("if(place = 0, value, concat(substring(value, 1, place - 1), substring(value, place + 1)))"))
    # Texts with a common form are at most as many as there are characters to add to it.
    same = Window.partitionBy(*group, "form")
    shared = (forms.withColumn("low", F.min("value").over(same)).withColumn("high", F.max("value").over(same))
              .filter("low < high").groupBy(*group, "form").agg(F.collect_list(F.struct("place", "value")).alias("texts")))
    each = shared.select(*group, "texts", F.explode("texts").alias("x")).select(*group, "x", F.explode("texts").alias("y"))
    replaced = (F.col("x.place") > 0) & (F.col("x.place") == F.col("y.place")) & (F.col("x.value") < F.col("y.value"))
    added = (F.col("x.place") == 0) & (F.col("y.place") > 0)
    return each.filter(replaced | added).select(*group, F.col("x.value").alias("a"), F.col("y.value").alias("b")).distinct()


def _varied(records: DataFrame, columns: Sequence[str], field: str, id_col: str) -> DataFrame:
    """(code, check, id, value) of the records whose other fields occur with another text of ``field`` too."""
    others = [F.col(c) for c in columns if c != field]
    rows = records.select(F.xxhash64(F.lit(0), *others).alias("code"), F.xxhash64(F.lit(1), *others).alias("check"),
                          F.col(id_col).alias("id"), F.col(field).alias("value"))
    same = Window.partitionBy(*_GROUP)
    return (rows.withColumn("low", F.min("value").over(same)).withColumn("high", F.max("value").over(same))
            .filter("low < high").select(*_GROUP, "id", "value").distinct())


def misspelt_links(records: DataFrame, columns: Sequence[str], id_col: str = "uid") -> DataFrame:
    """(uid_a, uid_b, field, value_a, value_b) for records equal in all ``columns`` but one, which is one edit apart.

    Records with a null in any of the columns take no part.
    """
    filled = records.dropna(subset=list(columns))

    def links(field: str) -> DataFrame:
        kept = materialise(_varied(filled, columns, field, id_col), "varied-records")
        pairs = materialise(one_edit_pairs(kept.select(*_GROUP, "value").distinct(), _GROUP), "one-edit-pairs")
        first, second = (kept.select(*_GROUP, F.col("id").alias(f"id_{n}"), F.col("value").alias(n)) for n in "ab")
        return pairs.join(first, on=[*_GROUP, "a"]).join(second, on=[*_GROUP, "b"]).withColumn("field", F.lit(field))

    in_order = F.col("id_a") < F.col("id_b")
    return reduce(DataFrame.unionByName, map(links, columns)).select(
        F.least("id_a", "id_b").alias(f"{id_col}_a"), F.greatest("id_a", "id_b").alias(f"{id_col}_b"), "field",
        F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("value_a"),
        F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("value_b"))
