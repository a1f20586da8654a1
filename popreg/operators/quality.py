"""Integrity and quality checks of a register snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popreg.functions import birth
from popreg.operators.persons import plausible_age


def record_counts(citizens: DataFrame) -> DataFrame:
    """Rows, distinct persons and plausible-age persons: (n_rows, n_persons, n_plausible).

    One shuffle on uid: each uid's copies collapse to one row carrying its
    copy count, then a global aggregate adds them up.
    """
    per_uid = (citizens.select("uid", birth.age("birth_date").alias("age"))
               .groupBy("uid")
               .agg(F.count(F.lit(1)).alias("copies"), F.max(plausible_age("age")).alias("plausible")))
    return per_uid.agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_persons"),
        F.count_if(F.col("plausible")).alias("n_plausible"),
    )


def invalid_birth_dates(persons: DataFrame) -> DataFrame:
    """Persons whose date gives no year, an age above 150 or a birth after 2009."""
    y = F.col("birth_year")
    reason = (F.when(y.isNull(), F.lit("no_year"))
              .when(F.lit(birth.AS_OF_YEAR) - y > birth.MAX_PLAUSIBLE_AGE, F.lit("too_old"))
              .when(y > birth.AS_OF_YEAR, F.lit("future")))
    return (persons.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("uid", "birth_date", "reason"))


def national_id_conflicts(persons: DataFrame) -> DataFrame:
    """National ids held by two or more uids: (national_id, n_uids, uids ascending).

    The conflicting ids are found first with a plain count (partial
    aggregation, no lists); uid lists are gathered only for those ids.
    """
    ids = persons.filter(F.col("national_id").isNotNull()).select("national_id", "uid")
    shared = (ids.groupBy("national_id").agg(F.count(F.lit(1)).alias("n_uids"))
              .filter(F.col("n_uids") >= 2))
    lists = (ids.join(shared.select("national_id"), on="national_id", how="left_semi")
             .groupBy("national_id").agg(F.sort_array(F.collect_list("uid")).alias("uids")))
    return shared.join(lists, on="national_id").select("national_id", "n_uids", "uids")


_BLANKS = r"(\A[ \t\r\n])|([ \t\r\n]\z)"


def quality_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, empty strings, padded values and distinct values.

    The table is unpivoted to (column, value) so that one aggregation serves
    every column; exact distinct counts come from a (column, value) group-by
    with map-side combining, which stays balanced when one value dominates.
    """
    cols = df.columns
    positions = {c: i for i, c in enumerate(cols)}
    typed = [F.struct(F.lit(c).alias("column_name"),
                      F.col(c).cast("string").alias("value"),
                      F.lit(isinstance_string(df, c)).alias("is_text")) for c in cols]
    long = df.select(F.explode(F.array(*typed)).alias("kv")).select("kv.*")
    per_value = long.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    text = F.col("is_text")
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(text & (v == ""), F.col("n")).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.when(text & v.rlike(_BLANKS), F.col("n")).otherwise(0)).cast("bigint").alias("n_padded"),
        F.count(v).alias("n_distinct"),
    )
    pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(positions[c]))])
    return prof.select("column_name", pos[F.col("column_name")].cast("int").alias("position"),
                       "n_rows", "n_null", "n_empty", "n_padded", "n_distinct")


def isinstance_string(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "string"


def citizen_duplicates(citizens: DataFrame) -> DataFrame:
    """uids held by two or more rows: (uid, copies, identical).

    Duplicate uids are found on the uid column alone; only their rows are
    read again and compared, so the full-width shuffle covers the few
    repeated records, not the whole register.
    """
    copies = (citizens.groupBy("uid").agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    rows = citizens.join(copies.select("uid"), on="uid", how="left_semi")
    whole = F.struct(*[F.col(c) for c in citizens.columns])
    variants = rows.groupBy("uid").agg(F.count_distinct(whole).alias("variants"))
    return (copies.join(variants, on="uid")
            .select("uid", "copies", (F.col("variants") == 1).alias("identical")))
