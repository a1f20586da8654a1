"""The register through time: versions of every record, and monthly population accounts.

A change record is valid from its extract time until the next record of the
same person.  Delivery times and repeated deliveries play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popreg.sources.tables import CITIZEN_TEXT_COLUMNS


def _versions(snapshot: DataFrame, records: DataFrame, columns: list[str]) -> DataFrame:
    """(uid, extracted_at, columns): the snapshot row and the winning record of every extract time, dealt by uid."""
    first = snapshot.select("uid", F.lit(None).cast("timestamp").alias("extracted_at"), *columns)
    winner = F.max_by(F.struct(*columns), F.struct("line_no", "file_name")).alias("w")
    later = records.groupBy("uid", "extracted_at").agg(winner).select("uid", "extracted_at", "w.*")
    # Copies of snapshot rows go, and versions are put in order, where their person's rows are: whole rows move once.
    return first.unionByName(later).repartition("uid").distinct()


def _by_time() -> Window:
    # The versions of one person: as many as there are files that name them.
    return Window.partitionBy("uid").orderBy(F.asc_nulls_first("extracted_at"))


def _as_compared(columns: list[str]) -> Column:
    """The fields with null and the empty string alike."""
    return F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def record_history(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """One row per version: uid, version from 1, valid_from, valid_to and the text fields.

    ``valid_from`` is null for the snapshot row and ``valid_to`` for the last
    version.  A record equal to the one before it opens no version.
    """
    seen = _versions(snapshot, records, CITIZEN_TEXT_COLUMNS).withColumn("now", _as_compared(CITIZEN_TEXT_COLUMNS))
    changed = seen.withColumn("before", F.lag("now").over(_by_time())).filter(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select("uid", F.row_number().over(_by_time()).alias("version"), F.col("extracted_at").alias("valid_from"),
                          F.lead("extracted_at").over(_by_time()).alias("valid_to"), *CITIZEN_TEXT_COLUMNS)


def population_balance(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Per month and city: opening, registered, moved_in, moved_out and closing population.

    Each person's city at the end of a month is that of the last record extracted
    in it.  A person so adds at most one event a month, and only if the city
    differs from the one before; the populations are running sums of the events, so no
    month reads the register again.  Months without events repeat the last balance.
    """
    month = F.trunc("extracted_at", "month")
    people = snapshot.select("uid", F.coalesce("address_city", F.lit("")).alias("city")).distinct()
    start = people.groupBy("city").agg(F.count(F.lit(1)).alias("start"))
    last = F.max_by("address_city", F.struct("extracted_at", "line_no", "file_name"))
    ends = records.groupBy("uid", month.alias("month")).agg(F.coalesce(last, F.lit("")).alias("city"))
    # Only persons with a change are looked up in the snapshot.
    known = people.join(ends.select("uid").distinct(), on="uid", how="left_semi")
    states = ends.unionByName(known.withColumn("month", F.lit(None).cast("date")))
    before = F.lag("city").over(Window.partitionBy("uid").orderBy(F.asc_nulls_first("month")))
    moves = states.withColumn("old", before).filter("month is not null and not city <=> old")
    arrivals = moves.select("month", "city", F.col("old").isNull().cast("long").alias("registered"),
                            F.col("old").isNotNull().cast("long").alias("moved_in"), F.lit(0).cast("long").alias("moved_out"))
    left = moves.filter("old is not null").select("month", F.col("old").alias("city"), F.lit(0).alias("registered"),
                                                  F.lit(0).alias("moved_in"), F.lit(1).alias("moved_out"))
    events = arrivals.unionByName(left).groupBy("month", "city").agg(
        *[F.sum(c).alias(c) for c in ("registered", "moved_in", "moved_out")])
    span = records.agg(F.trunc(F.min("extracted_at"), "month").alias("a"), F.trunc(F.max("extracted_at"), "month").alias("b"))
    months = span.filter("a is not null").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    cities = start.select("city").unionByName(events.select("city")).distinct()
    # One row per month and city, each city's months in a window of their own.
    grid = (cities.join(F.broadcast(months)).join(events, on=["month", "city"], how="left").join(start, on="city", how="left")
            .na.fill(0, ["registered", "moved_in", "moved_out", "start"]))
    change = F.col("registered") + F.col("moved_in") - F.col("moved_out")
    closing = F.col("start") + F.sum(change).over(Window.partitionBy("city").orderBy("month"))
    return (grid.withColumn("closing", closing).withColumn("opening", F.col("closing") - change)
            .filter("opening > 0 or closing > 0")
            .select("month", "city", "opening", "registered", "moved_in", "moved_out", "closing"))
