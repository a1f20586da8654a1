"""Merging change records into the register snapshot, and reports on the merge.

The winning record of a uid is the one with the greatest extract time, then
line number, then file name.  Delivery time never matters, so a file that
arrives late with an older extract cannot override a newer one, and a
redelivered file (identical lines) changes nothing.  The change records are
reduced to one winner per uid; the merged register is every snapshot row
without a winner, plus the winners.  So only the changes are ranked, never the
register, and running the merge again on its own output plus the same files
gives the same rows.

Snapshots may hold exact copies of a row; every function here counts them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popreg.operators.ranking import exclusive_prefix

from popreg.sources.deltas import classify_lines
from popreg.sources.tables import CITIZEN_TEXT_COLUMNS

_ORDER = ("extracted_at", "line_no", "file_name")


def winning_changes(records: DataFrame, columns: Sequence[str] = CITIZEN_TEXT_COLUMNS) -> DataFrame:
    """One row per uid: the given text fields of its winning change record."""
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(*[F.col(c) for c in _ORDER])
    return (records.groupBy("uid").agg(F.max_by(payload, order).alias("w"))
            .select("uid", *[F.col(f"w.{c}").alias(c) for c in columns]))


def merge_snapshot(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """The snapshot with every uid's winning change applied and new uids inserted."""
    winners = winning_changes(records)
    unchanged = (snapshot.select("uid", *CITIZEN_TEXT_COLUMNS)
                 .join(winners.select("uid"), on="uid", how="left_anti").distinct())
    return unchanged.unionByName(winners)


def changed_persons(snapshot: DataFrame, records: DataFrame,
                    columns: Sequence[str] = CITIZEN_TEXT_COLUMNS, new_only: Sequence[str] = ()) -> DataFrame:
    """Snapshot uids that have a winning change: old_* and new_* of ``columns``, new_* of ``new_only``.

    Only uids with a change can differ, so the snapshot's rows meet the
    winners first and copies are removed from what is left.
    """
    old = snapshot.select("uid", *[F.col(c).alias(f"old_{c}") for c in columns])
    changed = [*columns, *new_only]
    new = winning_changes(records, changed).select("uid", *[F.col(c).alias(f"new_{c}") for c in changed])
    return old.join(new, on="uid").distinct()


def _differs(column: str):
    return ~F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))


def surname_changes(changed: DataFrame) -> DataFrame:
    return (changed.filter(_differs("last_name"))
            .select("uid", F.col("old_last_name"), F.col("new_last_name"), F.col("new_gender").alias("gender")))


def address_moves(changed: DataFrame) -> DataFrame:
    return (changed.filter(_differs("address_city"))
            .select("uid", F.col("old_address_city").alias("old_city"), F.col("new_address_city").alias("new_city"),
                    F.col("new_address_district").alias("new_district")))


def field_changes(changed: DataFrame) -> DataFrame:
    """Per text column, how many persons' values the merge altered: (column_name, changed)."""
    counts = changed.agg(*[F.count_if(_differs(c)).alias(c) for c in CITIZEN_TEXT_COLUMNS])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed"))
                                  for c in CITIZEN_TEXT_COLUMNS]))
    return counts.select(stacked.alias("r")).select("r.column_name", "r.changed")


def new_persons(snapshot: DataFrame, records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given fields of all persons in the changes but not in the snapshot."""
    return winning_changes(records, columns).join(snapshot.select("uid"), on="uid", how="left_anti")


def new_registrations(snapshot: DataFrame, records: DataFrame, city: str = "reg_city") -> DataFrame:
    """New uids (in the changes, not the snapshot) per registration city of their winning record."""
    return new_persons(snapshot, records, [city]).groupBy(city).agg(F.count(F.lit(1)).alias("new_persons"))


def file_summary(raw: DataFrame, snapshot_uids: DataFrame) -> DataFrame:
    """Per delivery (file_name, delivered_at): lines, accepted, quarantined, updates, new persons.

    Rows equal in (file_name, delivered_at, line_no) are exact copies, so a
    distinct over the raw columns counts each line once before validation.
    """
    lines = classify_lines(raw.select("file_name", "delivered_at", "line_no", "line").distinct())
    uid = F.when(F.col("reason").isNull(), F.get(F.col("fields"), 0).cast("bigint"))
    tagged = lines.select("file_name", "delivered_at", "reason", uid.alias("uid"))
    known = snapshot_uids.select("uid").distinct().withColumn("known", F.lit(True))
    accepted = F.col("reason").isNull()
    # Quarantined lines have no uid: they are counted without the join, where they would all meet in one task.
    joined = (tagged.filter(accepted).join(known, on="uid", how="left")
              .unionByName(tagged.filter(~accepted), allowMissingColumns=True))
    return joined.groupBy("file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("quarantined"),
        F.count_if(accepted & F.col("known").isNotNull()).alias("updates"),
        F.count_if(accepted & F.col("known").isNull()).alias("new_persons"),
    )


def late_files(raw: DataFrame) -> DataFrame:
    """Files that arrived after a file with a later extract had already arrived.

    A file's arrival is its earliest delivery.  Files are reduced to one row
    per extract time, then a distributed prefix minimum over extract times
    (newest first) gives the earliest arrival among strictly newer extracts.
    """
    files = raw.groupBy("file_name", "extracted_at").agg(
        F.min("delivered_at").alias("delivered_at"), F.count_distinct("line_no").alias("n_lines"))
    per_extract = files.groupBy("extracted_at").agg(F.min("delivered_at").alias("first_arrival"))
    newer = exclusive_prefix(per_extract, [F.desc("extracted_at")], "first_arrival", "newer_arrival", "min")
    return (files.join(newer.select("extracted_at", "newer_arrival"), on="extracted_at")
            .filter(F.col("newer_arrival") < F.col("delivered_at"))
            .select("file_name", "extracted_at", "delivered_at",
                    (F.unix_micros("delivered_at") - F.unix_micros("extracted_at")).cast("double").alias("delay_us"),
                    "n_lines")
            .withColumn("delay_s", F.col("delay_us") / 1e6)
            .select("file_name", "extracted_at", "delivered_at", "delay_s", "n_lines"))


def redelivered(raw: DataFrame) -> DataFrame:
    """Files delivered more than once and whether every delivery carried the same lines.

    Each delivery's set of (line_no, line) pairs is a subset of the file's
    union of pairs, so all deliveries are identical exactly when every
    delivery holds as many distinct pairs as the union.
    """
    pairs = raw.select("file_name", "delivered_at", "line_no", "line").distinct()
    per_delivery = pairs.groupBy("file_name", "delivered_at").agg(F.count(F.lit(1)).alias("n_pairs"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.min("n_pairs").alias("min_pairs"),
    ).filter(F.col("deliveries") >= 2)
    union = (pairs.select("file_name", "line_no", "line").distinct()
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("union_pairs")))
    return (per_file.join(union, on="file_name")
            .select("file_name", "deliveries", "first_delivered_at", "last_delivered_at",
                    (F.col("min_pairs") == F.col("union_pairs")).alias("identical")))
