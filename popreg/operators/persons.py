"""Person-level preparation of the register snapshot.

The snapshot may hold exact repeats of a record (same uid, every column
equal).  Every person-level question counts a uid once, so the first step of
most jobs is :func:`distinct_persons` on the columns the job needs: Catalyst
prunes the scan to those columns and the de-duplication shuffles only them,
hash-partitioned on all kept columns including the unique uid, which spreads
evenly whatever the skew of the other columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popreg.functions import birth, keys
from popreg.session import materialise

#: Repeated uids that are sent to every task; with more, all rows are shuffled.
BROADCAST_UIDS = 1_000_000


def distinct_persons(citizens: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per uid, keeping ``uid`` and the given columns.

    Rows sharing a uid are exact copies, so a ``distinct`` over the pruned
    projection yields one row per uid.  It plans as a hash aggregate keyed by
    all kept columns (no aggregate buffers), which is cheaper than
    ``dropDuplicates(["uid"])``: that keeps ``first()`` of every string
    column and falls back to a sort-based aggregate.
    """
    cols = ["uid"] + [c for c in (columns or []) if c != "uid"]
    if columns is None:
        cols = citizens.columns
    return citizens.select(*cols).distinct()


def without_copies(citizens: DataFrame) -> DataFrame:
    """The whole rows of ``citizens``, exact copies once.

    Equals ``citizens.distinct()``, but repeated uids are found on the uid column
    alone, and only their rows are shuffled and compared at full width.
    """
    repeated = materialise(citizens.groupBy(F.col("uid").alias("__uid")).agg(F.count(F.lit(1)).alias("__n"))
                           .filter("__n > 1").select("__uid"), "repeated-uids")
    if repeated.count() > BROADCAST_UIDS:
        return citizens.distinct()
    same = F.col("uid").eqNullSafe(F.col("__uid"))
    copied = citizens.join(F.broadcast(repeated), same, "left_semi").distinct()
    return citizens.join(F.broadcast(repeated), same, "left_anti").unionByName(copied)


def with_birth_fields(df: DataFrame, birth_date: str = "birth_date",
                      as_of: int = birth.AS_OF_YEAR) -> DataFrame:
    """Add ``birth_month`` (token as written), ``birth_year`` (int) and ``age`` (int)."""
    return df.withColumns({
        "birth_month": birth.birth_month(birth_date),
        "birth_year": birth.birth_year(birth_date),
    }).withColumn("age", F.lit(as_of) - F.col("birth_year"))


def plausible_age(age_col: str = "age", max_age: int = birth.MAX_PLAUSIBLE_AGE) -> Column:
    """Predicate age <= max_age; persons without an age are not plausible."""
    return F.col(age_col).isNotNull() & (F.col(age_col) <= max_age)


def filter_plausible_age(df: DataFrame, max_age: int = birth.MAX_PLAUSIBLE_AGE) -> DataFrame:
    """Keep persons aged at most ``max_age``; negative ages stay, missing ages go."""
    return df.filter(plausible_age("age", max_age))


def filter_gender(df: DataFrame, code: str, gender_col: str = "gender") -> DataFrame:
    """Exact, case-sensitive match on the stored gender code."""
    return df.filter(F.col(gender_col) == F.lit(code))


def persons_with_age(citizens: DataFrame, columns: Iterable[str] = (),
                     plausible_only: bool = False) -> DataFrame:
    """Distinct persons with birth fields, optionally only the plausible ages."""
    cols = list(dict.fromkeys(["birth_date", *columns]))
    df = with_birth_fields(distinct_persons(citizens, cols))
    return filter_plausible_age(df) if plausible_only else df


def sample_rows(df: DataFrame, fraction: float = 0.001, seed: int = 2021,
                key: str = "uid", purpose: str = "sample") -> DataFrame:
    """Repeatable Bernoulli sample by a keyed hash; adds the uniform ``u``."""
    return (df.withColumn("u", keys.keyed_uniform(purpose, seed, key))
            .filter(F.col("u") < F.lit(fraction)))


def split_rows(df: DataFrame, weights: tuple[float, ...] = (0.7, 0.1, 0.2), seed: int = 2021,
               key: str = "uid", names: tuple[str, ...] = ("train", "valid", "test"),
               purpose: str = "split") -> DataFrame:
    """Disjoint, complete, repeatable split labelled by a keyed hash of ``key``."""
    u = keys.keyed_uniform(purpose, seed, key)
    return df.withColumn("split", keys.split_label(u, weights, names))
