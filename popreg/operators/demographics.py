"""Demographic statistics of the register: counts, rankings, shares.

Inputs are person-level DataFrames with one row per uid (see
:mod:`popreg.operators.persons`).  Every statistic is a grouped aggregate
with map-side partial aggregation, so a city or surname holding a large
share of all persons never concentrates raw rows in one task: only one
partial count per task and key crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popreg.functions import birth
from popreg.operators.ranking import by_count_then_key, count_by, top_k, top_k_per_group

MALE = "E"
FEMALE = "K"


def city_population(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    """Persons per city: (city, population)."""
    return count_by(persons, [city], "population")


def top_cities(persons: DataFrame, n: int = 10, city: str = "reg_city") -> DataFrame:
    """The n most populous cities: (city_rank, city, population).

    Ties go to the smaller name.  The result has at most n rows, which makes
    it safe to broadcast into the joins that restrict persons to these cities.
    """
    pop = city_population(persons, city).withColumnRenamed(city, "city")
    ranked = top_k(pop, by_count_then_key("population", "city"), n, rank_col="city_rank")
    return ranked.select("city_rank", "city", "population")


def restrict_to_top_cities(persons: DataFrame, top: DataFrame, city: str = "reg_city") -> DataFrame:
    """Persons of the top cities with the city's rank (a broadcast equi-join).

    ``top`` comes from :func:`top_cities` and holds at most n rows, so
    broadcasting it is bounded whatever the size of ``persons``.
    """
    small = F.broadcast(top.select(F.col("city").alias(city), "city_rank"))
    return persons.join(small, on=city, how="inner")


def ranked_in_top_cities(persons: DataFrame, n: int, key: str, k: int, city: str = "reg_city") -> DataFrame:
    """The k commonest ``key`` values in each of the n most populous cities, null keys ranked last.

    The persons are counted per (city, key), in one shuffle that both branches use.  The n largest cities come
    from grouped sums of these counts and are broadcast (at most n rows); the
    rank filter then keeps k keys of a city in each task before they meet.
    Columns: city_rank, city, rank, key, n.
    """
    counts = count_by(persons, [city, key])
    largest = top_k(counts.groupBy(city).agg(F.sum("n").alias("population")),
                    [F.desc("population"), F.asc_nulls_last(city)], n, "city_rank")
    small = F.broadcast(largest.select(F.col(city).alias("__city"), "city_rank"))
    ranked = top_k_per_group(counts, [city], by_count_then_key("n", key), k)
    return (ranked.join(small, F.col(city).eqNullSafe(F.col("__city")))
            .select("city_rank", F.col(city).alias("city"), "rank", key, "n"))


def letter_frequency(persons: DataFrame, columns: tuple[str, ...] = ("first_name", "last_name")) -> DataFrame:
    """Occurrences of each Unicode letter over the given name columns: (letter, n).

    Case-sensitive, no normalisation.  Letters are extracted with the JVM
    regex class ``\\p{L}`` and counted with partial aggregation right after
    the generator, so the exploded rows never cross the shuffle.
    """
    text = F.concat_ws("", *[F.col(c) for c in columns])
    letters = persons.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}"), 0)).alias("letter"))
    return count_by(letters, ["letter"])


def most_common_letter(persons: DataFrame, k: int = 1) -> DataFrame:
    """The k most frequent letters, ties to the smaller letter: (letter, n)."""
    freq = letter_frequency(persons)
    return top_k(freq, by_count_then_key("n", "letter"), k, rank_col=None).select("letter", "n")


def age_distribution(persons: DataFrame) -> DataFrame:
    """Persons per age band: (age_group, n, band_order); empty bands are absent."""
    counts = count_by(persons.select(birth.age_band("age").alias("age_group")), ["age_group"])
    return counts.withColumn("band_order", birth.age_band_order("age_group"))


def gender_ratio(persons: DataFrame, male: str = MALE, female: str = FEMALE) -> DataFrame:
    """Men, women and men per woman (null without women): (males, females, ratio)."""
    g = F.col("gender")
    return persons.agg(
        F.count_if(g == male).alias("males"),
        F.count_if(g == female).alias("females"),
    ).withColumn("ratio", F.try_divide(F.col("males").cast("double"), F.col("females")))


def birth_month_distribution(persons: DataFrame, by: str = "gender",
                             groups: list[str] | None = None) -> DataFrame:
    """Births per valid month token within each group, as a share of the whole group.

    Invalid tokens ('01', '', '13', missing) are not reported but stay in the
    denominator.  The denominator is a window over the already aggregated
    (group, month) counts, so it touches at most a few dozen rows per group.
    """
    df = persons
    if groups is not None:
        df = df.filter(F.col(by).isin(groups))
    counts = count_by(df, [by, "birth_month"])
    total = F.sum("n").over(Window.partitionBy(by))
    return (counts.withColumn("total", total)
            .filter(birth.is_valid_month("birth_month"))
            .select(by, "birth_month", "n", (F.col("n") / F.col("total")).alias("share")))


def peak_birth_month(month_shares: DataFrame, by: str = "gender") -> DataFrame:
    """Top row of :func:`birth_month_distribution` per group, ties to the smaller month."""
    order = [F.desc("n"), F.col("birth_month").cast("int").asc()]
    return top_k_per_group(month_shares, [by], order, 1).drop("rank")


def mean_age_by_city(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    """Mean age per city over persons with an age: (city, n, mean_age)."""
    return (persons.filter(F.col("age").isNotNull())
            .groupBy(city)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("age").cast("double")).alias("mean_age")))


def aging_cities(persons: DataFrame, rules: tuple[tuple[int, float], ...] = ((60, 0.10), (65, 0.07)),
                 keep_all: bool = False, city: str = "reg_city") -> DataFrame:
    """Aging test per city: shares over each age threshold and the verdict.

    A city is aging when any share strictly exceeds its limit.  Persons
    without an age count in the total but are never old.  With
    ``keep_all=False`` a city with nobody over the last threshold is left
    out, as the register's original report did.
    """
    a = F.col("age")
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(a > t).alias(f"over_{t}") for t, _ in rules]
    per_city = persons.groupBy(city).agg(*aggs)
    if not keep_all:
        per_city = per_city.filter(F.col(f"over_{rules[-1][0]}") > 0)
    shares = {f"share_over_{t}": F.col(f"over_{t}") / F.col("total") for t, _ in rules}
    verdict: Column | None = None
    for t, limit in rules:
        test = F.col(f"share_over_{t}") > F.lit(limit)
        verdict = test if verdict is None else (verdict | test)
    return (per_city.withColumns(shares).withColumn("is_aging", verdict)
            .select(city, *shares.keys(), "is_aging"))


def births_per_year(persons: DataFrame) -> DataFrame:
    """Persons per birth year: (birth_year, births); missing years are absent."""
    return count_by(persons.filter(F.col("birth_year").isNotNull()), ["birth_year"], "births")


def top_surnames_by_gender(persons: DataFrame, k: int = 10) -> DataFrame:
    """The k commonest surnames per gender: (gender, rank, last_name, n)."""
    counts = count_by(persons.filter(F.col("gender").isin(MALE, FEMALE)), ["gender", "last_name"])
    ranked = top_k_per_group(counts, ["gender"], by_count_then_key("n", "last_name"), k)
    return ranked.select("gender", "rank", "last_name", "n")


def oldest_person(persons: DataFrame, gender: str | None = MALE, k: int = 1) -> DataFrame:
    """Smallest birth year, ties to the smallest uid: (uid, first_name, last_name, birth_year)."""
    df = persons.filter(F.col("birth_year").isNotNull())
    if gender is not None:
        df = df.filter(F.col("gender") == F.lit(gender))
    return top_k(df, [F.asc("birth_year"), F.asc("uid")], k, rank_col=None).select(
        "uid", "first_name", "last_name", "birth_year")


def oldest_person_by_city(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    """Earliest-born person per city, ties to the smallest uid.

    Uses a ``min_by`` aggregate on a (birth_year, uid) struct instead of a
    window, so a city holding a large share of persons is reduced map-side.
    """
    key = F.struct(F.col("birth_year"), F.col("uid"))
    best = F.min_by(F.struct("uid", "first_name", "last_name", "birth_year"), key)
    return (persons.filter(F.col("birth_year").isNotNull())
            .groupBy(city).agg(best.alias("p"))
            .select(city, "p.uid", "p.first_name", "p.last_name", "p.birth_year"))


def most_populous_district(persons: DataFrame, district: str = "address_district", k: int = 1) -> DataFrame:
    """The commonest district name pooled across cities: (district, population)."""
    counts = count_by(persons.filter(F.col(district).isNotNull()), [district], "population")
    head = top_k(counts, by_count_then_key("population", district), k, rank_col=None)
    return head.select(F.col(district).alias("district"), "population")


def top_district_by_city(persons: DataFrame, city: str = "address_city",
                         district: str = "address_district") -> DataFrame:
    """The commonest district within each city, with the city's total.

    Both the rank and the city total are windows over the same partitioning
    of the aggregated (city, district) counts, so one shuffle serves both.
    """
    df = persons.filter(F.col(city).isNotNull() & F.col(district).isNotNull())
    counts = count_by(df, [city, district], "population")
    with_total = counts.withColumn("city_population", F.sum("population").over(Window.partitionBy(city)))
    ranked = top_k_per_group(with_total, [city], by_count_then_key("population", district), 1)
    return ranked.select(city, district, "population", "city_population")


def surname_diversity_by_city(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    """Distinct surnames, the commonest surname and its share per city.

    All are aggregates of the (city, surname) counts that are merged before the
    shuffle, so a city's surnames are never gathered in one task.
    """
    # The smallest of these is the commonest surname, the first by name among equals.
    rank = F.when(F.col("last_name").isNotNull(), F.struct((-F.col("n")).alias("less"), "last_name"))
    return (count_by(persons, [city, "last_name"]).groupBy(city)
            .agg(F.sum("n").alias("population"), F.count("last_name").alias("distinct_surnames"), F.min(rank).alias("top"))
            .select(city, "population", "distinct_surnames", F.col("top.last_name").alias("top_surname"),
                    (-F.col("top.less") / F.col("population")).alias("top_share")))


def shared_first_names(persons: DataFrame) -> DataFrame:
    """Given names carried by both men and women, with the female share."""
    df = persons.filter(F.col("gender").isin(MALE, FEMALE) & F.col("first_name").isNotNull())
    per_name = df.groupBy("first_name").agg(
        F.count_if(F.col("gender") == MALE).alias("males"),
        F.count_if(F.col("gender") == FEMALE).alias("females"),
    )
    return (per_name.filter((F.col("males") > 0) & (F.col("females") > 0))
            .withColumn("female_share", F.col("females") / (F.col("males") + F.col("females"))))


def age_pyramid_by_city(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    """Persons per city, gender and age band: (city, gender, age_group, n)."""
    df = persons.filter(F.col("gender").isin(MALE, FEMALE))
    return count_by(df.withColumn("age_group", birth.age_band("age")), [city, "gender", "age_group"])


def birth_month_by_city(persons: DataFrame, city: str = "reg_city") -> DataFrame:
    """Share of each valid birth month among all persons of each city."""
    return birth_month_distribution(persons, by=city)


HOUSEHOLD_KEY = ("address_city", "address_district", "neighborhood", "street_address", "door_no")


def household_sizes(persons: DataFrame, key: tuple[str, ...] = HOUSEHOLD_KEY) -> DataFrame:
    """Distribution of persons per full address: (household_size, households, persons).

    Persons sharing every address part (none null or empty) form a household.  Both
    steps are grouped aggregates with partial aggregation, so an address
    shared by a large share of persons never gathers its rows in one task.
    """
    complete = persons
    for c in key:
        complete = complete.filter(F.col(c) != "")
    sizes = count_by(complete, list(key), "household_size")
    return sizes.groupBy("household_size").agg(
        F.count(F.lit(1)).alias("households"), F.sum("household_size").cast("bigint").alias("persons"))


def first_name_trends(persons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest given names per gender and birth decade, with their rank in the decade before.

    The earlier rank is one more than the number of names that were commoner
    then (of equal counts, those first in the alphabet).  It is counted for the
    few names asked for, so the names of a decade are never sorted.
    """
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    counts = count_by(persons, ["gender", decade.alias("decade"), "first_name"])
    totals = counts.groupBy("gender", "decade").agg(F.sum("n").alias("total"))
    top = top_k_per_group(counts, ["gender", "decade"], by_count_then_key("n", "first_name"), k)
    earlier = counts.select("gender", (F.col("decade") + 10).alias("decade"), "first_name", F.col("n").alias("then"))
    asked = top.select("gender", "decade", F.col("first_name").alias("name")).join(
        earlier.withColumnRenamed("first_name", "name"), on=["gender", "decade", "name"])
    # At most k names are asked for in each group that the earlier names are compared with.
    others = earlier.withColumnRenamed("then", "n")
    commoner = (F.col("n") > F.col("then")) | ((F.col("n") == F.col("then")) & (F.col("first_name") < F.col("name")))
    ranks = others.join(asked, on=["gender", "decade"]).groupBy("gender", "decade", F.col("name").alias("first_name")).agg(
        (F.count_if(commoner) + 1).cast("int").alias("previous_rank"))
    return (top.join(totals, on=["gender", "decade"]).join(ranks, on=["gender", "decade", "first_name"], how="left")
            .select("gender", "decade", "rank", "first_name", "n", (F.col("n") / F.col("total")).alias("share"),
                    "previous_rank"))


def characteristic_values(persons: DataFrame, group: str = "reg_city", value: str = "last_name", k: int = 10) -> DataFrame:
    """The ``k`` values most typical of each group: (group, rank, value, n, expected, score).

    ``expected`` is the count if group and value were independent, and
    ``score`` = n ln(n / expected) the cell's part in the likelihood-ratio
    statistic.  Only values commoner than expected qualify.
    """
    cells = count_by(persons.filter(F.col(value).isNotNull()), [group, value])
    groups = cells.groupBy(group).agg(F.sum("n").alias("in_group"))
    values = cells.groupBy(value).agg(F.sum("n").alias("of_value"))
    total = groups.agg(F.sum("in_group").alias("total"))
    expected = F.col("in_group").cast("double") * F.col("of_value") / F.col("total")
    scored = (cells.join(groups, on=group).join(values, on=value).join(F.broadcast(total))  # one row
              .withColumn("expected", expected).filter(F.col("n") > F.col("expected"))
              .withColumn("score", F.col("n") * F.ln(F.col("n") / F.col("expected"))))
    return top_k_per_group(scored, [group], [F.desc("score"), F.asc(value)], k).select(
        group, "rank", value, "n", "expected", "score")
