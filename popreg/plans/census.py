"""The register's demographic questions as jobs over ``citizens`` and ``city_areas``.

Person-level inputs count each uid once (repeated records are exact copies).
Each job prunes the snapshot to the columns it reads before de-duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.operators import demographics as demo
from popreg.operators import geography, migration, persons as P, quality
from popreg.sources import read_table


def _citizens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citizens")


def _persons(spark, data_dir, *cols, plausible_only=False, with_age=False) -> DataFrame:
    c = _citizens(spark, data_dir)
    if with_age or plausible_only:
        return P.persons_with_age(c, cols, plausible_only=plausible_only)
    return P.distinct_persons(c, cols)


def city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per registration city."""
    return demo.city_population(_persons(spark, data_dir, "reg_city"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most populous registration cities with rank and population."""
    return demo.top_cities(_persons(spark, data_dir, "reg_city"), 10)


def top_city_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons registered in one of the ten most populous cities, with the city's rank.

    The register never leaves reg_city empty; stating it as a filter makes
    the ranking branch and the joined branch the same plan, so adaptive
    execution reuses one de-duplication shuffle for both.
    """
    people = _persons(spark, data_dir, "reg_city").filter(F.col("reg_city").isNotNull())
    top = demo.top_cities(people, 10)
    return demo.restrict_to_top_cities(people, top).select("uid", "reg_city", "city_rank")


def top_surnames_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three commonest surnames in each of the ten most populous cities."""
    people = _persons(spark, data_dir, "reg_city", "last_name")
    return demo.ranked_in_top_cities(people, 10, "last_name", 3)


def top_months_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two commonest birth-month tokens in each of the ten most populous cities."""
    people = _persons(spark, data_dir, "reg_city", "birth_date", with_age=True)
    return demo.ranked_in_top_cities(people, 10, "birth_month", 2)


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per km² in the ten most populous cities, plausible ages only."""
    people = _persons(spark, data_dir, "reg_city", plausible_only=True)
    return geography.population_density(people, read_table(spark, data_dir, "city_areas"), 10)


def density_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of every registration city with plausible-age residents."""
    people = _persons(spark, data_dir, "reg_city", plausible_only=True)
    return geography.density_all_cities(people, read_table(spark, data_dir, "city_areas"))


def city_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with a missing, null or non-positive area, and areas nobody lives in."""
    people = _persons(spark, data_dir, "reg_city")
    return geography.city_area_coverage(people, read_table(spark, data_dir, "city_areas"))


def letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each letter occurs across first and last names."""
    return demo.letter_frequency(_persons(spark, data_dir, "first_name", "last_name"))


def most_common_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent letter across first and last names."""
    return demo.most_common_letter(_persons(spark, data_dir, "first_name", "last_name"))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per age band, no plausibility filter."""
    return demo.age_distribution(_persons(spark, data_dir, with_age=True))


def gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men, women and their ratio."""
    return demo.gender_ratio(_persons(spark, data_dir, "gender"))


def birth_month_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per valid month for men and women, as shares of each gender."""
    people = _persons(spark, data_dir, "gender", with_age=True)
    return demo.birth_month_distribution(people, "gender", [demo.MALE, demo.FEMALE])


def peak_birth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest valid birth month per gender and its share."""
    return demo.peak_birth_month(birth_month_distribution(spark, data_dir))


def mean_age_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age in 2009 per registration city, implausible ages included."""
    return demo.mean_age_by_city(_persons(spark, data_dir, "reg_city", with_age=True))


def aging_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aging flag per city; cities with nobody over 65 are left out."""
    return demo.aging_cities(_persons(spark, data_dir, "reg_city", with_age=True))


def aging_cities_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aging flag for every registration city."""
    return demo.aging_cities(_persons(spark, data_dir, "reg_city", with_age=True), keep_all=True)


def births_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible-age persons per birth year."""
    return demo.births_per_year(_persons(spark, data_dir, plausible_only=True))


def top_surnames_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest surnames among men and among women."""
    return demo.top_surnames_by_gender(_persons(spark, data_dir, "gender", "last_name"), 10)


def oldest_man(spark: SparkSession, data_dir: str) -> DataFrame:
    """The man with the earliest birth year, no plausibility filter."""
    # Copies of a record cannot change who is first.
    return demo.oldest_person(P.with_birth_fields(_citizens(spark, data_dir)), demo.MALE)


def oldest_person_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-born plausible-age person of each registration city."""
    people = P.filter_plausible_age(P.with_birth_fields(_citizens(spark, data_dir)))
    return demo.oldest_person_by_city(people)


def most_populous_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address district name with the most residents, pooled across cities."""
    return demo.most_populous_district(_persons(spark, data_dir, "address_district"))


def top_district_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most populous address district of each address city."""
    return demo.top_district_by_city(_persons(spark, data_dir, "address_city", "address_district"))


def surname_diversity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct surnames per city, with the commonest one and its share."""
    return demo.surname_diversity_by_city(_persons(spark, data_dir, "reg_city", "last_name"))


def shared_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given names carried by both men and women."""
    return demo.shared_first_names(_persons(spark, data_dir, "gender", "first_name"))


def age_pyramid_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per registration city, gender and age band."""
    people = _persons(spark, data_dir, "reg_city", "gender", with_age=True)
    return demo.age_pyramid_by_city(people)


def birth_month_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each valid birth month per registration city."""
    return demo.birth_month_by_city(_persons(spark, data_dir, "reg_city", with_age=True))


_MIGRATION_COLS = ("reg_city", "reg_district", "address_city", "address_district")


def migration_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plausible-age persons living outside their registration city and district."""
    return migration.migration_rates(_persons(spark, data_dir, *_MIGRATION_COLS, plausible_only=True))


def district_migration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migration shares per registration city."""
    people = _persons(spark, data_dir, *_MIGRATION_COLS, plausible_only=True)
    return migration.district_migration_by_city(people)


def migration_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migration shares per age band."""
    people = _persons(spark, data_dir, *_MIGRATION_COLS, plausible_only=True)
    return migration.migration_by_age_group(people)


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible-age persons per (registration city, address city)."""
    people = _persons(spark, data_dir, "reg_city", "address_city", plausible_only=True)
    return migration.migration_flows(people)


def citizen_birth_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth month token, birth year and age in 2009 of every person."""
    return _persons(spark, data_dir, with_age=True).select("uid", "birth_month", "birth_year", "age")


def plausible_age_citizens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons aged at most 150 in 2009."""
    return _persons(spark, data_dir, "reg_city", plausible_only=True).select("uid", "reg_city", "age")


def filter_gender_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The female cohort, gender code exactly 'K'."""
    people = _persons(spark, data_dir, "gender", "first_name", "last_name")
    return P.filter_gender(people, demo.FEMALE).select("uid", "first_name", "last_name")


def sample_citizens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 0.1% sample of plausible-age persons (seed 2021)."""
    people = _persons(spark, data_dir, plausible_only=True)
    return P.sample_rows(people, 0.001, 2021).select("uid", "u")


def split_citizens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/valid/test assignment 70/10/20 of plausible-age persons (seed 2021)."""
    return P.split_rows(_persons(spark, data_dir, plausible_only=True)).select("uid", "split")


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct persons and plausible-age persons of the snapshot."""
    return quality.record_counts(_citizens(spark, data_dir))


def invalid_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose birth date gives no year, an age over 150 or a future birth."""
    return quality.invalid_birth_dates(_persons(spark, data_dir, with_age=True))


def national_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ids held by more than one uid."""
    return quality.national_id_conflicts(_persons(spark, data_dir, "national_id"))


def citizens_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty, padded and distinct values of every snapshot column."""
    return quality.quality_profile(_citizens(spark, data_dir))


def citizen_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """uids held by more than one snapshot row, with copy counts."""
    return quality.citizen_duplicates(_citizens(spark, data_dir))


def net_migration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered and resident plausible-age persons per city, with inflow, outflow and net migration."""
    people = _persons(spark, data_dir, "reg_city", "address_city", plausible_only=True)
    return migration.net_migration(people)


def household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses hold 1, 2, 3, ... persons, and how many persons live in them."""
    return demo.household_sizes(_persons(spark, data_dir, *demo.HOUSEHOLD_KEY))


def first_name_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest given names of each birth decade for women and men, and their rank ten years earlier."""
    people = P.persons_with_age(_citizens(spark, data_dir), ["gender", "first_name"], plausible_only=True)
    return demo.first_name_trends(people.filter(F.col("gender").isin(demo.MALE, demo.FEMALE)))


def characteristic_surnames_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten surnames most typical of each registration city against the whole register."""
    return demo.characteristic_values(P.distinct_persons(_citizens(spark, data_dir), ["reg_city", "last_name"]))
