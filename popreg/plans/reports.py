"""The register's two analysis runs as single report tables.

Each report answers a fixed list of questions in one long table
(question, grp, rank, item, value) so the whole run is one job whose
person-level input is read once and written with the columns it needs,
instead of one scan of the register per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.operators import chisquare, geography, migration
from popreg.operators import demographics as demo
from popreg.operators import naive_bayes as nb
from popreg.operators import persons as P
from popreg.operators import trend
from popreg.plans import models
from popreg.session import materialise
from popreg.sources import read_table
from popreg.sources.dump import read_dump

#: What the census questions ask about a person.
CENSUS_COLUMNS = ["first_name", "last_name", "gender", "birth_date", "reg_city", "address_district"]
REPORT_COLUMNS = ["question", "grp", "rank", "item", "value"]


def _rows(df: DataFrame, question: str, item, value, grp=None, rank=None) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        (grp if grp is not None else F.lit(None)).cast("string").alias("grp"),
        (rank if rank is not None else F.lit(1)).cast("int").alias("rank"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def census_questions(residents: DataFrame) -> DataFrame:
    """Answers of the first analysis run over a person table (one row per person).

    Oldest man, commonest letter, age bands, gender ratio, peak birth month
    per gender, most populous district, top surnames per gender, mean age and
    aging flag per city, top birth months and surnames of the ten largest
    cities, and the chi-square test of city against surname on those cells.
    """
    people = materialise(P.with_birth_fields(residents), "census-people")
    months = demo.birth_month_distribution(people, "gender", [demo.MALE, demo.FEMALE])
    old = demo.oldest_person(people, demo.MALE)
    ratio = demo.gender_ratio(people)
    surnames_in_top = demo.ranked_in_top_cities(people, 10, "last_name", 3)
    chi = chisquare.chi_square_independence(surnames_in_top, "city", "last_name")
    parts = [
        _rows(old, "oldest_man", F.concat_ws(" ", "first_name", "last_name"), F.col("birth_year")),
        _rows(demo.most_common_letter(people), "most_common_letter", F.col("letter"), F.col("n")),
        _rows(demo.age_distribution(people), "age_distribution", F.col("age_group"), F.col("n"),
              rank=F.col("band_order")),
        _rows(ratio, "gender_ratio", F.lit("males"), F.col("males")),
        _rows(ratio, "gender_ratio", F.lit("females"), F.col("females"), rank=F.lit(2)),
        _rows(ratio, "gender_ratio", F.lit("ratio"), F.col("ratio"), rank=F.lit(3)),
        _rows(demo.peak_birth_month(months), "peak_birth_month", F.col("birth_month"), F.col("share"),
              grp=F.col("gender")),
        _rows(demo.most_populous_district(people), "most_populous_district", F.col("district"),
              F.col("population")),
        _rows(demo.top_surnames_by_gender(people, 10), "top_surnames_by_gender", F.col("last_name"), F.col("n"),
              grp=F.col("gender"), rank=F.col("rank")),
        _rows(demo.mean_age_by_city(people), "mean_age_by_city", F.col("reg_city"), F.col("mean_age")),
        _rows(demo.aging_cities(people), "aging_cities", F.col("reg_city"), F.col("is_aging").cast("int")),
        _rows(demo.ranked_in_top_cities(people, 10, "birth_month", 2), "top_months_by_city",
              F.col("birth_month"), F.col("n"), grp=F.col("city"), rank=F.col("rank")),
        _rows(surnames_in_top, "top_surnames_by_city", F.col("last_name"), F.col("n"), grp=F.col("city"),
              rank=F.col("rank")),
        _rows(chi, "surname_city_chi_square", F.lit("statistic"), F.col("statistic")),
        _rows(chi, "surname_city_chi_square", F.lit("dof"), F.col("dof"), rank=F.lit(2)),
        _rows(chi, "surname_city_chi_square", F.lit("p_value"), F.col("p_value"), rank=F.lit(3)),
    ]
    return _union(parts)


def census_questions_from_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """The first analysis run: read the tab-separated dump, then answer its questions.

    A record that the dump repeats counts as one person.
    """
    persons = P.distinct_persons(read_dump(spark, dump_path), CENSUS_COLUMNS)
    return census_questions(persons)


def register_models_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second analysis run over the snapshot and the city areas.

    Record counts and the plausibility filter, the 0.1% sample size, density
    of the ten largest cities, migration shares, the three Naive Bayes
    classifiers' validation and test accuracies, and the birth trend line.
    """
    citizens = read_table(spark, data_dir, "citizens")
    people = materialise(P.persons_with_age(
        citizens, ["reg_city", "reg_district", "address_city", "address_district"], plausible_only=True),
        "report-people")
    counts = citizens.select("uid").distinct().agg(F.count(F.lit(1)).alias("n"))
    plausible = people.agg(F.count(F.lit(1)).alias("n"))
    sample = P.sample_rows(people, 0.001, 2021).agg(F.count(F.lit(1)).alias("n"))
    density = geography.population_density(people, read_table(spark, data_dir, "city_areas"), 10)
    rates = migration.migration_rates(people)
    parts = [
        _rows(counts, "record_counts", F.lit("persons"), F.col("n")),
        _rows(plausible, "record_counts", F.lit("plausible"), F.col("n"), rank=F.lit(2)),
        _rows(sample, "sample", F.lit("sampled"), F.col("n")),
        _rows(density, "population_density", F.col("city"), F.col("density"), rank=F.col("city_rank")),
        _rows(rates, "migration_rates", F.lit("cross_city_share"), F.col("cross_city_share")),
        _rows(rates, "migration_rates", F.lit("cross_district_share"), F.col("cross_district_share"),
              rank=F.lit(2)),
    ]
    for name, feature, label, spec in (
            ("city_from_district", "address_district", "address_city", [("valid", [1]), ("test", [1, 2, 3, 4, 5])]),
            ("gender_from_first_name", "first_name", "gender", [("valid", [1]), ("test", [1])]),
            ("surname_from_city", "reg_city", "last_name", [("valid", [1]), ("test", [1, 2, 3, 4, 5])])):
        _, counts_nb, model = models.fit_model(spark, data_dir, feature, label, k=max(spec[-1][1]))
        acc = nb.evaluate(model, counts_nb, spec)
        parts.append(_rows(acc, name, F.concat(F.lit("top"), F.col("k")), F.col("accuracy"), grp=F.col("split"),
                           rank=F.col("k")))
    series = demo.births_per_year(people)
    split = P.split_rows(series, key="birth_year")
    slope, intercept = trend.elastic_net_line(split.filter(F.col("split") == "train"), "birth_year", "births")
    line = series.limit(1)
    parts.append(_rows(line, "birth_trend", F.lit("slope"), F.lit(slope)))
    parts.append(_rows(line, "birth_trend", F.lit("intercept"), F.lit(intercept), rank=F.lit(2)))
    return _union(parts)
