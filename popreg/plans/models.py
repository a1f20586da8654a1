"""Classifiers and trend fits over the register.

The three Naive Bayes jobs share one pipeline (:mod:`popreg.operators.naive_bayes`):
plausible-age persons with both columns present, split 70/10/20 by a keyed
hash of uid, indexed by frequency over all eligible rows, fitted on the train
split and scored on the validation and test splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.operators import demographics as demo
from popreg.operators import naive_bayes as nb
from popreg.operators import persons as P
from popreg.operators import trend
from popreg.operators.deltas import new_persons
from popreg.operators.ranking import count_by
from popreg.operators.trend_breaks import trend_segments
from popreg.session import fresh_work_dir, materialise
from popreg.sources import read_table
from popreg.sources.deltas import parse_change_lines

TOP_K = 5


def model_rows(spark: SparkSession, data_dir: str, feature: str, label: str) -> DataFrame:
    """Plausible-age persons with non-null feature and label, with their split."""
    people = P.persons_with_age(read_table(spark, data_dir, "citizens"), [feature, label], plausible_only=True)
    people = people.filter(F.col(feature).isNotNull() & F.col(label).isNotNull())
    return P.split_rows(people).select("uid", feature, label, "split")


def fit_model(spark: SparkSession, data_dir: str, feature: str, label: str, k: int = TOP_K,
              model_dir: str | None = None):
    """The rows a classifier is fitted on, their checkpointed counts and the model."""
    rows = model_rows(spark, data_dir, feature, label)
    model = nb.fit(nb.aggregate_rows(rows, feature, label), feature, label, k, model_dir=model_dir)
    return rows, model.counts, model


_VALID_AND_TEST = [("valid", [1]), ("test", list(range(1, TOP_K + 1)))]


def train_and_score(spark: SparkSession, data_dir: str, feature: str, label: str,
                    spec: list[tuple[str, list[int]]], model_dir: str | None = None) -> DataFrame:
    """Fit a classifier, keep it under ``model_dir`` for later scoring, and report its accuracies."""
    model_dir = model_dir or fresh_work_dir(spark, f"model-{feature}-{label}")
    _, counts, model = fit_model(spark, data_dir, feature, label, k=max(k for _, ks in spec for k in ks),
                                 model_dir=model_dir)
    nb.save(model, model_dir, tables=False)
    return nb.evaluate(model, counts, spec)


def city_from_district(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Address city from address district: validation and test top-1..5 accuracy.

    The model is kept in ``model_dir``, from where :func:`popreg.operators.naive_bayes.load` reads it.
    """
    return train_and_score(spark, data_dir, "address_district", "address_city", _VALID_AND_TEST, model_dir)


def gender_from_first_name(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Gender code from first name: validation and test accuracy.  The model is kept in ``model_dir``."""
    return train_and_score(spark, data_dir, "first_name", "gender", [("valid", [1]), ("test", [1])], model_dir)


def score_persons(spark: SparkSession, persons: DataFrame, city_model_dir: str, gender_model_dir: str) -> DataFrame:
    """City and gender that the saved models predict for each person, and whether the record agrees.

    ``persons`` has uid, address_district, address_city, first_name and
    gender.  Nothing is fitted, so persons can be scored in any portions.
    """
    city, gender = nb.load(spark, city_model_dir), nb.load(spark, gender_model_dir)
    found = nb.predict(city, persons).withColumnsRenamed({"prediction": "predicted_city", "probability": "city_probability"})
    found = nb.predict(gender, found.drop("top_classes")).withColumnsRenamed(
        {"prediction": "predicted_gender", "probability": "gender_probability"})
    return found.select("uid", "predicted_city", "city_probability",
                        F.col("predicted_city").eqNullSafe(F.col("address_city")).alias("city_agrees"),
                        "predicted_gender", "gender_probability",
                        F.col("predicted_gender").eqNullSafe(F.col("gender")).alias("gender_agrees"))


def score_new_registrations(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Persons new through the change files, scored with the city and gender models of the register.

    The models are fitted on the snapshot and saved below ``model_dir``; the
    new persons are scored from there and never influence them.
    """
    model_dir = model_dir or fresh_work_dir(spark, "register-models")
    city_from_district(spark, data_dir, f"{model_dir}/city_from_district")
    gender_from_first_name(spark, data_dir, f"{model_dir}/gender_from_first_name")
    records, _ = parse_change_lines(read_table(spark, data_dir, "register_deltas"))
    new = new_persons(read_table(spark, data_dir, "citizens"), records,
                      ["address_district", "address_city", "first_name", "gender", "birth_date"])
    return score_persons(spark, P.filter_plausible_age(P.with_birth_fields(new)),
                         f"{model_dir}/city_from_district", f"{model_dir}/gender_from_first_name")


def surname_from_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname from registration city: validation and test top-1..5 accuracy."""
    return train_and_score(spark, data_dir, "reg_city", "last_name", _VALID_AND_TEST)


def _city_model(spark, data_dir):
    return fit_model(spark, data_dir, "address_district", "address_city")


def _district_index(rows: DataFrame) -> DataFrame:
    return nb.index_values(count_by(rows, ["address_district"]), "address_district")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered vocabulary of address districts (value, n, idx)."""
    return _district_index(model_rows(spark, data_dir, "address_district", "address_city"))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's district as a slot of a one-hot vector; the last index is all zeros."""
    rows = model_rows(spark, data_dir, "address_district", "address_city")
    vocab = materialise(_district_index(rows).select(F.col("value").alias("address_district"), "idx"), "districts")
    size = vocab.agg(F.max("idx")).first()[0] or 0
    return (rows.join(vocab, on="address_district")
            .select("uid", "address_district", "idx",
                    F.when(F.col("idx") < size, F.col("idx")).alias("slot"),
                    F.lit(size).alias("size")))


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and log likelihoods of the district-to-city model."""
    _, _, model = _city_model(spark, data_dir)
    return nb.parameters(model)


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted city and its probability for every test-split person."""
    rows, _, model = _city_model(spark, data_dir)
    scored = nb.predict(model, rows.filter(F.col("split") == "test"))
    return scored.select("uid", "address_district", "address_city", "prediction", "probability")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows whose predicted city is the true city."""
    _, counts, model = _city_model(spark, data_dir)
    return nb.evaluate(model, counts, [("test", [1])]).select("n", "hits", "accuracy")


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest cities of every test-split person."""
    rows, _, model = _city_model(spark, data_dir)
    return nb.predict(model, rows.filter(F.col("split") == "test")).select(
        "uid", F.col("top_classes").alias("top_cities"))


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows whose true city is among the k likeliest, k = 1..5."""
    _, counts, model = _city_model(spark, data_dir)
    return nb.evaluate(model, counts, [("test", list(range(1, TOP_K + 1)))]).select("k", "n", "hits", "accuracy")


def city_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """True city against predicted city over the test split."""
    _, counts, model = _city_model(spark, data_dir)
    ranks = nb.rankings(model).select(F.col("value").alias("address_district"), "ranked")
    test = counts.filter(F.col("split") == "test").join(ranks, on="address_district", how="left")
    return (test.withColumn("prediction", F.col("ranked")[0]["label"])
            .groupBy("address_city", "prediction").agg(F.sum("n").cast("bigint").alias("n")))


def _plausible_births(spark, data_dir) -> DataFrame:
    people = P.persons_with_age(read_table(spark, data_dir, "citizens"), plausible_only=True)
    return demo.births_per_year(people)


def birth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net trend of births per year fitted on train years, predicted for test years."""
    series = _plausible_births(spark, data_dir)
    split = P.split_rows(series, key="birth_year").persist()
    slope, intercept = trend.elastic_net_line(split.filter(F.col("split") == "train"), "birth_year", "births")
    return (split.filter(F.col("split") == "test")
            .select("birth_year", "births",
                    (F.lit(intercept) + F.lit(slope) * F.col("birth_year")).alias("prediction")))


def sampled_births_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per year in the repeatable 0.1% sample, unscaled."""
    people = P.persons_with_age(read_table(spark, data_dir, "citizens"), plausible_only=True)
    return demo.births_per_year(P.sample_rows(people, 0.001, 2021))


def _births_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    people = P.persons_with_age(read_table(spark, data_dir, "citizens"), ["reg_city"], plausible_only=True)
    return count_by(people, ["reg_city", "birth_year"], "births")


def birth_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of each registration city in which births per year follow one line."""
    return trend_segments(_births_by_city(spark, data_dir), "reg_city", "birth_year", "births")


def birth_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of births per birth year for every registration city."""
    fit = trend.least_squares_by_group(_births_by_city(spark, data_dir), ["reg_city"], "birth_year", "births")
    return fit.select("reg_city", F.col("n").alias("n_years"), "slope", "intercept")


