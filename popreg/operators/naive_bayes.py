"""Multinomial Naive Bayes on one categorical feature, as Spark aggregations.

The model predicts a label (say, address city) from one categorical feature
(say, address district) one-hot encoded with the last category dropped:
``V`` feature values give ``D = V - 1`` slots and the last value (least
frequent) is the all-zero vector.  Values and labels are indexed from 0 by
frequency over all eligible rows, ties by text in code-point order.

With Laplace smoothing 1, over the training rows (``N`` rows, ``C`` classes
present, ``n_c`` rows of class c, ``n_cj`` of them in slot j and ``t_c`` of
them outside the dropped value)::

    prior(c)         = (n_c + 1) / (N + C)
    likelihood(j, c) = (n_cj + 1) / (t_c + D)
    score(j, c)      = prior(c) * likelihood(j, c)      (prior(c) for the dropped value)

and the class probabilities of a value are its scores normalised to sum 1.
These are the parameters Spark MLlib's ``NaiveBayes(modelType='multinomial')``
learns; computing them as grouped aggregates keeps the classes-by-slots
matrix distributed instead of dense on the driver.

Scoring never materialises every (value, class) pair.  A class with
``n_cj = 0`` scores ``zero(c) = prior(c) / (t_c + D)`` whatever the value, so:

* a value's normaliser is ``Z0 + sum over its non-zero cells of
  prior(c) * n_cj / (t_c + D)`` with ``Z0 = sum_c zero(c)``, and
* its top-k classes are among its non-zero cells plus the global top-k
  classes by ``zero(c)`` (any other zero-count class is beaten by all k of
  those).

The training input is itself pre-aggregated: persons are first counted per
(feature, label, split), so a feature value held by a large share of all
persons becomes one row per label before any join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popreg.operators.ranking import dense_index, top_k_per_group
from popreg.session import checkpoint_root


def index_values(counts: DataFrame, value: str, weight: str = "n") -> DataFrame:
    """Vocabulary (value, n, idx): idx from 0 by n descending, then value ascending."""
    vocab = counts.groupBy(value).agg(F.sum(weight).cast("bigint").alias("n"))
    return dense_index(vocab, [F.desc("n"), F.asc(value)], "idx").select(
        F.col(value).alias("value"), "n", "idx")


def aggregate_rows(rows: DataFrame, feature: str, label: str, split: str = "split") -> DataFrame:
    """Persons counted per (feature, label, split): the only person-level shuffle."""
    return rows.groupBy(feature, label, split).agg(F.count(F.lit(1)).alias("n"))


@dataclass
class NaiveBayesModel:
    """A fitted one-feature Naive Bayes model.

    DataFrames stay distributed; the scalars and the ``k`` best zero-count
    classes are the only values held on the driver.
    """

    feature: str
    label: str
    features: DataFrame   # value, n, idx
    labels: DataFrame     # value, n, idx
    classes: DataFrame    # label, label_idx, n_c, t_c, prior, zero_score
    cells: DataFrame      # label_idx, slot, n_cj
    n_train: int
    n_classes: int
    n_slots: int
    z0: float
    top_zero: list        # [(zero_score, label_idx, label)] best first
    top_prior: list       # [(prior, label_idx, label)] best first
    prior_sum: float
    k: int
    ranked: DataFrame | None = None
    counts: DataFrame | None = None  # the checkpointed counts of a model fitted in this session


def _materialise(df: DataFrame, model_dir: str | None, name: str) -> DataFrame:
    """Cut the lineage of a model table: write it under ``model_dir`` or checkpoint it."""
    if model_dir is None:
        return df.checkpoint()
    df.write.mode("overwrite").parquet(f"{model_dir}/{name}")
    return df.sparkSession.read.parquet(f"{model_dir}/{name}")


def fit(counts: DataFrame, feature: str, label: str, k: int = 5,
        smoothing: float = 1.0, train: str = "train", model_dir: str | None = None) -> NaiveBayesModel:
    """Fit on the rows of ``counts`` (feature, label, split, n) whose split is ``train``.

    The count cube and every model table are materialised as they are
    built, under ``model_dir`` when given (the model is then saved as it is
    fitted; :func:`save` adds the scalars) or else in the shared checkpoint
    folder: scoring plans start from small materialised tables instead of
    re-planning the person-level lineage, and a lost executor never forces
    a refit.  Besides those writes there are three small driver round
    trips: the vocabulary size, the training totals, and the k best classes
    by prior and by zero-count score.  A feature with a single value has no
    slots; every person then scores by the prior alone.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    features = _materialise(index_values(counts, feature), model_dir, "features")
    labels = _materialise(index_values(counts, label), model_dir, "labels")
    last = features.orderBy(F.desc("idx")).select("idx").limit(1).collect()
    n_slots = last[0]["idx"] if last else 0
    d = n_slots * smoothing

    coded = (counts.filter(F.col("split") == train)
             .join(features.select(F.col("value").alias(feature), F.col("idx").alias("f_idx")), on=feature)
             .join(labels.select(F.col("value").alias(label), F.col("idx").alias("label_idx")), on=label)
             .withColumn("slot", F.when(F.col("f_idx") < n_slots, F.col("f_idx"))))
    per_class = coded.groupBy("label_idx").agg(
        F.sum("n").cast("bigint").alias("n_c"),
        F.sum(F.when(F.col("slot").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("t_c"))
    totals = per_class.agg(
        F.sum("n_c").alias("n_train"), F.count(F.lit(1)).alias("n_classes"),
        F.sum(F.try_divide(F.col("n_c") + smoothing, F.col("t_c") + d)).alias("zero_mass"),
        F.sum(F.col("n_c") + smoothing).alias("prior_mass")).first()
    n_train = int(totals["n_train"] or 0)
    n_classes = int(totals["n_classes"] or 0)
    denom = float(n_train + n_classes * smoothing) or 1.0

    prior = (F.col("n_c") + smoothing) / F.lit(denom)
    classes = _materialise(
        per_class.join(labels.select(F.col("idx").alias("label_idx"), F.col("value").alias("label")), on="label_idx")
        .withColumn("prior", prior)
        .withColumn("zero_score", F.coalesce(F.try_divide(F.col("prior") * smoothing, F.col("t_c") + d),
                                             F.lit(0.0))), model_dir, "classes")
    cells = _materialise(
        coded.filter(F.col("slot").isNotNull())
        .groupBy("label_idx", "slot").agg(F.sum("n").cast("bigint").alias("n_cj")), model_dir, "cells")
    best = (classes.orderBy(F.desc("zero_score"), F.asc("label_idx")).limit(k)
            .select(F.lit("zero").alias("kind"), F.col("zero_score").alias("score"), "label_idx", "label")
            .unionByName(classes.orderBy(F.desc("prior"), F.asc("label_idx")).limit(k)
                         .select(F.lit("prior").alias("kind"), F.col("prior").alias("score"), "label_idx", "label"))
            .collect())
    top_zero = _best_of(best, "zero")
    top_prior = _best_of(best, "prior")
    z0 = float(totals["zero_mass"] or 0.0) * smoothing / denom
    prior_sum = float(totals["prior_mass"] or 0.0) / denom
    return NaiveBayesModel(feature, label, features, labels, classes, cells, n_train, n_classes,
                           n_slots, z0, top_zero, top_prior, prior_sum, k, counts=counts)


def _best_of(rows, kind: str) -> list:
    """(score, label_idx, label) of one kind, best score first, ties to the lower index."""
    picked = [(r["score"], r["label_idx"], r["label"]) for r in rows if r["kind"] == kind]
    return sorted(picked, key=lambda e: (-e[0], e[1]))


def parameters(model: NaiveBayesModel) -> DataFrame:
    """Log priors (slot -1) and log likelihoods of every class and slot.

    One row per class for the prior and one per (class, slot), zero counts
    included, generated per class from a slot sequence: the output is
    classes x slots rows by definition.
    """
    d = model.n_slots
    c = model.classes
    priors = c.select("label", "label_idx", F.lit(-1).alias("slot"),
                      F.lit(None).cast("string").alias("value"), F.ln("prior").alias("log_prob"))
    slots = c.select("label", "label_idx", "t_c",
                     F.explode(F.sequence(F.lit(0), F.lit(d - 1))).alias("slot")) if d > 0 else None
    if slots is None:
        return priors
    names = model.features.select(F.col("idx").alias("slot"), "value")
    lik = (slots.join(model.cells, on=["label_idx", "slot"], how="left")
           .join(names, on="slot")
           .select("label", "label_idx", "slot", "value",
                   F.ln((F.coalesce(F.col("n_cj"), F.lit(0)) + 1.0) / (F.col("t_c") + float(d))).alias("log_prob")))
    return priors.unionByName(lik)


def _entry(score: Column, idx: Column, name: Column) -> Column:
    return F.struct(score.alias("score"), idx.alias("label_idx"), name.alias("label"))


def _best_first(arr: Column) -> Column:
    """Sort (score, label_idx, label) structs by score descending, then label index."""
    return F.array_sort(arr, lambda a, b: F.when(a["score"] > b["score"], -1)
                        .when(a["score"] < b["score"], 1)
                        .when(a["label_idx"] < b["label_idx"], -1)
                        .when(a["label_idx"] > b["label_idx"], 1).otherwise(0))


def rankings(model: NaiveBayesModel) -> DataFrame:
    """:func:`value_rankings` of the model, computed once and checkpointed."""
    if model.ranked is None:
        model.ranked = value_rankings(model).checkpoint()
    return model.ranked


def _literal_list(entries: list) -> Column:
    if not entries:
        return F.array().cast("array<struct<score:double,label_idx:int,label:string>>")
    return F.array(*[_entry(F.lit(float(sc)), F.lit(int(i)), F.lit(name)) for sc, i, name in entries])


def value_rankings(model: NaiveBayesModel) -> DataFrame:
    """Per feature value: its k likeliest classes and the normaliser of its scores.

    Columns: value, f_idx, ranked (array of (score, label_idx, label), best
    first, at most k), norm (sum of the value's class scores).  One row per
    feature value of the vocabulary, including values never seen in training.
    """
    d = float(model.n_slots)
    k = model.k
    nz = (model.cells.join(model.classes, on="label_idx")
          .withColumn("score", F.col("prior") * (F.col("n_cj") + 1.0) / (F.col("t_c") + d))
          .withColumn("extra", F.col("prior") * F.col("n_cj") / (F.col("t_c") + d)))
    # Keep each slot's k best non-zero cells before gathering them into a list.
    best = top_k_per_group(nz, ["slot"], [F.desc("score"), F.asc("label_idx")], k, "cell_rank")
    lists = best.groupBy("slot").agg(
        _best_first(F.collect_list(_entry(F.col("score"), F.col("label_idx"), F.col("label")))).alias("nz_top"))
    norms = nz.groupBy("slot").agg(F.sum("extra").alias("extra"))
    vals = model.features.select("value", F.col("idx").alias("f_idx"))
    joined = (vals.join(lists, vals["f_idx"] == lists["slot"], "left").drop("slot")
              .join(norms, vals["f_idx"] == norms["slot"], "left").drop("slot"))
    empty = F.array().cast("array<struct<score:double,label_idx:int,label:string>>")
    nz_top = F.coalesce(F.col("nz_top"), empty)
    taken = F.transform(nz_top, lambda e: e["label_idx"])
    zero_list = _literal_list(model.top_zero)
    merged = F.concat(nz_top, F.filter(zero_list, lambda e: ~F.array_contains(taken, e["label_idx"])))
    # The dropped value scores every class by its prior alone.
    is_dropped = F.col("f_idx") == F.lit(model.n_slots)
    return joined.select(
        "value", "f_idx",
        F.when(is_dropped, _literal_list(model.top_prior)).otherwise(F.slice(_best_first(merged), 1, k))
        .alias("ranked"),
        F.when(is_dropped, F.lit(model.prior_sum))
        .otherwise(F.lit(model.z0) + F.coalesce(F.col("extra"), F.lit(0.0))).alias("norm"),
    )


def evaluate(model: NaiveBayesModel, counts: DataFrame, splits_and_ks: list[tuple[str, list[int]]]) -> DataFrame:
    """Hits of the true label within the top k, from aggregated (feature, label, split, n) counts.

    Returns (split, k, n, hits, accuracy).  A label never seen in training is
    in no ranking, so it never hits.  Hits never decrease as k grows.  All
    splits are scored by one join of the counts to the per-value rankings
    and one aggregation grouped by split.
    """
    ranks = rankings(model).select(F.col("value").alias(model.feature), "ranked")
    wanted = [s for s, _ in splits_and_ks]
    all_k = sorted({k for _, ks in splits_and_ks for k in ks})
    scored = (counts.filter(F.col("split").isin(wanted))
              .join(ranks, on=model.feature, how="left")
              .withColumn("pos", F.array_position(
                  F.transform(F.coalesce(F.col("ranked"), F.array()), lambda e: e["label"]), F.col(model.label))))
    aggs = [F.sum("n").cast("bigint").alias("n")]
    aggs += [F.sum(F.when((F.col("pos") >= 1) & (F.col("pos") <= k), F.col("n")).otherwise(0))
             .cast("bigint").alias(f"hits_{k}") for k in all_k]
    per_split = scored.groupBy("split").agg(*aggs)
    wanted_pairs = [(s, k) for s, ks in splits_and_ks for k in ks]
    pairs = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(k).alias("k")) for s, k in wanted_pairs])
    hits = F.create_map(*[x for k in all_k for x in (F.lit(k), F.col(f"hits_{k}"))])
    stacked = (per_split.select("split", "n", hits.alias("hits"), F.explode(pairs).alias("p"))
               .filter(F.col("p.s") == F.col("split"))
               .select("split", F.col("p.k").alias("k"), "n", F.col("hits")[F.col("p.k")].alias("hits")))
    # Splits without any row still report n = 0.
    empty = [(s, k) for s, k in wanted_pairs]
    frame = counts.sparkSession.createDataFrame(empty, "split string, k int")
    return (frame.join(stacked, on=["split", "k"], how="left")
            .select("split", "k", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("accuracy", F.try_divide(F.col("hits").cast("double"), F.col("n"))))


def predict(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (a training class name), ``probability`` and ``top_classes`` to person rows.

    A value that the model's vocabulary lacks, null included, is scored by the priors alone.
    The per-value rankings hold one row per feature value, joined to the
    persons on the feature; adaptive execution splits a skewed value's
    partition on the person side when one value dominates.
    """
    ranks = rankings(model).select(F.col("value").alias(model.feature), "ranked", "norm")
    known = rows.join(ranks, on=model.feature, how="left")
    return (known.withColumns({"norm": F.coalesce("norm", F.lit(model.prior_sum)),
                               "ranked": F.coalesce("ranked", _literal_list(model.top_prior))})
            .withColumn("prediction", F.col("ranked")[0]["label"])
            .withColumn("probability", F.try_divide(F.col("ranked")[0]["score"], F.col("norm")))
            .withColumn("top_classes", F.transform(F.col("ranked"), lambda e: e["label"]))
            .drop("ranked", "norm"))


_SCALARS = ("feature", "label", "n_train", "n_classes", "n_slots", "z0", "prior_sum", "k")


def save(model: NaiveBayesModel, path: str, tables: bool = True) -> None:
    """Write the fitted model (vocabularies, class table, cells, scalars) under ``path``.

    With ``tables=False`` only the scalars are written, for a model fitted
    with ``model_dir=path`` whose tables are already there.  :func:`load`
    restores a model that scores exactly as the saved one.
    """
    if tables:
        for name in ("features", "labels", "classes", "cells"):
            getattr(model, name).write.mode("overwrite").parquet(f"{path}/{name}")
    spark = model.features.sparkSession
    best = "array<struct<kind:string,score:double,label_idx:int,label:string>>"
    tops = [("zero", float(sc), int(i), name) for sc, i, name in model.top_zero]
    tops += [("prior", float(sc), int(i), name) for sc, i, name in model.top_prior]
    values = tuple(str(getattr(model, a)) for a in _SCALARS) + (tops,)
    schema = ", ".join(f"{a} string" for a in _SCALARS) + f", best {best}"
    spark.createDataFrame([values], schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/params")


def load(spark, path: str) -> NaiveBayesModel:
    """Read a model written by :func:`save`."""
    p = spark.read.parquet(f"{path}/params").first()
    best = p["best"]
    return NaiveBayesModel(
        p["feature"], p["label"],
        spark.read.parquet(f"{path}/features"), spark.read.parquet(f"{path}/labels"),
        spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/cells"),
        int(p["n_train"]), int(p["n_classes"]), int(p["n_slots"]), float(p["z0"]),
        _best_of(best, "zero"), _best_of(best, "prior"), float(p["prior_sum"]), int(p["k"]))
