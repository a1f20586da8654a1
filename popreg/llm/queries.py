"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as ``<data_dir>/<table>.parquet``,
apply one operator to the whole table and return one row per result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popreg.llm import (decontamination, language, line_dedup, main_text, merkle, order_minhash, pieces, ranked_search,
                        secrets, sharding, simhash, substring_dedup, vector_search)
from popreg.sources.tables import table_path

HELD_OUT_FOLDS = 5


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item's five-word shingles they hold."""
    return decontamination.find_items(_documents(spark, data_dir),
                                      spark.read.parquet(table_path(data_dir, "benchmark")))


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id: kept from training, or altered to test a check."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen the held-out ones."""
    docs = _documents(spark, data_dir)
    model = language.train(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.identified(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the spans of fixed form."""
    found = _documents(spark, data_dir).select("doc_id", secrets.secrets(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s.kind != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), count("novel"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.dedup_lines(_documents(spark, data_dir).select("doc_id", "text"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_edit_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprints of every document before and after a known edit."""
    return order_minhash.edit_response(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    found = sharding.shard_documents(_documents(spark, data_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of others: what is left of them, and who keeps the passages."""
    return substring_dedup.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids and scores of every document's two best segmentations, and whether decoding is exact."""
    found = _documents(spark, data_dir).select("doc_id", pieces.encoded(F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_pieces"), F.col("found.ids").alias("ids"),
                        F.col("found.other_ids").alias("other_ids"),
                        F.col("found.scores").alias("scores"),
                        F.col("found.exact").alias("exact"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    found = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the terms of each benchmark item."""
    return ranked_search.search(_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    found = vector_search.search(vectors, F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, checked against a copy in which one text in five is altered."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(held_out(F.col("doc_id")), small).otherwise(F.col("text"))
    return merkle.manifest(_documents(spark, data_dir), ["doc_id", "source", "lang", "n_chars", "text"],
                           received={"text": received})
