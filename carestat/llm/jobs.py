"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm import (
    byte_bpe, centroids, co_training, decontamination, filter_audit, license_scan, near_duplicates, packing, perplexity,
    repeated_text, secret_scan, toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """A quarter of all documents, by id, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def taught_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~held_out())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, as written or with other values filled in."""
    return decontamination.contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document, and a digest of the places known patterns give."""
    found = secret_scan.secret_spans(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(secret_scan.spans_text("base"), 256).alias("base_sha256"),
        secret_scan.spans_text("spans").alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.license_labels(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, repetition and perplexity of each document, and whether it passes."""
    return perplexity.quality_verdicts(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once every 100 bytes that occurred before are removed."""
    return repeated_text.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out quarter."""
    scores = toxicity.toxicity_scores(table(spark, data_dir, "documents"), taught_labels(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text and its metadata, learned outside the held-out quarter."""
    return co_training.quality_scores(table(spark, data_dir, "documents"), taught_labels(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.packed_sequences(table(spark, data_dir, "documents"), capacity=2048)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could run in."""
    return filter_audit.filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the bytes they decode to."""
    return byte_bpe.digests(byte_bpe.encoded(table(spark, data_dir, "documents")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embedding vectors after ten rounds."""
    return centroids.centroid_clusters(table(spark, data_dir, "embeddings"))
