"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)``, works on all documents the stage before
kept, and returns the documents it keeps with their columns; the last returns the
pieces of the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm import jobs
from carestat.llm.decontamination import contaminated_documents
from carestat.llm.near_duplicates import NearDuplicates, near_duplicate_groups
from carestat.llm.packing import packed_sequences
from carestat.llm.secret_scan import redacted
from carestat.llm.toxicity import toxicity_scores
from carestat.session import require_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    rejected = toxicity_scores(docs, jobs.taught_labels(spark, data_dir)).where("score >= 0.3")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: the one with the smallest id."""
    extra = near_duplicate_groups(docs, NearDuplicates(words=5, percent=80, bands=40)).where(~F.col("kept"))
    return docs.join(extra.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = contaminated_documents(docs, jobs.table(spark, data_dir, "benchmark")).where("contaminated")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets replaced by a mark."""
    return redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens."""
    return packed_sequences(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table; each is stored before the next reads it."""
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
