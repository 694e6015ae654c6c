"""Prepares the document table for training, one stage after the other.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``; the last adds how many words to take of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopvalue.llm import decontamination, jobs, mixing, secret_scan, shingle_join, toxicity
from shopvalue.llm.words import limit_transfers
from shopvalue.session import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most five-word shingles."""
    limit_transfers(spark)
    return shingle_join.first_of_groups(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    limit_transfers(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials and keeps every document."""
    limit_transfers(spark)
    return secret_scan.mask_secrets(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes words from the sources by their weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder.

    Results in between are written to the shared checkpoint folder, so that a
    lost executor costs a stage's open tasks at most.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
