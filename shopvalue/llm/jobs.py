"""The jobs of this package: each reads its tables from a folder and returns one result.

Vocabulary files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopvalue.llm import (decontamination, language_model, lexical_search, mixing, repeated_passages, secret_scan,
                            shingle_join, token_counts, toxicity, url_filter, vector_duplicates)
from shopvalue.llm.words import limit_transfers
from shopvalue.session import CHECKPOINT_CONF, checkpoint_root

#: Rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_transfers(spark)
    if spark.conf.get(CHECKPOINT_CONF, None):
        checkpoint_root(spark)  # the setting may have come after the session
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the host and path of its URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and budgets."""
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, so that none is trained on."""
    return secret_scan.secret_spans(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that the sources meet their weights."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, so that evaluations stay fair."""
    return decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop(
        "item_ids", "hit_spans")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once passages of earlier ones are cut."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the labels in the folder, without the held-out ones."""
    labels = _table(spark, folder, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~toxicity.held_out(labels["doc_id"])))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    documents = _table(spark, folder, "documents")
    return toxicity.score_toxicity(documents, toxicity_model(spark, documents, folder))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors with the same label, and the one of each to keep."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return shingle_join.shingle_groups(_table(spark, folder, "documents"), words=4, percent=85)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    learned = language_model.training(documents["doc_id"])
    scores = language_model.score_texts(documents, language_model.fit_language_model(documents.filter(learned)))
    return scores.withColumn("held_out", ~language_model.training(scores["doc_id"]))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to see what a model could have read."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
