"""Small tables that the tests of this folder build."""

from __future__ import annotations

import os

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="web", extra=()):
    """One row per text, ids from 0; ``extra`` adds ready rows."""
    rows = [(k, t, "en", source, len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def sample_documents(spark, name="sf0.01"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))


def by_id(frame):
    return {r["doc_id"]: r.asDict() for r in frame.collect()}
