"""Token counts of documents without building token ids.

A byte-level BPE vocabulary never merges across pre-tokens, so the number of
tokens of a text is the sum over its distinct pre-tokens of frequency times
pieces.  Each task keeps the pieces of the pre-tokens it has met, asks the
tokenizer only for new ones, and joins them to the frequencies of each text.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopvalue.llm.words import small_slices

CONTEXT_TOKENS = 1024
#: A task forgets its pre-tokens beyond this number, so that its memory stays bounded.
MAX_KNOWN = 400_000
#: Longer pre-tokens are counted but not kept.
MAX_KEPT_CHARS = 64

#: How byte-level BPE splits a text: contractions, words, numbers, signs, blanks.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class PieceCounter:
    """Tokens of a text under one byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        total = 0
        if self.special is not None:
            total = len(self.special.findall(text))
            parts = self.special.split(text) if total else [text]
        else:
            parts = [text]
        frequencies = Counter()
        for part in parts:
            frequencies.update(PRE_TOKEN.findall(part))
        new = [p for p in frequencies if p not in self.known]
        if new:
            if len(self.known) + len(new) > MAX_KNOWN:
                self.known.clear()
                new = list(frequencies)
            sizes = dict(zip(new, (len(e) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            self.known.update((p, n) for p, n in sizes.items() if len(p) <= MAX_KEPT_CHARS)
        else:
            sizes = {}
        known = self.known
        return total + sum(n * (known[p] if p in known else sizes[p]) for p, n in frequencies.items())


@cache
def _counter(path: str) -> PieceCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceCounter(path)


def token_counts(documents: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizer.json`` that
    every executor can open.  Special strings inside a text count as the one
    token that the library makes of them; no begin or end token is added.
    One row comes back for each input row; null and empty texts have 0 tokens.
    """
    def count(batches):
        counter = _counter(vocabulary)
        for batch in batches:
            for part in small_slices(batch, 1):
                texts = [t or "" for t in part.column(1).to_pylist()]
                tokens = [counter.count(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_()),
                ], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS_SCHEMA)
