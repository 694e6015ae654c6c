"""Finds the documents that match each query best by the words they share.

Tasks index their documents block by block and keep posting lists of the
queries' terms only.  A sparse table over each list's impacts tells the
highest impact between any two documents.  The sum of these maxima over a
query's terms bounds every score in a range of documents, so the search takes
the ranges with the highest bounds first, scores the document with the
highest single impact in each, and goes on with what lies left and right of
it until no range can hold a better document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.llm.words import ALPHANUMERIC, small_slices, split_words, text_bytes

RESULTS = 10
#: Queries of this many characters are searched at once; more take further passes over the documents.
QUERY_CHARS = 4 << 20
#: Postings that a block of documents has before it is searched.
BLOCK_POSTINGS = 1 << 19
#: Ranges split at a time.
RANGES = 64

_MARK_BITS = 20


class Queries:
    """The terms of all queries as sorted hashes, and each query's terms with their repeats."""

    def __init__(self, rows: list[tuple[object, str | None]]):
        self.ids = [r[0] for r in rows]
        words = split_words(*text_bytes(pa.array([r[1] for r in rows], pa.string())), ALPHANUMERIC)
        self.terms, place = np.unique(words.hashes, return_inverse=True)
        self.parts = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.at[:-1], words.at[1:])]
        self.marks = np.zeros(1 << _MARK_BITS, dtype=bool)
        self.marks[self._mark(self.terms)] = True

    @staticmethod
    def _mark(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _MARK_BITS)).astype(np.int64)

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(words by row, then term, row and count of every posting) of a column of texts."""
        words = split_words(*text_bytes(column), ALPHANUMERIC)
        near = np.flatnonzero(self.marks[self._mark(words.hashes)])
        term = np.minimum(np.searchsorted(self.terms, words.hashes[near]), max(len(self.terms) - 1, 0))
        real = self.terms[term] == words.hashes[near] if len(self.terms) else np.zeros(0, dtype=bool)
        row = np.searchsorted(words.at, near[real], side="right") - 1
        pairs, counts = np.unique(term[real] * len(column) + row, return_counts=True)
        return np.diff(words.at), pairs // max(len(column), 1), pairs % max(len(column), 1), counts


class Corpus(NamedTuple):
    """Documents with words, all their words, and a weight for each term of the queries."""

    documents: int
    words: int
    weights: np.ndarray


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_share(corpus: Corpus, words: int) -> int:
    """A document's length against the mean, in percent, with a quarter of it fixed."""
    return 25 + 75 * words * corpus.documents // corpus.words


class ImpactIndex:
    """Posting lists of a block of documents, with a range-maximum table over their impacts.

    ``key`` is term * documents + document and ascends; documents are numbered
    in the order in which equal scores rank.
    """

    def __init__(self, key: np.ndarray, impact: np.ndarray, documents: int):
        self.key, self.documents = key, documents
        self.impact = np.append(impact, 0)
        best = [np.arange(len(key), dtype=np.int32)]
        while 2 << len(best) - 1 <= min(documents, len(key)):
            step = 1 << len(best) - 1
            left, right = best[-1][:-step], best[-1][step:]
            longer = best[-1].copy()
            longer[:len(left)] = np.where(impact[left] >= impact[right], left, right)
            best.append(longer)
        self.best = np.array(best).reshape(len(best), -1)

    def highest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The posting with the highest impact in each range of a list; an empty range gives the zero posting."""
        size = last - first
        filled = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        at = np.where(filled, first, 0)
        left, right = self.best[level, at], self.best[level, np.where(filled, last - (1 << level), 0)]
        return np.where(filled, np.where(self.impact[left] >= self.impact[right], left, right), len(self.key))

    def search(self, terms: np.ndarray, weight: np.ndarray, found: Top) -> None:
        """Adds the best documents of this block to ``found``."""
        start = terms * self.documents
        ranges = self._bounded(np.zeros(1, np.int64), np.searchsorted(self.key, start)[None],
                               np.searchsorted(self.key, start + self.documents)[None], weight)
        while len(ranges.bound):
            ranges = ranges.take(found.reachable(ranges.bound, ranges.low))
            if len(ranges.bound) > RANGES:
                order = np.argpartition(-ranges.bound, RANGES)
                now, later = ranges.take(order[:RANGES]), ranges.take(order[RANGES:])
            else:
                now, later = ranges, None
            if not len(now.bound):
                return
            peak = now.peak[np.arange(len(now.bound)), np.argmax(weight * self.impact[now.peak], axis=1)]
            document = self.key[peak] % self.documents
            at = np.searchsorted(self.key, start + document[:, None])
            held = (at < now.last) & (self.key[np.minimum(at, len(self.key) - 1)] == start + document[:, None])
            found.add(np.where(held, weight * self.impact[at], 0).sum(axis=1), document)
            ranges = self._bounded(np.concatenate([now.low, document + 1]), np.concatenate([now.first, at + held]),
                                   np.concatenate([at, now.last]), weight)
            if later is not None:
                ranges = Ranges(*map(np.concatenate, zip(ranges, later)))

    def _bounded(self, low: np.ndarray, first: np.ndarray, last: np.ndarray, weight: np.ndarray) -> Ranges:
        peak = self.highest(first, last)
        ranges = Ranges(low, first, last, peak, (weight * self.impact[peak]).sum(axis=1))
        return ranges.take(ranges.bound > 0)


class Ranges(NamedTuple):
    """Ranges of documents: lowest document, postings by term, the highest of each, and the bound of all scores."""

    low: np.ndarray
    first: np.ndarray
    last: np.ndarray
    peak: np.ndarray
    bound: np.ndarray

    def take(self, chosen: np.ndarray) -> Ranges:
        return Ranges(*(part[chosen] for part in self))


class Top:
    """The best documents of one query so far; equal scores rank by id."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)
        self.block_ids = self.ids

    def reachable(self, bound: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Which ranges may hold a document that belongs here."""
        if len(self.scores) < self.size:
            return np.ones(len(bound), dtype=bool)
        first = self.block_ids[np.minimum(low, len(self.block_ids) - 1)]
        return (bound > self.scores[-1]) | (bound == self.scores[-1]) & (first < self.ids[-1])

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, self.block_ids[documents])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]


def _count(documents: DataFrame, shared: Broadcast) -> Corpus:
    """Counts documents and words, and the documents that hold each term."""
    def tally(batches):
        queries = shared.value
        holding, total, words = np.zeros(len(queries.terms), np.int64), 0, 0
        for batch in batches:
            for part in small_slices(batch, 0):
                lengths, terms, _, _ = queries.postings(part.column(0))
                holding += np.bincount(terms, minlength=len(holding))
                total, words = total + np.count_nonzero(lengths), words + int(lengths.sum())
        kept = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(kept, [-2, -1])), pa.array(np.append(holding[kept], [total, words]))],
                                         names=["term", "n"])

    counts = dict(documents.select("text").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    total = counts.get(-2, 0)
    return Corpus(total, counts.get(-1, 0), np.array(
        [term_weight(total, counts.get(k, 0)) for k in range(len(shared.value.terms))], dtype=np.int64))


def _index(corpus: Corpus, parts: list[tuple]) -> tuple[ImpactIndex, np.ndarray]:
    """The index of a block from (ids, lengths, term, row, count) of its parts, and the ids by document number."""
    ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    offsets = np.cumsum([0] + [len(p[0]) for p in parts])
    term, count = np.concatenate([p[2] for p in parts]), np.concatenate([p[4] for p in parts])
    order = np.argsort(ids, kind="stable")
    number = np.empty(len(ids), np.int64)
    number[order] = np.arange(len(ids))
    row = number[np.concatenate([p[3] + at for p, at in zip(parts, offsets)])]
    share = np.array([length_share(corpus, n) for n in lengths[order].tolist()], dtype=np.int64)
    key = term * len(ids) + row
    ascending = np.argsort(key)
    count = count[ascending]
    impact = 1_000_000_000 * count // (1000 * count + 8 * share[row[ascending]])
    return ImpactIndex(key[ascending], impact, len(ids)), ids[order]


def _blocks(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[list[tuple]]:
    parts, size = [], 0
    for batch in batches:
        for part in small_slices(batch, 1):
            lengths, *postings = queries.postings(part.column(1))
            parts.append((part.column(0).to_numpy(zero_copy_only=False), lengths, *postings))
            size += len(postings[0])
            if size >= BLOCK_POSTINGS:
                yield parts
                parts, size = [], 0
    if size:
        yield parts


def _search(documents: DataFrame, queries: DataFrame, results: int) -> DataFrame:
    """The best documents of every query, as far as one pass over the documents holds the queries."""
    rows = queries.select("item_id", "text").collect()
    shared = documents.sparkSession.sparkContext.broadcast(Queries([tuple(r) for r in rows]))
    corpus = _count(documents, shared)
    id_type = queries.schema["item_id"].dataType

    def search(batches):
        queries = shared.value
        tops = [Top(results) for _ in queries.parts]
        for parts in _blocks(batches, queries):
            index, ids = _index(corpus, parts)
            for top, (terms, repeats) in zip(tops, queries.parts):
                top.block_ids = ids
                if len(terms):
                    index.search(terms, repeats * corpus.weights[terms], top)
        query = np.repeat(np.arange(len(tops)), [len(t.ids) for t in tops])
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(np.concatenate([t.ids for t in tops])), pa.array(np.concatenate([t.scores for t in tops]))],
                names=["query", "doc_id", "score"])

    found = documents.select(F.col("doc_id").cast("long"), "text").dropna(subset=["doc_id"]).mapInArrow(
        search, "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= results)
    names = documents.sparkSession.createDataFrame(
        list(enumerate(shared.value.ids)), f"query long, item_id {id_type.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents of every row of ``queries`` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, A-Z read as
    a-z.  Only scores above 0 are listed, equal ones by ascending id.  Null
    and empty texts match nothing.  Every row is a document of its own, also
    with a repeated id; rows without an id count in the statistics but are
    never listed.  Repeated queries each get their results.
    """
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // QUERY_CHARS) or 1
    if passes == 1:
        return _search(documents, queries, results)
    dealt = queries.withColumn("pass", F.pmod(F.xxhash64("text"), F.lit(passes))).checkpoint()
    found = [_search(documents, dealt.filter(F.col("pass") == k), results) for k in range(passes)]
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole
