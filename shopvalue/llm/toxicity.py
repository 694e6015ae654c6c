"""Scores texts for abuse with a learned lexicon that also catches misspellings.

The lexicon holds word stems that toxic documents of a labelled sample have
and clean ones lack.  It is a trie; running a word through it together with
the Levenshtein automaton of every stem finds stems within a few edits in one
pass over the word's letters.  The words around a match tell abuse from
quotation, and a logistic model weighs the kinds of matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.words import small_slices

#: The model learns from at most so many labelled documents of each class.
MAX_LABELLED = 5000
#: Shorter words are learned whole, with a blank as their last letter.
MIN_STEM, MAX_STEM = 4, 12
#: A stem must explain at least so many toxic documents.  Those that others explain count half for each.
MIN_DOCUMENTS = 3
#: Toxic documents that a stem needs for each clean one that also has it.
MIN_RATIO = 6
THRESHOLD = 0.3

WINDOW_CHARS = 40
WORD = re.compile(r"\w+")
QUOTED = re.compile(r"[\"“”„«»‘’]|\b(?:said|says|wrote|called|calls|quotes?|quoted|the (?:word|term))\b")
ADDRESSED = re.compile(r"\b(?:you|your|you're|u|ur)\b")

SCORE_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"
MAX_KNOWN = 300_000


def allowed_edits(stem: str) -> int:
    """Edits within which a word counts as a misspelling of a stem."""
    return 0 if len(stem) < MIN_STEM or stem.endswith(" ") else 1 if len(stem) < 9 else 2


class Lexicon:
    """A trie of stems, walked with a set of (node, edits) pairs per letter.

    A set of pairs is one state of the Levenshtein automata of all stems at
    once.  States and their successors are kept as they come up, so common
    beginnings of words cost one lookup per letter.  ``harmless`` words never
    count as misspellings.
    """

    def __init__(self, stems: list[str], harmless: Iterable[str] = ()):
        self.harmless = frozenset(harmless)
        self.children: list[dict[str, int]] = [{}]
        self.edits = [-1]
        self.short: set[int] = set()
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits.append(-1)
                node = self.children[node][letter]
            self.edits[node] = allowed_edits(stem)
            if len(stem) <= MIN_STEM:
                self.short.add(node)
        self.most = max(self.edits)
        self.known: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, pairs: set[tuple[int, int]]) -> frozenset:
        """Adds the pairs reached by letters that the word leaves out."""
        todo, least = list(pairs), {}
        while todo:
            node, edits = todo.pop()
            if edits > self.most or least.get(node, edits + 1) <= edits:
                continue
            least[node] = edits
            todo += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(least.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            after.add((node, edits + 1))
            for own, child in self.children[node].items():
                after.add((child, edits + (own != letter)))
        return self._closed(after)

    def match(self, word: str) -> int:
        """2 if the word begins with a stem, 1 if with a misspelled one, else 0.

        -1 stands for a misspelled stem of ``MIN_STEM`` letters, which only
        its context can tell from another word.
        """
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= MAX_KNOWN:
                self.known.clear()
            found = self.known[word] = self._match(word)
        return found

    def _match(self, word: str) -> int:
        node = 0
        for letter in word + " ":
            node = self.children[node].get(letter)
            if node is None:
                break
            if self.edits[node] >= 0:
                return 2
        if self.most <= 0 or word in self.harmless:
            return 0
        if len(self.steps) >= MAX_KNOWN:
            self._reset()
        state, found = self.start, 0
        for n, letter in enumerate(word, 1):
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self._step(state, letter)
            state = after
            if not state:
                break
            if n >= MIN_STEM or n == len(word):
                ends = {node for node, edits in state if edits <= self.edits[node]}
                if ends - self.short:
                    return 1
                found = -1 if ends else found
        return found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Matches by kind: exact and misspelled, each outside and inside quotations; and addressed to someone.

    Misspelled short stems count only where someone is addressed and nothing quoted.
    """
    text = text.lower()
    counts = [0] * 5
    hits = {w for w in set(WORD.findall(text)) if lexicon.match(w)}
    if hits:
        for m in WORD.finditer(text):
            if m[0] in hits:
                around = text[max(0, m.start() - WINDOW_CHARS):m.end() + WINDOW_CHARS]
                kind, quoted, addressed = lexicon.match(m[0]), bool(QUOTED.search(around)), bool(ADDRESSED.search(around))
                if kind > 0 or addressed and not quoted:
                    counts[(kind != 2) + 2 * quoted] += 1
                    counts[4] += addressed
    return [min(c, 3) / 3 if k % 2 == 0 else min(c, 30) / 30 for k, c in enumerate(counts)]


class ToxicityModel(NamedTuple):
    """Stems, the weight of each feature, the bias, and harmless words that resemble stems."""

    stems: list[str]
    weights: list[float]
    bias: float
    harmless: list[str] = []

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(values @ np.array(self.weights) + self.bias, -30, 30)))


def _choose_stems(found: dict[str, set[int]], clean: dict[str, int]) -> list[str]:
    """Stems that explain the toxic documents, the best at a time; of equals the longest."""
    chosen, worth = [], defaultdict(lambda: 1.0)
    left = dict(found)
    while left:
        gains = {s: sum(worth[d] for d in docs) for s, docs in left.items()}
        left = {s: left[s] for s, gain in gains.items() if gain >= MIN_DOCUMENTS}
        if not left:
            break
        best = max(left, key=lambda s: (gains[s] - MIN_RATIO * clean[s], len(s), s))
        chosen.append(best)
        for d in left[best]:
            worth[d] /= 2
        left = {s: docs for s, docs in left.items() if not s.startswith(best) and not best.startswith(s)}
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[list[float], float]:
    """Weights and bias by Newton's method."""
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1])
    penalty = np.diag([ridge] * x.shape[1] + [ridge / 10])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + penalty, x1.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1].tolist(), float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns stems and weights from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); a document labelled twice counts
    as toxic if one label says so, and null labels are left out.  At most
    ``MAX_LABELLED`` documents of each class are used, chosen by a hash of
    their id.  Words that more clean than toxic ones have are no misspellings.  Without toxic or without clean examples there are no stems and
    every text scores the sample's share of toxic documents, 0 if it is empty.
    """
    known = labels.select(F.col("doc_id").cast("long"), "toxic").dropna().groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.filter("toxic = 1").orderBy(order, "doc_id").limit(MAX_LABELLED).unionByName(
        known.filter("toxic = 0").orderBy(order, "doc_id").limit(MAX_LABELLED))
    sample = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).join(
        F.broadcast(chosen), "doc_id").dropDuplicates(["text", "toxic"]).checkpoint()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = toxic / max(1, toxic + clean)
        return ToxicityModel([], [0.0] * 5, float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))

    words = sample.select("doc_id", "toxic", F.explode(
        F.array_distinct(F.split(F.coalesce("text", F.lit("")), r"[^\p{L}\p{N}_]+"))).alias("word"))
    words = words.filter((F.length("word") > 1) & ~F.col("word").rlike(ADDRESSED.pattern))
    beginnings = F.explode(F.when(F.length("word") < MIN_STEM, F.array(F.concat("word", F.lit(" ")))).otherwise(F.transform(F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM))),
                                       lambda n: F.substring("word", F.lit(1), n)))).alias("stem")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all"))
    stems = counts.select(beginnings, "toxic", "all").groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("all").alias("n"))
    stems = stems.withColumn("clean", F.col("n") - F.col("t")).filter(
        F.col("t") >= MIN_DOCUMENTS + MIN_RATIO * F.col("clean")).select("stem", "clean")
    found: dict[str, set[int]] = defaultdict(set)
    in_clean: dict[str, int] = {}
    for stem, doc_id, n in words.filter("toxic = 1").select("doc_id", beginnings).distinct().join(stems, "stem").select(
            "stem", "doc_id", "clean").toLocalIterator():
        found[stem].add(doc_id)
        in_clean[stem] = n
    chosen_stems = _choose_stems(found, in_clean)

    def resembling(batches):
        lexicon = Lexicon(chosen_stems)
        for batch in batches:
            yield batch.filter(pa.array([lexicon.match(w) in (1, -1) for w in batch.column(0).to_pylist()], pa.bool_()))

    harmless = [r["word"] for r in counts.filter(F.col("all") > 2 * F.col("toxic")).select("word").mapInArrow(
        resembling, "word string").collect()]

    def measure(batches):
        lexicon = Lexicon(chosen_stems, harmless)
        for batch in batches:
            values = [features(t or "", lexicon) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(measure, "x array<double>, toxic int").collect()
    weights, bias = _logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float))
    return ToxicityModel(chosen_stems, weights, bias, harmless)


def _scores(column: pa.Array, model: ToxicityModel, lexicon: Lexicon) -> np.ndarray:
    return model.score(np.array([features(t or "", lexicon) for t in column.to_pylist()]).reshape(-1, 5))


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for judging the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each text is toxic, from its whole text alone.

    One row comes back for each input row; null and empty texts score like
    texts without a match.
    """
    def score(batches):
        lexicon = Lexicon(model.stems, model.harmless)
        for batch in batches:
            for part in small_slices(batch, 1):
                scores = _scores(part.column(1), model, lexicon)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        score, SCORE_SCHEMA)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, all columns as they are, without those that the model calls toxic."""
    text = documents.columns.index("text")

    def keep(batches):
        lexicon = Lexicon(model.stems, model.harmless)
        for batch in batches:
            for part in small_slices(batch, text):
                yield part.filter(pa.array(_scores(part.column(text), model, lexicon) < THRESHOLD))

    return documents.mapInArrow(keep, documents.schema)
