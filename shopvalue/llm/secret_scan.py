"""Finds and masks credentials in texts.

Three fixed patterns find credentials of a known form.  Secrets of any other
form are found by token efficiency: a vocabulary learned from natural text
spends many tokens on a random string, so few characters per token give it
away.  Rare words of any language do so too; what is almost all letters must
therefore also have letter pairs that are rare in the vocabulary's words.
Digests and identifiers look random and are set aside by form.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.words import small_slices

#: A string with fewer characters per token than this counts as random.
MAX_CHARS_PER_TOKEN = 2.2
#: Mean log-likelihood of letter pairs, against evenly drawn letters, below which a string does not read as words.
MAX_PAIR_SCORE = -0.8
#: Strings with more digits than one in five characters need no such test.
LETTERS_PER_DIGIT = 5
MASK = "[secret]"

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_SECRET = 16
#: Next to any other letter or digit a string is part of a word.
CANDIDATE = re.compile(rf"(?<![\w+/=-])[A-Za-z0-9+/_=-]{{{MIN_SECRET},}}+(?!\w)")
#: Shorter ends beside a known credential, such as the 0x of a number, give nothing away.
MIN_REST = 4

#: Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests in hex.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"   # UUID
    r"|[0-9+/_=-]+"                                           # numbers, dates, rules
)
SEPARATORS = re.compile(r"[+/_=-]+")

#: The split that belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KINDS = ("assign", "access", "hex", "random")
SPANS_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                "n_random long")


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of credentials of a known form, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def is_name(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether separators join words of the vocabulary, as in names and paths; a short number may follow."""
    parts = [p for p in SEPARATORS.split(re.sub(r"[0-9]{1,4}$", "", string)) if p]
    return len(parts) > 1 and all(p.isalpha() and len(vocabulary.encode_ordinary(" " + p)) == 1 for p in parts)


@cache
def letter_pairs(vocabulary: tiktoken.Encoding) -> dict[str, float]:
    """How much likelier each pair of letters is in the vocabulary's words than in random ones, as a logarithm."""
    words = [w for w in (t.strip().lower() for t in vocabulary.token_byte_values()) if re.fullmatch(rb"[a-z]{3,}", w)]
    counts = Counter(w[k:k + 2].decode() for w in words for k in range(len(w) - 1))
    total = sum(counts.values()) + 26 * 26 / 2
    letters = "abcdefghijklmnopqrstuvwxyz"
    return {a + b: math.log((counts[a + b] + 0.5) / total * 26 * 26) for a in letters for b in letters}


def reads_as_words(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string of almost only letters has the letter pairs of words."""
    if LETTERS_PER_DIGIT * sum(c.isdigit() for c in string) > len(string):
        return False
    known = letter_pairs(vocabulary)
    scores = [known[a + b] for a, b in zip(string.lower(), string.lower()[1:]) if a.isalpha() and b.isalpha()]
    return bool(scores) and sum(scores) > MAX_PAIR_SCORE * len(scores)


def takes_many_tokens(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string that is no digest or identifier has few characters per token."""
    if IDENTIFIER.fullmatch(string):
        return False
    if len(string) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return False
    return len(string) < MAX_CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(string)) and not is_name(string, vocabulary)


def is_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string without blanks reads as a random secret."""
    return takes_many_tokens(string, vocabulary) and not reads_as_words(string, vocabulary)


def random_spans(text: str, vocabulary: tiktoken.Encoding, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Random strings, or what known credentials leave of them."""
    found = []
    for m in CANDIDATE.finditer(text):
        at = m.start()
        for start, _, end in [*known, (m.end(), 3, m.end())]:
            if end <= at or start > m.end():
                continue
            if at < start and _is_secret_piece(text, at, start, m, vocabulary):
                found.append((at, 3, start))
            at = end
    return found


def _is_secret_piece(text: str, start: int, end: int, whole: re.Match, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a piece of a candidate is random.

    A piece too short to be a secret counts only as the rest of one: letters
    and digits that run on into a known credential of a random string.
    """
    if end - start < MIN_SECRET:
        runs_on = start > whole.start() and text[start].isalnum() or end < whole.end() and text[end - 1].isalnum()
        return (end - start >= MIN_REST and runs_on and is_random(whole[0], vocabulary)
                and takes_many_tokens(text[start:end], vocabulary))
    return is_random(text[start:end], vocabulary)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(documents: DataFrame, ranks: str) -> DataFrame:
    """Counts and positions of the secrets in every text.

    ``ranks`` is the path of a tiktoken rank file that every executor can
    open.  ``spans`` lists ``kind:start:end`` by start, with positions in code
    points.  One row comes back for each input row; null and empty texts have
    no secrets and an empty list.
    """
    def scan(batches):
        vocabulary = encoding(ranks)
        for batch in batches:
            for part in small_slices(batch, 1):
                rows = []
                for text in part.column(1).to_pylist():
                    known = pattern_spans(text or "")
                    more = random_spans(text or "", vocabulary, known)
                    kinds = [kind for _, kind, _ in known]
                    rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                                 hashlib.sha256(_written(known).encode()).hexdigest(),
                                 _written(sorted(known + more)), len(more)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[
                    "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SPANS_SCHEMA)


def masked(text: str, vocabulary: tiktoken.Encoding) -> str:
    """The text with a mask in place of each secret; overlapping ones share a mask."""
    known = pattern_spans(text)
    out, done = [], 0
    for start, _, end in sorted(known + random_spans(text, vocabulary, known)):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def mask_secrets(documents: DataFrame, ranks: str) -> DataFrame:
    """All documents and columns, with the secrets in ``text`` masked.

    ``n_chars``, where the table has it, is set to the new length of each
    text that changed; null texts stay null.
    """
    names = documents.columns
    text = names.index("text")
    length = names.index("n_chars") if "n_chars" in names else None

    def rewrite(batches):
        vocabulary = encoding(ranks)
        for batch in batches:
            for part in small_slices(batch, text):
                before = part.column(text).to_pylist()
                after = [None if t is None else masked(t, vocabulary) for t in before]
                columns = list(part.columns)
                columns[text] = pa.array(after, part.column(text).type)
                if length is not None:
                    counts = [len(new) if new != old else n
                              for old, new, n in zip(before, after, part.column(length).to_pylist())]
                    columns[length] = pa.array(counts, part.column(length).type)
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return documents.mapInArrow(rewrite, documents.schema)
