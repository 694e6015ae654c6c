import re

import numpy as np
import pyarrow as pa

from shopvalue.llm import words
from shopvalue.llm.words import ALPHANUMERIC, SPACED, run_hashes, split_words, text_bytes

TEXTS = ["", "one", None, " Two  words\n", "ß Éa éA x1-y2_z3", "\x1f\x0b\x85\u00a0 a", "A" * 3000 + " b", "one two", "b"]


def _plain(text, pattern):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(pattern, lowered)


def _check(texts, accepted, pattern):
    got = split_words(*text_bytes(pa.array(texts, pa.string())), accepted)
    known = {}
    for row, text in enumerate(texts):
        plain = _plain(text, pattern)
        assert got.at[row + 1] - got.at[row] == len(plain), text
        for word, key in zip(plain, got.hashes[got.at[row]:got.at[row + 1]].tolist()):
            assert known.setdefault(word, key) == key
    assert len(set(known.values())) == len(known)


def test_words_are_those_of_the_pattern():
    _check(TEXTS, SPACED, r"[^\x20\x09-\x0D]+")
    _check(TEXTS, ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_words_longer_than_a_piece_and_across_pieces():
    long = "x" * (words.PIECE_BYTES + 5)
    _check([long, "y " + long + "z q", "a bc " * 300_000, "bc"], SPACED, r"[^\x20\x09-\x0D]+")


def test_sliced_columns_keep_their_rows():
    column = pa.array(["skip me", "keep", None, "this one"], pa.string()).slice(1)
    got = split_words(*text_bytes(column), SPACED)
    assert got.at.tolist() == [0, 1, 1, 3]


def test_run_hashes_depend_on_order_and_length():
    a = np.array([1, 2, 3, 1, 2, 3], dtype=np.uint64)
    runs = run_hashes(a, 3)
    assert runs[0] == runs[3] and len(set(runs.tolist())) == 3
    assert run_hashes(a, 7).size == 0
    assert run_hashes(a, 2)[0] != run_hashes(a, 3)[0]
