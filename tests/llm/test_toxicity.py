"""The insults and texts in these tests are made up."""

import os
import random

import numpy as np

from shopvalue.llm import toxicity
from shopvalue.llm.toxicity import Lexicon, ToxicityModel, allowed_edits, drop_toxic, fit_toxicity, held_out, score_toxicity
from tests.llm.texts import by_id, documents, sample_documents


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_the_automaton_agrees_with_edit_distance():
    r = random.Random(1)
    letters = lambda n: "".join(r.choice("abc") for _ in range(n))
    stems = [letters(r.randint(4, 11)) for _ in range(12)]
    lexicon = Lexicon(stems)
    for word in ["", *stems, *(letters(r.randint(1, 13)) for _ in range(3000))]:
        beginnings = {word[:n] for n in range(4, len(word))} | {word}
        near = {len(s) for s in stems for b in beginnings if _distance(b, s) <= allowed_edits(s)}
        want = 2 if any(word.startswith(s) for s in stems) else 0 if not near else 1 if max(near) > 4 else -1
        assert lexicon.match(word) == want, word


def test_an_empty_lexicon_matches_nothing():
    assert Lexicon([]).match("word") == 0


def test_misspelled_stems_may_have_endings():
    lexicon = Lexicon(["zorgo"], ["zorganic"])
    assert [lexicon.match(w) for w in ("zorgos", "z0rgos", "zorganic")] == [2, 1, 0]


def test_context_judges_misspelled_short_stems():
    lexicon = Lexicon(["zurk", "vix "])
    assert toxicity.features("you zvrk", lexicon) == [0, 1 / 30, 0, 0, 1 / 3]
    assert toxicity.features("a zvrk", lexicon) == toxicity.features('you said "zvrk"', lexicon) == [0] * 5
    assert [lexicon.match(w) for w in ("vix", "vixen", "vox")] == [2, 0, 0]


def _made_up(spark, n=400):
    r = random.Random(2)
    word = lambda: "".join(r.choice("lmnorstaeiou") for _ in range(r.randint(2, 8)))
    texts = [" ".join(word() for _ in range(40)) for _ in range(n)]
    toxic = [k for k in range(n) if k % 8 == 0]
    for k in toxic:
        texts[k] = texts[k][:60] + (" you zorgface " if k % 16 else " grubbling ") + texts[k][60:]
    labels = spark.createDataFrame([(k, int(k in toxic)) for k in range(n)], "doc_id long, toxic int")
    return texts, labels, set(toxic)


def test_learned_terms_and_their_misspellings(spark):
    texts, labels, toxic = _made_up(spark)
    odd = ["a zorgfaec passes", "plain", None, "", "x " * 100_000 + "grubbling"]
    docs = documents(spark, texts + odd, extra=[(0, None, None, None, None), (None, "zorgface", None, None, None)])
    model = fit_toxicity(docs, labels)
    assert set(model.stems) == {"zorgface", "grubbling"}
    got = score_toxicity(docs, model).collect()
    assert len(got) == len(texts) + 7
    flagged = {r["doc_id"] for r in got if r["predicted"]}
    assert flagged == toxic | {len(texts) + 4, None}
    assert all(0 <= r["score"] <= 1 for r in got)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(got) - len(toxic) - 2


def test_without_examples_nothing_is_toxic(spark):
    docs = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["predicted"] for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()] == [0, 0]
    assert score_toxicity(documents(spark, []), ToxicityModel([], [0.0] * 5, 0.0)).count() == 0


def test_quotations_count_apart():
    lexicon = Lexicon(["zorgface"])
    assert toxicity.features("you zorgface", lexicon) == [1 / 3, 0, 0, 0, 1 / 3]
    assert toxicity.features('the word "zorgface" is rude', lexicon)[2] == 1 / 3


def test_held_out_labels_are_predicted(spark):
    docs = sample_documents(spark, "sf0.1")
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    model = fit_toxicity(docs, labels.filter(~held_out(labels["doc_id"])))
    judged = score_toxicity(docs, model).filter("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    hit = ((judged.predicted == 1) & (judged.toxic == 1)).sum()
    assert hit / judged.toxic.sum() > 0.9 and hit / judged.predicted.sum() > 0.9
    order = np.argsort(np.argsort(judged.score.to_numpy() + 1e-9 * np.random.default_rng(0).random(len(judged))))
    positive = (judged.toxic == 1).to_numpy()
    assert (order[positive].mean() - (positive.sum() - 1) / 2) / (~positive).sum() > 0.95
