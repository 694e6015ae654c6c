import os

import pytest

from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_and_only_remove(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for name, stage in STAGES[:-1]:
        after = stage(spark, before, folder).checkpoint()
        assert after.columns == docs.columns, name
        assert after.join(before, "doc_id", "left_anti").count() == 0, name
        sizes.append(after.count())
        before = after
    assert docs.count() > sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0.5 * docs.count()
    mixed = STAGES[-1][1](spark, before, folder)
    assert mixed.columns == [*docs.columns, "taken"]
    assert run(spark, folder).count() == mixed.count()


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, taken string, mixed_id long"
ITEM = "the quick brown fox jumps over the lazy dog while nine grey geese fly south"


@pytest.fixture
def small_folder(spark, tmp_path):
    """Tables with one item and two labels, to which a test adds documents."""
    spark.createDataFrame([("b1", ITEM), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_odd_documents_and_clashing_columns(spark, small_folder):
    long = " ".join(f"w{k}" for k in range(20_000))
    rows = [(1, None, None, None, None, "x", 9), (2, "", "en", "a", 0, None, None), (3, ITEM, "en", "a", len(ITEM), "x", 1),
            (4, long, "en", "b", len(long), "x", 1), (5, long, "en", "b", len(long), "x", 1), (6, "plain words", None, "b", 11, "x", 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{small_folder}/documents.parquet")
    got = run(spark, small_folder)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "mixed_id", "taken"]
    assert {r.doc_id: (r.text, r.mixed_id) for r in got.collect()} == {4: (long, 1), 6: ("plain words", 1)}


def test_an_empty_table(spark, small_folder):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{small_folder}/documents.parquet")
    assert run(spark, small_folder).count() == 0


def test_the_result_can_be_prepared_again(spark, small_folder):
    texts = [(k, f"text number {k} of the web", "en", "web", 20, None, None) for k in range(9)]
    first = run_over(spark, small_folder, spark.createDataFrame(texts, COLUMNS))
    again = STAGES[-1][1](spark, first, small_folder)
    assert again.columns == first.columns and again.count() == 9


def run_over(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    return run(spark, folder)
