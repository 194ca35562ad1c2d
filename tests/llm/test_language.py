"""Test language identification on held-out documents and code-switched text."""

import random
import zlib

import pytest

from tests.llm.support import create_df, random_words
from tests.support import rows_of
from trendlens.llm.language import identification
from trendlens.llm.tables import read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Alphabets of synthetic languages; "aa" and "bb" share half of their letters.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζηθ"}


def random_text(language, num_words, seed=0):
    return " ".join(random_words(random.Random(seed), num_words, LETTERS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(lang, 60, n), lang)
        for n, lang in enumerate([*LETTERS] * 30, start=1)
    ]
    rows += [
        (None, random_text("aa", 9), "aa"),
        (0, random_text("aa", 9), None),
        (0, None, "x"),
        (0, "1", "y"),
    ]
    return identification.train_language_model(create_df(spark, rows, LABELLED_SCHEMA))


def test_training_ignores_rows_without_labels_or_letters(model):
    assert model.languages == ["aa", "bb", "el"]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(
        rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    rows = identification.run_language_labels(spark, sample_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(40)]
    rows = [
        (n, random_text("aa", 20, n), "secret" if held_out else "aa")
        for n, held_out in enumerate(held_out_mask)
    ]
    create_df(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = identification.run_language_labels(spark, str(tmp_path))
    assert set(rows_of(predictions_df, "lang_pred")) == {("aa",)}


def test_detects_code_switching_at_word_level(spark, model):
    text = f"12 {random_text('aa', 20)} -- {random_text('el', 10).upper()}\n{random_text('bb', 50)}"
    (row,) = identification.identify_languages(
        create_df(spark, [(1, text)]), model
    ).collect()
    assert list(map(tuple, row.segments)) == [
        ("aa", 1, 21),
        ("el", 22, 32),
        ("bb", 32, 82),
    ]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(50 / 80, abs=0.02))


def test_edge_case_rows(spark, model):
    long_bilingual_text = f"{random_text('aa', 150_000)} {random_text('bb', 250_000)}"
    rows = [(1, None), (2, ""), (3, " 12 !? 🙂 "), (None, "αβ"), (4, "ab"), (4, "ab")]
    rows += [(5, long_bilingual_text), (6, "k" * 100_000)]
    predictions_df = identification.identify_languages(create_df(spark, rows), model)
    assert rows_of(predictions_df, "doc_id", "lang_pred", "score > 0") == [
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        *[(4, "aa", True)] * 2,
        (5, "bb", True),
        (6, "bb", True),
        (None, "el", True),
    ]


def test_filter_preserves_rows_with_dominant_language(spark, model):
    multilingual_text = " ".join(random_text(language, 30) for language in LETTERS)
    documents_df = create_df(
        spark,
        [(1, random_text("aa", 30)), (2, multilingual_text), (3, None), (4, "42")],
    )
    filtered_df = identification.filter_by_language_score(documents_df, model)
    assert rows_of(filtered_df) == rows_of(documents_df.filter("doc_id = 1"))


def test_empty_input(spark, model):
    assert (
        identification.identify_languages(create_df(spark, []), model).collect() == []
    )
    untrained_model = identification.train_language_model(
        create_df(spark, [], LABELLED_SCHEMA)
    )
    predictions_df = identification.identify_languages(
        create_df(spark, [(1, "text")]), untrained_model
    )
    assert rows_of(predictions_df) == [(1, "und", 0.0, ())]
