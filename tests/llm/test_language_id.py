"""Tests for language identification on unseen texts."""

import zlib

import numpy as np
import pytest

from joulebook.llm.language_id import run_language_id, train_language_identifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    query_corpus,
    documents,
    create_edge_case_documents,
)
from tests.support import get_physical_plan, collect_tuples

TRAINING_ROWS = [
    (1, "the weather is fine and the children are playing in the garden", "en"),
    (2, "das Wetter ist schön und die Kinder spielen in dem Garten", "de"),
    (3, "погода хорошая и дети играют в саду", "ru"),
    (4, "a text without a label", None),
    (5, None, "fr"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(documents(spark, TRAINING_ROWS))


def test_identifies_unseen_texts_without_shuffle(spark, identifier):
    lang_by_text = {
        "THE GARDENS ARE FINER": "en",
        "die schönen Kinderspiele": "de",
        "хорошие сады": "ru",
        "12 + 3 😀": "und",
    }
    predictions_df = identifier.identify(documents(spark, enumerate(lang_by_text)))
    assert (
        identifier.languages == ["de", "en", "ru"]
        and dict(collect_tuples(predictions_df, "text", "lang_pred")) == lang_by_text
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_long_text_is_not_truncated(spark, identifier):
    text = (
        "the children are playing " * 2000 + "die Kinder spielen in dem Garten " * 9000
    )
    assert collect_tuples(
        identifier.identify(documents(spark, [(1, text)])), "lang_pred"
    ) == [("de",)]


def test_duplicate_training_texts_do_not_bias_predictions(spark):
    model = train_language_identifier(
        documents(spark, TRAINING_ROWS + [(6, "buy now", "en")] * 2000)
    )
    assert collect_tuples(
        model.identify(documents(spark, [(1, "the weather in the garden")])),
        "lang_pred",
    ) == [("en",)]


def test_duplicates_do_not_affect_training_sample_or_priors(spark):
    baseline, with_duplicates = (
        train_language_identifier(
            documents(spark, TRAINING_ROWS + [(6, "buy now", "en")] * n),
            texts_per_language=2,
            iterations=1,
        )
        for n in (1, 2000)
    )
    assert np.allclose(with_duplicates.log_probs, baseline.log_probs)
    assert with_duplicates.log_priors == pytest.approx(baseline.log_priors)


def test_breaks_ties_by_language_order(spark):
    docs = documents(spark, [(1, "a", "y"), (2, "a", "x")])
    assert (
        collect_tuples(
            train_language_identifier(docs, iterations=1).identify(docs),
            "lang_pred",
            "score",
        )
        == [("x", 0.5)] * 2
    )


def test_handles_edge_case_rows_and_empty_input(spark, identifier):
    predictions = collect_tuples(
        identifier.identify(create_edge_case_documents(spark)),
        "doc_id",
        "lang_pred",
        "score",
        "name",
    )
    assert [doc_id for doc_id, *_ in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [doc_id for doc_id, lang, *_ in predictions if lang == "und"] == [1, 2, 3]
    assert all(0 <= score <= 1 and name == "own" for *_, score, name in predictions)
    assert identifier.identify(documents(spark, [])).isEmpty()
    assert collect_tuples(
        identifier.identify(documents(spark, [(1, None)])), "lang_pred"
    ) == [("und",)]
    untrained_df = train_language_identifier(
        create_edge_case_documents(spark)
    ).identify(documents(spark, TRAINING_ROWS))
    assert set(collect_tuples(untrained_df, "lang_pred", "score")) == {("und", 0)}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(query_corpus(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions_df = run_language_id(spark, sample_dir)
    held_out = {
        doc_id: lang
        for doc_id, is_held_out, lang, _ in collect_tuples(predictions_df)
        if is_held_out
    }
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.97 * len(held_out)
