"""Tests for language model scoring, checked against SQL, hand-computed values and per-word lattice likelihoods."""

from math import log, log10
from random import Random

import pyarrow as pa
import pytest

from joulebook.llm.lattice import END, compute_word_log_likelihoods
from joulebook.llm.lm_scoring import (
    WORD_SCORES_SQL,
    run_lm_scoring,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    query_corpus,
    documents,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [(1, "The the THE the cat É"), (2, None)])
    )


@pytest.mark.parametrize("common_words", [0, 1, 100])
def test_scores_are_independent_of_broadcast_word_count(spark, model, common_words):
    words = pa.array(["the", "cat", "cat", "é"])
    log_likelihood = (
        compute_word_log_likelihoods(
            model.vocabulary, model.log_probs[None], words
        ).sum()
        + model.log_probs[END]
    )
    base_score = log10(4.5 * 1.5 * 1.5 * 0.5 * 2.5 / 10.5**5)
    scores_df = model.score(documents(spark, [(7, "THE cat\tcat é")]), common_words)
    assert_rows_equal(scores_df, [(7, 5, 4, 8, base_score, log_likelihood / log(10))])


def test_training_improves_score_of_unseen_in_domain_text(spark):
    rng = Random(7)
    train_df = documents(spark, enumerate(generate_text(rng, 100) for _ in range(30)))
    unseen_text = generate_text(rng, 200)
    # The second text is the first with its characters shuffled.
    test_df = documents(
        spark,
        [(1, unseen_text), (2, "".join(rng.sample(unseen_text, len(unseen_text))))],
    )
    models = (train_language_model(train_df, iterations=n) for n in (0, 2))
    before, after = (
        dict(collect_tuples(model.score(test_df), "doc_id", "score"))
        for model in models
    )
    assert after[1] > before[1] and after[1] > after[2] / 2


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark)
    empty_df = documents(spark, [])
    token_counts = [
        (doc_id, len(words_of(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    ]
    trained_df = (
        train_language_model(docs)
        .score(docs)
        .selectExpr("doc_id", "n_tokens", "n_known", "score < 0")
    )
    assert_rows_equal(
        trained_df,
        [(doc_id, n_tokens, n_tokens, True) for doc_id, n_tokens in token_counts],
    )
    untrained_df = (
        train_language_model(empty_df)
        .score(docs)
        .selectExpr("doc_id", "n_known", "base_score", "score < 0")
    )
    assert_rows_equal(
        untrained_df, [(doc_id, 0, 0.0, True) for doc_id, _ in token_counts]
    )
    assert model.score(empty_df).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_rows_equal(
        run_lm_scoring(spark, sample_dir).drop("score"),
        query_corpus(sample_dir, WORD_SCORES_SQL),
    )
