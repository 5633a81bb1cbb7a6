"""Test the toxicity classifier on synthetic insults, their misspellings, and held-out labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from joulebook.llm.subwords import NGRAM_SIZES, hash_subwords
from joulebook.llm.toxicity import PADDING, run_toxicity, train_toxicity
from joulebook.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    query_corpus,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
# Nonsense words used in place of real insults.
INSULTS = ["grumpwizzle", "snotgoblix", "fuddlequack"]


def get_subword_keys(words):
    return np.concatenate([keys for _, keys in hash_subwords(pa.array(words))])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    rows = [
        (doc_id, " ".join([generate_text(rng, 40), *rng.sample(INSULTS, 2 * toxic)]))
        for doc_id, toxic in labels
    ]
    return train_toxicity(
        documents(spark, rows),
        create_literal_table(
            spark, LABEL_SCHEMA, [*labels, (1, None), (None, 1), (999, 1)]
        ),
    )


def test_subword_key_counts_match_character_ngram_counts():
    padded_words = [" grüße ", " grüßend ", " a ", " bananananas "]
    ngrams = [
        word[start : start + n]
        for word in padded_words
        for n in NGRAM_SIZES
        for start in range(len(word) - n + 1)
    ]
    ngrams += [word for word in padded_words if len(word) > max(NGRAM_SIZES)]
    key_counts = Counter(get_subword_keys(["GRÜßE!", "(grüßend)", "a", "bananananas"]))
    assert sorted(key_counts.values()) == sorted(Counter(ngrams).values())


def test_score_is_softmax_of_mean_embedding(spark, model):
    text = f"{generate_text(Random(9), 45)} snotgoblix"
    embedding_indices = [
        *model.dictionary.get_indexer(get_subword_keys(text.split())),
        *[-1] * PADDING,
    ]
    exp_logits = np.exp(
        model.embeddings[embedding_indices].mean(axis=0) @ model.weights + model.bias
    )
    assert collect_tuples(model.score(documents(spark, [(1, text)])), "score") == [
        (pytest.approx(exp_logits[1] / exp_logits.sum()),)
    ]


def test_filters_unseen_misspellings_without_a_shuffle(spark, model):
    rng = Random(10)
    suffixes = ["", "GRUMPWIZLE! snotgobblix", "fudlequack grumpwizzl3"]
    filtered_df = model.drop_toxic(
        documents(
            spark,
            enumerate(f"{generate_text(rng, 25)} {suffix}" for suffix in suffixes),
        )
    )
    assert collect_tuples(filtered_df, "doc_id") == [
        (0,)
    ] and "Exchange" not in get_physical_plan(filtered_df)


def test_short_text_is_not_flagged_on_partial_ngram_overlap(spark, model):
    scored_df = model.score(
        documents(spark, enumerate(["grand", "a snow", "snotgoblix!"]))
    )
    assert collect_tuples(scored_df, "predicted") == [(0,), (0,), (1,)]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark)
    scored_rows = collect_tuples(
        model.score(docs), "doc_id", "score", "predicted", "name"
    )
    assert [doc_id for doc_id, *_ in scored_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= score < 0.5 and (predicted, name) == (0, "own")
        for _, score, predicted, name in scored_rows
    )
    assert collect_tuples(model.drop_toxic(docs)) == collect_tuples(docs)
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(docs, threshold=scored_rows[0][1]).first().predicted == 1


@pytest.mark.parametrize(
    "labels", [[], [(2, 0), (4, 0)], [(1, 1), (2, 1), (4, 0), (5, 0), (5, 0), (6, 0)]]
)
def test_drops_no_documents_when_trained_on_too_few_labels(spark, labels):
    docs = create_edge_case_documents(spark)
    assert train_toxicity(
        docs, create_literal_table(spark, LABEL_SCHEMA, labels)
    ).drop_toxic(docs).count() == len(EDGE_CASE_ROWS)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = dict(query_corpus(sample_dir, "SELECT doc_id, toxic FROM labels"))
    predictions = collect_tuples(
        run_toxicity(spark, sample_dir).filter("held_out"), "doc_id", "predicted"
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]
    )
