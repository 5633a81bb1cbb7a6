"""Tests for the lattice forward-backward algorithm, checked against enumerating every segmentation."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from joulebook.llm.corpus import resolve_tokenizer_path
from joulebook.llm.lattice import (
    END,
    VOCABULARY_FILE,
    Vocabulary,
    fit_piece_log_probs,
    read_vocabulary,
    compute_word_log_likelihoods,
)
from joulebook.sources.tables import create_literal_table

SMALL_VOCABULARY = Vocabulary(
    {
        b"a": 5,
        b"b": 4,
        b" ": 3,
        b"ab": 6,
        b" a": 2,
        b"aba": 1,
        b"bb": 2,
        "é".encode(): 1,
        b"z": 0.01,
    }
)
WORDS = ["a", "abab", "bbbbb", "ababbé", "漢"]


def enumerate_segmentations(vocabulary, word):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}

    def enumerate_paths(suffix):
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_ids
        ]
        return (
            [
                [piece_ids[prefix], *path]
                for prefix in prefixes
                for path in enumerate_paths(suffix[len(prefix) :])
            ]
            if suffix
            else [[]]
        )

    return [
        (path, vocabulary.prior[path].prod())
        for path in enumerate_paths(f" {word}".encode())
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    pretrained_vocabulary = read_vocabulary(resolve_tokenizer_path(VOCABULARY_FILE))
    assert pretrained_vocabulary.prior.sum() == pytest.approx(1)
    for vocabulary, words in (
        (SMALL_VOCABULARY, WORDS),
        (pretrained_vocabulary, ["the", "segmenting", "größer", "😀"]),
    ):
        expected = [
            np.log(sum(prob for _, prob in enumerate_segmentations(vocabulary, word)))
            for word in words
        ]
        actual = compute_word_log_likelihoods(
            vocabulary, np.log(vocabulary.prior)[None], pa.array(words)
        )
        assert actual[0] == pytest.approx(expected)


def test_scores_very_long_word_without_truncation_or_underflow():
    log_probs = dict(zip(SMALL_VOCABULARY.pieces, np.log(SMALL_VOCABULARY.prior)))
    actual = compute_word_log_likelihoods(
        SMALL_VOCABULARY,
        np.log(SMALL_VOCABULARY.prior)[None],
        pa.array(["z" * 500_000]),
    )
    assert actual[0, 0] == pytest.approx(log_probs[b" "] + 500_000 * log_probs[b"z"])


@pytest.mark.parametrize(
    "parts", [["the", "ing", "station", "er", "s"], "日本語の文章です漢", "ab"]
)
def test_pieces_span_chunk_boundaries_in_long_text_without_spaces(parts):
    vocabulary = read_vocabulary(resolve_tokenizer_path(VOCABULARY_FILE))
    log_probs = dict(zip(vocabulary.pieces, np.log(vocabulary.prior)))
    word = "".join(Random(0).choices(parts, k=2500))
    data, alpha = f" {word}".encode(), [0.0]
    for stop in range(1, len(data) + 1):
        pieces = ((start, data[start:stop]) for start in range(max(0, stop - 64), stop))
        alpha.append(
            np.logaddexp.reduce(
                [
                    alpha[offset] + log_probs[piece]
                    for offset, piece in pieces
                    if piece in log_probs
                ]
            )
        )
    actual = compute_word_log_likelihoods(
        vocabulary, np.log(vocabulary.prior)[None], pa.array([word])
    )
    assert actual[0, 0] == pytest.approx(alpha[-1], abs=1e-7)


def test_em_iteration_weights_piece_counts_by_segmentation_probability(spark):
    rows = [(1, word, count) for count, word in enumerate(WORDS, 1)]
    expected = SMALL_VOCABULARY.prior.copy()
    expected[END] += 7
    for _, word, count in rows:
        paths = enumerate_segmentations(SMALL_VOCABULARY, word)
        for path, prob in paths:
            for piece, occurrences in Counter(path).items():
                expected[piece] += (
                    count
                    * occurrences
                    * prob
                    / sum(path_prob for _, path_prob in paths)
                )
    counts_df = create_literal_table(
        spark, {"model": "int", "word": "string", "count": "bigint"}, rows
    )
    fitted = np.exp(
        fit_piece_log_probs(
            counts_df, SMALL_VOCABULARY, np.array([0, 7]), iterations=1, prior_pieces=1
        )
    )
    assert fitted[0] == pytest.approx(SMALL_VOCABULARY.prior) and fitted[
        1
    ] == pytest.approx(expected / expected.sum())
