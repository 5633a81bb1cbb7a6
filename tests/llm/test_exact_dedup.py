"""Tests for block-encoding exact deduplication, checked against grouping by the full text."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from joulebook.llm import corpus
from joulebook.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
    run_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    create_edge_case_documents,
    words_of,
)
from tests.support import assert_rows_equal, get_shuffled_columns


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


def test_distinguishes_texts_with_few_distinct_blocks_at_every_level(
    spark, as_if_large
):
    rng = Random(1)
    texts = ["".join(rng.choices("aaaaé \n", k=rng.randrange(14))) for _ in range(300)]
    texts += (
        ["a" * length for length in range(20)]
        + ["one hot text"] * 200
        + ["a\xa0a", "a\x0b\x0ca", "a\x1ca"]
    )
    result_df = find_exact_duplicates(documents(spark, enumerate(texts)), block_bytes=3)
    assert_rows_equal(result_df, brute_force_exact_dedup(dict(enumerate(texts))))


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "AB")])
    )
    assert_rows_equal(
        result_df,
        [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_rows_equal(
        find_exact_duplicates(create_edge_case_documents(spark)),
        brute_force_exact_dedup(EDGE_CASE_TEXTS),
    )
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("broadcast_bytes", "moves_texts"), [(1 << 20, False), (0, True)]
)
def test_keeps_same_documents_with_and_without_broadcast(
    spark, as_if_large, monkeypatch, broadcast_bytes, moves_texts
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "ab", "en"), (2, "a b", "de"), (3, None)])
    )
    assert_rows_equal(
        deduped_df, [(2, "a b", "de", None, 3), (3, None, None, None, None)]
    )
    assert ("text" in get_shuffled_columns(deduped_df)) == moves_texts


def test_shuffles_only_candidate_duplicate_blocks(spark, monkeypatch):
    docs = documents(
        spark,
        enumerate(
            [*(f"{number:08d}" for number in range(100)), "one block", "on e block"]
        ),
    )
    shuffled_bytes = []

    def track_shuffled_bytes(repartition_fn):
        def wrapper(df, *columns):
            if "block" in df.columns:
                shuffled_bytes.append(df.selectExpr("sum(length(block))").first()[0])
            return repartition_fn(df, *columns)

        return wrapper

    for method_name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(
            type(docs),
            method_name,
            track_shuffled_bytes(getattr(type(docs), method_name)),
        )
    assert_rows_equal(
        find_exact_duplicates(docs).filter("NOT kept"), [(100, 101, 2, False)]
    )
    assert shuffled_bytes == [2 * len("oneblock")]


def test_digests_ignore_only_ascii_whitespace(spark, tmp_path):
    stripped_by_text = {
        None: "",
        " \t\n\x0b\x0c\r": "",
        "é\xa0 a\x1c\x85\x00": "é\xa0a\x1c\x85\x00",
    }
    documents(spark, enumerate(stripped_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = run_exact_duplicates(spark, str(tmp_path)).select(
        "doc_id", "text_sha256"
    )
    assert_rows_equal(
        result_df,
        enumerate(
            sha256(text.encode()).hexdigest() for text in stripped_by_text.values()
        ),
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_rows_equal(
        run_exact_duplicates(spark, sample_dir),
        query_corpus(sample_dir, EXACT_DUPLICATES_SQL),
    )
