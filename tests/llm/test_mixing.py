"""Tests for source mixing targets, quotas and sampling, checked against sequential block allocation."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from joulebook.llm.mixing import (
    DOCUMENT_SIZES_SQL,
    assign_cyclic_weights,
    mix_sources,
    run_mixing,
)
from joulebook.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, get_shuffled_columns, collect_tuples

# In code point order, the sources have weights 5, 2, 1 and 5. The first hits its repetition cap
# immediately, and redistributing its excess pushes the last to its cap too.
SOURCE_SIZES = {"B": 100, "a": 5000, "é": 4150, None: 1750}
TARGET_SIZES = {"B": 300, "a": 5450 * 2 / 3, "é": 5450 / 3, None: 5250}


@pytest.fixture(scope="module")
def rows():
    rng = Random(6)
    sizes = [
        (source, n)
        for source, size in SOURCE_SIZES.items()
        for n in [7, 13, 30] * (size // 50)
    ]
    return [
        (doc_id, generate_text(rng, n), "en", source)
        for doc_id, (source, n) in enumerate(sizes)
    ]


def build_small_mix(docs, **options):
    return mix_sources(
        docs,
        assign_cyclic_weights(docs),
        shard_words=3000,
        blocks_per_shard=100,
        **options,
    )


def test_shard_quotas_match_sainte_lague_apportionment(spark, rows, as_if_large):
    mix = build_small_mix(documents(spark, rows))
    allocated_blocks, quotas = Counter(), Counter()
    for block_index in range(round(11000 / mix.block_words)):
        source = max(
            TARGET_SIZES,
            key=lambda name: TARGET_SIZES[name] / (2 * allocated_blocks[name] + 1),
        )
        allocated_blocks[source] += 1
        quotas[block_index // 100, source] += 1
    assert_rows_equal(mix.quotas, [(*key, blocks) for key, blocks in quotas.items()])

    epochs_by_source = defaultdict(list)
    sampled_words = Counter()
    for doc_id, size, source_size, target, n_words in collect_tuples(mix.usage()):
        source = rows[doc_id][3]
        assert (source_size, target) == (
            SOURCE_SIZES[source],
            pytest.approx(TARGET_SIZES[source]),
        )
        epochs_by_source[source].append(n_words / size)
        sampled_words[source] += n_words
    assert sampled_words == {
        source: math.ceil(target) for source, target in TARGET_SIZES.items()
    }
    for doc_epochs in epochs_by_source.values():
        assert (
            max(doc_epochs) <= min(3, min(doc_epochs) + 1)
            and sum(epochs % 1 > 0 for epochs in doc_epochs) <= 1
        )


def test_sources_much_smaller_than_block_meet_targets(spark):
    rng = Random(7)
    sizes = {"large": 5000, "medium": 2300, "small": 600} | {
        f"tiny {n}": n for n in range(1, 61)
    }
    rows = [
        (doc_id, generate_text(rng, n), "en", source)
        for doc_id, (source, n) in enumerate(sizes.items())
    ]
    weights_df = create_literal_table(
        spark, {"source": "string", "weight": "bigint"}, sizes.items()
    )
    mix = mix_sources(documents(spark, rows), weights_df, blocks_per_shard=10)
    assert mix.block_words == 973
    assert_rows_equal(
        collect_tuples(mix.usage(), "doc_id", "taken"), enumerate(sizes.values())
    )
    assert_rows_equal(
        collect_tuples(mix.documents(), "doc_id", "text"), [row[:2] for row in rows]
    )


def test_mixed_documents_match_usage_and_depend_on_seed_not_partitioning(spark, rows):
    docs = documents(spark, rows)
    word_counts = Counter()
    for doc_id, text, n_chars in collect_tuples(
        build_small_mix(docs).documents(), "doc_id", "text", "n_chars"
    ):
        assert rows[doc_id][1].startswith(text) and n_chars == len(text)
        word_counts[doc_id] += len(words_of(text))
    assert word_counts == Counter(
        dict(
            collect_tuples(
                build_small_mix(docs.repartition(3)).usage(), "doc_id", "taken"
            )
        )
    )
    assert word_counts != Counter(
        dict(collect_tuples(build_small_mix(docs, seed=1).usage(), "doc_id", "taken"))
    )


def test_mixes_documents_without_shuffle(spark, rows, as_if_large):
    assert not get_shuffled_columns(build_small_mix(documents(spark, rows)).documents())


def test_breaks_quotient_ties_by_source_order(spark):
    docs = documents(spark, [(1, "one", "en", "b"), (2, "two words", "en", "a")])
    assert_rows_equal(
        mix_sources(docs, assign_cyclic_weights(docs, [1])).quotas,
        [(0, "a", 2), (0, "b", 1)],
    )


def test_excludes_zero_weight_sources_even_if_mix_is_underfilled(spark, rows):
    weights_df = create_literal_table(
        spark,
        {"source": "string", "weight": "double"},
        [("B", 1.0), ("a", 0.0), ("absent", 9.0)],
    )
    actual = collect_tuples(
        mix_sources(documents(spark, rows), weights_df).usage().filter("taken > 0"),
        "doc_id",
        "taken",
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, 3 * len(words_of(text)))
            for doc_id, text, _, source in rows
            if source == "B"
        ],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    mix = mix_sources(docs, assign_cyclic_weights(docs), blocks_per_shard=2**16)
    assert_rows_equal(
        collect_tuples(mix.usage(), "doc_id", "taken"),
        [(doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_TEXTS.items()],
    )
    assert mix.documents().columns == docs.columns
    expected = [
        (doc_id, text, "own")
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if words_of(text)
    ]
    assert_rows_equal(
        collect_tuples(mix.documents(), "doc_id", "text", "kept_words"), expected
    )
    assert build_small_mix(documents(spark, [])).usage().isEmpty()


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, sample_dir):
    usage = collect_tuples(run_mixing(spark, sample_dir))
    assert_rows_equal(
        [row[:3] for row in usage], query_corpus(sample_dir, DOCUMENT_SIZES_SQL)
    )
    sources = dict(query_corpus(sample_dir, "SELECT doc_id, source FROM documents"))
    sampled_words = Counter()
    for doc_id, _, _, target, n_words in usage:
        sampled_words[sources[doc_id], target] += n_words
    assert all(
        n_words == pytest.approx(target, rel=0.005)
        for (_, target), n_words in sampled_words.items()
    )
