"""Test approximate vector search against brute-force inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from joulebook.llm import vector_search
from joulebook.llm.dimension_scan import prune_candidates
from joulebook.llm.vector_index import Quantizer, build_index
from joulebook.llm.vector_search import (
    EXACT_NEIGHBOURS_SQL,
    find_nearest_neighbours,
    estimate_probes_for_recall,
)
from joulebook.sources.tables import create_literal_table
from tests.llm.support import query_corpus
from tests.support import assert_rows_equal, collect_tuples


def embeddings(spark, rows):
    return create_literal_table(
        spark, {"vec_id": "bigint", "embedding": "array<double>"}, rows
    )


def find_exact_neighbours(matrix, query_id, k):
    scores = (matrix * matrix[query_id]).sum(axis=1)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


def test_recall_with_varying_norms_and_one_third_duplicate_vectors(spark, as_if_large):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 40)) * rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = matrix[0]
    embeddings_df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(embeddings_df, sample_size=600, segment_rows=150)
    segment_sizes = [
        size
        for (size,) in collect_tuples(index.segments.selectExpr("length(ids) DIV 8"))
    ]
    assert (
        index.members.count() == 1500
        and sum(segment_sizes) == len(np.unique(matrix, axis=0))
        and max(segment_sizes) < 200
    )

    neighbours = sorted(
        collect_tuples(
            find_nearest_neighbours(
                index, embeddings_df.filter("vec_id % 10 = 0"), k=10
            )
        )
    )
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 1500, 10) for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(matrix[query_id] @ matrix[vec_id], abs=1e-12)
        for query_id, _, vec_id, score in neighbours
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 10)
        for vec_id in find_exact_neighbours(matrix, query_id, 10)
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) >= 0.93 * len(ground_truth)
    assert [
        vec_id for query_id, _, vec_id, _ in neighbours if query_id == 0
    ] == find_exact_neighbours(matrix, 0, 10)


def test_oversized_inverted_list_is_segmented_and_its_queries_are_batched(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_PORTION", 16)
    matrix = (
        (1 + np.random.default_rng(3).normal(0, 0.05, (600, 8)))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = embeddings(spark, enumerate(matrix.tolist())).selectExpr(
        "vec_id", "CAST(embedding AS array<float>)"
    )
    index = build_index(embeddings_df, max_lists=1, segment_rows=15)
    assert list(index.shelf_segments) == [40]
    neighbours = collect_tuples(
        find_nearest_neighbours(index, embeddings_df.filter("vec_id < 40"), k=3),
        "query_id",
        "rank",
        "vec_id",
    )
    expected = (
        (query_id, *ranked_neighbour)
        for query_id in range(40)
        for ranked_neighbour in enumerate(find_exact_neighbours(matrix, query_id, 3), 1)
    )
    assert_rows_equal(neighbours, expected)


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(30, 32)), 30, axis=0) + rng.normal(
        0, 0.2, (900, 32)
    )
    embeddings_df = embeddings(spark, enumerate(matrix.tolist()))
    assert (
        estimate_probes_for_recall(
            build_index(embeddings_df), embeddings_df, k=5, recall=0.97
        )
        <= 4
    )


def test_pruning_drops_distant_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(2)
    quantizer = Quantizer(
        np.linalg.qr(rng.normal(size=(64, 64))).Q, np.eye(1, 64), block_width=16
    )
    # All variance is in the leading dimensions, so only the rotation spreads it across the blocks.
    matrix = np.hstack([rng.normal(size=(2000, 16)), np.ones((2000, 48)) / 4])
    vectors = quantizer.prepare(
        pa.table({"vec_id": np.arange(2000), "embedding": matrix.tolist()})
    )
    scores = matrix[:50] @ matrix.T
    thresholds = np.sort(scores)[:, -20]
    query_indices, candidate_indices = prune_candidates(
        vectors, np.arange(50), thresholds, vectors, np.arange(2000), sigmas=3
    )
    assert (
        scores[query_indices, candidate_indices] >= thresholds[query_indices]
    ).sum() >= 0.98 * 50 * 20
    first_half = vectors._replace(
        blocks=[*vectors.blocks[:2], *(0 * block for block in vectors.blocks[2:])]
    )
    assert (
        len(
            prune_candidates(
                first_half, np.arange(50), thresholds, first_half, np.arange(2000), 3
            )[0]
        )
        < 0.2 * scores.size
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, *enumerate(invalid_vectors, 10)]
    ).selectExpr("*", "'own' AS score", "'own' AS list")
    index = build_index(embeddings_df)
    empty_df = embeddings(spark, [])
    neighbours_df = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_rows_equal(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])
    assert (
        find_nearest_neighbours(index, empty_df).isEmpty()
        and find_nearest_neighbours(build_index(empty_df), embeddings_df).isEmpty()
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    expected = {
        (query_id, vec_id): score
        for query_id, vec_id, score in query_corpus(sample_dir, EXACT_NEIGHBOURS_SQL)
    }
    neighbours = collect_tuples(vector_search.run_nearest_neighbours(spark, sample_dir))
    actual = {(query_id, vec_id): score for query_id, _, vec_id, score in neighbours}
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.93 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
