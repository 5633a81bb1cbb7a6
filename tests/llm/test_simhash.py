"""Test SimHash fingerprints against a reference implementation, and pigeonring search against brute force."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from joulebook.llm.pigeonring import build_ring_chains, find_spanning_edges
from joulebook.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicates,
    run_near_duplicates,
)
from joulebook.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_corpus_texts,
    documents,
    create_edge_case_documents,
)
from tests.support import assert_rows_equal, collect_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(simhashes, distance=2):
    edges = (
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= distance
    )
    return find_connected_components(simhashes, edges)


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("equal_bits", [0, 0xFFFF_0000_FFFF_00FF])
def test_every_allowed_bit_difference_satisfies_at_least_one_chain(
    distance, equal_bits
):
    chains = build_ring_chains(equal_bits, distance)
    for flipped_bits in combinations(
        [1 << bit for bit in range(64) if not equal_bits >> bit & 1], distance
    ):
        assert any(
            all(
                (sum(flipped_bits) & mask).bit_count() <= n
                for n, mask in enumerate(chain)
            )
            for chain in chains
        )


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 40), (3, 2048), (0, 40)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, as_if_large, distance, bucket_limit
):
    rng = Random(3)
    centre = rng.getrandbits(64) | 1 << 63
    dense_cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(10, 36), 4))
        for _ in range(300)
    }
    simhashes = dict(
        enumerate(dense_cluster | {rng.getrandbits(64) for _ in range(100)})
    )
    nodes_df = create_literal_table(
        spark,
        {"node": "bigint", "fingerprint": "bigint"},
        ((n, to_signed_int64(x)) for n, x in simhashes.items()),
    )
    edges = collect_tuples(find_spanning_edges(nodes_df, distance, bucket_limit))
    assert find_connected_components(simhashes, edges) == brute_force_clusters(
        simhashes, distance
    )


def test_short_text_is_hashed_as_one_shingle_matching_spark_xxhash64(spark):
    (expected,) = spark.sql("SELECT xxhash64('two wÖrds')").first()
    assert collect_tuples(fingerprints(documents(spark, [(1, " TWO\t\nWÖRDS ")]))) == [
        (1, expected)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    simhashes = {
        doc_id: reference_fingerprint(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    clusters = brute_force_clusters(simhashes)
    docs = create_edge_case_documents(spark)
    assert_rows_equal(
        find_near_duplicates(docs),
        [
            (doc_id, to_signed_int64(simhashes[doc_id]), clusters[doc_id])
            for doc_id in simhashes
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [(doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in set(clusters.values())],
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    simhashes = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_corpus_texts(sample_dir)
    }
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in brute_force_clusters(simhashes).items()
    ]
    assert_rows_equal(run_near_duplicates(spark, sample_dir), expected)
