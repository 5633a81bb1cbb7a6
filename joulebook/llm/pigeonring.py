"""Hamming distance similarity search over fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. With m = 2d + 1, the
first two segments of that chain match exactly and serve as the bucket key. Within a bucket, the longer chains prune
candidate pairs before the full distance check.

Oversized buckets are split recursively rather than truncated. Their members can only differ in the bits outside
the bucket key, so those bits form a new ring that subdivides the bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from joulebook.llm.batches import slice_by_size
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows

MAX_BUCKET_SIZE = 2048

_MEMBER_BATCH_SIZE = 1 << 14
_BUCKET_KEYS = ["chain", "key"]


def build_ring_chains(key_mask: int, max_distance: int) -> list[list[int]]:
    """Build a ring over the bits outside `key_mask` and return the chain masks for each starting segment.

    The masks cover `key_mask` plus the longest chain for each distance threshold from 0 to `max_distance`.
    """
    ring_size = 2 * max_distance + 1
    free_bits = [bit for bit in range(64) if not key_mask >> bit & 1]
    segments = [
        sum(1 << int(bit) for bit in segment_bits)
        for segment_bits in np.array_split(free_bits, ring_size)
    ]
    chains = []
    for start in range(ring_size):
        ring = list(enumerate(segments[start:] + segments[:start], 1))
        longest_chains = [
            [
                mask
                for length, mask in ring
                if length * max_distance // ring_size <= threshold
            ]
            for threshold in range(ring_size)
        ]
        chains.append(
            [key_mask | sum(chain) for chain in longest_chains[: max_distance + 1]]
        )
    return chains


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as the graph of all pairs within `max_distance`.

    `nodes` has one `node` id per distinct `fingerprint`. Each bucket emits fewer edges than it has members.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    if bucket_limit < 4**max_distance:
        raise ValueError(
            f"bucket_limit must be at least {4**max_distance}, so that every segment has a bit"
        )
    chains = [[0] * (max_distance + 1)]
    members = nodes.selectExpr("node", "fingerprint", "0 AS chain")
    parent_ids = [0]
    leaf_dfs = []
    while parent_ids:
        bucketed = _split_buckets(members, parent_ids, chains, max_distance)
        oversized = checkpoint_rows(
            bucketed.groupBy(*_BUCKET_KEYS).count().filter(col("count") > bucket_limit)
        )
        # The collect is bounded: the chain count grows by at most a factor of 2d + 1 per level, regardless of the data.
        parent_ids = sorted(
            chain_id for (chain_id,) in oversized.select("chain").distinct().collect()
        )
        leaf_dfs.append(
            bucketed.join(oversized, _BUCKET_KEYS, "left_anti")
            if parent_ids
            else bucketed
        )
        if parent_ids:
            members = checkpoint_rows(
                bucketed.join(oversized, _BUCKET_KEYS, "left_semi")
            )
    buckets = (
        union_all(leaf_dfs)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
    )
    search = partial(_search_buckets, np.array(chains, np.uint64))
    return (
        buckets.filter("size(members) > 1")
        .select("chain", "members")
        .mapInArrow(search, "a bigint, b bigint")
    )


def _split_buckets(
    members: DataFrame,
    parent_ids: list[int],
    chains: list[list[int]],
    max_distance: int,
) -> DataFrame:
    """Explode each member into one bucket per child of its current chain. Appends the new chains to `chains`."""
    map_entries = []
    for parent_id in parent_ids:
        children = build_ring_chains(chains[parent_id][0], max_distance)
        masks = np.array(children, np.uint64)[:, 0].view(np.int64)
        structs = (
            f"struct({chain_id} AS child, {mask}L AS mask)"
            for chain_id, mask in enumerate(masks, len(chains))
        )
        map_entries.append(f"{parent_id}, array({', '.join(structs)})")
        chains += children
    exploded = members.selectExpr(
        "node", "fingerprint", f"inline(map({', '.join(map_entries)})[chain])"
    )
    return exploded.selectExpr(
        "child AS chain", "fingerprint & mask AS key", "node", "fingerprint"
    )


def _search_buckets(
    chains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in slice_by_size(bucket_sizes, _MEMBER_BATCH_SIZE):
            node_ids, fingerprints = (
                field.to_numpy()
                for field in batch["members"][row_slice].flatten().flatten()
            )
            masks = np.repeat(
                chains[batch["chain"][row_slice].to_numpy()],
                bucket_sizes[row_slice],
                axis=0,
            )
            roots = _find_component_roots(
                len(node_ids),
                *_find_close_pairs(
                    fingerprints.view(np.uint64), masks, bucket_sizes[row_slice]
                ),
            )
            is_non_root = roots != np.arange(len(node_ids))
            yield pa.record_batch(
                {"a": node_ids[is_non_root], "b": node_ids[roots[is_non_root]]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Return index pairs in the same bucket that meet every chain threshold. The last one checks the full distance."""
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices, pairs = np.arange(len(fingerprints)), []
    for step in range(1, bucket_sizes.max()):
        left = indices = indices[indices + step < bucket_end[indices]]
        for threshold in range(1, masks.shape[1]):
            left = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + step])
                    & masks[left, threshold]
                )
                <= threshold
            ]
        pairs.append([left, left + step])
    return np.concatenate(pairs, axis=1)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges `(left, right)`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
