"""Approximate nearest neighbour search by inner product, using an adaptive dimension scan over probed IVF lists.

Queries are routed to the segments containing their lists in at most three rounds, nearest first. Each query carries
its k-th best score so far as a pruning threshold (the `bar` column). This lets later scans prune most candidates
early (see `dimension_scan`) and return only a few rows. Each task holds one segment and a bounded batch of the
queries routed to it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, explode, expr, row_number, xxhash64

from joulebook.functions.expressions import INFINITY, exprs
from joulebook.llm.batches import split_batches, sizes_to_offsets, ranges
from joulebook.llm.corpus import read_corpus
from joulebook.llm.dimension_scan import ScoredPairs, scan_top_k, select_top_k
from joulebook.llm.vector_index import (
    ROUTING_BATCH_SIZE,
    Quantizer,
    VectorIndex,
    build_index,
    read_segment,
    filter_valid_vectors,
)
from joulebook.model import schema_to_ddl
from joulebook.operators.joins import prepare_skew_lookup, salted_cogroup
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import create_literal_table

QUERY_ID_MODULUS = 20

EXACT_NEIGHBOURS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
)
SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
WHERE q.vec_id % {QUERY_ID_MODULUS} = 0
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id) <= 20
"""

_QUERIES_PER_PORTION = 4096
# Number of segments a query has already scanned at the start of each round.
_PROBE_ROUND_STARTS = (0, 1, 32)
_RESULT_SCHEMA = {"query_id": "bigint", "vec_id": "bigint", "score": "double"}


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sigmas: float = 3.0,
) -> DataFrame:
    """Return each query's approximate top `k` matches by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    `query_id` is the query's own `vec_id`, which is excluded from its matches. Scores are exact and ties go to the
    smaller id. Each query gets `k` rows unless the index has fewer other vectors. The number of lists to probe comes
    from `estimate_probes_for_recall`, and candidates are pruned at `sigmas` standard deviations.

    Null, all-zero and non-finite vectors are dropped, as are rows without an id. Repeated ids are deduplicated (see
    `deduplicate_by_id`). Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    valid_queries = checkpoint_rows(filter_valid_vectors(queries))
    n_probes = estimate_probes_for_recall(index, valid_queries, k, recall)
    # Search for k + 1 neighbours, because a query may match itself.
    context = _SearchContext(
        index.quantizer,
        index.list_sizes,
        index.shelves,
        index.shelf_segments,
        n_probes,
        k + 1,
        sigmas,
    )
    n_segments = int(index.shelf_segments.sum())
    top_k = create_literal_table(queries.sparkSession, _RESULT_SCHEMA)
    for round_bounds in pairwise(
        [*(start for start in _PROBE_ROUND_STARTS if start < n_segments), n_segments]
    ):
        thresholds = (
            _rank_top_k(top_k, k + 1)
            .filter(f"rank = {k + 1}")
            .selectExpr("query_id AS vec_id", "score AS bar")
        )
        with_thresholds = valid_queries.join(thresholds, "vec_id", "left").withColumn(
            "bar", expr(f"coalesce(bar, -{INFINITY})")
        )
        schema = f"{schema_to_ddl(dict(with_thresholds.dtypes))}, cutoff double, segment array<bigint>"
        routed = checkpoint_rows(
            with_thresholds.mapInArrow(partial(context.route, *round_bounds), schema)
        )
        segment_queries = routed.withColumn("segment", explode("segment"))
        cogrouped = salted_cogroup(
            segment_queries, index.segments, "segment", "vec_id", _QUERIES_PER_PORTION
        )
        candidates = cogrouped.applyInArrow(
            lambda query_batch, segment: context.visit(query_batch, segment),
            schema_to_ddl(_RESULT_SCHEMA),
        )
        top_k = checkpoint_rows(
            _rank_top_k(candidates.unionByName(top_k), k + 1).drop("rank")
        )
    neighbours = _expand_duplicate_vectors(top_k, index.members, k + 1).filter(
        "vec_id != query_id"
    )
    return _rank_top_k(neighbours, k).select("query_id", "rank", "vec_id", "score")


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 200,
) -> int:
    """Estimate how many lists to probe to reach `recall`, using brute-force search on `sample_size` queries."""
    sample = index.quantizer.prepare(
        queries.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    )

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors, list_ids in map(read_segment, split_batches(batches, 1)):
            scores = sample.exact @ vectors.exact.T
            thresholds = np.sort(scores, axis=1)[:, -min(k + 1, len(vectors.ids)), None]
            pairs = np.nonzero(
                (scores >= thresholds) & (sample.ids[:, None] != vectors.ids)
            )
            (query_idx, vector_idx, top_scores), _ = select_top_k(
                ScoredPairs(*pairs, scores[pairs]), vectors.ids, k
            )
            yield pa.record_batch(
                {
                    "query_id": query_idx,
                    "vec_id": vectors.ids[vector_idx],
                    "score": top_scores,
                    "list": list_ids[vector_idx],
                }
            )

    ground_truth = _rank_top_k(
        index.segments.mapInArrow(
            brute_force_top_k, f"{schema_to_ddl(_RESULT_SCHEMA)}, list bigint"
        ),
        k,
    ).toArrow()
    list_ranks = np.argsort(-index.quantizer.closeness(sample), axis=1).argsort(axis=1)
    required_probes = (
        list_ranks[ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()]
        + 1
    )
    return (
        int(np.quantile(required_probes, recall, method="higher"))
        if len(required_probes)
        else 1
    )


@dataclass(frozen=True)
class _SearchContext:
    """The index metadata and search parameters sent to each task."""

    quantizer: Quantizer
    list_sizes: np.ndarray
    shelves: np.ndarray
    shelf_segments: np.ndarray
    probes: int
    k: int
    sigmas: float

    def route(
        self, start: int, stop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each query's similarity `cutoff` and the segments at positions `start` to `stop` of its probe order."""
        segment_offsets = sizes_to_offsets(self.shelf_segments)
        for batch in split_batches(batches, ROUTING_BATCH_SIZE):
            cutoffs, probe_offsets = self._itinerary(
                self.quantizer.closeness(self.quantizer.prepare(batch))
            )
            scan_start, scan_stop = (
                np.clip(bound - probe_offsets, 0, self.shelf_segments).astype(np.int64)
                for bound in (start, stop)
            )
            query_idx, shard_idx = np.nonzero(counts := scan_stop - scan_start)
            segment_ids = ranges(
                segment_offsets[shard_idx] + scan_start[query_idx, shard_idx],
                counts[query_idx, shard_idx],
            )
            segments_by_query = pa.ListArray.from_arrays(
                sizes_to_offsets(counts.sum(axis=1)).astype(np.int32), segment_ids
            )
            yield batch.append_column("cutoff", pa.array(cutoffs)).append_column(
                "segment", segments_by_query
            )

    def visit(self, query_batch: pa.Table, segment: pa.Table) -> pa.Table:
        """Scan a segment and return each query's top candidates from the lists it probes."""
        queries, (vectors, list_ids) = self.quantizer.prepare(
            query_batch
        ), read_segment(segment)
        unique_list_ids, list_ids = np.unique(list_ids, return_inverse=True)
        probe_mask = (
            self.quantizer.closeness(queries, unique_list_ids)
            >= query_batch["cutoff"].to_numpy()[:, None]
        )
        query_idx, vector_idx, scores = scan_top_k(
            queries,
            query_batch["bar"].to_numpy(),
            probe_mask,
            vectors,
            list_ids,
            self.k,
            self.sigmas,
        )
        return pa.table(
            {
                "query_id": queries.ids[query_idx],
                "vec_id": vectors.ids[vector_idx],
                "score": scores,
            }
        )

    def _itinerary(self, similarities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's centroid similarity cutoff and the number of segments it scans before each shard.

        A query probes extra lists if its nearest ones contain too few vectors. Skipped shards get an infinite offset.
        """
        query_idx = np.arange(len(similarities))
        list_order = np.argsort(-similarities, axis=1)
        min_last_probe = (np.cumsum(self.list_sizes[list_order], axis=1) <= self.k).sum(
            axis=1
        )
        last_probe = np.clip(min_last_probe, self.probes - 1, len(self.list_sizes) - 1)
        cutoffs = similarities[query_idx, list_order[query_idx, last_probe]] - 1e-9
        shard_similarities = np.maximum.reduceat(
            similarities, np.flatnonzero(np.diff(self.shelves, prepend=-1)), axis=1
        )
        shard_order = np.argsort(-shard_similarities, axis=1)
        sorted_offsets = (
            np.cumsum(self.shelf_segments[shard_order], axis=1)
            - self.shelf_segments[shard_order]
        )
        probe_offsets = np.take_along_axis(
            sorted_offsets, shard_order.argsort(axis=1), axis=1
        )
        return cutoffs, np.where(
            shard_similarities >= cutoffs[:, None], probe_offsets, np.inf
        )


def _expand_duplicate_vectors(
    candidates: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Expand each deduplicated vector to its `k` smallest ids. Ties go to smaller ids, so no others can be top `k`."""
    ranked_members = members.withColumn(
        "place", row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    )
    agg_exprs = exprs("min(vec_id) AS vec_id", "collect_list(vec_id) AS ids")
    duplicates = (
        ranked_members.filter(col("place") <= k)
        .groupBy("digest")
        .agg(*agg_exprs)
        .filter("size(ids) > 1")
        .drop("digest")
    )
    with_ids = candidates.join(prepare_skew_lookup(duplicates), "vec_id", "left")
    return with_ids.selectExpr(
        "query_id", "explode(coalesce(ids, array(vec_id))) AS vec_id", "score"
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
    )
