"""An inverted-file (IVF) index of embeddings, stored as segments of rotated vectors in column blocks.

The inverted lists come from spherical k-means on a bounded sample. A shard holds several small lists or one large
list, and is split into as many segments as needed to bound the segment size. Identical vectors are deduplicated, so
searches are no slower even if a third of all rows are copies of one vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from joulebook.functions.expressions import INFINITY
from joulebook.llm.batches import split_batches, sizes_to_offsets
from joulebook.llm.corpus import deduplicate_by_id
from joulebook.llm.dimension_scan import VectorBatch
from joulebook.model import schema_to_ddl
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import create_literal_table

SEGMENT_SCHEMA = (
    "segment bigint, ids binary, lists binary, blocks array<binary>, exact binary"
)
# Number of vectors compared against all centroids at a time.
ROUTING_BATCH_SIZE = 256

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_LIST = 128


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer with a random `rotation` and list `centroids`, stored as unit vectors in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_width: int

    def prepare(self, rows: pa.Table | pa.RecordBatch) -> VectorBatch:
        """Convert the `vec_id` and `embedding` columns of Arrow rows to a `VectorBatch` for scanning."""
        exact = _to_padded_matrix(rows["embedding"], len(self.rotation))
        unit_vectors, norms = _normalise_rows(exact)
        rotated = (unit_vectors @ self.rotation).astype(np.float32)
        blocks = np.split(
            rotated,
            range(self.block_width, len(self.rotation), self.block_width),
            axis=1,
        )
        return VectorBatch(
            rows["vec_id"].to_numpy(),
            exact,
            norms,
            [np.ascontiguousarray(block) for block in blocks],
        )

    def closeness(
        self, vectors: VectorBatch, list_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the cosine similarity between each vector and the centroid of each given list."""
        return np.hstack(vectors.blocks).astype(float) @ self.centroids[list_ids].T


@dataclass(frozen=True)
class VectorIndex:
    """The vector `segments` of an IVF index, and the metadata used to route queries to them.

    List i has `list_sizes[i]` vectors and belongs to shard `shelves[i]`. Shard j has `shelf_segments[j]` segments,
    numbered consecutively across shards. `members` maps every `vec_id` to a 128-bit `digest` of its vector. The
    segments store each distinct vector under its smallest id.
    """

    quantizer: Quantizer
    list_sizes: np.ndarray
    shelves: np.ndarray
    shelf_segments: np.ndarray
    segments: DataFrame
    members: DataFrame


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id` and drop rows whose `embedding` is null, all zeros or has non-finite values."""
    embedding_type = (
        "array<float>"
        if dict(df.dtypes).get("embedding") == "array<float>"
        else "array<double>"
    )
    vectors = df.selectExpr(
        "CAST(vec_id AS bigint)", f"CAST(embedding AS {embedding_type})"
    )
    is_valid = f"forall(embedding, x -> abs(x) < {INFINITY}) AND exists(embedding, x -> x != 0)"
    return deduplicate_by_id(vectors, "vec_id", "embedding").where(is_valid)


def build_index(
    embeddings: DataFrame,
    sample_size: int = 2**20,
    max_lists: int = 2**14,
    segment_rows: int = 4096,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index the n distinct vectors from `filter_valid_vectors` in about sqrt(n) lists, zero-padding shorter vectors.

    Sampling is used only to fit the centroids: up to about `sample_size` vectors are selected by a hash of their ids.
    """
    valid_df = filter_valid_vectors(embeddings)
    members = valid_df.selectExpr(
        "vec_id", "struct(xxhash64(0, embedding), xxhash64(1, embedding)) AS digest"
    )
    vectors = checkpoint_rows(
        valid_df.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    n_vectors, n_dims = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    n_lists = min(max_lists, int(n_vectors**0.5))
    n_samples = min(sample_size, _SAMPLES_PER_LIST * n_lists)
    sample = vectors.where(
        f"pmod(xxhash64({seed}, vec_id), {max(n_vectors, 1)}) < {n_samples}"
    )
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_dims, n_dims))).Q
    initial_quantizer = Quantizer(rotation, np.eye(1, n_dims), block_width)
    quantizer = _fit_centroids(
        initial_quantizer,
        checkpoint_rows(sample.repartition(n_samples // segment_rows + 1)),
        n_lists,
    )

    with_lists = checkpoint_rows(
        vectors.mapInArrow(
            partial(_assign_to_lists, quantizer),
            f"{schema_to_ddl(dict(vectors.dtypes))}, list bigint",
        )
    )
    list_sizes = np.zeros(len(quantizer.centroids), np.int64)
    for list_id, size in with_lists.groupBy("list").count().collect():
        list_sizes[list_id] = size
    shard_ids = _assign_shards(list_sizes, segment_rows)
    segment_counts = np.ceil(np.bincount(shard_ids, list_sizes) / segment_rows).astype(
        np.int64
    )
    layout_rows = zip(
        range(len(list_sizes)),
        sizes_to_offsets(segment_counts)[shard_ids].tolist(),
        segment_counts[shard_ids].tolist(),
    )
    layout = create_literal_table(
        embeddings.sparkSession,
        dict.fromkeys(("list", "first", "parts"), "bigint"),
        layout_rows,
    )

    with_segments = with_lists.join(broadcast(layout), "list").selectExpr(
        "first + pmod(xxhash64(vec_id), parts) AS segment", *with_lists.columns
    )
    segments = with_segments.groupBy("segment").applyInArrow(
        lambda group: _to_segment(quantizer, group), SEGMENT_SCHEMA
    )
    return VectorIndex(
        quantizer,
        list_sizes,
        shard_ids,
        segment_counts,
        checkpoint_rows(segments),
        members,
    )


def read_segment(row: pa.Table | pa.RecordBatch) -> tuple[VectorBatch, np.ndarray]:
    """Deserialise one row of an index's `segments` into its vectors and their list ids."""
    (record,) = row.to_pylist()
    ids, list_ids = (np.frombuffer(record[name], np.int64) for name in ("ids", "lists"))
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in record["blocks"]
    ]
    itemsize = len(record["exact"]) // sum(block.size for block in blocks)
    exact = (
        np.frombuffer(record["exact"], f"f{itemsize}")
        .reshape(len(ids), -1)
        .astype(float)
    )
    return VectorBatch(ids, exact, _normalise_rows(exact)[1], blocks), list_ids


def _to_segment(quantizer: Quantizer, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    vectors = quantizer.prepare(rows)
    record = {
        "segment": rows["segment"][0].as_py(),
        "ids": vectors.ids.tobytes(),
        "lists": rows["list"].to_numpy().tobytes(),
        "blocks": [block.tobytes() for block in vectors.blocks],
        "exact": vectors.exact.astype(
            rows["embedding"].type.value_type.to_pandas_dtype()
        ).tobytes(),
    }
    return pa.Table.from_pylist([record])


def _to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, n_dims: int
) -> np.ndarray:
    """Convert embeddings to a matrix, zero-padding or truncating each row to `n_dims`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :n_dims]


def _normalise_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.maximum(np.hypot.reduce(matrix, axis=1, initial=0), np.finfo(float).tiny)
    return matrix / norms[:, None], norms


def _fit_centroids(quantizer: Quantizer, sample: DataFrame, n_lists: int) -> Quantizer:
    """Fit the centroids with spherical k-means, or return the quantizer unchanged if the sample is empty.

    Each iteration collects one sum per list and dimension to the driver.
    """
    initial_vectors = sample.orderBy(xxhash64("vec_id")).limit(n_lists).toArrow()
    if not len(initial_vectors):
        return quantizer
    quantizer = replace(
        quantizer,
        centroids=np.hstack(quantizer.prepare(initial_vectors).blocks).astype(float),
    )
    for _ in range(_KMEANS_ITERATIONS):
        partial_sums = sample.mapInArrow(
            partial(_sum_by_list, quantizer), "cell bigint, total bigint"
        )
        flat_idx, totals = (
            column.to_numpy()
            for column in partial_sums.groupBy("cell").sum("total").toArrow().columns
        )
        sums = np.zeros_like(quantizer.centroids)
        sums.flat[flat_idx] = totals
        centroids = np.where(
            sums.any(axis=1, keepdims=True),
            _normalise_rows(sums)[0],
            quantizer.centroids,
        )
        quantizer = replace(quantizer, centroids=centroids)
    return quantizer


def _sum_by_list(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each list's unit vectors as fixed-point integers, so that the centroids do not depend on partitioning."""
    sums = np.zeros(quantizer.centroids.shape, np.int64)
    for batch in _assign_to_lists(quantizer, batches):
        unit_vectors = np.hstack(quantizer.prepare(batch).blocks)
        np.add.at(
            sums, batch["list"].to_numpy(), (unit_vectors * 2**20).astype(np.int64)
        )
    flat_idx = np.flatnonzero(sums)
    yield pa.record_batch({"cell": flat_idx, "total": sums.flat[flat_idx]})


def _assign_to_lists(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ROUTING_BATCH_SIZE):
        yield batch.append_column(
            "list",
            pa.array(quantizer.closeness(quantizer.prepare(batch)).argmax(axis=1)),
        )


def _assign_shards(list_sizes: np.ndarray, segment_rows: int) -> np.ndarray:
    """Return each list's shard id, starting a new shard when a list would push the current one past `segment_rows`."""
    shard_ids, shard_id, shard_size = [], 0, 0
    for size in list_sizes:
        if shard_size and shard_size + size > segment_rows:
            shard_id, shard_size = shard_id + 1, 0
        shard_ids.append(shard_id)
        shard_size += size
    return np.array(shard_ids)
