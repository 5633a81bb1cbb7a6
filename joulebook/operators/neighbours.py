"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

K-d trees partition the space into cells. Each oversized cell is split by its own tree, which an executor fits to
a bounded sample, until no oversized cell remains. Each point first searches its own cell, which gives an upper
bound on the distance to its neighbours. It then searches only the other cells within that radius. A task holds
one cell or tree and one chunk of query points, so its memory use does not depend on the total number of points.
"""

import math
import sys
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    when,
    xxhash64,
)

from joulebook.operators.joins import (
    prepare_skew_lookup,
    broadcast_if_small,
    salted_cogroup,
)
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows

SAMPLES_PER_CELL = 32
# Number of query points that a task processes per cell or tree at once, as a multiple of the cell size.
CELLS_PER_CHUNK = 16
_DISTANCE_BATCH_SIZE = 100_000
_NEIGHBOUR_SCHEMA = "point long, other long, distance double"

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KDTree(NamedTuple):
    """A complete k-d tree. Node n splits along `axis[n]` at `cut[n]` and has children 2n and 2n + 1."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        """Fit a tree that divides the sample about evenly among its leaves."""
        axis = np.zeros(2**depth, np.int64)
        cut = np.full(2**depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axis[node] = (points - points[0]).var(axis=0).argmax()
                cut[node] = _find_balanced_split(points[:, axis[node]])
            is_above = points[:, axis[node]] > cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(axis, cut)

    def within(
        self, points: np.ndarray, radius: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return `(point index, leaf, gaps)` arrays for each point's own leaf and all leaves within its radius.

        Gaps are per-axis distances. The input `gaps` are to the tree's whole region; those returned are to the leaf.
        """
        index = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(len(self.axis).bit_length() - 1):
            offset = points[index, self.axis[node]] - self.cut[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(index)), self.axis[node]] = offset
            crosses_split = np.linalg.norm(far_gaps, axis=1) <= radius[index]
            near_child = 2 * node + (offset > 0)
            index = np.concatenate([index, index[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        return index, node, gaps


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _find_balanced_split(values: np.ndarray) -> float:
    """Return the threshold that splits `values` most evenly. Values equal to it fall on the lower side."""
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[np.abs(counts.cumsum() - len(values) / 2).argmin()]


def _fit_tree(sample: pa.Table) -> pa.Table:
    tree = KDTree.fit(_to_matrix(sample["vector"]), sample["depth"][0].as_py())
    return pa.table(
        {"cell": sample["cell"][:1], "axis": [tree.axis], "cut": [tree.cut]}
    )


def _assign_leaves(points: pa.Table, tree: pa.Table) -> pa.Table:
    query_args = (
        _to_matrix(points["vector"]),
        points["radius"].to_numpy(),
        _to_matrix(points["gaps"]),
    )
    index, leaf, gaps = KDTree(
        _to_matrix(tree["axis"])[0], _to_matrix(tree["cut"])[0]
    ).within(*query_args)
    gaps = pa.FixedSizeListArray.from_arrays(gaps.ravel(), gaps.shape[1]).cast(
        pa.list_(pa.float64())
    )
    routed = points.drop_columns(["gaps", "portion"]).take(index)
    return routed.append_column("gaps", gaps).append_column("leaf", [leaf])


def _search_cell(visitors: pa.Table, residents: pa.Table, count: int) -> pa.Table:
    """For each query point in `visitors`, return up to `count` nearest points in `residents` within its `radius`."""
    queries = _to_matrix(visitors["vector"])
    candidates = _to_matrix(residents["vector"])
    radius = visitors["radius"].to_numpy()
    queries = queries - candidates.mean(axis=0)
    candidates = candidates - candidates.mean(axis=0)
    nearest = _find_nearest_indices(
        queries, candidates, radius, min(count, len(candidates))
    )
    distance = np.linalg.norm(candidates[nearest] - queries[:, None], axis=2)
    query_idx, neighbour_idx = np.nonzero(distance <= radius[:, None])
    return pa.table(
        {
            "point": visitors["point"].take(query_idx),
            "other": residents["point"].take(nearest[query_idx, neighbour_idx]),
            "distance": distance[query_idx, neighbour_idx],
        }
    )


def _find_nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, radius: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the `count` nearest candidates for each query.

    Most queries have no candidate within their radius, and get the first `count` indices as placeholders.
    """
    nearest = np.tile(np.arange(count), (len(queries), 1))
    squared_norms = (candidates**2).sum(axis=1)
    max_scores = radius**2 - (queries**2).sum(axis=1)
    batch_size = math.ceil(_DISTANCE_BATCH_SIZE / len(candidates))
    tolerance = 1e-9 * squared_norms.max()
    for start in range(0, len(queries), batch_size):
        # Squared distances minus each query's squared norm.
        scores = squared_norms - 2 * queries[start : start + batch_size] @ candidates.T
        (in_range,) = np.nonzero(
            scores.min(axis=1) <= max_scores[start : start + batch_size] + tolerance
        )
        nearest[start + in_range] = np.argpartition(scores[in_range], count - 1)[
            :, :count
        ]
    return nearest


def _route_to_child_cells(
    points: DataFrame, trees: DataFrame, cell_size: int
) -> DataFrame:
    """Route each point whose cell has a tree to the child cells within its `radius`."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*points.dtypes, ("leaf", "long")]
    )
    routed = salted_cogroup(
        points, trees, "cell", "point", CELLS_PER_CHUNK * cell_size
    ).applyInArrow(_assign_leaves, schema)
    return checkpoint_rows(
        routed.withColumn("cell", xxhash64("cell", "leaf")).drop("leaf")
    )


def _assign_root_cell(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {"cell": lit(0).cast("long"), "gaps": array_repeat(lit(0.0), size("vector"))}
    )


def _partition_points(
    points: DataFrame, cell_size: int, tree_depth: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point to a `cell` of at most `2 * cell_size` points. Return the points and the trees per level."""
    pending = _assign_root_cell(points.selectExpr("point", "vector", "-1D AS radius"))
    finalised = []
    tree_levels = []
    while n_oversized := (
        oversized := checkpoint_rows(
            pending.groupBy("cell").count().filter(f"count > {2 * cell_size}")
        )
    ).count():
        sample = (
            pending.join(broadcast_if_small(oversized, n_oversized), "cell")
            .withColumn(
                "depth",
                expr(f"least(int(ceil(log2(count / {cell_size}))), {tree_depth})"),
            )
            .filter(
                f"pmod(xxhash64(point, cell), count) < shiftleft({SAMPLES_PER_CELL}, depth)"
            )
        )
        trees = sample.groupBy("cell").applyInArrow(
            _fit_tree, "cell long, axis array<long>, cut array<double>"
        )
        tree_levels.append(checkpoint_rows(trees))
        finalised.append(
            pending.join(
                broadcast_if_small(tree_levels[-1].select("cell"), n_oversized),
                "cell",
                "left_anti",
            )
        )
        pending = _route_to_child_cells(pending, tree_levels[-1], cell_size)
    return (
        union_all([*finalised, pending]).select("cell", "point", "vector"),
        tree_levels,
    )


def _find_nearest_points(
    points: DataFrame, count: int, cell_size: int, tree_depth: int
) -> DataFrame:
    """Return `(point, other, distance)` rows covering at least each point's `count` nearest, including itself.

    The vectors must be distinct.
    """
    indexed_points, tree_levels = _partition_points(points, cell_size, tree_depth)

    def search(visitors: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_cell(visitors, candidates, count)

    cells = indexed_points.withColumn("radius", lit(math.inf)).groupBy("cell")
    same_cell_matches = checkpoint_rows(
        cells.applyInArrow(lambda cell: search(cell, cell), _NEIGHBOUR_SCHEMA)
    )
    search_radii = same_cell_matches.groupBy("point").agg(
        when(F.count("*") == count, F.max("distance"))
        .otherwise(math.inf)
        .alias("radius")
    )
    pending = _assign_root_cell(
        indexed_points.withColumnRenamed("cell", "home").join(search_radii, "point")
    )
    finalised = []
    for trees in tree_levels:
        finalised.append(
            pending.join(
                broadcast_if_small(trees.select("cell"), trees.count()),
                "cell",
                "left_anti",
            )
        )
        pending = _route_to_child_cells(pending, trees, cell_size)
    cross_cell_queries = (
        union_all([*finalised, pending])
        .filter("cell != home")
        .select("cell", "point", "vector", "radius")
    )
    cogrouped = salted_cogroup(
        cross_cell_queries, indexed_points, "cell", "point", CELLS_PER_CHUNK * cell_size
    )
    return same_cell_matches.unionByName(
        cogrouped.applyInArrow(search, _NEIGHBOUR_SCHEMA)
    )


def find_nearest_neighbours(
    items: DataFrame, count: int, cell_size: int = 1024, tree_depth: int = 12
) -> DataFrame:
    """Return each item's `count` nearest other items as `(item, neighbour_no, neighbour, distance)`.

    `items` has the columns `(item, vector)`. Equal vectors are deduplicated into one point, so duplicates add no
    search cost. `tree_depth` limits the size of each tree and its sample; larger inputs just use more tree levels.
    """
    count_with_self = count + 1
    vector_window = Window.partitionBy("vector").orderBy("item")
    points = checkpoint_rows(
        items.withColumn("copy_no", row_number().over(vector_window))
        .filter(col("copy_no") <= count_with_self)
        .groupBy("vector")
        .agg(collect_list("item").alias("items"))
        .withColumn("point", monotonically_increasing_id())
    )
    distance_window = Window.partitionBy("point").orderBy("distance", "other")
    nearest = (
        _find_nearest_points(points, count_with_self, cell_size, tree_depth)
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= count_with_self)
        .join(
            points.selectExpr("point AS other", "explode(items) AS neighbour"), "other"
        )
        .groupBy("point")
        .agg(
            expr(
                f"slice(sort_array(collect_list(struct(distance, neighbour))), 1, {count_with_self}) AS closest"
            )
        )
    )
    neighbours_expr = (
        f"slice(filter(closest, entry -> entry.neighbour != item), 1, {count})"
    )
    return (
        items.join(
            prepare_skew_lookup(
                points.join(nearest, "point").select("vector", "closest")
            ),
            "vector",
        )
        .selectExpr("item", f"posexplode({neighbours_expr}) AS (place, entry)")
        .selectExpr(
            "item", "place + 1 AS neighbour_no", "entry.neighbour", "entry.distance"
        )
    )
