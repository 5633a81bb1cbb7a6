"""Skew-resistant row numbers, surrogate ids and running totals. No key's rows have to fit in a single task."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from joulebook.operators.joins import MAX_BROADCAST_BYTES, find_hot_keys
from joulebook.session import get_shuffle_partitions
from joulebook.sources.scratch import checkpoint_rows

# monotonically_increasing_id stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33
_BYTES_PER_HASH = 32


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered from 0 in sort order, and the total row count. Collects one count per partition."""
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = checkpoint_rows(ordered.withColumn(name, monotonically_increasing_id()))
    partition_sizes = dict(
        sorted(with_ids.groupBy(shiftright(name, _POSITION_BITS)).count().collect())
    )
    starts = accumulate(partition_sizes.values(), initial=0)
    offsets = {
        partition: f"{start - (partition << _POSITION_BITS)}L"
        for partition, start in zip(partition_sizes, starts)
    }
    return with_ids.withColumn(
        name, expr(f"{name} + {_partition_lookup_expr(offsets, name, 'bigint')}")
    ), sum(partition_sizes.values())


def encode_keys_as_ids(
    rows: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    route_prefix_len: int | None = None,
) -> DataFrame:
    """Replace the non-null `key` columns with a non-negative integer id (`name`) that preserves equality and order.

    The rows are sorted, and each run of equal keys takes the id of its first row. Hot keys are split across
    partitions by `salt_cols`. The keys at both boundaries of each partition are collected so that a run spanning
    several partitions gets a single id. The id values are not stable across calls.

    For wide keys, set `route_prefix_len` to sample only that many leading key columns for the range bounds. These
    should be a hash of the remaining columns. Ids are then still equal exactly when keys are, but their order is
    arbitrary.
    """
    passthrough_cols = [column for column in rows.columns if column not in key]
    route = key[:route_prefix_len]
    ordered = (
        rows.repartitionByRange(*route, *salt_cols)
        .sortWithinPartitions(*key)
        .select(
            *passthrough_cols,
            monotonically_increasing_id().alias("name"),
            struct(*key).alias("_key"),
        )
    )
    with_ids = checkpoint_rows(
        ordered.mapInArrow(
            partial(_assign_run_ids, key, route), ordered.schema.toNullable()
        )
    )
    first_id_by_key, id_remaps = {}, defaultdict(list)
    for run_id, boundary_key in sorted(
        with_ids.filter("_key IS NOT NULL").select("name", to_json("_key")).collect()
    ):
        if (first_id := first_id_by_key.setdefault(boundary_key, run_id)) != run_id:
            id_remaps[run_id >> _POSITION_BITS].append(f"{run_id}L, {first_id}L")
    map_literals = {
        partition: f"map({', '.join(pairs)})" for partition, pairs in id_remaps.items()
    }
    remap_expr = _partition_lookup_expr(map_literals, "name", "map<bigint, bigint>")
    return with_ids.filter("_key IS NULL").selectExpr(
        *passthrough_cols, f"coalesce({remap_expr}[name], name) AS name"
    )


def encode_content_as_ids(
    rows: DataFrame, content_col: str, route: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Replace a large, non-null `content_col` and its hash `route` with a non-negative id (`name`) per distinct value.

    The input is scanned twice, first to count the hashes. A value whose hash occurs once is unique, so its bytes
    are not shuffled unless there are too many duplicate hashes to broadcast. All other values are compared byte by
    byte. Hot values are salted across tasks by `salt_cols`, then one row per salt is compared again to merge the ids.
    """
    passthrough_cols = [
        column for column in rows.columns if column not in (content_col, route)
    ]
    duplicate_hashes = checkpoint_rows(
        rows.groupBy(route).agg(count("*").alias("_count")).filter("_count > 1")
    )
    if duplicate_hashes.count() * _BYTES_PER_HASH <= MAX_BROADCAST_BYTES:
        with_counts = rows.join(broadcast(duplicate_hashes), route, "left")
        rows = with_counts.withColumn(
            content_col, when(isnotnull("_count"), col(content_col))
        )
    with_ids = checkpoint_rows(
        rows.join(find_hot_keys(duplicate_hashes, [route], "_count"), route, "left")
        .select(
            *passthrough_cols,
            route,
            content_col,
            pmod(xxhash64(*salt_cols), "_splits").alias("_part"),
        )
        .repartition(route, "_part")
        .withColumn("_row", monotonically_increasing_id())
        .withColumn(
            "name", F.min("_row").over(Window.partitionBy(route, "_part", content_col))
        )
        .selectExpr(
            *passthrough_cols,
            "name",
            f"if(_part IS NOT NULL AND _row = name, {content_col}, NULL) AS _cut",
        )
    )
    merged_id = F.min("name").over(Window.partitionBy("_cut")).alias("_united")
    id_mapping = checkpoint_rows(
        with_ids.filter("_cut IS NOT NULL").select("name", merged_id)
    )
    return with_ids.join(broadcast(id_mapping), "name", "left").selectExpr(
        *passthrough_cols, "coalesce(_united, name) AS name"
    )


def _partition_lookup_expr(literals: Mapping[int, str], row_id: str, kind: str) -> str:
    """Build SQL that looks up the literal for the partition of a `monotonically_increasing_id`, or null if absent."""
    entries = (
        literals.get(partition, "NULL")
        for partition in range(max(literals, default=0) + 1)
    )
    return f"get(CAST(array({', '.join(entries)}) AS array<{kind}>), int(shiftright({row_id}, {_POSITION_BITS})))"


def _assign_run_ids(
    key: Sequence[str], route: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign run ids within a sorted partition and null out the keys, then append one keyed row per boundary run."""
    boundary_rows = None
    for batch in batches:
        boundary_rows = batch[:0] if boundary_rows is None else boundary_rows
        rows = pa.concat_batches([boundary_rows, batch])
        is_run_start = _detect_key_changes(rows["_key"], key)
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, rows["name"].to_numpy(), 0)
        )[len(boundary_rows) :]
        null_keys = pa.nulls(len(batch), rows["_key"].type)
        yield pa.record_batch(
            [*batch.columns[:-2], pa.array(run_ids), null_keys], batch.schema.names
        )
        route_group = np.cumsum(_detect_key_changes(rows["_key"], route))
        boundary_rows = rows.filter(
            is_run_start & ((route_group == 1) | (route_group == route_group[-1]))
        )
    if boundary_rows is not None:
        yield pa.record_batch(boundary_rows.columns, boundary_rows.schema.names)


def _detect_key_changes(keys: pa.StructArray, fields: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any of `fields`."""
    changed = np.arange(len(keys)) == 0
    for values in map(keys.field, fields):
        changed[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
    return changed


def random_sort_key(seed: int, id_col: Column) -> Column:
    """Return a sort key that matches the within-group order of `add_shuffled_offset` for a single id column."""
    return struct(xxhash64(lit(seed), id_col).alias("draw"), id_col.alias("identity"))


def add_shuffled_offset(
    rows: DataFrame,
    group_col: str,
    weight: str,
    id_cols: Sequence[str],
    name: str,
    seed: int = 0,
) -> DataFrame:
    """Put each non-null group in seeded random order and add the running total of `weight` over preceding rows.

    Rows are ordered by a hash of `id_cols`. The hash's leading bits split each group into roughly as many buckets
    as there are shuffle partitions, so only the bucket totals are combined in a single task. The result does not
    depend on the number of buckets.
    """
    bucket_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    sort_hash = xxhash64(lit(seed), *id_cols)
    bucketed = rows.withColumns(
        {
            "_draw": sort_hash,
            "_lane": shiftright(sort_hash, 64 - bucket_bits),
            "_weight": expr(weight),
        }
    )
    group_window = Window.partitionBy(group_col).orderBy("_lane")
    bucket_offsets = (
        bucketed.groupBy(group_col, "_lane")
        .agg(F.sum("_weight").alias("total"))
        .select(
            group_col,
            "_lane",
            (F.sum("total").over(group_window) - col("total")).alias("_start"),
        )
    )
    bucket_window = (
        Window.partitionBy(group_col, "_lane")
        .orderBy("_draw", *id_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_start") + F.sum("_weight").over(bucket_window) - col("_weight")
    return bucketed.join(bucket_offsets, [group_col, "_lane"]).select(
        *rows.columns, offset.alias(name)
    )
