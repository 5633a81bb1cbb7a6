"""Null-safe, skew-aware and as-of joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    isnull,
    last,
    lit,
    struct,
    xxhash64,
)

from joulebook.session import get_shuffle_partitions
from joulebook.sources.scratch import checkpoint_rows

MIN_ROWS_PER_SALT_BUCKET = 100
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int = 32) -> DataFrame:
    """Add a broadcast hint unless the estimated size of `df` exceeds `MAX_BROADCAST_BYTES`."""
    return broadcast(df) if row_count * row_bytes <= MAX_BROADCAST_BYTES else df


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {name: f"_other_{name}" for name in key}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def prepare_skew_lookup(summary: DataFrame, *key: str) -> DataFrame:
    """Repartition an aggregate for a join with skewed data. The join key defaults to its first column.

    Spark would otherwise reuse the aggregate's partitioning, and adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle. Reshuffling the summary, the small side, allows that.
    """
    return summary.repartition(xxhash64(*(key or summary.columns[:1])))


def find_hot_keys(
    key_counts: DataFrame, key: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Find the hot keys from per-key row counts, with the number of salt buckets each needs as `_splits`.

    A key is hot if it has more rows than an average shuffle partition. There are therefore fewer hot keys than
    partitions at any table size, so the result is safe to broadcast.
    """
    return broadcast(checkpoint_rows(_find_oversized_keys(key_counts, key, count_col)))


def estimate_hot_keys(df: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Approximate `find_hot_keys` for a large table from a 1-in-64 sample.

    Spark pushes the sampling filter below any join on `row_id`. The estimate affects only how a join is
    distributed across tasks, never its result.
    """
    return broadcast(
        _find_oversized_keys(
            df.where(f"xxhash64({row_id}) & 63 = 0").groupBy(*key).count(), key, "count"
        )
    )


def _find_oversized_keys(
    key_counts: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    bucket_size = greatest(
        F.sum(count_col) / get_shuffle_partitions(key_counts.sparkSession),
        lit(MIN_ROWS_PER_SALT_BUCKET),
    )
    return key_counts.select(
        *key,
        ceil(col(count_col) / key_counts.agg(bucket_size).scalar()).alias("_splits"),
    ).where("_splits > 1")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join `left` to a skewed `right`, salting the hot keys of `right` with a hash of `salt_cols`.

    AQE handles skew in a plain lookup join, but not when `right` is the nullable side of an outer join or when an
    aggregate reuses the join's partitioning. The keys of `right` are counted first, unless the caller passes the
    result of `find_hot_keys` as `hot`.
    """
    key = list(key)
    hot = find_hot_keys(right.groupBy(*key).count(), key) if hot is None else hot
    salt = f"pmod(xxhash64({', '.join(salt_cols)}), coalesce(_splits, 1)) AS _salt"
    salted = right.join(hot, key, "left").selectExpr(
        *right.columns, salt, "true AS _matched"
    )
    replicated = left.join(hot, key, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_splits, 1) - 1)) AS _salt"
    )
    joined = replicated.join(salted, [*key, "_salt"], how)
    # A hot key always has matches, so drop replicas with an empty salt bucket rather than emit them as unmatched.
    return joined.where("_matched OR _splits IS NULL").drop(
        "_salt", "_splits", "_matched"
    )


def salted_cogroup(
    left: DataFrame, right: DataFrame, key: str, salt_col: str, bucket_size: int
) -> PandasCogroupedOps:
    """Cogroup by key, salting `left` into buckets of about `bucket_size` rows and replicating `right` to each.

    `right` should have few rows per key. Group size does not grow with `left`. Keys on only one side are dropped.
    """
    bucket_counts = left.groupBy(key).agg(
        ceil(count("*") / bucket_size).alias("portions")
    )
    bucket_counts = checkpoint_rows(bucket_counts.join(right, key, "left_semi"))
    bucket_counts = broadcast_if_small(bucket_counts, bucket_counts.count())
    salted = left.join(bucket_counts, key).selectExpr(
        *left.columns, f"pmod(xxhash64({salt_col}), portions) AS portion"
    )
    # Both sides may derive from the same DataFrame. Re-alias the columns to avoid ambiguous references.
    aliased_cols = (f"{name} AS {name}" for name in right.columns)
    replicated = right.join(bucket_counts, key).selectExpr(
        *aliased_cols, "explode(sequence(0L, portions - 1)) AS portion"
    )
    return salted.groupBy(key, "portion").cogroup(replicated.groupBy(key, "portion"))


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], time_col: str, found_at: str
) -> DataFrame:
    """Join each row to its key's latest `history` row at or before its timestamp, with nulls if there is none.

    `found_at` names the output column for the matched timestamp. Both sides must have one row per key and
    timestamp. They are unioned and forward-filled in one pass, which avoids pairing a row with all earlier ones.
    """
    value_cols = [name for name in history.columns if name not in (*key, time_col)]
    history_structs = history.select(
        *key,
        time_col,
        struct(col(time_col).alias(found_at), *value_cols).alias("_known"),
    )
    timeline = df.unionByName(history_structs, allowMissingColumns=True).withColumn(
        "_asks", isnull("_known")
    )
    fill_window = (
        Window.partitionBy(*key)
        .orderBy(time_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "_known", last("_known", ignorenulls=True).over(fill_window)
    )
    return filled.where("_asks").select(*df.columns, "_known.*")
