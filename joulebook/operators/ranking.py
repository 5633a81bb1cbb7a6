"""Exact ranks and medians for groups that are too large for one task.

A window over a whole group sorts it in a single task. Instead, rows are range-partitioned by the ranked value.
Each partition counts its own distinct values, and only one total per partition is accumulated across the group.
Ties are aggregated before any window is applied, so a very frequent value does not skew the windows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from joulebook.functions.expressions import INFINITY, rounded_sort_key, exprs
from joulebook.operators.joins import null_safe_join
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows


def with_range_partition_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `order_cols` into roughly equal partitions, and add the partition id as `_range`.

    Spark picks the boundaries by sampling, so the result is checkpointed to keep them the same for all consumers.
    """
    return checkpoint_rows(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id())
    )


def with_positions(
    df: DataFrame, value_expr: str, row_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's position within its `by` group, in ascending order of the non-null `value_expr`.

    `rows_below` counts the rows with a smaller value, `ties` those with an equal value, and `group_size` all rows
    in the group. Null group keys form their own group. `row_key` is a column that distinguishes tied rows, used
    only to distribute them across partitions.
    """
    partitioned = with_range_partition_id(
        df.withColumn("_value", expr(value_expr)), [*by, "_value", row_key]
    )
    positioned = null_safe_join(
        partitioned, _compute_value_positions(partitioned, by), [*by, "_value"]
    )
    return positioned.select(*df.columns, "rows_below", "ties", "group_size")


def with_rank(
    df: DataFrame, value_expr: str, rank_col: str, row_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the rank by descending value, nulls first. Values equal to nine decimal places tie and leave a gap."""
    positioned = with_positions(
        df, f"coalesce(-{rounded_sort_key(value_expr)}, -{INFINITY})", row_key, by
    )
    return positioned.selectExpr(*df.columns, f"rows_below + 1 AS {rank_col}")


def combined_rank(
    scores: Mapping[str, DataFrame], row_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each DataFrame in `scores` by the column its key names, and average the ranks as `combined_rank`.

    A row key missing from any DataFrame is dropped only after ranking, so it still occupies a rank in the others.
    """
    all_scores = union_all(
        df.selectExpr(row_key, *by, f"'{name}' AS score", f"{name} AS value")
        for name, df in scores.items()
    )
    pivot_exprs = (
        f"max(value) FILTER (WHERE score = '{name}') AS {name}" for name in scores
    )
    return (
        with_rank(all_scores, "value", "place", row_key, ["score", *by])
        .groupBy(row_key, *by)
        .agg(
            *exprs(*pivot_exprs, "avg(place) AS combined_rank", "count(*) AS rankings")
        )
        .filter(f"rankings = {len(scores)}")
        .drop("rankings")
    )


def median_from_positions_expr(value_expr: str) -> str:
    """Build a SQL aggregate for a group's exact median, over the output of `with_positions` for the same value."""
    middle_value = f"if(group_size / 2 BETWEEN rows_below AND rows_below + ties, {value_expr}, NULL)"
    return f"(min({middle_value}) + max({middle_value})) / 2"


def _compute_value_positions(partitioned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one position per group and distinct value. A value that spans partitions is assigned to the first."""
    value_counts = partitioned.groupBy(*by, "_value").agg(
        *exprs("count(*) AS ties", "min(_range) AS _range")
    )
    group_window = Window.partitionBy(*by)
    partition_offsets = (
        value_counts.groupBy(*by, "_range")
        .agg(F.sum("ties").alias("size"))
        .select(
            *by,
            "_range",
            (F.sum("size").over(group_window.orderBy("_range")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*by, "_range").orderBy("_value")
    )
    with_offsets = null_safe_join(
        value_counts.withColumn("through", running_count),
        partition_offsets,
        [*by, "_range"],
    )
    return with_offsets.selectExpr(
        *by, "_value", "offset + through - ties AS rows_below", "ties", "group_size"
    )
