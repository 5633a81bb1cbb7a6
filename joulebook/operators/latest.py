"""Deduplicate revisions by key. Both operators are aggregates, so hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from joulebook.functions.expressions import exprs


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the `order_cols` of the row that sorts highest by them for each key. Nulls sort lowest.

    Additional `aggregates` are computed over all rows of the key. Supports streaming DataFrames.
    """
    max_rows = df.groupBy(*key).agg(
        *exprs(f"max(struct({', '.join(order_cols)})) AS _best", *aggregates)
    )
    return max_rows.selectExpr(*key, "_best.*", *max_rows.columns[len(key) + 1 :])


def timestamped_value_expr(column: str, time_col: str) -> str:
    """Build a SQL struct of the timestamp and the column's `value`, so that `max` picks the latest. Null stays null."""
    return f"if({column} IS NULL, NULL, struct({time_col}, {column} AS value))"


def get_latest_values(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    time_col: str,
    *aggregates: str,
) -> DataFrame:
    """Return the latest non-null value of each column per key, ordered by `time_col`.

    Null timestamps count as oldest, and ties resolve to the greatest value. Additional `aggregates` are computed
    over all rows of the key. Supports streaming DataFrames.
    """
    latest_exprs = (
        f"max({timestamped_value_expr(name, time_col)}).value AS {name}"
        for name in columns
    )
    return df.groupBy(*key).agg(*exprs(*latest_exprs, *aggregates))
