"""Build slowly changing dimension (SCD Type 2) history from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    row_number,
    struct,
    to_date,
)

from joulebook.operators.joins import null_safe_join


def build_scd2_history(
    df: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into one row with `version_no`, `valid_from` and `valid_to`.

    `df` must have one row per key and timestamp. Comparisons are null-safe. No task processes a key's full
    history: changes are detected within each day, and only one row per day is then compared across days.
    """
    day_window = Window.partitionBy(*key, "_day").orderBy(time_col)
    changes = (
        df.withColumn("_day", to_date(time_col))
        .withColumn(
            "_repeats",
            lag(struct(value_col)).over(day_window).eqNullSafe(struct(value_col)),
        )
        .filter("NOT _repeats")
        .withColumns(
            {
                "_step": row_number().over(day_window) - 1,
                "_until": lead(time_col).over(day_window),
                "_steps": count("*").over(_with_unbounded_frame(day_window)) - 1,
                "_closing": last(struct(value_col)).over(
                    _with_unbounded_frame(day_window)
                ),
            }
        )
    )

    # A day's first row starts a new version unless the previous observed day ended with the same value.
    key_window = Window.partitionBy(*key).orderBy("_day")
    later_days_window = (
        Window.partitionBy(*key)
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_starts = (
        changes.filter("_step = 0")
        .withColumn(
            "_starts", ~lag("_closing").over(key_window).eqNullSafe(struct(value_col))
        )
        .withColumn(
            "_opening_no",
            F.sum(expr("_steps + int(_starts)")).over(key_window) - col("_steps"),
        )
        .withColumn(
            "_next_start",
            F.min(expr(f"if(_starts, {time_col}, _until)")).over(later_days_window),
        )
    )
    days_with_changes = day_starts.filter("_steps > 0").select(
        *key, "_day", "_opening_no", "_next_start"
    )
    intraday_changes = null_safe_join(
        changes.filter("_step > 0"), days_with_changes, [*key, "_day"]
    )
    return (
        day_starts.filter("_starts")
        .drop("_starts")
        .unionByName(intraday_changes)
        .selectExpr(
            *key,
            "int(_opening_no + _step) AS version_no",
            value_col,
            f"{time_col} AS valid_from",
            "coalesce(_until, _next_start) AS valid_to",
        )
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
