"""Correlation over a one-to-many relationship, computed from summary statistics without materialising the join."""

from pyspark.sql import DataFrame

from joulebook.functions.expressions import clamp, exprs
from joulebook.functions.statistics import has_variance


def compute_summary_stats(df: DataFrame, key: str, y: str) -> DataFrame:
    """Aggregate the non-null values of `y` per key into the statistics that `pooled_correlation` needs."""
    moments = exprs(
        "count(*) AS size", f"avg({y}) AS mean", f"var_pop({y}) AS variance"
    )
    min_max = exprs(f"min({y}) AS lowest", f"max({y}) AS highest")
    return df.filter(f"{y} IS NOT NULL").groupBy(key).agg(*moments, *min_max)


def pooled_correlation(summaries: DataFrame, by: str, x: str) -> DataFrame:
    """Return the `pairs` count and `correlation` per group, pairing each non-null `x` with its summarised values.

    Spark has no weighted covariance, and raw sums of squares lose precision when the variance is small. Rows of
    equal size have equal weight, so they are first reduced with Spark's numerically stable aggregates. Only those
    few partial results are then pooled around the group means.
    """
    stats_by_size = (
        summaries.filter(f"{x} IS NOT NULL")
        .groupBy(by, "size")
        .agg(
            *exprs("sum(size) AS pairs", f"avg({x}) AS x", "avg(mean) AS y"),
            *exprs(
                f"var_pop({x}) AS xx",
                "var_pop(mean) + avg(variance) AS yy",
                f"covar_pop({x}, mean) AS xy",
            ),
            *exprs(
                f"min({x}) AS min_x",
                f"max({x}) AS max_x",
                "min(lowest) AS min_y",
                "max(highest) AS max_y",
            ),
        )
    )
    over = f"OVER (PARTITION BY {by})"
    centred = stats_by_size.selectExpr(
        "*",
        *(f"{v} - sum(pairs * {v}) {over} / sum(pairs) {over} AS d{v}" for v in "xy"),
    )
    xx, yy, xy = (f"sum(pairs * ({a}{b} + d{a} * d{b}))" for a, b in ("xx", "yy", "xy"))
    coefficient = clamp(f"try_divide({xy}, sqrt({xx}) * sqrt({yy}))", 1)
    both_have_variance = " AND ".join(
        has_variance(f"min(min_{axis})", f"max(max_{axis})") for axis in "xy"
    )
    pooled_aggs = exprs(
        "sum(pairs) AS pairs",
        f"if({both_have_variance}, {coefficient}, NULL) AS correlation",
    )
    return centred.groupBy(by).agg(*pooled_aggs)
