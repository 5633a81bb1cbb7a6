"""Forecasting and missing-value imputation for consumption time series.

Consumption grows multiplicatively, so both models work in log space. They use medians so that a value reported
in the wrong unit does not distort nearby estimates. Both also return held-out actuals for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from joulebook.analytics.figures import (
    AREA_YEAR_KEYS,
    COUNTRY_YEAR_KEYS,
    get_latest_area_values,
    aggregate_national_totals,
)
from joulebook.functions.expressions import clamp, exprs, finite_or_null, number
from joulebook.functions.measures import KWH_PER_TWH, log_scale
from joulebook.functions.statistics import sorted_median
from joulebook.model import SOURCES, source_columns
from joulebook.operators.reshape import unpivot_sources
from joulebook.sources.tables import Dataset

# Maximum absolute log growth per year when extrapolating a trend.
MAX_GROWTH = 0.5
# Window function templates for the nearest non-null values in a series and their years.
_NEIGHBOUR_EXPRS = {
    "second_before": "lag({}, 2)",
    "before": "lag({})",
    "before_year": "lag(nvl2({}, bigint(year), NULL))",
    "after_year": "lead(nvl2({}, bigint(year), NULL))",
    "after": "lead({})",
    "second_after": "lead({}, 2)",
}


def forecast_consumption(
    energy_feed: DataFrame,
    origin: int = 2015,
    horizon: int = 5,
    min_history: int = 5,
    trend_points: int = 8,
) -> DataFrame:
    """Forecast consumption per country and source for the years after `origin`, using data up to that year.

    Growth is the median slope between the two halves of the last `trend_points` values. The level is the median
    of the last three values, each extrapolated to the origin at that growth rate.
    """
    national_totals = aggregate_national_totals(
        energy_feed.filter(col("year") <= origin + horizon),
        source_columns("consumption"),
    ).repartition("country")
    point_expr = f"struct({origin:d}L - year AS age, ln(consumption) AS level)"
    series = (
        unpivot_sources(national_totals, COUNTRY_YEAR_KEYS, ["consumption"])
        .filter("consumption > 0")
        .groupBy("country", "source")
        .agg(
            *exprs(
                f"max(consumption) FILTER (WHERE year = {origin:d}) AS last_known",
                f"sort_array(collect_list({point_expr}) FILTER (WHERE year <= {origin:d})) AS history",
                f"collect_list(struct(year, consumption)) FILTER (WHERE year > {origin:d}) AS held_back",
            )
        )
        .filter(f"last_known IS NOT NULL AND size(history) >= {max(min_history, 2):d}")
    )
    slopes_expr = """zip_with(
        slice(recent, 1, half), slice(recent, -half, half), (new, old) -> (new.level - old.level) / (old.age - new.age)
    )"""
    levels_expr = (
        "transform(slice(recent, 1, 3), point -> point.level + growth * point.age)"
    )
    forecast_expr = finite_or_null(
        f"exp({sorted_median('levels')} + growth * (year - {origin:d}))"
    )
    return (
        series.selectExpr("*", f"slice(history, 1, {trend_points:d}) AS recent")
        .selectExpr("*", "int(size(recent) / 2) AS half")
        .selectExpr("*", f"sort_array({slopes_expr}) AS slopes")
        .selectExpr("*", f"{clamp(sorted_median('slopes'), MAX_GROWTH)} AS growth")
        .selectExpr("*", f"sort_array({levels_expr}) AS levels")
        .selectExpr(
            "*", f"explode(sequence({origin + 1:d}, {origin + horizon:d})) AS year"
        )
        .selectExpr(
            "country",
            "source",
            "year",
            "last_known",
            "try_element_at(map_from_entries(held_back), year) AS actual",
            f"coalesce({forecast_expr}, last_known) AS forecast",
        )
    )


def impute_consumption(
    energy_feed: DataFrame, hide_every: int | None = 10
) -> DataFrame:
    """Return an `estimate` for each missing consumption value by area, year and source.

    If `hide_every` is set, one in that many values is also held out and imputed, with `actual` for evaluation.
    Estimates are interpolated geometrically between the nearest known years, or forward- or back-filled at the ends
    of a series. Areas that never reported a source fall back to the typical per-capita consumption for the period.
    """
    area_values = get_latest_area_values(
        energy_feed, [*source_columns("consumption"), "population"]
    )
    mask_exprs = {}
    for source_index, source in enumerate(SOURCES):
        is_held_out = (
            f"pmod(year + {source_index}L, {hide_every:d}) = 0"
            if hide_every
            else "false"
        )
        mask_exprs[f"{source}_wanted"] = (
            f"{is_held_out} OR {source}_consumption IS NULL"
        )
        mask_exprs[f"{source}_known"] = (
            f"if({is_held_out} OR {source}_consumption < 0, NULL, {source}_consumption)"
        )
    masked_df = area_values.selectExpr(
        "*",
        "year DIV 5 AS period",
        *(f"{expr} AS {name}" for name, expr in mask_exprs.items()),
    )
    # The mean of logs dampens outliers and, unlike an approximate median, is deterministic.
    log_per_capita = log_scale(f"{number(KWH_PER_TWH)} * known / population")
    typical_per_capita = (
        unpivot_sources(masked_df, ["period", "population"], ["known"])
        .filter("known IS NOT NULL AND population > 0")
        .groupBy("source", "period")
        .agg(
            F.expr(
                f"expm1(avg({log_per_capita})) / {number(KWH_PER_TWH)} AS per_person"
            )
        )
    )
    neighbour_exprs = (
        f"{template.format(f'{source}_known')} IGNORE NULLS OVER (PARTITION BY country, area ORDER BY year)"
        f" AS {source}_{name}"
        for source in SOURCES
        for name, template in _NEIGHBOUR_EXPRS.items()
    )
    id_cols = [*AREA_YEAR_KEYS, "period", "population"]
    return (
        unpivot_sources(
            masked_df.selectExpr("*", *neighbour_exprs),
            id_cols,
            ["consumption", "wanted", *_NEIGHBOUR_EXPRS],
        )
        .filter("wanted")
        .join(broadcast(typical_per_capita), ["source", "period"], "left")
        .withColumn(
            "estimate",
            F.expr(
                f"coalesce({_interpolation_expr()}, before, after, per_person * population)"
            ),
        )
        .selectExpr(
            *AREA_YEAR_KEYS,
            "source",
            "consumption AS actual",
            f"greatest({finite_or_null('estimate')}, 0) AS estimate",
        )
    )


def _interpolation_expr() -> str:
    """Build a SQL expression that interpolates between the nearest known values, or is null if either is missing."""
    fraction = "(year - before_year) / (after_year - before_year)"
    ratio = "try_divide(after, before)"
    interpolated = f"if({ratio} > 0, before * pow({ratio}, {fraction}), before + (after - before) * {fraction})"
    # If the neighbours imply implausible growth, use the median of up to two known values on each side instead.
    exceeds_growth_limit = (
        f"abs(ln({ratio})) > {number(2 * MAX_GROWTH)} * (after_year - before_year)"
    )
    sorted_neighbours = (
        "sort_array(array_compact(array(second_before, before, after, second_after)))"
    )
    return f"if({exceeds_growth_limit}, {sorted_median(sorted_neighbours)}, {interpolated})"


def run_consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast consumption for 2016 to 2020 from data up to 2015, alongside the actual values."""
    return forecast_consumption(Dataset(spark, data_dir)["energy_feed"])


def run_impute_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing consumption in the energy feed, holding out 10% of known values for evaluation."""
    return impute_consumption(Dataset(spark, data_dir)["energy_feed"])
