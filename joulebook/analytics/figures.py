"""Base metrics shared by the analytics modules. Rows with a null country or year are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, expr

from joulebook.functions.expressions import exprs, number
from joulebook.functions.measures import (
    HAS_COUNTRY_YEAR,
    KWH_PER_TWH,
    RENEWABLE_PRODUCTION,
)
from joulebook.model import SOURCES
from joulebook.operators.latest import get_latest_values

AREA_YEAR_KEYS = ["country", "area", "year"]
COUNTRY_YEAR_KEYS = ["country", "year"]


def get_latest_area_values(energy_feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest released value of each column per country, area and year."""
    return get_latest_values(
        energy_feed.filter(HAS_COUNTRY_YEAR), AREA_YEAR_KEYS, columns, "released_at"
    )


def aggregate_national_totals(
    energy_feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum the latest area-level values per country and year."""
    sum_exprs = (f"sum({name}) AS {name}" for name in columns)
    return (
        get_latest_area_values(energy_feed, columns)
        .groupBy(*COUNTRY_YEAR_KEYS)
        .agg(*exprs(*sum_exprs))
    )


def compute_yearly_schooling(education_feed: DataFrame) -> DataFrame:
    """Compute `schooling`, the unweighted mean of `yr_sch`, for each country and year with a non-null value."""
    valid_df = education_feed.filter(f"{HAS_COUNTRY_YEAR} AND yr_sch IS NOT NULL")
    return valid_df.groupBy(*COUNTRY_YEAR_KEYS).agg(avg("yr_sch").alias("schooling"))


def filter_to_education_years(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Filter energy rows to the years in the education feed (one in five) to reduce downstream shuffle volume."""
    years_df = broadcast(education_feed.select("year").distinct())
    return energy_feed.join(years_df, "year", "left_semi")


def per_person(amount: str, unit: float = KWH_PER_TWH) -> str:
    """Return a SQL aggregate for `amount` per capita, over rows with a non-null amount and a positive population."""
    population_expr = (
        f"sum(if(population > 0 AND {amount} IS NOT NULL, double(population), NULL))"
    )
    return (
        f"{number(unit)} * sum(if(population > 0, {amount}, NULL)) / {population_expr}"
    )


def compute_per_capita_consumption(energy_feed: DataFrame) -> DataFrame:
    """Compute each source's per-capita consumption in kWh by country and year, as `<source>_kwh`."""
    per_capita_exprs = (
        f"{per_person(f'{source}_consumption')} AS {source}_kwh" for source in SOURCES
    )
    return (
        energy_feed.filter(HAS_COUNTRY_YEAR)
        .groupBy(*COUNTRY_YEAR_KEYS)
        .agg(*exprs(*per_capita_exprs))
    )


def join_consumption_and_schooling(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Inner join per-capita consumption with `schooling` on country and year."""
    per_capita_df = compute_per_capita_consumption(
        filter_to_education_years(energy_feed, education_feed)
    )
    return per_capita_df.join(
        compute_yearly_schooling(education_feed), COUNTRY_YEAR_KEYS
    )


def compute_renewables_and_schooling_means(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    group_keys: Sequence[str],
    condition: str,
) -> dict[str, DataFrame]:
    """Compute `mean_renewables` and `mean_schooling` per group, each from its own feed filtered by `condition`."""
    metrics = {
        "mean_renewables": (energy_feed, RENEWABLE_PRODUCTION),
        "mean_schooling": (education_feed, "yr_sch"),
    }
    return {
        name: feed.filter(condition)
        .groupBy(*group_keys)
        .agg(expr(f"avg({value_expr}) AS {name}"))
        for name, (feed, value_expr) in metrics.items()
    }
