"""Per-country metrics computed from the warehouse.

Energy and schooling are each aggregated by country before the join. Joining first would fan out the rows and
multiply every energy sum by the number of cohorts. Sums and means ignore nulls and include duplicate rows.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from joulebook.functions.expressions import all_not_null, exprs
from joulebook.functions.measures import YearRange
from joulebook.model import RENEWABLES
from joulebook.operators.joins import estimate_hot_keys, salted_join
from joulebook.operators.reshape import sum_by_source
from joulebook.sources.tables import TableProvider
from joulebook.warehouse import views

Grain = Literal["cohort", "country"]


def mean_schooling(tables: TableProvider, years: YearRange) -> DataFrame:
    """Compute `mean_schooling`, the unweighted mean over all of a country's schooling rows in the year range."""
    schooling = views.join_cohort_columns(tables, years=years)
    return schooling.groupBy("country_id").agg(
        avg("years_total").alias("mean_schooling")
    )


def get_start_end_schooling(tables: TableProvider, start: int, end: int) -> DataFrame:
    """Compute `start_mean` and `end_mean` in a single scan, for countries with schooling data in both years."""
    return (
        views.join_cohort_columns(tables)
        .filter(col("year").isin(start, end))
        .groupBy("country_id")
        .agg(
            *exprs(
                f"avg(years_total) FILTER (WHERE year = {start:d}) AS start_mean",
                f"avg(years_total) FILTER (WHERE year = {end:d}) AS end_mean",
            )
        )
        .filter(all_not_null(["start_mean", "end_mean"]))
    )


def energy_totals(
    tables: TableProvider,
    measures: Sequence[str],
    years: YearRange | None = None,
    how: views.JoinType = "inner",
) -> DataFrame:
    """Compute `total_<measure>` per country over all sources. A link repeated across a row's source slots counts once.

    With "inner", a country needs a matching energy row. With "left", it only needs a `country_year` row.
    """
    facts = views.get_source_facts(tables, measures, years, how=how).filter(
        "NOT repeats"
    )
    return facts.groupBy("country_id").agg(
        *exprs(*(f"sum({name}) AS total_{name}" for name in measures))
    )


def compute_source_totals(tables: TableProvider, measures: Sequence[str]) -> DataFrame:
    """Sum each measure over all years, returning one row per country and source."""
    facts = views.get_source_facts(tables, measures).filter("source_id IS NOT NULL")
    sum_exprs = (f"sum(double({name})) AS {name}" for name in measures)
    return facts.groupBy("country_id", "source").agg(*exprs(*sum_exprs))


def compute_source_totals_wide(
    tables: TableProvider, measure_by_source: Mapping[str, str], years: YearRange
) -> DataFrame:
    """Compute `total_<source>` columns per country, summing the measure given in `measure_by_source` for each source."""
    amounts = views.get_source_amounts(tables, measure_by_source, years)
    return sum_by_source(amounts, ["country_id"], ["amount"], name="total_{source}")


def mean_renewables(
    tables: TableProvider, years: YearRange, measure: str = "production"
) -> DataFrame:
    """Compute each country's `mean_renewables`, the mean renewable total per `country_year` row, treating nulls as 0."""
    facts = views.get_source_facts(tables, [measure], years, RENEWABLES)
    mean_expr = f"coalesce(sum({measure}), 0) / (count(*) / {len(RENEWABLES)}) AS mean_renewables"
    return facts.groupBy("country_id").agg(*exprs(mean_expr))


def get_schooling_for_year(tables: TableProvider, year: int, grain: Grain) -> DataFrame:
    """Return a year's `years_total` by `country_id`: one row per `schooling_id`, or the mean at country grain."""
    if grain == "cohort":
        return views.join_cohort_columns(tables, years=(year, year)).select(
            "country_id", "schooling_id", "years_total"
        )
    if grain == "country":
        means = mean_schooling(tables, (year, year))
        return means.selectExpr(
            "country_id",
            "bigint(NULL) AS schooling_id",
            "mean_schooling AS years_total",
        )
    raise ValueError(f"grain must be 'cohort' or 'country', not {grain!r}")


def join_schooling(
    totals: DataFrame,
    tables: TableProvider,
    year: int,
    grain: Grain = "cohort",
    how: views.JoinType = "inner",
) -> DataFrame:
    """Join `totals` to the output of `get_schooling_for_year` on `country_id`."""
    schooling = get_schooling_for_year(tables, year, grain)
    if grain == "country":
        return totals.join(schooling, "country_id", how)
    hot_keys = estimate_hot_keys(
        views.join_cohort_columns(tables, years=(year, year)),
        ["country_id"],
        "cohort_id",
    )
    return salted_join(
        totals, schooling, ["country_id"], ["schooling_id"], how, hot_keys
    )
