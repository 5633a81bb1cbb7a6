"""Control totals computed from the written tables, for reconciling a load against its input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from joulebook.functions.expressions import exprs
from joulebook.model import SOURCES
from joulebook.sources.tables import TableProvider
from joulebook.warehouse import views


def named(summary: DataFrame, tables: TableProvider) -> DataFrame:
    """Add the country name to a summary keyed by `country_id`, dropping rows whose country has no name."""
    return views.add_country_name(summary, tables).filter("country IS NOT NULL")


def aggregate_energy(
    tables: TableProvider, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `country_years`, valid `source_links`, and energy and electricity measure totals by header columns."""
    totals = exprs(
        f"count(*) DIV {len(SOURCES)} AS country_years",
        "count_if(has_energy AND has_electricity) AS source_links",
        *(f"sum({measure}) AS total_{measure}" for measure in measures),
    )
    return views.get_source_facts(tables, measures).groupBy(*key).agg(*totals)


def aggregate_education(
    tables: TableProvider, key: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute `cohorts`, `population`, `mean_schooling`, `mean_pct_none` and extra `aggregates` by cohort columns.

    Schooling and attainment are pre-aggregated to one row per cohort to avoid join fan-out.
    """
    cohort_stats = (
        tables["schooling"]
        .select("cohort_id", "years_total")
        .unionByName(
            tables["attainment"].select("cohort_id", "pct_none"),
            allowMissingColumns=True,
        )
        .groupBy("cohort_id")
        .agg(
            *exprs(
                "sum(years_total) AS years_sum",
                "count(years_total) AS years_count",
                "sum(pct_none) AS none_sum",
                "count(pct_none) AS none_count",
            )
        )
    )
    totals = exprs(
        "count(*) AS cohorts",
        "sum(population) AS population",
        "try_divide(sum(years_sum), sum(years_count)) AS mean_schooling",
        "try_divide(sum(none_sum), sum(none_count)) AS mean_pct_none",
        *aggregates,
    )
    return (
        tables["cohort"]
        .join(cohort_stats, "cohort_id", "left")
        .groupBy(*key)
        .agg(*totals)
    )
