"""The five standard reports relating a country's energy metrics to its schooling."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first

from joulebook.functions.expressions import all_not_null, round_for_comparison
from joulebook.functions.measures import YearRange
from joulebook.model import (
    ENERGY_YEARS,
    RANKING_YEARS,
    REPORT_YEAR,
    SOURCES,
    START_YEAR,
)
from joulebook.operators.correlation import pooled_correlation, compute_summary_stats
from joulebook.operators.ranking import combined_rank
from joulebook.operators.reshape import fill_missing_labels
from joulebook.reports import metrics
from joulebook.reports.metrics import Grain
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.warehouse import views

# Default output measure for each source. Hydro and nuclear output is only reported as electricity.
OUTPUT_MEASURES = dict.fromkeys(SOURCES, "production") | {
    "hydro": "electricity",
    "nuclear": "electricity",
}
# Short Portuguese source labels expected by readers of the correlation report.
SOURCE_LABELS = {
    "biofuel": "bio",
    "coal": "carvao",
    "solar": "solar",
    "wind": "eolica",
    "gas": "gas",
    "fossil_fuel": "fossil",
    "hydro": "hidro",
    "nuclear": "nuclear",
}
SCHOOLING_CHANGES = {
    "absolute": round_for_comparison("end_mean - start_mean"),
    "percent": round_for_comparison(
        "try_divide(100 * (end_mean - start_mean), start_mean)"
    ),
}


def education_variation(
    tables: TableProvider,
    start: int = START_YEAR,
    end: int = REPORT_YEAR,
    energy_years: YearRange = ENERGY_YEARS,
    change: Literal["absolute", "percent"] = "absolute",
    measure_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return countries sorted by descending change in mean schooling, with their energy totals by source.

    Only countries with schooling data in both years and a total for every source are included. `measure_of`
    overrides the measure per source, for feeds that do not report the default measures.
    """
    schooling_changes = metrics.get_start_end_schooling(tables, start, end).selectExpr(
        "country_id", f"{SCHOOLING_CHANGES[change]} AS schooling_change"
    )
    totals = metrics.compute_source_totals_wide(
        tables, {**OUTPUT_MEASURES, **(measure_of or {})}, energy_years
    )
    metric_columns = ["schooling_change", *(f"total_{source}" for source in SOURCES)]
    return (
        views.add_country_name(
            schooling_changes.join(totals, "country_id").filter(
                all_not_null(metric_columns)
            ),
            tables,
        )
        .select("country_id", "country", *metric_columns)
        .orderBy(desc("schooling_change"), asc_nulls_last("country"), "country_id")
    )


def energy_vs_education(
    tables: TableProvider,
    measure: str,
    year: int = REPORT_YEAR,
    grain: Grain = "cohort",
) -> DataFrame:
    """Return countries sorted by all-time total "consumption" or "production", with their schooling in `year`.

    At cohort grain the total is repeated for each cohort. Countries without cohorts in that year get null schooling.
    """
    total_column = f"total_{measure}"
    totals = views.add_country_name(metrics.energy_totals(tables, [measure]), tables)
    return (
        metrics.join_schooling(totals, tables, year, grain, "left")
        .orderBy(
            desc_nulls_first(total_column),
            asc_nulls_last("country"),
            asc_nulls_last("years_total"),
            "schooling_id",
        )
        .select("country_id", "country", total_column, "years_total")
    )


def build_correlation_pairs(
    tables: TableProvider,
    year: int = REPORT_YEAR,
    measure: str = "production",
    grain: Grain = "cohort",
) -> DataFrame:
    """Pair each country's all-time total per source with its schooling in `year`, dropping pairs with a null value."""
    pairs = metrics.join_schooling(
        metrics.compute_source_totals(tables, [measure]), tables, year, grain
    )
    return pairs.filter(all_not_null([measure, "years_total"]))


def source_education_correlation(
    tables: TableProvider,
    year: int = REPORT_YEAR,
    measure: str = "production",
    grain: Grain = "cohort",
) -> DataFrame:
    """Return all sources sorted by the correlation between countries' all-time totals and their schooling in `year`.

    At cohort grain each cohort is a separate observation, so countries with more cohorts carry more weight.
    """
    schooling_stats = compute_summary_stats(
        metrics.get_schooling_for_year(tables, year, grain), "country_id", "years_total"
    )
    totals = metrics.compute_source_totals(tables, [measure])
    summary = pooled_correlation(
        totals.join(schooling_stats, "country_id"), "source", measure
    )
    label_schema = {"source": "string", "source_label": "string"}
    correlations = fill_missing_labels(
        summary, label_schema, SOURCE_LABELS.items(), counts=["pairs"]
    )
    return correlations.orderBy(desc_nulls_first("correlation"), "source")


def compute_ranking_scores(
    tables: TableProvider, years: YearRange = RANKING_YEARS, measure: str = "production"
) -> dict[str, DataFrame]:
    """Compute mean renewables and mean schooling for countries in the `country` table, keyed by score column name."""
    scores = {
        "mean_renewables": metrics.mean_renewables(tables, years, measure),
        "mean_schooling": metrics.mean_schooling(tables, years),
    }
    return {
        name: score_df.join(tables["country"], "country_id", "left_semi")
        for name, score_df in scores.items()
    }


def renewables_education_rank(
    tables: TableProvider, years: YearRange = RANKING_YEARS, measure: str = "production"
) -> DataFrame:
    """Return countries with a non-null name, sorted by the mean of their renewables and schooling ranks, best first."""
    scores = compute_ranking_scores(tables, years, measure)
    return (
        views.add_country_name(combined_rank(scores, "country_id"), tables)
        .filter("country IS NOT NULL")
        .select("country_id", "country", *scores, "combined_rank")
        .orderBy("combined_rank", "country")
    )


def run_education_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's change in schooling from 2000 to 2010, with its energy output by source."""
    return education_variation(Dataset(spark, data_dir))


def run_consumption_vs_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries by total energy consumption, with their 2010 schooling."""
    return energy_vs_education(Dataset(spark, data_dir), "consumption")


def run_production_vs_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries by total energy production, with their 2010 schooling."""
    return energy_vs_education(Dataset(spark, data_dir), "production")


def run_source_education_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between each source's production and schooling."""
    return source_education_correlation(Dataset(spark, data_dir))


def run_renewables_education_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries by their combined renewables and schooling rank from 1980 to 2010."""
    return renewables_education_rank(Dataset(spark, data_dir))
