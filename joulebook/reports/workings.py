"""Intermediate results of the standard reports, for tracing a reported value back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.model import (
    AMOUNT_MEASURES,
    ENERGY_YEARS,
    RANKING_YEARS,
    REPORT_YEAR,
    SCHOOLING_COLUMNS,
    START_YEAR,
)
from joulebook.operators.ranking import with_rank
from joulebook.reports import metrics, questions
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.warehouse import views

_ENERGY_AMOUNT_COLUMNS = ("production", "consumption")
_SLOT_COLUMNS = ("country_year_id", "country_id", "year", "source", "source_id")


def rank_by_score(tables: TableProvider, score_col: str, rank_col: str) -> DataFrame:
    """Rank countries by "mean_renewables" or "mean_schooling", returning every country that occupies a rank."""
    ranked_df = with_rank(
        questions.compute_ranking_scores(tables)[score_col],
        score_col,
        rank_col,
        "country_id",
    )
    return views.add_country_name(ranked_df, tables).select(
        "country_id", "country", score_col, rank_col
    )


def run_join_cohort_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schooling rows that have a matching cohort. The reports use only these rows."""
    schooling_df = views.join_cohort_columns(Dataset(spark, data_dir))
    return schooling_df.select(
        "schooling_id", "cohort_id", "country_id", "year", *SCHOOLING_COLUMNS
    )


def run_mean_schooling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean schooling per country for 2010."""
    return metrics.mean_schooling(Dataset(spark, data_dir), (REPORT_YEAR, REPORT_YEAR))


def run_mean_schooling_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean schooling per country from 1980 to 2010, averaging all rows rather than yearly means."""
    return metrics.mean_schooling(Dataset(spark, data_dir), RANKING_YEARS)


def run_join_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 and 2010 means used to compute each country's schooling gain."""
    return metrics.get_start_end_schooling(
        Dataset(spark, data_dir), START_YEAR, REPORT_YEAR
    )


def run_join_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy records that match the country table, with the country name added."""
    tables = Dataset(spark, data_dir)
    return views.add_country_name(tables["country_year"], tables).select(
        *_SLOT_COLUMNS[:3], "country"
    )


def run_join_source_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts for each source slot, as used in per-source totals. Unmatched slots have null amounts."""
    return views.get_source_facts(Dataset(spark, data_dir), AMOUNT_MEASURES).select(
        *_SLOT_COLUMNS, *AMOUNT_MEASURES
    )


def run_join_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each energy record's matched source links, deduplicated across slots, keeping the first slot's source."""
    return (
        views.get_source_facts(Dataset(spark, data_dir), [], how="inner")
        .filter("NOT repeats")
        .select(*_SLOT_COLUMNS)
    )


def run_join_bridge_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy rows for the deduplicated source links, as used in totals across all sources."""
    facts_df = views.get_source_facts(
        Dataset(spark, data_dir), _ENERGY_AMOUNT_COLUMNS, how="inner"
    )
    return facts_df.filter("NOT repeats").select(
        *_SLOT_COLUMNS, *_ENERGY_AMOUNT_COLUMNS
    )


def run_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total production and consumption per country across all sources and years."""
    return metrics.energy_totals(Dataset(spark, data_dir), _ENERGY_AMOUNT_COLUMNS)


def run_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total amounts per country and source across all years."""
    return metrics.compute_source_totals(Dataset(spark, data_dir), AMOUNT_MEASURES)


def run_source_totals_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's output by source from 1970 to 2010. Nulls explain omissions from the variation report."""
    return metrics.compute_source_totals_wide(
        Dataset(spark, data_dir), questions.OUTPUT_MEASURES, ENERGY_YEARS
    )


def run_left_join_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join production and consumption totals to the 2010 cohorts, including IDs missing from the country table."""
    tables = Dataset(spark, data_dir)
    return metrics.join_schooling(
        metrics.energy_totals(tables, _ENERGY_AMOUNT_COLUMNS),
        tables,
        REPORT_YEAR,
        how="left",
    )


def run_join_energy_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production and schooling pairs used by the correlation report, for plotting."""
    return questions.build_correlation_pairs(Dataset(spark, data_dir))


def run_pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation report at country grain, to show the effect of weighting by cohort."""
    return questions.source_education_correlation(
        Dataset(spark, data_dir), grain="country"
    ).drop("source_label")


def run_mean_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean renewable production per country from 1980 to 2010."""
    return metrics.mean_renewables(Dataset(spark, data_dir), RANKING_YEARS)


def run_rank_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by mean renewable production."""
    return rank_by_score(Dataset(spark, data_dir), "mean_renewables", "renewables_rank")


def run_rank_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by mean schooling. Countries whose values are all null rank first."""
    return rank_by_score(Dataset(spark, data_dir), "mean_schooling", "schooling_rank")


def run_join_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the renewables and schooling ranks on country name. These are the inputs to the combined rank."""
    renewables_df = run_rank_renewables(spark, data_dir).select(
        "country", "renewables_rank"
    )
    return renewables_df.join(
        run_rank_schooling(spark, data_dir).select("country", "schooling_rank"),
        "country",
    )
