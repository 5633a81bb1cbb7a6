"""Follow-up warehouse reports at country grain, with every country weighted equally."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.expressions import all_not_null, exprs, quoted
from joulebook.functions.measures import YearRange
from joulebook.functions.statistics import pearson_corr
from joulebook.model import (
    AMOUNT_MEASURES,
    ATTAINMENT_COLUMNS,
    ENERGY_YEARS,
    REPORT_YEAR,
    SOURCES,
    START_YEAR,
)
from joulebook.operators.ranking import with_rank
from joulebook.operators.reshape import stack, fill_missing_labels
from joulebook.reports import metrics
from joulebook.reports.questions import SCHOOLING_CHANGES
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.warehouse import views

MATRIX_INDICATORS = ("years_total", *ATTAINMENT_COLUMNS)


def education_growth_percent(
    tables: TableProvider,
    start: int = START_YEAR,
    end: int = REPORT_YEAR,
    energy_years: YearRange = ENERGY_YEARS,
) -> DataFrame:
    """Rank countries by percentage growth in mean schooling, including energy totals where available."""
    growth = (
        views.add_country_name(
            metrics.get_start_end_schooling(tables, start, end), tables
        )
        .filter("start_mean > 0")
        .selectExpr(
            "country_id",
            "country",
            "start_mean",
            "end_mean",
            f"{SCHOOLING_CHANGES['percent']} AS growth_pct",
        )
    )
    totals = metrics.energy_totals(tables, ["production", "consumption"], energy_years)
    return with_rank(growth, "growth_pct", "growth_rank", "country_id").join(
        totals, "country_id", "left"
    )


def consumption_per_school_year(
    tables: TableProvider, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank countries by the ratio of total consumption to mean years of schooling. Null ratios get a null rank."""
    totals = views.add_country_name(
        metrics.energy_totals(tables, ["consumption"], how="left"), tables
    )
    ratios = totals.join(
        metrics.mean_schooling(tables, (year, year)), "country_id", "left"
    ).selectExpr(
        "country_id",
        "country",
        "total_consumption",
        "mean_schooling",
        "if(mean_schooling > 0, total_consumption / mean_schooling, NULL) AS per_school_year",
    )
    flagged = ratios.selectExpr("*", "per_school_year IS NOT NULL AS has_ratio")
    ranked = with_rank(
        flagged, "per_school_year", "place", "country_id", by=["has_ratio"]
    )
    return ranked.selectExpr(
        *ratios.columns, "if(has_ratio, place, NULL) AS ratio_rank"
    )


def attainment_correlation_matrix(
    tables: TableProvider, year: int = REPORT_YEAR
) -> DataFrame:
    """Correlate each source's all-time measure totals with each education indicator across countries."""
    schooling = metrics.mean_schooling(tables, (year, year)).withColumnRenamed(
        "mean_schooling", "years_total"
    )
    attainment = (
        views.join_cohort_columns(tables, "attainment", (year, year))
        .groupBy("country_id")
        .agg(*exprs(*(f"avg({name}) AS {name}" for name in ATTAINMENT_COLUMNS)))
    )
    indicators = schooling.join(attainment, "country_id", "full")
    # Join in wide format and unpivot afterwards, so the expanded rows feed directly into the partial aggregate.
    joined = metrics.compute_source_totals(tables, AMOUNT_MEASURES).join(
        indicators, "country_id"
    )
    by_measure = stack(
        joined,
        ["*"],
        ["measure", "x"],
        ([quoted([name]), name] for name in AMOUNT_MEASURES),
    )
    pairs = stack(
        by_measure,
        ["*"],
        ["indicator", "y"],
        ([quoted([name]), name] for name in MATRIX_INDICATORS),
    )
    label_schema = dict.fromkeys(["source", "measure", "indicator"], "string")
    summary = (
        pairs.filter(all_not_null(["x", "y"]))
        .groupBy(*label_schema)
        .agg(
            *exprs("count(*) AS countries", f"{pearson_corr('x', 'y')} AS correlation")
        )
    )
    return fill_missing_labels(
        summary,
        label_schema,
        product(SOURCES, AMOUNT_MEASURES, MATRIX_INDICATORS),
        ["countries"],
    )


def run_education_growth_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by percentage growth in schooling from 2000 to 2010."""
    return education_growth_percent(Dataset(spark, data_dir))


def run_consumption_per_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by energy consumption relative to mean years of schooling."""
    return consumption_per_school_year(Dataset(spark, data_dir))


def run_attainment_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of energy measures and 2010 education indicators."""
    return attainment_correlation_matrix(Dataset(spark, data_dir))
