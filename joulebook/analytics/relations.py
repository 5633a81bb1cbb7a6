"""Energy versus schooling over time: a joined panel, correlations and median consumption by schooling level."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    lit,
    ln,
    struct,
    try_subtract,
)

from joulebook.analytics.figures import (
    COUNTRY_YEAR_KEYS,
    filter_to_education_years,
    aggregate_national_totals,
    compute_per_capita_consumption,
    compute_yearly_schooling,
)
from joulebook.functions.expressions import (
    rounded_sort_key,
    exprs,
    is_positive,
    round_for_comparison,
    sum_or_null,
)
from joulebook.functions.statistics import pearson_corr
from joulebook.model import RENEWABLES, SOURCES, source_columns
from joulebook.operators.joins import as_of_join
from joulebook.operators.ranking import median_from_positions_expr, with_positions
from joulebook.operators.reshape import unpivot_sources, fill_missing_labels
from joulebook.sources.scratch import write_and_read_back, new_scratch_path
from joulebook.sources.tables import Dataset

LAG_YEARS = range(-20, 21, 5)


def build_country_year_panel(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Join each country's yearly consumption to the latest schooling value as of that year."""
    renewable_cols = source_columns("consumption", sources=RENEWABLES)
    consumption_df = aggregate_national_totals(
        energy_feed, [*renewable_cols, "fossil_fuel_consumption", "nuclear_consumption"]
    ).selectExpr(
        *COUNTRY_YEAR_KEYS,
        "fossil_fuel_consumption AS fossil_consumption",
        f"{sum_or_null(renewable_cols)} AS renewable_consumption",
        "nuclear_consumption",
    )
    schooling_df = compute_yearly_schooling(education_feed).withColumnRenamed(
        "schooling", "mean_schooling"
    )
    return as_of_join(
        consumption_df, schooling_df, ["country"], "year", found_at="survey_year"
    )


def correlate_renewable_growth_with_schooling_gain(
    energy_feed: DataFrame, education_feed: DataFrame, span: int = 10
) -> DataFrame:
    """Correlate countries' log growth in renewables with their schooling gain over `span` years, per start year."""
    columns = source_columns("production", sources=RENEWABLES)
    end_year_window = (
        Window.partitionBy("country")
        .orderBy(col("year").cast("long"))
        .rangeBetween(span, span)
    )
    changes_df = (
        aggregate_national_totals(
            filter_to_education_years(energy_feed, education_feed), columns
        )
        .selectExpr(*COUNTRY_YEAR_KEYS, f"{sum_or_null(columns)} AS renewables")
        .filter("renewables > 0")
        .join(compute_yearly_schooling(education_feed), COUNTRY_YEAR_KEYS)
        .withColumn(
            "later", first(struct("renewables", "schooling")).over(end_year_window)
        )
        .filter("later IS NOT NULL")
        .selectExpr(
            "year AS start_year",
            f"{round_for_comparison('ln(later.renewables / renewables)')} AS growth",
            f"{round_for_comparison('later.schooling - schooling')} AS gain",
        )
    )
    return changes_df.groupBy("start_year").agg(
        *exprs(
            "count(*) AS countries",
            "avg(growth) AS mean_growth",
            "avg(gain) AS mean_gain",
            f"{pearson_corr('growth', 'gain')} AS correlation",
        )
    )


def compute_source_rank_correlation(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Compute Spearman's correlation of production with schooling per source and year, which is robust to outliers."""
    national_df = aggregate_national_totals(
        filter_to_education_years(energy_feed, education_feed),
        source_columns("production"),
    )
    joined_df = national_df.join(
        compute_yearly_schooling(education_feed), COUNTRY_YEAR_KEYS
    )
    ranks_df = unpivot_sources(
        joined_df, [*COUNTRY_YEAR_KEYS, "schooling"], ["production"]
    ).filter("production IS NOT NULL")
    group_keys = ["year", "source"]
    columns = ranks_df.columns
    for name in ("production", "schooling"):
        positions_df = with_positions(
            ranks_df, rounded_sort_key(name), "country", group_keys
        )
        ranks_df = positions_df.withColumn(
            name, expr("rows_below + (ties + 1) / 2")
        ).select(*columns)
    return ranks_df.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS countries",
            f"{pearson_corr('production', 'schooling')} AS rank_correlation",
        )
    )


def compute_lagged_correlation(
    energy_feed: DataFrame, education_feed: DataFrame, lags: Sequence[int] = LAG_YEARS
) -> DataFrame:
    """Correlate schooling with log per-capita consumption `lag_years` earlier. A positive lag means energy leads."""
    shifted_df = (
        compute_yearly_schooling(education_feed)
        .withColumn("lag_years", explode(lit(list(lags))))
        .withColumn("year", try_subtract("year", "lag_years"))
    )
    joined_df = shifted_df.join(
        compute_per_capita_consumption(energy_feed), COUNTRY_YEAR_KEYS
    )
    summary_df = (
        unpivot_sources(joined_df, ["lag_years", "schooling"], ["kwh"])
        .filter(is_positive("kwh"))
        .withColumn("log_kwh", ln("kwh"))
        .groupBy("source", "lag_years")
        .agg(
            *exprs(
                "count(*) AS pairs",
                f"{pearson_corr('log_kwh', 'schooling')} AS correlation",
            )
        )
    )
    return fill_missing_labels(
        summary_df,
        {"source": "string", "lag_years": "int"},
        product(SOURCES, lags),
        ["pairs"],
    )


def compute_energy_use_by_schooling_level(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Compute median per-capita consumption by source, year and schooling quintile, where quintile 1 is the lowest."""
    positions_df = with_positions(
        compute_yearly_schooling(education_feed),
        rounded_sort_key("schooling"),
        "country",
        ["year"],
    )
    quintiles_df = positions_df.selectExpr(
        *COUNTRY_YEAR_KEYS,
        "schooling",
        "int(1 + 5 * rows_below DIV group_size) AS quintile",
    )
    joined_df = quintiles_df.join(
        compute_per_capita_consumption(
            filter_to_education_years(energy_feed, quintiles_df)
        ),
        COUNTRY_YEAR_KEYS,
    )
    per_capita_df = unpivot_sources(joined_df, quintiles_df.columns, ["kwh"]).filter(
        "kwh IS NOT NULL"
    )
    group_keys = ["year", "quintile", "source"]
    agg_exprs = [
        "count(*) AS countries",
        f"{median_from_positions_expr('kwh')} AS median_kwh",
        "avg(schooling) AS mean_schooling",
    ]
    return (
        with_positions(per_capita_df, "kwh", "country", group_keys)
        .groupBy(*group_keys)
        .agg(*exprs(*agg_exprs))
    )


def run_country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country-year panel of both feeds to a table for further analysis."""
    return write_and_read_back(
        build_country_year_panel(*Dataset(spark, data_dir).feeds()),
        new_scratch_path(spark, "panel"),
    )


def run_renewable_growth_vs_schooling_gain(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report the correlation between growth in renewables and gains in schooling."""
    return correlate_renewable_growth_with_schooling_gain(
        *Dataset(spark, data_dir).feeds()
    )


def run_source_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rank correlation between each source's production and schooling."""
    return compute_source_rank_correlation(*Dataset(spark, data_dir).feeds())


def run_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lagged correlations showing whether energy consumption leads or lags schooling."""
    return compute_lagged_correlation(*Dataset(spark, data_dir).feeds())


def run_energy_use_by_schooling_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median per-capita energy consumption by schooling quintile."""
    return compute_energy_use_by_schooling_level(*Dataset(spark, data_dir).feeds())
