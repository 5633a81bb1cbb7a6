"""Energy mix, balance, top producers and trends by country, based on the latest released values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag

from joulebook.analytics.figures import (
    COUNTRY_YEAR_KEYS,
    get_latest_area_values,
    aggregate_national_totals,
)
from joulebook.functions.expressions import (
    all_not_null,
    rounded_sort_key,
    exprs,
    is_positive,
    safe_divide,
    sum_or_zero,
    sum_or_null,
)
from joulebook.functions.measures import DECADE
from joulebook.model import FOSSIL_FUELS, FUELS, RENEWABLES, source_columns
from joulebook.operators.reshape import unpivot_sources
from joulebook.sources.tables import Dataset


def compute_energy_mix(energy_feed: DataFrame) -> DataFrame:
    """Compute each fuel's share of a country's yearly consumption, including oil and without double counting."""
    columns = source_columns("consumption", sources=FUELS)
    fuel_sort_keys = (
        f"if({column} IS NULL, NULL, struct(-{rounded_sort_key(column)} AS shortfall, '{fuel}' AS fuel))"
        for fuel, column in zip(FUELS, columns)
    )
    totals_df = aggregate_national_totals(energy_feed, columns).selectExpr(
        "*",
        f"{sum_or_zero(columns)} AS total",
        f"least({', '.join(fuel_sort_keys)}).fuel AS leader",
    )
    return (
        unpivot_sources(
            totals_df, [*COUNTRY_YEAR_KEYS, "total", "leader"], ["consumption"], FUELS
        )
        .filter("consumption IS NOT NULL")
        .selectExpr(
            *COUNTRY_YEAR_KEYS,
            "source AS fuel",
            "consumption",
            f"{safe_divide('100 * consumption', 'total')} AS share_pct",
            "source = leader AS is_leading",
        )
    )


def build_energy_balance_rollup(energy_feed: DataFrame) -> DataFrame:
    """Roll up production and consumption per source by country and decade, by decade, and overall.

    Only area-years that report both measures are included, so missing values cannot bias the balance.
    """
    measures = ["production", "consumption"]
    sum_exprs = exprs(*(f"sum({measure}) AS {measure}" for measure in measures))
    latest_df = get_latest_area_values(energy_feed, source_columns(*measures))
    country_totals_df = (
        unpivot_sources(latest_df, ["country", f"{DECADE} AS decade"], measures)
        .filter(all_not_null(measures))
        .groupBy("source", "decade", "country")
        .agg(*sum_exprs)
    )
    group_keys = ["source", "decade", "country"]
    grain_expr = "element_at(array('country', 'decade', 'source'), 1 + grouping(country) + grouping(decade)) AS grain"
    return (
        country_totals_df.withColumn("name", col("country"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(*exprs(grain_expr, "count(DISTINCT name) AS countries"), *sum_exprs)
        .selectExpr(
            "grain",
            *group_keys,
            "countries",
            *measures,
            f"{safe_divide(*measures)} AS self_sufficiency",
        )
    )


def rank_top_producers(energy_feed: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` producers per source and year, including ties, with their share of total production."""
    national_df = aggregate_national_totals(energy_feed, source_columns("production"))
    producers_df = unpivot_sources(
        national_df, COUNTRY_YEAR_KEYS, ["production"]
    ).filter(is_positive("production"))
    group_keys = ["year", "source"]
    totals_df = producers_df.groupBy(*group_keys).agg(
        F.sum("production").alias("total")
    )
    # Spark applies the rank limit in each task before the shuffle, so only top-N candidates are shuffled.
    rank = F.rank().over(
        Window.partitionBy(*group_keys).orderBy(
            expr(rounded_sort_key("production")).desc()
        )
    )
    top_producers_df = producers_df.withColumn("place", rank).filter(
        col("place") <= places
    )
    return top_producers_df.join(totals_df, group_keys).selectExpr(
        *group_keys,
        "country",
        "bigint(place) AS producer_rank",
        "production",
        "100 * production / total AS share_pct",
    )


def compute_consumption_trends(energy_feed: DataFrame) -> DataFrame:
    """Compute consumption growth, five-year moving average, running total and peak year to date per country and source."""
    national_df = aggregate_national_totals(
        energy_feed, source_columns("consumption")
    ).repartition("country")
    series_window = Window.partitionBy("country", "source").orderBy(
        col("year").cast("long")
    )
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak = F.min(
        expr(f"struct(-{rounded_sort_key('consumption')} AS shortfall, year)")
    ).over(cumulative_window)
    return (
        unpivot_sources(national_df, COUNTRY_YEAR_KEYS, ["consumption"])
        .filter("consumption IS NOT NULL")
        .withColumns(
            {
                "year_before": F.max("consumption").over(
                    series_window.rangeBetween(-1, -1)
                ),
                "mean_5y": avg("consumption").over(series_window.rangeBetween(-4, 0)),
                "running_total": F.sum("consumption").over(cumulative_window),
                "peak_year": peak["year"],
            }
        )
        .selectExpr(
            "country",
            "source",
            "year",
            "consumption",
            f"{safe_divide('consumption', 'year_before')} AS growth_factor",
            "mean_5y",
            "running_total",
            "peak_year",
        )
    )


def find_renewable_crossover(energy_feed: DataFrame) -> DataFrame:
    """Find when renewable electricity first exceeded fossil electricity in each country, and whether it stayed higher."""
    renewable_cols = source_columns("electricity", sources=RENEWABLES)
    fossil_cols = source_columns("electricity", sources=FOSSIL_FUELS)
    country_window = Window.partitionBy("country")
    ordered_window = country_window.orderBy("year")
    continues_run = lag("ahead").over(ordered_window) & (
        lag("year").over(ordered_window) + 1 == col("year")
    )
    yearly_df = (
        aggregate_national_totals(energy_feed, renewable_cols + fossil_cols)
        .selectExpr(
            *COUNTRY_YEAR_KEYS,
            f"{rounded_sort_key(sum_or_null(renewable_cols))} > {rounded_sort_key(sum_or_null(fossil_cols))} AS ahead",
        )
        .filter("ahead IS NOT NULL")
        .withColumn("continues_run", continues_run)
        .withColumn(
            "run_start",
            F.max(expr("if(continues_run, NULL, year)")).over(ordered_window),
        )
        .withColumn(
            "last_behind", F.max(expr("if(ahead, NULL, year)")).over(country_window)
        )
    )
    return yearly_df.groupBy("country").agg(
        *exprs(
            "count(*) AS years_compared",
            "count_if(ahead) AS years_ahead",
            "min(year) FILTER (WHERE ahead) AS first_ahead",
            "min(year) FILTER (WHERE last_behind IS NULL OR year > last_behind) AS ahead_since",
            "max(if(ahead, bigint(year) - run_start + 1, 0)) AS longest_run",
        )
    )


def run_energy_mix_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's yearly energy mix, including oil."""
    return compute_energy_mix(Dataset(spark, data_dir)["energy_feed"])


def run_energy_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production, consumption and self-sufficiency per energy source."""
    return build_energy_balance_rollup(Dataset(spark, data_dir)["energy_feed"])


def run_top_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten producers per source and year."""
    return rank_top_producers(Dataset(spark, data_dir)["energy_feed"])


def run_consumption_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumption trends per country and source."""
    return compute_consumption_trends(Dataset(spark, data_dir)["energy_feed"])


def run_renewable_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which countries generate more renewable than fossil electricity, and since when."""
    return find_renewable_crossover(Dataset(spark, data_dir)["energy_feed"])
