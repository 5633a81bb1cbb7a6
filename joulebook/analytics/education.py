"""Schooling metrics from the education feed: population-weighted, and by sex, region, birth cohort and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead

from joulebook.analytics.figures import (
    AREA_YEAR_KEYS,
    COUNTRY_YEAR_KEYS,
    compute_yearly_schooling,
)
from joulebook.functions.expressions import all_not_null, exprs, round_for_comparison
from joulebook.operators.latest import get_max_row_per_key
from joulebook.sources.tables import Dataset

# Maps each attainment level to the feed column holding the percentage of people with it as their highest level.
EDUCATION_LEVEL_COLUMNS = {
    "none": "lu",
    "primary": "lp",
    "secondary": "ls",
    "tertiary": "lh",
}
ADULT_AGE_FILTER = "agefrom = 15 AND ageto = 999"
_VALID_COHORT_FILTER = (
    f"{all_not_null(['country', 'year', 'agefrom', 'ageto', 'yr_sch'])} AND pop > 0"
)


def _weighted_schooling_expr(condition: str = "true") -> str:
    return f"sum(yr_sch * pop) FILTER (WHERE {condition}) / sum(pop) FILTER (WHERE {condition})"


def compute_weighted_schooling(education_feed: DataFrame) -> DataFrame:
    """Compute population-weighted mean years of schooling per country and year, without double counting.

    Where cohorts overlap, the most granular are used: per-sex rows replace the combined row when both sexes are
    present, and any age band that contains another is dropped.
    """
    cohorts_df = get_max_row_per_key(
        education_feed.filter(f"{_VALID_COHORT_FILTER} AND sex IN ('F', 'M', 'MF')"),
        [*AREA_YEAR_KEYS, "sex", "agefrom", "ageto"],
        ["released_at", "pop", "yr_sch"],
    )
    area_window = Window.partitionBy(*AREA_YEAR_KEYS)
    has_both_sexes = F.max(col("sex") == "F").over(area_window) & F.max(
        col("sex") == "M"
    ).over(area_window)
    # Preceding bands have agefrom >= the current band's, so it contains any of them with ageto <= its own.
    preceding_bands_window = (
        Window.partitionBy(*AREA_YEAR_KEYS, "sex")
        .orderBy(desc("agefrom"), "ageto")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    granular_cohorts_df = (
        cohorts_df.withColumn("has_both_sexes", has_both_sexes)
        .filter("sex != 'MF' OR NOT has_both_sexes")
        .withColumn("earliest_end", F.min("ageto").over(preceding_bands_window))
        .filter("earliest_end IS NULL OR earliest_end > ageto")
    )
    return granular_cohorts_df.groupBy(*COUNTRY_YEAR_KEYS).agg(
        *exprs(
            "count(*) AS cohorts",
            "sum(pop) AS pop_thousands",
            f"{_weighted_schooling_expr()} AS weighted_years",
            "avg(yr_sch) AS unweighted_years",
        )
    )


def compute_schooling_gender_gap(education_feed: DataFrame) -> DataFrame:
    """Compute male minus female schooling per country, age band and year, and its change since the previous survey."""
    band_keys = ["country", "agefrom", "ageto"]
    female_expr = _weighted_schooling_expr("sex = 'F'")
    male_expr = _weighted_schooling_expr("sex = 'M'")
    gaps_df = (
        education_feed.filter(f"{_VALID_COHORT_FILTER} AND sex IN ('F', 'M')")
        .groupBy(*band_keys, "year")
        .agg(*exprs(f"{female_expr} AS female_years", f"{male_expr} AS male_years"))
        .filter(all_not_null(["female_years", "male_years"]))
        .selectExpr(
            "*",
            f"{round_for_comparison('male_years - female_years')} AS gap",
            "if(male_years > 0, female_years / male_years, NULL) AS parity",
        )
    )
    band_window = Window.partitionBy(*band_keys).orderBy("year")
    return gaps_df.withColumns(
        {
            "previous_year": lag("year").over(band_window),
            "previous_gap": lag("gap").over(band_window),
        }
    ).selectExpr(
        *gaps_df.columns,
        "previous_year",
        f"{round_for_comparison('gap - previous_gap')} AS gap_change",
    )


def build_attainment_cube(education_feed: DataFrame) -> DataFrame:
    """Build a cube of yearly adult population per attainment level by world region and sex, with all subtotals."""
    not_null_filter = all_not_null(
        ["country", "year", *EDUCATION_LEVEL_COLUMNS.values()]
    )
    adults_df = get_max_row_per_key(
        education_feed.filter(
            f"{ADULT_AGE_FILTER} AND sex IN ('F', 'M') AND pop > 0 AND {not_null_filter}"
        ),
        [*AREA_YEAR_KEYS, "sex"],
        ["released_at", "pop", *EDUCATION_LEVEL_COLUMNS.values(), "world_region"],
    )
    population_exprs = {"people": "pop * 1000"} | {
        f"people_{level}": f"pop * 10 * {pct_col}"
        for level, pct_col in EDUCATION_LEVEL_COLUMNS.items()
    }
    grain_expr = """
        CASE grouping(world_region) * 2 + grouping(sex)
            WHEN 0 THEN 'region_sex' WHEN 1 THEN 'region' WHEN 2 THEN 'sex' ELSE 'all'
        END AS grain"""
    group_keys = ["year", "world_region", "sex"]
    return (
        adults_df.groupingSets(
            [group_keys, ["year", "world_region"], ["year", "sex"], ["year"]],
            *group_keys,
        )
        .agg(
            *exprs(
                grain_expr,
                *(f"sum({expr}) AS {name}" for name, expr in population_exprs.items()),
            )
        )
        .select("year", "grain", "world_region", "sex", *population_exprs)
    )


def compute_birth_cohort_progress(
    education_feed: DataFrame, span: int = 10
) -> DataFrame:
    """Compute the schooling gained by each `span`-year birth cohort over the following `span` years."""
    group_keys = ["country", "sex", "year", "agefrom"]
    cohorts_df = (
        education_feed.filter(
            f"{_VALID_COHORT_FILTER} AND sex IS NOT NULL AND bigint(ageto) - agefrom = {span - 1:d}"
        )
        .groupBy(*group_keys)
        .agg(F.expr(f"{_weighted_schooling_expr()} AS years_before"))
    )
    follow_up_window = (
        Window.partitionBy("country", "sex", "born_from")
        .orderBy(col("year").cast("long"))
        .rangeBetween(span, span)
    )
    return (
        cohorts_df.selectExpr(
            *group_keys, f"year - agefrom - {span - 1:d} AS born_from", "years_before"
        )
        .withColumn("years_after", F.max("years_before").over(follow_up_window))
        .filter("years_after IS NOT NULL")
        .withColumn(
            "years_gained", F.expr(round_for_comparison("years_after - years_before"))
        )
    )


def interpolate_yearly_schooling(education_feed: DataFrame) -> DataFrame:
    """Linearly interpolate each country's schooling for every year from its first survey to its last."""
    country_window = Window.partitionBy("country").orderBy("year")
    segments_df = compute_yearly_schooling(education_feed).select(
        "country",
        col("year").alias("start"),
        "schooling",
        lead("year").over(country_window).alias("stop"),
        (lead("schooling").over(country_window) - col("schooling")).alias("rise"),
    )
    return segments_df.selectExpr(
        "*", "explode(sequence(start, coalesce(stop - 1, start))) AS year"
    ).selectExpr(
        *COUNTRY_YEAR_KEYS,
        "schooling + coalesce(rise * (year - start) / (stop - start), 0) AS mean_schooling",
        "year = start AS is_surveyed",
    )


def run_weighted_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report population-weighted mean years of schooling per country and year."""
    return compute_weighted_schooling(Dataset(spark, data_dir)["education_feed"])


def run_schooling_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gender gap in schooling and its change over time."""
    return compute_schooling_gender_gap(Dataset(spark, data_dir)["education_feed"])


def run_attainment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of adults at each level of educational attainment."""
    return build_attainment_cube(Dataset(spark, data_dir)["education_feed"])


def run_birth_cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schooling gains within birth cohorts, separating adult education from generational turnover."""
    return compute_birth_cohort_progress(Dataset(spark, data_dir)["education_feed"])


def run_schooling_yearly_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schooling interpolated to the yearly grain of the energy data."""
    return interpolate_yearly_schooling(Dataset(spark, data_dir)["education_feed"])
