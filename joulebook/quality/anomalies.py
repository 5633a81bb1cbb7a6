"""Anomaly detection for feed values that load successfully but are likely to be wrong."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from joulebook.analytics.figures import AREA_YEAR_KEYS, get_latest_area_values
from joulebook.functions.expressions import (
    all_not_null,
    exprs,
    number,
    quoted,
    safe_divide,
    sum_or_zero,
    string_array_literal,
)
from joulebook.functions.measures import HAS_COUNTRY_YEAR
from joulebook.functions.statistics import sorted_median
from joulebook.model import (
    ATTAINMENT_COLUMNS,
    SCHOOLING_COLUMNS,
    SOURCES,
    source_columns,
)
from joulebook.operators.latest import get_latest_values
from joulebook.operators.reshape import stack, unpivot_sources
from joulebook.sources.tables import Dataset

# Maps each amount measure in the energy feed to the suffix of its year-over-year change column.
CHANGE_SUFFIXES = {"consumption": "cons_change_twh", "production": "prod_change_twh"}


class ValidationRule(NamedTuple):
    """A row-level check on the education feed, applied only where all of its columns are non-null."""

    columns: tuple[str, ...]
    fails: str


_PERCENTAGE_COLUMNS = tuple(ATTAINMENT_COLUMNS.values())
EDUCATION_RULES = {
    "pct_range": ValidationRule(
        _PERCENTAGE_COLUMNS,
        f"least({', '.join(_PERCENTAGE_COLUMNS)}) < 0 OR greatest({', '.join(_PERCENTAGE_COLUMNS)}) > 100",
    ),
    "pct_sum": ValidationRule(
        ("lu", "lp", "ls", "lh"), "abs(round(lu + lp + ls + lh - 100, 6)) > 0.5D"
    ),
    "completed": ValidationRule(
        ("lp", "lpc", "ls", "lsc", "lh", "lhc"),
        "round(greatest(lpc - lp, lsc - ls, lhc - lh), 6) > 0",
    ),
    "years_sum": ValidationRule(
        tuple(SCHOOLING_COLUMNS.values()),
        "abs(round(yr_sch_pri + yr_sch_sec + yr_sch_ter - yr_sch, 6)) > 0.05D",
    ),
}


def find_reporting_gaps(energy_feed: DataFrame) -> DataFrame:
    """Return each gap between two reported years in a country's consumption series for a source.

    `blank_years` counts the years in the gap for which the country has rows, but with null consumption.
    """
    yearly_df = (
        energy_feed.filter(HAS_COUNTRY_YEAR)
        .groupBy("country", "year")
        .agg(
            *exprs(
                *(
                    f"count({source}_consumption) > 0 AS {source}_reported"
                    for source in SOURCES
                )
            )
        )
        .withColumn(
            "year_no", row_number().over(Window.partitionBy("country").orderBy("year"))
        )
    )
    preceding_window = "OVER (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    previous_report_exprs = (
        f"last(if({source}_reported, struct(year, year_no), NULL), true) {preceding_window} AS {source}_previous"
        for source in SOURCES
    )
    return (
        unpivot_sources(
            yearly_df.selectExpr("*", *previous_report_exprs),
            ["country", "year", "year_no"],
            ["reported", "previous"],
        )
        .filter("reported AND bigint(year) - previous.year > 1")
        .selectExpr(
            "country",
            "source",
            "previous.year + 1 AS gap_start",
            "year - 1 AS gap_end",
            "bigint(year) - previous.year - 1 AS gap_years",
            "bigint(year_no - previous.year_no - 1) AS blank_years",
        )
    )


def find_annual_change_mismatches(
    energy_feed: DataFrame, tolerance: float = 0.0015
) -> DataFrame:
    """Return reported annual changes that differ from the computed ones. The tolerance covers three-decimal rounding."""
    latest_df = get_latest_area_values(
        energy_feed, source_columns(*CHANGE_SUFFIXES, *CHANGE_SUFFIXES.values())
    )
    area_window = "OVER (PARTITION BY country, area ORDER BY year)"
    deltas_df = latest_df.selectExpr(
        "*",
        f"bigint(year) - lag(year) {area_window} AS years_on",
        *(
            f"{column} - lag({column}) {area_window} AS {column}_step"
            for column in source_columns(*CHANGE_SUFFIXES)
        ),
    )
    change_exprs = (
        [quoted([source, measure]), f"{source}_{suffix}", f"{source}_{measure}_step"]
        for source in SOURCES
        for measure, suffix in CHANGE_SUFFIXES.items()
    )
    return (
        stack(
            deltas_df.filter("years_on = 1"),
            AREA_YEAR_KEYS,
            ["source", "measure", "reported", "computed"],
            change_exprs,
        )
        # Rounding is slow, so first filter out pairs that are too close to become a mismatch once rounded.
        .filter(f"abs(reported - computed) > {number(tolerance - 2e-6)}")
        .selectExpr(
            *AREA_YEAR_KEYS,
            "source",
            "measure",
            "round(reported, 6) AS reported_change",
            "round(computed, 6) AS computed_change",
        )
        .filter(F.expr("round(abs(reported_change - computed_change), 6)") > tolerance)
    )


def check_education_consistency(education_feed: DataFrame) -> DataFrame:
    """Return the tested and failed row counts for each country and rule with at least one failure."""
    count_exprs = []
    for name, rule in EDUCATION_RULES.items():
        count_exprs.append(f"count_if({all_not_null(rule.columns)}) AS {name}_tested")
        count_exprs.append(
            f"count_if({all_not_null(rule.columns)} AND ({rule.fails})) AS {name}_failed"
        )
    counts_df = education_feed.groupBy("country").agg(*exprs(*count_exprs))
    rule_exprs = (
        [quoted([name]), f"{name}_tested", f"{name}_failed"] for name in EDUCATION_RULES
    )
    return stack(
        counts_df, ["country"], ["rule_name", "rows_tested", "rows_failed"], rule_exprs
    ).filter("rows_failed > 0")


def find_consumption_outliers(
    energy_feed: DataFrame, reach: int = 2, factor: float = 10.0
) -> DataFrame:
    """Return consumption values that are negative or over `factor` times off the rolling median (+/- `reach` years)."""
    columns = source_columns("consumption")
    yearly_df = get_latest_area_values(energy_feed, columns).selectExpr(
        *AREA_YEAR_KEYS, f"array({', '.join(columns)}) AS amounts"
    )
    area_window = "OVER (PARTITION BY country, area ORDER BY year)"
    neighbour_exprs = {
        f"near_{offset + reach}": f"if(abs(lag(bigint(year), {offset}) {area_window} - year) <= {reach}, "
        f"lag(amounts, {offset}) {area_window}, NULL)"
        for offset in range(-reach, reach + 1)
        if offset
    }
    window_values = ", ".join(
        ["consumption", *(f"{name}[source_no]" for name in neighbour_exprs)]
    )
    ratio_to_median = F.expr(
        "if(local_median > 0, round(consumption / local_median, 6), NULL)"
    )
    reason = when(col("consumption") < 0, "negative").when(
        ratio_to_median > factor, "high"
    )
    return (
        yearly_df.withColumns(
            {name: F.expr(expr) for name, expr in neighbour_exprs.items()}
        )
        .selectExpr("*", "posexplode(amounts) AS (source_no, consumption)")
        # Most values are close to all their neighbours, so filter them out before computing the median.
        .filter(
            f"consumption IS NOT NULL AND greatest({window_values}) > {number(factor)} * least({window_values})"
        )
        .withColumn(
            "nearby", F.expr(f"sort_array(array_compact(array({window_values})))")
        )
        .selectExpr(
            *AREA_YEAR_KEYS,
            f"{string_array_literal(SOURCES)}[source_no] AS source",
            "consumption",
            f"if(size(nearby) >= 3, {sorted_median('nearby')}, NULL) AS local_median",
        )
        .withColumn("reason", reason.when(ratio_to_median < 1 / factor, "low"))
        .filter("reason IS NOT NULL")
    )


def measure_revision_inflation(
    energy_feed: DataFrame, measure: str = "consumption"
) -> DataFrame:
    """Compute how much the standard reports would overstate the total of each country with duplicate or revised rows.

    Loads do not deduplicate, so `loaded_total` sums every row. `current_total` sums only each value's latest release.
    """
    columns = source_columns(measure)
    all_version_aggs = [
        "count(*) AS versions",
        f"sum({sum_or_zero(columns)}) AS loaded",
    ]
    yearly_df = get_latest_values(
        energy_feed.filter(HAS_COUNTRY_YEAR),
        AREA_YEAR_KEYS,
        columns,
        "released_at",
        *all_version_aggs,
    )
    total_exprs = exprs(
        "sum(versions - 1) AS surplus_rows",
        "sum(loaded) AS loaded_total",
        f"sum({sum_or_zero(columns)}) AS current_total",
    )
    overstated_pct = F.expr(
        safe_divide("100 * (loaded_total - current_total)", "current_total")
    )
    return (
        yearly_df.groupBy("country")
        .agg(*total_exprs)
        .filter("surplus_rows > 0")
        .withColumn("overstated_pct", overstated_pct)
    )


def run_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the energy feed's consumption series."""
    return find_reporting_gaps(Dataset(spark, data_dir)["energy_feed"])


def run_annual_change_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the energy feed's annual changes, which the loader copies without validation."""
    return find_annual_change_mismatches(Dataset(spark, data_dir)["energy_feed"])


def run_education_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the education feed rows with inconsistent percentages or years of schooling."""
    return check_education_consistency(Dataset(spark, data_dir)["education_feed"])


def run_consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the energy feed's consumption values that likely have the wrong sign or unit."""
    return find_consumption_outliers(Dataset(spark, data_dir)["energy_feed"])


def run_revision_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries whose total consumption would be inflated by loading every revision in the energy feed."""
    return measure_revision_inflation(Dataset(spark, data_dir)["energy_feed"])
