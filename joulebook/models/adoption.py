"""Difference-in-differences event study of the effect of renewable energy adoption on schooling.

Adoption is staggered. Following Callaway and Sant'Anna (2021), treated countries are compared only with
not-yet-treated or never-treated countries, never with each other. Effects are estimated between consecutive
education observations and then accumulated, following Bellégo, Benatia and Dortet-Bernadet (2023), so countries
with gaps in their time series are included.

The estimates are causal only under parallel trends: without adoption, schooling would have grown as in the
control countries. The pre-adoption rows test this assumption, and their effects should be near zero.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    first,
    floor,
    lit,
    struct,
)

from joulebook.analytics.figures import (
    COUNTRY_YEAR_KEYS,
    aggregate_national_totals,
    compute_yearly_schooling,
)
from joulebook.functions.expressions import any_not_null, exprs, number
from joulebook.model import FOSSIL_FUELS, FUELS, RENEWABLES, source_columns
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset

# Event window, in intervals between education observations. Adoption occurs in step 0.
EVENT_STEPS = range(-3, 4)


def find_adoption_years(
    energy_feed: DataFrame, min_share: float = 0.2, min_consecutive: int = 3
) -> DataFrame:
    """Return each country's `adoption_year`, or null if it has not adopted renewables.

    This is the first of `min_consecutive` consecutive reports in which renewables reach `min_share` of consumption.
    Countries that qualify from their first report have no pre-treatment period and are excluded.
    """
    renewable_cols, fossil_cols, fuel_cols = (
        source_columns("consumption", sources=s)
        for s in (RENEWABLES, FOSSIL_FUELS, FUELS)
    )
    lookahead_window = (
        Window.partitionBy("country")
        .orderBy("year")
        .rowsBetween(0, min_consecutive - 1)
    )
    return (
        aggregate_national_totals(energy_feed, fuel_cols)
        .filter(f"{any_not_null(renewable_cols)} AND {any_not_null(fossil_cols)}")
        .selectExpr(
            *COUNTRY_YEAR_KEYS,
            f"try_divide({_positive_sum(renewable_cols)}, {_positive_sum(fuel_cols)}) AS share",
        )
        .filter("share IS NOT NULL")
        .withColumn(
            "turns",
            count_if(col("share") >= min_share).over(lookahead_window)
            == min_consecutive,
        )
        .groupBy("country")
        .agg(
            *exprs(
                "min(year) FILTER (WHERE turns) AS adoption_year",
                "min(year) AS first_year",
            )
        )
        .filter("adoption_year IS NULL OR adoption_year > first_year")
        .drop("first_year")
    )


def compute_schooling_gains(
    adoptions: DataFrame, education_feed: DataFrame, interval: int, band_years: float
) -> DataFrame:
    """Compute each country's schooling `gain` over the `interval` years ending in `year`.

    `step` is the event time in intervals: 0 contains the adoption year, and null means never treated. `band`
    stratifies countries by their first observed schooling, which must predate adoption.
    """
    country_window = Window.partitionBy("country").orderBy(col("year").cast("long"))
    return (
        compute_yearly_schooling(education_feed)
        .join(adoptions, "country")
        .withColumn(
            "earlier",
            F.max("schooling").over(country_window.rangeBetween(-interval, -interval)),
        )
        .withColumn("first", first(struct("year", "schooling")).over(country_window))
        .filter(
            "earlier IS NOT NULL AND (adoption_year IS NULL OR first.year < adoption_year)"
        )
        .select(
            *COUNTRY_YEAR_KEYS,
            floor(col("first.schooling") / band_years).alias("band"),
            floor((col("year") - col("adoption_year")) / interval)
            .cast("int")
            .alias("step"),
            (col("schooling") - col("earlier")).alias("gain"),
        )
    )


def estimate_renewable_adoption_effect(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    min_share: float = 0.2,
    interval: int = 5,
    steps: range = EVENT_STEPS,
    band_years: float = 3.0,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the adoption `effect` in years of schooling by `years_from_baseline`, with confidence intervals.

    The baseline is a country's last education year before adoption. `adopters` and `comparisons` count the
    treated and control countries in each row's last accumulated step. Standard errors are clustered by country.
    """
    gains = checkpoint_rows(
        compute_schooling_gains(
            find_adoption_years(energy_feed, min_share),
            education_feed,
            interval,
            band_years,
        )
    )
    margin = f"{number(NormalDist().inv_cdf((1 + confidence) / 2))} * std_error"
    return (
        _accumulate_step_effects(_compute_effect_contributions(gains, steps), steps)
        .selectExpr(
            f"steps * {interval:d} AS years_from_baseline",
            "if(steps < 0, 'before', 'after') AS phase",
            "adopters",
            "comparisons",
            "effect",
            "std_error",
            f"effect - {margin} AS ci_low",
            f"effect + {margin} AS ci_high",
        )
        .orderBy("years_from_baseline")
    )


def _positive_sum(columns: list[str]) -> str:
    return " + ".join(f"greatest({name}, 0)" for name in columns)


def _compute_effect_contributions(gains: DataFrame, steps: range) -> DataFrame:
    """Compute each gain's contribution to the `effect` and `error` of each `studied` step.

    The controls for a step's adopters are countries in the same year and band that are still untreated and
    that adopt later or never.
    """
    samples = (
        gains.withColumn("studied", explode(lit(list(steps))))
        .filter("step IS NULL OR step = studied OR step < least(studied, 0)")
        .withColumn("adopts", expr("step <=> studied"))
    )
    stratum_keys = ["studied", "year", "band"]
    stratum_stats = (
        samples.groupBy(*stratum_keys)
        .agg(
            *exprs(
                "count_if(adopts) AS adopters",
                "count_if(NOT adopts) AS comparisons",
                "avg(gain) FILTER (WHERE adopts) AS adopter_gain",
                "avg(gain) FILTER (WHERE NOT adopts) AS usual_gain",
            )
        )
        .filter("adopters > 0 AND comparisons > 0")
        .selectExpr(
            "*",
            "sum(adopters) OVER (PARTITION BY studied) AS all_adopters",
            "sum(adopters * (adopter_gain - usual_gain)) OVER (PARTITION BY studied) AS all_excess",
        )
    )
    influence_expr = "if(adopts, gain - usual_gain - all_excess / all_adopters, (usual_gain - gain) * adopters / comparisons)"
    return samples.join(broadcast(stratum_stats), stratum_keys).selectExpr(
        "*",
        "if(adopts, gain - usual_gain, 0) / all_adopters AS effect",
        f"{influence_expr} / all_adopters AS error",
    )


def _accumulate_step_effects(contributions: DataFrame, steps: range) -> DataFrame:
    """Compute cumulative effects in both directions from the baseline, stopping at the first missing step."""
    horizons_expr = (
        f"explode(sequence(studied, if(studied < 0, {steps[0]}, {steps[-1]})))"
    )
    country_effects = (
        contributions.withColumn("reach", expr(horizons_expr))
        .groupBy("reach", "country")
        .agg(
            *exprs(
                "sum(effect) AS effect",
                "sum(error) AS error",
                "any(adopts AND studied = reach) AS adopts",
                "any(NOT adopts AND studied = reach) AS compares",
                "bit_or(shiftleft(1L, abs(reach - studied))) AS steps_seen",
            )
        )
    )
    agg_exprs = exprs(
        "if(reach < 0, reach, reach + 1) AS steps",
        "bit_count(bit_or(steps_seen)) AS steps_seen",
        "count_if(adopts) AS adopters",
        "count_if(compares) AS comparisons",
        "if(reach < 0, -1, 1) * sum(effect) AS effect",
        "if(count_if(adopts) > 1, sqrt(sum(error * error)), NULL) AS std_error",
    )
    return (
        country_effects.groupBy("reach")
        .agg(*agg_exprs)
        .filter("steps_seen = abs(steps)")
    )


def run_renewable_adoption_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the schooling gain relative to control countries after renewables reach 20% of consumption."""
    return estimate_renewable_adoption_effect(*Dataset(spark, data_dir).feeds())
