"""Approximate quantiles and distinct counts, using sketches whose size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.expressions import exprs
from joulebook.functions.measures import DECADE, HAS_COUNTRY_YEAR
from joulebook.model import SOURCES
from joulebook.operators.reshape import stack, unpivot_sources
from joulebook.sources.scratch import write_and_read_back, new_scratch_path
from joulebook.sources.tables import Dataset

PERCENTILES = (5, 25, 50, 75, 95)


def estimate_consumption_quantiles(
    energy_feed: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate consumption percentiles by source and decade, with a relative rank error of at most 1 / `accuracy`."""
    fractions = ", ".join(f"{percentile:d} / 100" for percentile in percentiles)
    summary_df = (
        unpivot_sources(
            energy_feed.filter("year IS NOT NULL"),
            [f"{DECADE} AS decade"],
            ["consumption"],
        )
        .filter("consumption IS NOT NULL")
        .groupBy("source", "decade")
        .agg(
            *exprs(
                "count(*) AS value_count",
                f"percentile_approx(consumption, array({fractions}), {accuracy:d}) AS quantiles",
            )
        )
    )
    percentile_exprs = (
        [str(percentile), f"quantiles[{i}]"] for i, percentile in enumerate(percentiles)
    )
    quantiles_df = stack(
        summary_df, ["*"], ["percentile_no", "consumption"], percentile_exprs
    )
    return quantiles_df.select(
        "source", "decade", "percentile_no", "value_count", "consumption"
    )


def country_sketches(energy_feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count rows with positive consumption and build a HyperLogLog sketch of their countries, per source and year.

    The default `lg_config_k` uses 16 kB per sketch and has a standard error of 0.8%.
    """
    agg_exprs = []
    for source in SOURCES:
        has_consumption = f"{source}_consumption > 0"
        agg_exprs.append(f"count_if({has_consumption}) AS {source}_counted_rows")
        agg_exprs.append(
            f"hll_sketch_agg(if({has_consumption}, name_hash, NULL), {lg_config_k:d}) AS {source}_sketch"
        )
    # Hash first so that an empty country name is counted; the sketch skips empty strings.
    hashed_df = energy_feed.filter(HAS_COUNTRY_YEAR).selectExpr(
        "*", "xxhash64(country) AS name_hash"
    )
    yearly_df = hashed_df.groupBy("year").agg(*exprs(*agg_exprs))
    return unpivot_sources(yearly_df, ["year"], ["counted_rows", "sketch"]).filter(
        "counted_rows > 0"
    )


def estimate_reporting_countries(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct countries per source by year, decade and overall. Sketches may come from multiple loads."""
    period_exprs = (["'year'", "year"], ["'decade'", DECADE], ["'all'", "int(NULL)"])
    return (
        stack(
            sketches_df,
            ["source", "counted_rows", "sketch"],
            ["grain", "period_start"],
            period_exprs,
        )
        .groupBy("source", "grain", "period_start")
        .agg(
            *exprs(
                "sum(counted_rows) AS counted_rows", "hll_union_agg(sketch) AS merged"
            )
        )
        # Union the sketch with itself: until it has been through a union, its estimate depends on input row order.
        .selectExpr("*", "hll_sketch_estimate(hll_union(merged, merged)) AS countries")
        .drop("merged")
    )


def run_approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate consumption percentiles per source and decade."""
    return estimate_consumption_quantiles(Dataset(spark, data_dir)["energy_feed"])


def run_approx_reporting_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per source and year, then estimate distinct countries per source from the stored sketches."""
    sketches_df = country_sketches(Dataset(spark, data_dir)["energy_feed"])
    return estimate_reporting_countries(
        write_and_read_back(sketches_df, new_scratch_path(spark, "country-sketches"))
    )
