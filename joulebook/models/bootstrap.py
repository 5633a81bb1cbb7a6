"""Bootstrap confidence intervals for the correlation between production and schooling.

Uses the Poisson bootstrap: instead of drawing n countries, each resample gives every country an independent
Poisson(1) weight. Weights are derived from a hash of the country name, so they are deterministic across runs and
partitionings. Each task reduces its partition to six sums per source and resample, so resamples are never
materialized.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile, xxhash64

from joulebook.analytics.figures import compute_yearly_schooling
from joulebook.functions.expressions import clamp, exprs
from joulebook.functions.statistics import pearson_corr
from joulebook.model import REPORT_YEAR, SOURCES, source_columns
from joulebook.operators.reshape import unpivot_sources, fill_missing_sources
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset

_COUNTRY_BATCH_SIZE = 256
# Poisson(1) CDF evaluated at 0, 1, 2, ...
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(weight) for weight in range(18)]
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_bootstrap_correlation(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    year: int = REPORT_YEAR,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Correlate each source's all-time production with schooling in `year`, with a percentile confidence interval."""
    sum_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in source_columns("production"))
    )
    countries = checkpoint_rows(
        energy_feed.groupBy("country")
        .agg(*sum_exprs)
        .join(
            compute_yearly_schooling(education_feed).where(col("year") == year),
            "country",
        )
        .withColumn("seed", xxhash64("country", lit(seed)))
    )
    observed = (
        unpivot_sources(countries, ["schooling"], ["production"])
        .where("production IS NOT NULL")
        .groupBy("source")
        .agg(
            *exprs(
                "count(*) AS countries",
                f"{pearson_corr('production', 'schooling')} AS correlation",
            )
        )
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    resampled = _compute_resampled_correlations(countries, resamples)
    intervals = resampled.groupBy("source").agg(percentile("r", quantiles).alias("ci"))
    # Floating-point sums depend on summation order, so round to keep the result deterministic.
    summary = observed.join(intervals, "source", "left").selectExpr(
        "source",
        "countries",
        "round(correlation, 12) AS correlation",
        "round(nvl2(correlation, coalesce(ci[0], correlation), NULL), 9) AS ci_low",
        "round(nvl2(correlation, coalesce(ci[1], correlation), NULL), 9) AS ci_high",
    )
    return fill_missing_sources(summary, ["countries"])


def generate_poisson_weights(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """Generate a deterministic Poisson(1) weight by hashing each pair of 64-bit seed and resample index."""
    keys = seeds[:, None] ^ pd.util.hash_array(np.arange(1, resamples + 1))
    uniform = pd.util.hash_array(keys.ravel()) / 2.0**64
    return np.searchsorted(_POISSON_CDF, uniform).reshape(keys.shape).astype(float)


def _compute_resampled_correlations(countries: DataFrame, resamples: int) -> DataFrame:
    """Compute the correlation `r` per source and resample, omitting undefined correlations."""
    columns = [*source_columns("production"), "schooling"]
    # Centre on the median so sums of squares stay numerically stable whether or not a resample includes large outliers.
    medians = countries.selectExpr(
        *(f"percentile_approx({name}, 0.5)" for name in columns)
    ).first()
    centre = np.array(medians, dtype=float)
    sum_cols = ["n", "x", "y", "xx", "yy", "xy"]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((resamples, len(SOURCES), len(sum_cols)))
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            values = batch[columns].to_numpy(dtype=float) - centre
            valid_mask = ~np.isnan(values[:, :-1])
            x = np.where(valid_mask, values[:, :-1], 0)
            y = valid_mask * values[:, -1:]
            terms = np.stack([valid_mask, x, y, x * x, y * y, x * y], axis=2)
            for start in range(0, len(batch), _COUNTRY_BATCH_SIZE):
                chunk = slice(start, start + _COUNTRY_BATCH_SIZE)
                totals += np.tensordot(
                    generate_poisson_weights(seeds[chunk], resamples),
                    terms[chunk],
                    axes=(0, 0),
                )
        index = pd.MultiIndex.from_product(
            [range(resamples), SOURCES], names=["resample", "source"]
        )
        yield pd.DataFrame(
            totals.reshape(-1, len(sum_cols)), index, sum_cols
        ).reset_index()

    schema = ", ".join(
        ["resample int", "source string", *(f"{name} double" for name in sum_cols)]
    )
    return (
        countries.select("seed", *columns)
        .mapInPandas(compute_partial_sums, schema)
        .groupBy("source", "resample")
        .agg(
            *exprs(
                *(f"try_divide(sum({name}), sum(n)) AS {name}" for name in sum_cols[1:])
            )
        )
        .selectExpr(
            "source",
            "xx",
            "yy",
            "xx - x * x AS var_x",
            "yy - y * y AS var_y",
            "xy - x * y AS cov",
        )
        .where("var_x > 1e-12 * xx AND var_y > 1e-12 * yy")
        .selectExpr("source", f"{clamp('cov / (sqrt(var_x) * sqrt(var_y))', 1)} AS r")
    )


def run_correlation_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for each source's correlation with schooling in 2010."""
    return compute_bootstrap_correlation(*Dataset(spark, data_dir).feeds())
