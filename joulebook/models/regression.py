"""Ridge, fixed-effects and Huber regressions of schooling on log per-capita energy consumption."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import avg, broadcast, col, collect_list, expr

from joulebook.analytics.figures import (
    COUNTRY_YEAR_KEYS,
    join_consumption_and_schooling,
)
from joulebook.functions.expressions import all_not_null, exprs
from joulebook.functions.measures import log_scale
from joulebook.model import SOURCES, source_columns
from joulebook.operators.reshape import unpivot_sources, fill_missing_sources
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset, create_literal_table


def fit_schooling_regression(
    energy_feed: DataFrame, education_feed: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression of schooling on all sources, solved in closed form from single-pass covariances."""
    observations = (
        join_consumption_and_schooling(energy_feed, education_feed)
        .filter(all_not_null(source_columns("kwh")))
        .selectExpr(
            *(f"{log_scale(f'{source}_kwh')} AS {source}" for source in SOURCES),
            "schooling",
        )
    )
    columns = observations.columns
    count, means, covariances = observations.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(columns, 2))})",
    ).first()
    coefficients = [None] * (len(SOURCES) + 1)
    if count:
        cov_matrix = np.empty((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
        slopes = np.linalg.solve(
            cov_matrix[:-1, :-1] + penalty * np.eye(len(SOURCES)), cov_matrix[:-1, -1]
        )
        coefficients = [*slopes, means[-1] - slopes @ means[:-1]]
    schema = {"term": "string", "coefficient": "double", "observations": "bigint"}
    terms = (
        (term, value, count)
        for term, value in zip([*SOURCES, "intercept"], coefficients)
    )
    return create_literal_table(energy_feed.sparkSession, schema, terms)


def fit_panel_fixed_effects(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Fit the least-squares slope of schooling for each source, with country and year fixed effects.

    Demeaning by country removes the country effects. The year effects are then solved from a linear system with
    one equation per year, which is also exact for an unbalanced panel. The slope is fitted on the residualized x.
    """
    country_window = Window.partitionBy("source", "country")
    joined_df = join_consumption_and_schooling(energy_feed, education_feed)
    panel = checkpoint_rows(
        unpivot_sources(joined_df, [*COUNTRY_YEAR_KEYS, "schooling"], ["kwh"])
        .filter("kwh IS NOT NULL")
        .withColumn("x", expr(log_scale("kwh")))
        .select(
            "source",
            *COUNTRY_YEAR_KEYS,
            (col("x") - avg("x").over(country_window)).alias("x"),
            (col("schooling") - avg("schooling").over(country_window)).alias("y"),
            collect_list("year").over(country_window).alias("years"),
        )
    )
    residuals = panel.join(
        broadcast(_estimate_year_effects(panel)), ["source", "year"]
    ).withColumn(
        "residual", col("x") - col("effect") + avg("effect").over(country_window)
    )
    summary = residuals.groupBy("source").agg(
        *exprs(
            "count(*) AS observations",
            "count_if(year = years[0]) AS countries",
            "if(sum(residual * residual) < 1e-9, NULL, sum(residual * y) / sum(residual * residual)) AS slope",
        )
    )
    return fill_missing_sources(summary, ["observations", "countries"])


def _estimate_year_effects(panel: DataFrame) -> DataFrame:
    """Estimate each source's year fixed effects on the country-demeaned x by least squares."""
    years = sorted(row.year for row in panel.select("year").distinct().collect())
    overlap_exprs = ", ".join(
        f"sum(if(array_contains(years, {year}), 1 / size(years), 0))" for year in years
    )
    equations = panel.groupBy("source", "year").agg(
        *exprs("count(*)", "sum(x)", f"array({overlap_exprs})")
    )
    matrices = {source: np.zeros((len(years), len(years))) for source in SOURCES}
    targets = {source: np.zeros(len(years)) for source in SOURCES}
    for source, year, count, total, overlap in equations.collect():
        row = years.index(year)
        matrices[source][row] -= overlap
        matrices[source][row, row] += count
        targets[source][row] = total
    effects = (
        (source, year, effect)
        for source in SOURCES
        for year, effect in zip(
            years, np.linalg.lstsq(matrices[source], targets[source], rcond=1e-12)[0]
        )
    )
    return create_literal_table(
        panel.sparkSession,
        {"source": "string", "year": "int", "effect": "double"},
        effects,
    )


@dataclass(frozen=True)
class _HuberFit:
    """Line coefficients with their mean Huber loss, negative gradient and curvature matrices."""

    line: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "_HuberFit":
        curvatures = (
            np.array([[w, wx], [wx, wxx]]) for w, wx, wxx in (row.inliers, row.outliers)
        )
        return cls(
            np.array([row.level, row.slope]),
            row.loss,
            np.array(row.descent),
            *curvatures,
        )

    def step(self, damping: float) -> np.ndarray:
        """Return the coefficient update: a Newton step at damping 0, or an IRLS step (which never overshoots) at 1."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=1e-14)[0]

    @property
    def is_final(self) -> bool:
        return self.step(1.0) @ self.descent < 1e-18


def fit_robust_schooling_regression(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    source: str = "fossil_fuel",
    min_countries: int = 5,
) -> DataFrame:
    """Fit a Huber regression for each year, limiting the influence of outlier countries.

    All years are fitted together. Each pass over the data evaluates several increasingly damped steps from the
    current best fit, and a year has converged when none of them reduces its loss.
    """
    points = checkpoint_rows(
        join_consumption_and_schooling(energy_feed, education_feed)
        .filter(f"{source}_kwh IS NOT NULL")
        .selectExpr("year", f"{log_scale(f'{source}_kwh')} AS x", "schooling AS y")
    )
    initial_fit_exprs = exprs(
        "count(*) AS countries",
        "avg(x) AS centre",
        "avg(y) AS level",
        "if(max(x) - min(x) > 1e-9, regr_slope(y, x), 0) AS slope",
    )
    summaries = (
        points.groupBy("year")
        .agg(*initial_fit_exprs)
        .filter(col("countries") >= min_countries)
    )
    year_stats = {row.year: row for row in summaries.collect()}

    best_fits: dict[int, _HuberFit] = {}
    candidates = [
        (year, row.centre, row.level, row.slope) for year, row in year_stats.items()
    ]
    while candidates:
        improved_years = set()
        for row in _aggregate_huber_loss(points, candidates).collect():
            if row.year not in best_fits or row.loss < best_fits[row.year].loss:
                best_fits[row.year] = _HuberFit.of(row)
                improved_years.add(row.year)
        candidates = [
            (
                year,
                year_stats[year].centre,
                *(best_fits[year].line + best_fits[year].step(damping)),
            )
            for year in improved_years
            if not best_fits[year].is_final
            for damping in (0.0, 1e-4, 1e-2, 0.1, 1.0)
        ]

    schema = {
        "year": "int",
        "countries": "bigint",
        "intercept": "double",
        "slope": "double",
        "mean_loss": "double",
    }
    result_rows = (
        (
            year,
            year_stats[year].countries,
            fit.line[0] - fit.line[1] * year_stats[year].centre,
            fit.line[1],
            fit.loss,
        )
        for year, fit in sorted(best_fits.items())
    )
    return create_literal_table(points.sparkSession, schema, result_rows)


def _aggregate_huber_loss(points: DataFrame, candidates: list[tuple]) -> DataFrame:
    """Compute the Huber loss and derivatives of each year's candidate lines `y = level + slope * (x - centre)`."""
    schema = {"year": "int", "centre": "double", "level": "double", "slope": "double"}

    def weighted_moments(weight: str) -> str:
        return f"array(avg({weight}), avg({weight} * dx), avg({weight} * dx * dx))"

    return (
        points.join(
            broadcast(create_literal_table(points.sparkSession, schema, candidates)),
            "year",
        )
        .selectExpr(
            *schema, "x - centre AS dx", "y - level - slope * (x - centre) AS residual"
        )
        .withColumn("pull", expr("greatest(-1, least(1, residual))"))
        .groupBy(*schema)
        .agg(
            *exprs(
                "avg(pull * (residual - pull / 2)) AS loss",
                "array(avg(pull), avg(pull * dx)) AS descent",
                f"{weighted_moments('if(abs(residual) > 1, 0D, 1D)')} AS inliers",
                f"{weighted_moments('if(abs(residual) > 1, 1 / abs(residual), 0D)')} AS outliers",
            )
        )
    )


def run_schooling_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's association with schooling, controlling for the other sources."""
    return fit_schooling_regression(*Dataset(spark, data_dir).feeds())


def run_panel_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's within-country association with schooling, controlling for year effects."""
    return fit_panel_fixed_effects(*Dataset(spark, data_dir).feeds())


def run_robust_schooling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of schooling on fossil fuel consumption for each year."""
    return fit_robust_schooling_regression(*Dataset(spark, data_dir).feeds())
