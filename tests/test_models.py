"""Validate models against exact solutions, holdout data and synthetic data with known effects."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from joulebook.model import SOURCES
from joulebook.models import (
    adoption,
    bootstrap,
    prediction,
    profiles,
    regression,
    series,
)
from joulebook.sources.tables import Dataset
from tests import brute_force
from tests.brute_force import query_feed_metrics
from tests.support import assert_rows_equal, table, collect_tuples


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def pandas_to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def median_relative_error(estimate: pd.Series, actual: pd.Series) -> float:
    return ((estimate - actual).abs() / actual)[actual > 0].median()


def create_feeds_from_points(spark, points: list[tuple]):
    """Feeds in which each `(country, year, x, y)` has a log fossil use of x and a schooling of y."""
    keys = [{"country": country, "year": year} for country, year, _, _ in points]
    energy_rows = [
        {**key, "population": 10**9, "fossil_fuel_consumption": np.expm1(p[2])}
        for key, p in zip(keys, points)
    ]
    education_rows = [{**key, "yr_sch": point[3]} for key, point in zip(keys, points)]
    return table(spark, "energy_feed", energy_rows), table(
        spark, "education_feed", education_rows
    )


def test_ridge_regression_matches_least_squares_on_augmented_matrix(spark, folder):
    wide_pdf = (
        brute_force.observations(folder)
        .pivot(index=["country", "year", "y"], columns="source", values="x")
        .dropna()
    )
    design_matrix = np.column_stack([wide_pdf[list(SOURCES)], np.ones(len(wide_pdf))])
    penalty = np.sqrt(0.01 * len(wide_pdf)) * np.eye(9)[:8]
    expected = np.linalg.lstsq(
        np.vstack([design_matrix, penalty]),
        [*wide_pdf.index.get_level_values("y"), *[0] * 8],
    )[0]
    result = regression.run_schooling_regression(spark, folder)
    assert_rows_equal(
        result,
        [
            (term, value, len(wide_pdf))
            for term, value in zip([*SOURCES, "intercept"], expected)
        ],
    )


def test_fixed_effects_match_least_squares_with_dummy_variables(spark, folder):
    expected = []
    for source, group in brute_force.observations(folder).groupby("source"):
        design_matrix = np.column_stack(
            [group.x, pd.get_dummies(group.country), pd.get_dummies(group.year)]
        )
        expected.append(
            (
                source,
                len(group),
                group.country.nunique(),
                np.linalg.lstsq(design_matrix, group.y)[0][0],
            )
        )
    assert_rows_equal(regression.run_panel_fixed_effects(spark, folder), expected)


def test_slope_is_null_when_consumption_is_collinear_with_fixed_effects(spark):
    # The panel is disconnected: the two pairs of countries have no year in common.
    panel = [
        (n, year)
        for n in range(4)
        for year in ((1990, 1995, 2000) if n < 2 else (2005, 2010))
    ][1:]
    feeds = create_feeds_from_points(
        spark,
        [(f"C{n}", year, n + (year - 1990) / 7, n * year % 11) for n, year in panel],
    )
    expected = [
        (source, *((9, 4) if source == "fossil_fuel" else (0, 0)), None)
        for source in SOURCES
    ]
    assert_rows_equal(regression.fit_panel_fixed_effects(*feeds), expected)


def assert_minimizes_huber_loss(fits_df, points: pd.DataFrame):
    points_by_year = {
        year: group for year, group in points.groupby("year") if len(group) >= 5
    }
    assert sorted(collect_tuples(fits_df, "year", "countries")) == [
        (year, len(group)) for year, group in points_by_year.items()
    ]
    for year, _, intercept, slope, loss in collect_tuples(fits_df):
        x = points_by_year[year].x.to_numpy()
        y = points_by_year[year].y.to_numpy()
        assert loss == pytest.approx(
            brute_force.huber_loss(y - intercept - slope * x), rel=1e-9, abs=1e-9
        )
        assert loss == pytest.approx(
            brute_force.find_min_huber_loss(x, y), rel=1e-9, abs=1e-9
        )


def test_robust_fit_minimizes_huber_loss(spark, folder):
    points = brute_force.observations(folder).query("source == 'fossil_fuel'")
    assert_minimizes_huber_loss(
        regression.run_robust_schooling_fit(spark, folder), points
    )


def test_robust_fit_handles_constant_predictor_perfect_fit_and_extreme_values(spark):
    rng = Random(1)
    points = [
        *((f"C{n}", 1990, 3.0, float(n * n)) for n in range(6)),
        *((f"C{n}", 1995, float(n), 2.0 * n + 1) for n in range(6)),
        *(
            (f"C{n}", year, rng.uniform(0, 9), rng.uniform(0, 1e4))
            for n in range(8)
            for year in (2000, 2005)
        ),
        *((f"C{n}", 2010, float(n), 1.0) for n in range(4)),
    ]
    fits_df = regression.fit_robust_schooling_regression(
        *create_feeds_from_points(spark, points)
    )
    assert_minimizes_huber_loss(
        fits_df, pd.DataFrame(points, columns=["country", "year", "x", "y"])
    )


def test_bootstrap_intervals_agree_with_reference_country_resampling(spark, sample_dir):
    pairs = query_feed_metrics(
        sample_dir,
        """SELECT replace(name, '_production', '') AS source, country, schooling AS y, sum(amount) AS x
           FROM (UNPIVOT energy_feed ON COLUMNS('_production$') INTO NAME name VALUE amount)
           JOIN (SELECT country, schooling FROM schooled WHERE year = 2010) USING (country) GROUP BY ALL""",
    )
    result = collect_tuples(bootstrap.run_correlation_bootstrap(spark, sample_dir))
    assert sorted(row[0] for row in result) == sorted(SOURCES)
    for source, country_count, correlation, low, high in result:
        x, y = (
            pairs[pairs.source == source]
            .sort_values("country")[["x", "y"]]
            .to_numpy()
            .T
        )
        assert (country_count, correlation) == (
            len(x),
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9),
        )
        resamples = np.random.default_rng(0).integers(len(x), size=(10_000, len(x)))
        bounds = np.percentile(
            [np.corrcoef(x[indices], y[indices])[0, 1] for indices in resamples],
            [0.3, 6, 94, 99.7],
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@pytest.mark.usefixtures("as_if_large")
def test_bootstrap_is_deterministic_across_partitionings(spark, awkward_dir):
    energy_df, education_df = Dataset(spark, awkward_dir).feeds()
    baseline = sorted(
        collect_tuples(bootstrap.compute_bootstrap_correlation(energy_df, education_df))
    )
    assert baseline == sorted(
        collect_tuples(
            bootstrap.compute_bootstrap_correlation(
                energy_df.repartition(5), education_df.repartition(3)
            )
        )
    )
    assert all(-1 <= low <= high <= 1 for *_, low, high in baseline)


def test_peers_match_brute_force_nearest_neighbors(spark, folder):
    shares = brute_force.compute_energy_profiles(folder)
    peers = to_pandas(profiles.run_similar_energy_profiles(spark, folder))
    assert set(peers.country) == set(shares.index)
    for country, neighbors in peers.sort_values("peer_no").groupby("country"):
        distances = ((shares.drop(country) - shares.loc[country]) ** 2).sum(
            axis=1
        ) ** 0.5
        assert list(neighbors.peer_no) == [1, 2, 3, 4, 5] and neighbors.peer.is_unique
        assert np.allclose(neighbors.distance, distances[neighbors.peer])
        assert np.allclose(neighbors.distance, distances.nsmallest(5))


def test_clustering_halves_sum_of_squares_and_reports_centroid_distances(spark, folder):
    shares = brute_force.compute_energy_profiles(folder)
    result = (
        to_pandas(profiles.run_energy_profile_clusters(spark, folder))
        .set_index("country")
        .sort_index()
    )
    assert list(result.index) == list(shares.index) and set(result.cluster_no) <= set(
        range(6)
    )
    centroid_offsets = shares - shares.groupby(result.cluster_no).transform("mean")
    assert np.allclose(result.distance, np.linalg.norm(centroid_offsets, axis=1))
    assert (result.distance**2).sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2
    schooling = (
        query_feed_metrics(folder, "FROM schooled WHERE year = 2010")
        .set_index("country")
        .schooling
    )
    assert np.allclose(
        result.mean_schooling, schooling.reindex(result.index), equal_nan=True
    )


def test_predictions_cover_every_country_year_in_energy_feed(spark, awkward_dir):
    expected = query_feed_metrics(
        awkward_dir,
        """SELECT country, year, if(schooling IS NULL, 'unsurveyed', if(year <= 2005, 'train', 'test')) AS data_split,
                  schooling, round(schooling, 9) >= 8 AS is_high
           FROM (SELECT DISTINCT country, year FROM energy_row) LEFT JOIN schooled USING (country, year)""",
    )
    estimates = to_pandas(prediction.run_estimate_missing_schooling(spark, awkward_dir))
    assert np.isfinite(estimates.pop("estimate")).all()
    assert_rows_equal(
        pandas_to_tuples(estimates), pandas_to_tuples(expected.drop(columns="is_high"))
    )
    scores = to_pandas(prediction.run_high_education_classifier(spark, awkward_dir))
    assert scores.pop("probability").between(0, 1).all()
    assert_rows_equal(
        pandas_to_tuples(scores), pandas_to_tuples(expected.drop(columns="schooling"))
    )


def test_estimates_outperform_training_mean_on_test_split(spark, sample_dir):
    estimates = to_pandas(prediction.run_estimate_missing_schooling(spark, sample_dir))
    test_pdf = estimates[estimates.data_split == "test"]
    train_mean = estimates[estimates.data_split == "train"].surveyed.mean()
    assert len(test_pdf) >= 100
    assert np.linalg.norm(
        test_pdf.estimate - test_pdf.surveyed
    ) <= 0.7 * np.linalg.norm(train_mean - test_pdf.surveyed)


def test_classifier_meets_auc_threshold_on_test_split(spark, sample_dir):
    test_pdf = to_pandas(
        prediction.run_high_education_classifier(spark, sample_dir).where(
            "data_split = 'test'"
        )
    )
    pos_scores = test_pdf[test_pdf.is_high].probability.to_numpy()
    neg_scores = test_pdf[~test_pdf.is_high].probability.to_numpy()
    assert (
        min(len(pos_scores), len(neg_scores)) >= 40
        and (pos_scores[:, None] > neg_scores).mean() >= 0.85
    )


@pytest.mark.parametrize(
    "model",
    [prediction.estimate_missing_schooling, prediction.high_education_classifier],
)
def test_future_labels_do_not_leak_into_predictions(spark, awkward_dir, model):
    energy_df, education_df = Dataset(spark, awkward_dir).feeds()
    full_df = model(energy_df, education_df)
    truncated_df = model(energy_df, education_df.where("year <= 2005"))
    assert_rows_equal(
        collect_tuples(full_df, "country", "year", full_df.columns[-1]),
        collect_tuples(truncated_df, "country", "year", truncated_df.columns[-1]),
    )


def test_classifier_handles_single_class_or_empty_training_set(spark):
    feeds = create_feeds_from_points(
        spark, [("A", 2000, 1.0, 9.0), ("B", 2000, 2.0, 10.0), ("A", 2010, 3.0, 2.0)]
    )
    assert set(
        collect_tuples(prediction.high_education_classifier(*feeds), "probability")
    ) == {(1.0,)}
    assert set(
        collect_tuples(
            prediction.high_education_classifier(*feeds, last_training_year=0),
            "probability",
        )
    ) == {(0.0,)}


def test_forecast_covers_series_with_sufficient_and_recent_history(spark, folder):
    expected = query_feed_metrics(
        folder,
        """, series AS (FROM national WHERE measure = 'consumption' AND source != 'oil' AND amount > 0),
           wanted AS (
               SELECT country, source, unnest(range(2016, 2021)) AS year, max(amount) FILTER (year = 2015) AS last_known
               FROM series WHERE series.year <= 2015 GROUP BY country, source HAVING count(*) >= 5 AND last_known > 0)
           SELECT wanted.*, amount FROM wanted LEFT JOIN series USING (country, source, year)""",
    )
    result = to_pandas(series.run_consumption_forecast(spark, folder))
    assert result.pop("forecast").between(0, 1e300).all()
    assert_rows_equal(pandas_to_tuples(result), pandas_to_tuples(expected))


def test_forecast_outperforms_last_value_baseline(spark, sample_dir):
    result = to_pandas(series.run_consumption_forecast(spark, sample_dir))
    assert median_relative_error(
        result.forecast, result.actual
    ) <= 0.7 * median_relative_error(result.last_known, result.actual)


def test_forecast_extrapolates_growth_ignoring_unit_error_and_future_values(spark):
    amounts = {year: 1.1 ** (year - 2000) for year in range(2000, 2016)}
    amounts |= {2015: 1000 * amounts[2015], 2016: 77.0}
    feed_df = table(
        spark,
        "energy_feed",
        [{"country": "A", "year": y, "gas_consumption": x} for y, x in amounts.items()],
    )
    forecasts = collect_tuples(series.forecast_consumption(feed_df), "year", "forecast")
    assert_rows_equal(
        forecasts, [(year, 1.1 ** (year - 2000)) for year in range(2016, 2021)]
    )


def test_imputation_covers_held_out_and_missing_values(spark, folder):
    expected = query_feed_metrics(
        folder,
        f"""SELECT cell.country, cell.area, cell.year, cell.source, amount
            FROM (SELECT *, unnest({list(SOURCES)}) AS source, unnest(range(8)) AS source_no
                  FROM (SELECT DISTINCT country, area, year FROM energy_row)) cell
            LEFT JOIN (FROM area_value WHERE measure = 'consumption') v
              ON v.country = cell.country AND v.area IS NOT DISTINCT FROM cell.area
             AND v.year = cell.year AND v.source = cell.source
            WHERE amount IS NULL OR (cell.year + source_no) % 10 = 0""",
    )
    result = to_pandas(series.run_impute_consumption(spark, folder))
    assert result.pop("estimate").between(0, 1e300).all()
    assert_rows_equal(pandas_to_tuples(result), pandas_to_tuples(expected))


def test_imputation_recovers_held_out_values_without_leakage(spark, sample_dir):
    feed_df = Dataset(spark, sample_dir)["energy_feed"]
    result = series.impute_consumption(feed_df)
    result_pdf = to_pandas(result)
    assert median_relative_error(result_pdf.estimate, result_pdf.actual) <= 0.05
    perturbed_df = feed_df.withColumn(
        "coal_consumption", expr("if(year % 10 = 9, 1e6, coal_consumption)")
    )
    assert_rows_equal(
        series.impute_consumption(perturbed_df).drop("actual"),
        collect_tuples(result.drop("actual")),
    )


def test_imputation_interpolates_growth_ignores_outlier_and_falls_back_to_per_capita_estimate(
    spark,
):
    observed = {
        "A": {2001: 1.0, 2003: 4.0},
        "B": {2000: 2.0, 2001: 2000.0, 2003: 2.0, 2004: 2.0},
        "C": {},
    }
    rows = [
        {
            "country": country,
            "year": year,
            "gas_consumption": amounts.get(year),
            "population": 10 if amounts else 50,
        }
        for country, amounts in observed.items()
        for year in (*amounts, 2002)
    ]
    result = series.impute_consumption(
        table(spark, "energy_feed", rows), hide_every=None
    ).where("source = 'gas'")
    kwh_per_capita = np.array(
        [
            amount * 1e9 / 10
            for amounts in observed.values()
            for amount in amounts.values()
        ]
    )
    expected = [
        ("A", 2002, 2.0),
        ("B", 2002, 2.0),
        ("C", 2002, 50 * np.expm1(np.log1p(kwh_per_capita).mean()) / 1e9),
    ]
    assert_rows_equal(collect_tuples(result, "country", "year", "estimate"), expected)


def create_adoption_feeds(spark, effect_per_step: float, noise: float):
    """Build feeds with staggered adoption. High-schooling countries adopt more often and have a slower baseline trend."""
    rng = Random(2)
    energy_rows = []
    education_rows = []
    for i in range(240):
        country, is_high_schooling = f"C{i}", i % 2
        adoption_year = rng.choice(
            [1993, 1998, 2003] * (3 if is_high_schooling else 1) + [None] * 3
        )
        for year in range(1980, 2012):
            wind = (
                5.0
                if (adoption_year and year >= adoption_year) or year == 1985
                else 0.5
            )
            energy_rows.append(
                {
                    "country": country,
                    "year": year,
                    "coal_consumption": 10.0,
                    "wind_consumption": wind,
                }
            )
        for year in rng.sample(range(1980, 2016, 5), 7) + [1975]:
            treated_steps = (
                (year - adoption_year) // 5 + 1
                if adoption_year and year >= adoption_year
                else 0
            )
            baseline = (
                7.5 + (year - 1975) * 0.02
                if is_high_schooling
                else 1.5 + (year - 1975) * 0.1
            )
            schooling_years = (
                baseline + effect_per_step * treated_steps + rng.gauss(0, noise)
            )
            education_rows.append(
                {"country": country, "year": year, "yr_sch": schooling_years}
            )
    return table(spark, "energy_feed", energy_rows), table(
        spark, "education_feed", education_rows
    )


def test_event_study_recovers_known_adoption_effect(spark):
    result = adoption.estimate_renewable_adoption_effect(
        *create_adoption_feeds(spark, effect_per_step=0.3, noise=0)
    )
    expected = [(-15, 0), (-10, 0), (-5, 0), (5, 0.3), (10, 0.6), (15, 0.9), (20, 1.2)]
    assert_rows_equal(
        collect_tuples(result, "years_from_baseline", "effect"), expected, ordered=True
    )


def test_event_study_finds_no_significant_effect_in_noise(spark):
    result = to_pandas(
        adoption.estimate_renewable_adoption_effect(
            *create_adoption_feeds(spark, effect_per_step=0, noise=0.2)
        )
    )
    assert len(result) == 7 and (result.effect.abs() < 3 * result.std_error).all()
    first_period = result[result.years_from_baseline == 5].iloc[0]
    assert first_period.std_error == pytest.approx(
        0.2 * np.sqrt(2 / first_period.adopters + 1 / first_period.comparisons), rel=0.3
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (regression.run_schooling_regression, 9),
        (regression.run_panel_fixed_effects, 8),
        (regression.run_robust_schooling_fit, 0),
        (bootstrap.run_correlation_bootstrap, 8),
        (profiles.run_similar_energy_profiles, 0),
        (profiles.run_energy_profile_clusters, 0),
        (prediction.run_estimate_missing_schooling, 0),
        (series.run_impute_consumption, 0),
        (adoption.run_renewable_adoption_effect, 0),
    ],
)
def test_jobs_handle_empty_feeds(spark, empty_dir, job, rows):
    assert len(collect_tuples(job(spark, empty_dir))) == rows
