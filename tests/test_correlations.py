"""Test that correlations treat floating-point summation error as zero variance, but preserve small real variance."""

import numpy as np
import pytest

from joulebook.analytics.relations import compute_lagged_correlation
from joulebook.models.bootstrap import (
    compute_bootstrap_correlation,
    generate_poisson_weights,
)
from joulebook.reports.comparisons import attainment_correlation_matrix
from joulebook.reports.questions import source_education_correlation
from tests.support import create_warehouse_tables, table, collect_tuples

# The means of one to eight copies of 7.1 differ in their least significant bits due to rounding.
CONSTANT_SCHOOLING = {str(n): {2010: [7.1] * n} for n in range(1, 9)}
RISING_COAL = {str(n): {2010: [float(n)]} for n in range(1, 9)}


def compute_coal_correlation(
    spark, coal: dict, schooling: dict, grain: str = "cohort"
) -> tuple:
    report_df = source_education_correlation(
        create_warehouse_tables(spark, coal, schooling), grain=grain
    )
    return collect_tuples(report_df.filter("source = 'coal'"), "pairs", "correlation")[
        0
    ]


@pytest.mark.parametrize("grain, pairs", [("cohort", 36), ("country", 8)])
def test_report_correlation_is_null_for_constant_schooling(spark, grain, pairs):
    assert compute_coal_correlation(spark, RISING_COAL, CONSTANT_SCHOOLING, grain) == (
        pairs,
        None,
    )


def test_correlation_is_null_when_totals_differ_only_by_summation_order(spark):
    coal = {
        country: {2010: [0.1, 0.2, 0.3][::step]}
        for country, step in zip("ABCD", (1, 1, -1, -1))
    }
    schooling = {
        country: {2010: [years]} for country, years in zip("ABCD", (9.0, 8.0, 2.0, 1.0))
    }
    assert compute_coal_correlation(spark, coal, schooling) == (4, None)


def test_matrix_correlation_is_null_for_constant_schooling(spark):
    matrix_df = attainment_correlation_matrix(
        create_warehouse_tables(spark, RISING_COAL, CONSTANT_SCHOOLING)
    )
    assert set(
        collect_tuples(matrix_df.filter("countries > 0"), "countries", "correlation")
    ) == {(8, None)}


def test_lagged_and_bootstrap_correlations_are_null_for_constant_schooling(spark):
    energy_rows = [
        {"coal_production": float(n), "coal_consumption": float(n), "country": str(n)}
        for n in range(1, 9)
    ]
    energy_df = table(
        spark,
        "energy_feed",
        [{**row, "year": 2010, "population": 1} for row in energy_rows],
    )
    cohort_rows = [
        {"country": str(n), "year": 2010, "yr_sch": 7.1}
        for n in range(1, 9)
        for _ in range(n)
    ]
    feeds = energy_df, table(spark, "education_feed", cohort_rows).coalesce(1)
    assert collect_tuples(compute_lagged_correlation(*feeds).filter("pairs > 0")) == [
        ("coal", 0, 8, None)
    ]
    assert collect_tuples(
        compute_bootstrap_correlation(*feeds, resamples=20).filter("countries > 0")
    ) == [("coal", 8, None, None, None)]


def test_small_nonzero_variance_matches_correlation_over_all_pairs(spark):
    offsets = {
        "A": (1, [0, 1, 5]),
        "B": (2, [2]),
        "C": (4, [3, 3]),
        "D": (7, [9, 4, 6]),
    }
    coal = {country: {2010: [2**20 + x / 2**10]} for country, (x, _) in offsets.items()}
    schooling = {
        country: {2010: [8 + y / 2**25 for y in ys]}
        for country, (_, ys) in offsets.items()
    }
    expected = np.corrcoef(
        np.array([(x, y) for x, ys in offsets.values() for y in ys]).T
    )[0, 1]
    assert compute_coal_correlation(spark, coal, schooling) == (
        9,
        pytest.approx(expected, abs=1e-6),
    )


def test_bootstrap_weights_are_independent_poisson_draws():
    weights = generate_poisson_weights(np.arange(400, dtype=np.uint64), 1000)
    assert [weights.mean(), weights.var(), (weights == 0).mean()] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.01
    )
    assert np.abs(np.corrcoef(weights) - np.eye(400)).max() < 0.2
