"""Test the feed analytics on small, hand-checkable inputs, mostly with non-default parameters."""

import math

from joulebook.analytics import education, energy, rankings, relations
from tests.support import (
    assert_rows_equal,
    day,
    create_time_series_feed,
    table,
    collect_tuples,
)


def cohorts(spark, *rows: tuple):
    columns = ("year", "sex", "agefrom", "ageto", "pop", "yr_sch")
    return table(
        spark,
        "education_feed",
        [{"country": "A", **dict(zip(columns, row))} for row in rows],
    )


def test_energy_mix_sums_latest_values_per_area_including_oil_but_not_fossil_fuel(
    spark,
):
    rows = [
        {
            "area": "North",
            "released_at": day(1),
            "coal_consumption": 99.0,
            "oil_consumption": 3.0,
        },
        {"area": "North", "released_at": day(2), "coal_consumption": 1.0},
        {
            "area": "South",
            "coal_consumption": 2.0,
            "wind_consumption": 2.0,
            "fossil_fuel_consumption": 6.0,
        },
    ]
    mix_df = energy.compute_energy_mix(
        table(
            spark,
            "energy_feed",
            [{"country": "A", "year": 2000, **row} for row in rows],
        )
    )
    expected = [("coal", 37.5, True), ("oil", 37.5, False), ("wind", 25, False)]
    assert_rows_equal(
        collect_tuples(mix_df, "fuel", "share_pct", "is_leading"), expected
    )


def test_top_producers_include_ties_and_report_share_of_total_production(spark):
    production = {"A": 4.0, "B": 2.0, "C": 2.0, "D": 1.0, "E": 1.0, "F": -5.0}
    feed_df = create_time_series_feed(
        spark,
        "gas_production",
        {country: {2000: amount} for country, amount in production.items()},
    )
    top_producers = collect_tuples(
        energy.rank_top_producers(feed_df, places=2),
        "country",
        "producer_rank",
        "share_pct",
    )
    assert_rows_equal(top_producers, [("A", 1, 40), ("B", 2, 20), ("C", 2, 20)])


def test_trend_windows_use_year_ranges_not_row_offsets(spark):
    trends_df = energy.compute_consumption_trends(
        create_time_series_feed(
            spark, "gas_consumption", {"A": {2000: 2, 2001: 6, 2003: 6, 2006: 2}}
        )
    )
    assert_rows_equal(
        collect_tuples(
            trends_df, "year", "growth_factor", "mean_5y", "running_total", "peak_year"
        ),
        [
            (2000, None, 2, 2, 2000),
            (2001, 3, 4, 8, 2001),
            (2003, None, 14 / 3, 14, 2001),
            (2006, None, 4, 16, 2001),
        ],
    )


def test_year_with_missing_data_breaks_streak_but_not_renewable_lead(spark):
    wind_by_year = {2000: 9, 2001: 5, 2002: 9, 2003: 9, 2004: None, 2005: 9}
    feed_df = create_time_series_feed(
        spark, "wind_electricity", {"A": wind_by_year}, oil_electricity=5.0
    )
    assert_rows_equal(
        energy.find_renewable_crossover(feed_df), [("A", 5, 4, 2000, 2002, 2)]
    )


def test_weighted_schooling_does_not_double_count_overlapping_cohorts(spark):
    feed_df = cohorts(
        spark,
        (2000, "MF", 15, 999, 10, 99),
        (2000, "F", 15, 999, 4, 99),
        (2000, "F", 15, 24, 1, 10),
        (2000, "F", 25, 999, 3, 2),
        (2000, "M", 15, 999, 6, 6),
    )
    assert_rows_equal(
        education.compute_weighted_schooling(feed_df), [("A", 2000, 3, 10, 5.2, 6)]
    )


def test_birth_cohort_is_tracked_into_next_age_band(spark):
    feed_df = cohorts(
        spark,
        (2000, "F", 15, 19, 1, 5),
        (2005, "F", 20, 24, 1, 7.5),
        (2005, "F", 15, 19, 1, 6),
    )
    assert_rows_equal(
        education.compute_birth_cohort_progress(feed_df, span=5),
        [("A", "F", 2000, 15, 1981, 5, 7.5, 2.5)],
    )


def test_interpolation_does_not_extrapolate_beyond_observed_years(spark):
    feed_df = create_time_series_feed(
        spark, "yr_sch", {"A": {1990: None, 2000: 1, 2002: 2}, "B": {2005: 3}}
    )
    assert_rows_equal(
        education.interpolate_yearly_schooling(feed_df),
        [
            ("A", 2000, 1, True),
            ("A", 2001, 1.5, False),
            ("A", 2002, 2, True),
            ("B", 2005, 3, True),
        ],
    )


def test_positive_lag_pairs_schooling_with_earlier_energy_consumption(spark):
    levels = {"A": 1, "B": 2, "C": 4}
    consumption = {
        country: {1997: math.exp(level), 2003: math.exp(-level)}
        for country, level in levels.items()
    }
    schooling_df = create_time_series_feed(
        spark, "yr_sch", {country: {2000: level} for country, level in levels.items()}
    )
    result_df = relations.compute_lagged_correlation(
        create_time_series_feed(spark, "gas_consumption", consumption, population=10),
        schooling_df,
        [-3, 0, 3],
    )
    assert_rows_equal(
        result_df.filter("source = 'gas'").drop("source"),
        [(-3, 3, -1), (0, 0, None), (3, 3, 1)],
    )


def test_countries_with_equal_means_share_a_pareto_front(spark):
    means = {
        "A": (9, 1),
        "B": (1, 9),
        "C": (5, 5),
        "D": (5, 5),
        "E": (5, 4),
        "F": (4, 4),
    }
    feeds = (
        create_time_series_feed(
            spark, column, {country: {2000: pair[i]} for country, pair in means.items()}
        )
        for i, column in enumerate(["wind_production", "yr_sch"])
    )
    country_fronts = collect_tuples(
        rankings.compute_pareto_fronts(*feeds, fronts=2), "country", "front_no"
    )
    assert dict(country_fronts) == {"A": 1, "B": 1, "C": 1, "D": 1, "E": 2}
