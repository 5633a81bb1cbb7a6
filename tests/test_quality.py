"""Test that each data quality check detects the injected errors without false positives."""

from joulebook.model import WAREHOUSE_SCHEMAS
from joulebook.quality import anomalies, constraints, profile
from joulebook.sources.tables import create_literal_table
from tests.support import (
    assert_rows_equal,
    create_time_series_feed,
    table,
    collect_tuples,
)


def test_key_checks_detect_duplicate_and_orphaned_keys_but_ignore_nulls(spark):
    rows_by_table = {
        "country": [
            {"country_id": 1, "country": "A"},
            {"country_id": 1},
            {"country_id": 2},
            {"country": "a"},
        ],
        "source_link": [{"source_id": 1, "energy_id": 7}, {"source_id": 2}],
    }
    tables = {
        name: table(spark, name, rows_by_table.get(name, ()))
        for name in WAREHOUSE_SCHEMAS
    }
    assert_rows_equal(constraints.check_unique(tables), [("country", "id", "1", 2)])
    assert_rows_equal(
        constraints.check_foreign_keys(tables),
        [("source_link", "energy_id", 1, "energy", 7)],
    )
    assert_rows_equal(
        constraints.check_not_null(tables).filter("NOT passed"),
        [("country", "country_id", 4, 1, False)],
    )


def test_profile_distinguishes_large_integers_and_includes_empty_tables(spark):
    rows = [(2**60, 0.0, "x"), (2**60 + 1, -0.0, "y"), (None, float("nan"), "z")]
    populated_df = create_literal_table(
        spark, {"big": "bigint", "real": "double", "text": "string"}, rows
    )
    profile_df = profile.profile_columns(
        {"filled": populated_df, "empty": create_literal_table(spark, {"small": "int"})}
    )
    assert_rows_equal(
        collect_tuples(
            profile_df,
            "table_name",
            "column_name",
            "total_rows",
            "null_rows",
            "zero_rows",
            "distinct_values",
        ),
        [
            ("filled", "big", 3, 1, 0, 2),
            ("filled", "real", 3, 1, 2, 1),
            ("empty", "small", 0, 0, 0, 0),
        ],
    )


def test_reporting_gaps_are_bounded_by_non_null_values_including_zero(spark):
    feed_df = create_time_series_feed(
        spark,
        "gas_consumption",
        {"A": {1999: None, 2000: 0, 2002: None, 2004: 1, 2005: 1, 2007: None}},
    )
    assert_rows_equal(
        anomalies.find_reporting_gaps(feed_df), [("A", "gas", 2001, 2003, 3, 1)]
    )


def test_annual_change_check_compares_only_consecutive_years(spark):
    feed_df = create_time_series_feed(
        spark,
        "gas_production",
        {"A": {2000: 1, 2001: 2.1, 2002: 3.3, 2004: 9}},
        gas_prod_change_twh=1.0,
    )
    mismatches_df = anomalies.find_annual_change_mismatches(feed_df, tolerance=0.1)
    assert_rows_equal(mismatches_df, [("A", None, 2002, "gas", "production", 1, 1.2)])


def test_outliers_require_three_values_in_window_unless_negative(spark):
    amounts = {
        2000: 4,
        2001: 30,
        2002: 5,
        2003: 5,
        2004: 0.5,
        2005: 6,
        2010: 900,
        2011: -1,
    }
    outliers_df = anomalies.find_consumption_outliers(
        create_time_series_feed(spark, "gas_consumption", {"A": amounts}),
        reach=1,
        factor=5,
    )
    expected = [(2001, 5, "high"), (2004, 5, "low"), (2011, None, "negative")]
    assert_rows_equal(
        collect_tuples(outliers_df, "year", "local_median", "reason"), expected
    )


def test_education_consistency_skips_incomplete_rows_and_tolerates_rounding(spark):
    years_by_level = {"yr_sch_pri": 4.1, "yr_sch_sec": 2.2, "yr_sch_ter": 0.3}
    feed_df = table(
        spark,
        "education_feed",
        [{**years_by_level, "yr_sch": total} for total in (6.6, 6.65, 6.66, None)],
    )
    assert_rows_equal(
        anomalies.check_education_consistency(feed_df), [(None, "years_sum", 3, 1)]
    )
