"""Tests for reports, quality checks and analytics using small synthetic datasets and hand-calculated expected values."""

import math

from joulebook.analytics import education, energy, rankings, relations
from joulebook.plans import revisions
from joulebook.quality import anomalies, files, profile
from joulebook.reports import comparisons
from joulebook.streaming.monitors import run_stream_renewables_rank
from joulebook.warehouse import views
from tests.support import (
    assert_rows_equal,
    day,
    build_inbox_rows,
    create_time_series_feed,
    create_warehouse_tables,
    table,
    collect_tuples,
    write_dataset,
)


def build_rows(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in rows]


def test_education_growth_requires_positive_baseline_and_ranks_ties_equally(spark):
    schooling = {
        "A": {2000: [3.0, 5.0], 2010: [6.0]},
        "B": {2000: [2.0], 2010: [3.0]},
        "C": {2000: [10.0], 2010: [9.0]},
        "D": {2000: [0.0], 2010: [9.0]},
    }
    tables = create_warehouse_tables(
        spark, {"A": {1969: [100.0], 1970: [1.0], 2010: [2.0, 2.0]}}, schooling
    )
    assert_rows_equal(
        comparisons.education_growth_percent(tables),
        [
            (1, "A", 4, 6, 50, 1, 5, 5),
            (2, "B", 2, 3, 50, 1, None, None),
            (3, "C", 10, 9, -10, 3, None, None),
        ],
    )


def test_consumption_per_school_year_leaves_null_ratios_unranked(spark):
    coal = {
        "A": {1950: [10.0], None: [20.0]},
        "B": {2010: [40.0]},
        "C": {2010: [7.0]},
        "D": {2010: [None]},
    }
    schooling = {
        "A": {2010: [4.0, 6.0]},
        "B": {2010: [5.0], 2000: [1.0]},
        "C": {2010: [0.0]},
        "E": {2010: [3.0]},
    }
    assert_rows_equal(
        comparisons.consumption_per_school_year(
            create_warehouse_tables(spark, coal, schooling)
        ).drop("country_id"),
        [
            ("A", 30, 5, 6, 2),
            ("B", 40, 5, 8, 1),
            ("C", 7, 0, None, None),
            ("D", None, None, None, None),
        ],
    )


def test_correlation_matrix_weights_countries_equally(spark):
    # Totals 1, 2, 3 vs. means 1, 3, 2: the sum of deviation products is 1 and each sum of squared deviations is 2.
    coal = {"A": {1990: [1.0]}, "B": {1990: [1.0], 2000: [1.0]}, "C": {2010: [3.0]}}
    tables = create_warehouse_tables(
        spark,
        coal,
        {"A": {2010: [0.0, 1.0, 2.0]}, "B": {2010: [3.0]}, "C": {2010: [2.0]}},
    )
    tables["attainment"] = table(
        spark, "attainment", build_rows("cohort_id pct_none", (0, 50.0), (4, 10.0))
    )
    matrix_df = comparisons.attainment_correlation_matrix(tables).filter(
        "countries > 0 AND measure = 'production'"
    )
    assert_rows_equal(
        matrix_df.drop("measure"),
        [("coal", "years_total", 3, 0.5), ("coal", "pct_none", 2, -1)],
    )


def test_education_facts_left_joins_cohorts_to_all_schooling_and_attainment_rows(spark):
    tables = create_warehouse_tables(spark, {}, {"A": {2000: [1.0, 2.0]}})
    tables["schooling"] = table(
        spark,
        "schooling",
        build_rows("schooling_id cohort_id", (1, 0), (2, 0), (3, 99)),
    )
    tables["attainment"] = table(
        spark, "attainment", build_rows("attainment_id cohort_id", (7, 0), (8, 0))
    )
    fact_rows = collect_tuples(
        views.education_facts(tables),
        "cohort_id",
        "schooling_id",
        "attainment_id",
        "country",
    )
    assert_rows_equal(
        fact_rows,
        [
            (0, 1, 7, "A"),
            (0, 1, 8, "A"),
            (0, 2, 7, "A"),
            (0, 2, 8, "A"),
            (1, None, None, "A"),
        ],
    )


def test_headers_are_counted_once_per_file(spark):
    inbox_df = table(
        spark,
        "csv_files",
        build_inbox_rows("energy", 'year,"country",year', "\nCountry,year\nA,1", None),
    )
    assert_rows_equal(
        files.check_csv_headers(inbox_df)
        .filter("files_with > 0 OR column_name = 'gas_production'")
        .drop("feed"),
        [
            ("country", "required", 1, 2, day(1), day(1)),
            ("year", "required", 2, 1, day(1), day(2)),
            ("Country", "ignored", 1, 2, day(2), day(2)),
            ("gas_production", "optional", 0, 3, None, None),
        ],
    )


def test_coverage_counts_rows_and_shared_years(spark):
    country_df = table(
        spark,
        "country",
        build_rows("country_id country", (1, "A"), (2, "B"), (3, None)),
    )
    energy_df = table(
        spark,
        "energy_feed",
        build_rows("year", (1990,), (2000,), (2000,), (None,), country="A"),
    )
    education_df = table(
        spark,
        "education_feed",
        build_rows("country year", ("A", 2000), ("A", 2005), ("a", 2000)),
    )
    assert_rows_equal(
        profile.compute_country_coverage(country_df, energy_df, education_df),
        [
            ("A", True, 4, 2, 2, 2, 1, 2000, 2000),
            ("B", True, 0, 0, 0, 0, 0, None, None),
            ("a", False, 0, 1, 0, 1, 0, None, None),
        ],
    )


def test_energy_balance_uses_only_years_with_production_and_consumption(spark):
    rows = [
        ("A", 1990, 2.0, 4.0),
        ("A", 1999, 1.0, 2.0),
        ("B", 1995, 9.0, 0.0),
        ("A", 2000, 4.0, 2.0),
    ]
    energy_df = table(
        spark,
        "energy_feed",
        build_rows(
            "country year gas_production gas_consumption", *rows, ("B", 2000, 5.0)
        ),
    )
    assert_rows_equal(
        energy.build_energy_balance_rollup(energy_df).drop("source"),
        [
            ("country", 1990, "A", 1, 3, 6, 0.5),
            ("country", 1990, "B", 1, 9, 0, None),
            ("country", 2000, "A", 1, 4, 2, 2),
            ("decade", 1990, None, 2, 12, 6, 2),
            ("decade", 2000, None, 1, 4, 2, 2),
            ("source", None, None, 2, 16, 8, 2),
        ],
    )


def test_gender_gap_is_population_weighted_and_skips_years_with_one_sex(spark):
    rows_1990 = [(1990, "F", 3.0, 2.0), (1990, "F", 1.0, 6.0), (1990, "M", 1.0, 6.0)]
    later_rows = [
        (1995, "M", 1.0, 7.0),
        (2000, "F", 1.0, 6.0),
        (2000, "M", 1.0, 8.0),
        (2000, "MF", 1.0, 1.0),
    ]
    rows = build_rows(
        "year sex pop yr_sch",
        *rows_1990,
        *later_rows,
        country="A",
        agefrom=15,
        ageto=24
    )
    gaps_df = education.compute_schooling_gender_gap(
        table(spark, "education_feed", rows)
    ).drop("country", "agefrom", "ageto")
    assert_rows_equal(
        gaps_df, [(1990, 3, 6, 3, 0.5, None, None), (2000, 6, 8, 2, 0.75, 1990, -1)]
    )


def test_attainment_cube_uses_latest_release_and_distinguishes_null_region_from_subtotals(
    spark,
):
    releases = [
        ("A", "East", "F", day(1), 9.0, 90.0),
        ("A", "East", "F", day(2), 2.0, 10.0),
    ]
    common_fields = {
        "year": 2000,
        "agefrom": 15,
        "ageto": 999,
        "lp": 0.0,
        "ls": 0.0,
        "lh": 0.0,
    }
    rows = build_rows(
        "country world_region sex released_at pop lu",
        *releases,
        ("B", None, "F", None, 1.0, 50.0),
        **common_fields
    )
    cube_df = education.build_attainment_cube(table(spark, "education_feed", rows))
    assert_rows_equal(
        collect_tuples(
            cube_df, "grain", "world_region", "sex", "people", "people_none"
        ),
        [
            ("region_sex", "East", "F", 2000, 200),
            ("region_sex", None, "F", 1000, 500),
            ("region", "East", None, 2000, 200),
            ("region", None, None, 1000, 500),
            ("sex", None, "F", 3000, 700),
            ("all", None, None, 3000, 700),
        ],
    )


def test_correlates_renewable_growth_with_schooling_gain_over_ten_years(spark):
    # Production doubles 1, 2 and 3 times vs. schooling gains of 1, 3 and 2 years. D is excluded because its baseline is zero.
    start_end_by_country = {
        "A": (1.0, 2.0),
        "B": (1.0, 4.0),
        "C": (2.0, 16.0),
        "D": (0.0, 5.0),
    }
    wind_df = create_time_series_feed(
        spark,
        "wind_production",
        {
            country: dict(zip((2000, 2010), values))
            for country, values in start_end_by_country.items()
        },
    )
    schooling_df = create_time_series_feed(
        spark,
        "yr_sch",
        {
            country: {2000: 5.0, 2010: end}
            for country, end in zip(start_end_by_country, (6.0, 8.0, 7.0, 9.0))
        },
    )
    assert_rows_equal(
        relations.correlate_renewable_growth_with_schooling_gain(wind_df, schooling_df),
        [(2000, 3, 2 * math.log(2), 2, 0.5)],
    )


def test_rank_correlation_assigns_average_rank_to_ties(spark):
    # Ranks 1, 2.5, 2.5, 4 vs. 1, 2, 3, 4 give a Spearman correlation of 4.5 / sqrt(4.5 * 5).
    gas_df = create_time_series_feed(
        spark,
        "gas_production",
        {country: {2000: x} for country, x in zip("ABCD", (-1.0, 3.0, 3.0, 1e9))},
    )
    schooling_df = create_time_series_feed(
        spark,
        "yr_sch",
        {country: {2000: float(y)} for y, country in enumerate("ABECD")},
    )
    assert_rows_equal(
        relations.compute_source_rank_correlation(gas_df, schooling_df),
        [(2000, "gas", 4, math.sqrt(0.9))],
    )


def test_schooling_quintiles_group_ties_and_report_median_energy_use(spark):
    schooling_df = create_time_series_feed(
        spark,
        "yr_sch",
        {country: {2000: y} for country, y in zip("ABCDE", (2.0, 2.0, 5.0, 7.0, 9.0))},
    )
    consumption = {
        country: {2000: x} for country, x in zip("ABCE", (1.0, 4.0, 6.0, 8.0))
    }
    gas_df = create_time_series_feed(
        spark, "gas_consumption", consumption, population=10**6
    )
    assert_rows_equal(
        relations.compute_energy_use_by_schooling_level(gas_df, schooling_df).drop(
            "year", "source"
        ),
        [(1, 2, 2500, 2), (3, 1, 6000, 5), (5, 1, 8000, 9)],
    )


def test_rank_change_compares_only_consecutive_decades(spark):
    production = {
        "A": {1990: 1.0, 1999: 3.0, 2000: 9.0, 2020: 1.0},
        "B": {1990: 5.0, 2000: 5.0},
        "C": {1990: 7.0},
    }
    schooling = {"A": {1990: 4.0, 2000: 6.0, 2020: 7.0}, "B": {1995: 5.0, 2005: 6.0}}
    assert_rows_equal(
        rankings.rank_renewables_by_decade(
            create_time_series_feed(spark, "wind_production", production),
            create_time_series_feed(spark, "yr_sch", schooling),
        ),
        [
            ("A", 1990, 2, 4, 2.5, None),
            ("B", 1990, 5, 5, 1.5, None),
            ("A", 2000, 9, 6, 1, 1.5),
            ("B", 2000, 5, 6, 1.5, 0),
            ("A", 2020, 1, 7, 1, None),
        ],
    )


def test_revision_inflation_compares_all_rows_with_latest_releases(spark):
    rows = [
        ("A", 2000, day(1), 10.0),
        ("A", 2000, day(2), 6.0),
        ("A", 2001, day(1), 2.0),
        ("B", 2000, day(1), 5.0),
    ]
    energy_df = table(
        spark,
        "energy_feed",
        build_rows("country year released_at coal_consumption", *rows),
    )
    assert_rows_equal(
        anomalies.measure_revision_inflation(energy_df), [("A", 1, 18, 8, 125)]
    )


def test_schooling_as_of_ignores_later_releases_and_later_cohorts(spark):
    rows = [
        ("A", "F", day(1), 4.0),
        ("A", "F", day(5), 5.0),
        ("A", "F", day(9), 6.0),
        ("A", "M", day(9), 10.0),
    ]
    releases = build_rows(
        "country sex released_at yr_sch", *rows, ("B", "F", day(6), 1.0), year=2000
    )
    history_df = revisions.revision_history(table(spark, "education_feed", releases))
    assert_rows_equal(
        revisions.get_schooling_as_of(history_df, day(5)), [("A", 2000, 5, 8)]
    )


def test_streaming_rank_accounts_for_late_rows_and_countries_in_only_one_feed(
    spark, tmp_path
):
    wind_rows = [
        ("A", 2000, 9.0, day(1)),
        ("B", 2000, 6.0, day(1)),
        ("C", 1980, 7.0, day(5)),
        ("A", 2010, None, day(9)),
    ]
    schooling_rows = [
        ("A", 2000, 8.0, day(1)),
        ("B", 2000, 4.0, day(5)),
        ("B", 2011, 99.0, day(9)),
    ]
    feeds = {
        "energy_feed": build_rows(
            "country year wind_production received_at", *wind_rows
        ),
        "education_feed": build_rows(
            "country year yr_sch received_at", *schooling_rows
        ),
    }
    assert_rows_equal(
        run_stream_renewables_rank(spark, write_dataset(tmp_path, feeds)),
        [("A", 4.5, 8, 2), ("B", 6, 4, 2)],
    )
