"""Test the standard reports against hand-calculated results for six countries, including row order."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from joulebook.model import ENERGY_FEED, SOURCES, WAREHOUSE_SCHEMAS
from joulebook.plans.feed_loads import load_feed, rebuild_from_feeds
from joulebook.plans.reporting import get_top_rows, parse_report_names, save_reports
from joulebook.reports import questions, workings
from joulebook.warehouse.store import Warehouse
from tests.support import (
    assert_rows_equal,
    create_warehouse_tables,
    collect_tuples,
    write_table,
)

SCHOOLING = {
    2000: {"A": [4, 6], "B": [8], "C": [2], "E": [12]},
    2010: {"A": [7, 9], "B": [9], "C": [11], "E": [13], "G": [3]},
}


def energy_row(
    country: str,
    year: int,
    production: int,
    step: int,
    consumption: int,
    sources=SOURCES,
) -> dict:
    row = {"country": country, "year": year}
    for index, source in enumerate(sources):
        row[f"{source}_production"] = production + index * step
        row[f"{source}_electricity"] = (production + index * step) / 2
        row[f"{source}_consumption"] = consumption + index
    return row


@pytest.fixture(scope="module")
def feed_paths(tmp_path_factory):
    energy_rows = [
        energy_row("A", 1970, 10, 1, 100),
        energy_row("A", 2010, 20, 2, 50),
        energy_row("B", 1980, 40, -4, 10),
        energy_row("B", 2011, 5, 0, 500),
        energy_row("C", 2010, 8, 3, 20, sources=SOURCES[:-1]),
        energy_row("D", 2000, 100, 0, 1),
        {"country": "G", "year": 2010},
    ]
    education_rows = [
        {
            "country": country,
            "year": year,
            "sex": sex,
            "agefrom": 15,
            "ageto": 999,
            "pop": 1,
            "yr_sch": schooling_years,
        }
        for year, countries in SCHOOLING.items()
        for country, cohorts in countries.items()
        for sex, schooling_years in zip("FM", cohorts)
    ]
    feed_dir = tmp_path_factory.mktemp("feeds")
    return write_table(feed_dir / "e", "energy_feed", energy_rows), write_table(
        feed_dir / "s", "education_feed", education_rows
    )


@pytest.fixture(scope="module")
def tables(spark, feed_paths):
    warehouse = Warehouse.scratch(spark)
    rebuild_from_feeds(warehouse, *feed_paths)
    return {name: warehouse[name] for name in WAREHOUSE_SCHEMAS}


def assert_report_equal(report_df, expected):
    assert_rows_equal(report_df.drop("country_id"), expected, ordered=True)


def test_variation_requires_total_for_every_source(tables):
    assert_report_equal(
        questions.education_variation(tables),
        [
            ("A", 3, 30, 33, 36, 39, 42, 45, 24, 25.5),
            ("B", 1, 40, 36, 32, 28, 24, 20, 8, 6),
        ],
    )


def test_variation_supports_percent_change_and_measure_overrides(tables):
    report_df = questions.education_variation(
        tables, change="percent", measure_of={"hydro": "consumption"}
    )
    assert_report_equal(
        report_df.select("country", "schooling_change", "total_hydro"),
        [("A", 60, 162), ("B", 12.5, 16)],
    )


def test_variation_is_empty_when_measure_is_missing_from_feed(tables):
    assert questions.education_variation(
        tables, measure_of={"solar": "production_change"}
    ).isEmpty()


def test_consumption_repeats_per_cohort_and_sorts_nulls_first(tables):
    assert_report_equal(
        questions.energy_vs_education(tables, "consumption"),
        [
            ("G", None, 3),
            ("B", 4136, 9),
            ("A", 1256, 7),
            ("A", 1256, 9),
            ("C", 161, 11),
            ("D", 36, None),
        ],
    )


def test_production_by_country(tables):
    assert_report_equal(
        questions.energy_vs_education(tables, "production", grain="country"),
        [
            ("G", None, 3),
            ("D", 800, None),
            ("A", 324, 8),
            ("B", 248, 9),
            ("C", 119, 11),
        ],
    )


def test_correlations_are_sorted_by_signed_value(tables):
    expected = {
        "nuclear": -0.5,
        "biofuel": -0.589344,
        "hydro": -0.628443,
        "coal": -0.696398,
        "fossil_fuel": -0.739104,
        "solar": -0.803594,
        "gas": -0.835410,
        "wind": -0.864242,
    }
    report_df = questions.source_education_correlation(tables)
    assert_report_equal(
        report_df.select("source", F.round("correlation", 6)), expected.items()
    )


def test_correlation_report_includes_sources_without_pairs(tables):
    report_df = questions.source_education_correlation(tables, year=1900)
    assert_report_equal(
        report_df.drop("source_label"),
        [(source, 0, None) for source in sorted(SOURCES)],
    )


def test_ranks_are_computed_before_join(tables):
    assert_report_equal(
        questions.renewables_education_rank(tables),
        [
            ("B", 116, 8.5, 2.0),
            ("A", 102, 6.5, 3.0),
            ("C", 65, 6.5, 3.5),
            ("G", 0, 3, 5.0),
        ],
    )


def test_country_with_only_null_schooling_ranks_first(tables):
    with_nulls_df = tables["schooling"].withColumn(
        "years_total", expr("nullif(years_total, 3)")
    )
    ranking_df = workings.rank_by_score(
        {**tables, "schooling": with_nulls_df}, "mean_schooling", "place"
    )
    assert dict(collect_tuples(ranking_df, "country", "place")) == {
        "G": 1,
        "E": 2,
        "B": 3,
        "A": 4,
        "C": 4,
    }


def test_swapped_feed_columns_can_be_remapped(warehouse, feed_paths):
    swapped_feed = replace(
        ENERGY_FEED,
        measures={
            **ENERGY_FEED.measures,
            "production": "consumption",
            "consumption": "production",
        },
    )
    load_feed(warehouse, swapped_feed, feed_paths[0], "replace")
    totals = dict(
        collect_tuples(
            questions.energy_vs_education(warehouse, "consumption"),
            "country",
            "total_consumption",
        )
    )
    assert totals == {"G": None, "D": 800, "A": 324, "B": 248, "C": 119}


def test_parse_report_names_requires_exact_match():
    names = parse_report_names("correlacao, all,all,")
    assert names[:3] == ["correlacao", " all", "education-variation"] and names[7:] == [
        ""
    ]


@pytest.mark.usefixtures("as_if_large")
def test_saved_report_preserves_row_order_across_files(tables, tmp_path, caplog):
    skipped, saved = save_reports(tables, "nonsense,consumo-educacao", str(tmp_path))
    assert skipped.result is None and "nonsense" in caplog.text
    assert len(saved.result.inputFiles()) > 1
    assert collect_tuples(get_top_rows(saved.result, 5), "country") == list(
        zip("GBAAC")
    )


def test_skew_handling_does_not_change_report(spark, as_if_large):
    warehouse_tables = create_warehouse_tables(
        spark, {"A": {2000: [5.0]}, "B": {2000: [7.0]}, "C": {2000: [9.0]}}, {}
    )
    cohorts_df = spark.range(30_000).selectExpr(
        "id AS cohort_id",
        "id AS schooling_id",
        "2010 AS year",
        "if(id < 3, 2L, 1L) AS country_id",
        "6D AS years_total",
    )
    warehouse_tables |= {
        "cohort": cohorts_df.drop("schooling_id", "years_total"),
        "schooling": cohorts_df.drop("year", "country_id"),
    }
    report_df = questions.energy_vs_education(warehouse_tables, "consumption")
    assert Counter(collect_tuples(report_df)) == {
        (1, "A", 5, 6): 29_997,
        (2, "B", 7, 6): 3,
        (3, "C", 9, None): 1,
    }
