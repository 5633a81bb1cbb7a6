"""Test that approximate aggregations stay within their stated error bounds."""

import numpy as np
import pytest

from joulebook.analytics import sketches
from joulebook.model import SOURCES
from tests.support import connect_duckdb, collect_tuples

CONSUMPTION_SQL = """(
    SELECT replace(name, '_consumption', '') AS source, country, year, amount, year // 10 * 10 AS decade
    FROM (UNPIVOT energy_feed ON COLUMNS('_consumption$') INTO NAME name VALUE amount)
    WHERE year IS NOT NULL AND source != 'oil')"""


def test_approx_quantiles_are_input_values_within_rank_error(spark, folder):
    groups = connect_duckdb(folder).sql(
        f"SELECT (source, decade), list(amount) FROM {CONSUMPTION_SQL} GROUP BY ALL"
    )
    groups = {key: np.array(values) for key, values in groups.fetchall()}
    result = collect_tuples(sketches.run_approx_consumption_quantiles(spark, folder))
    assert len(result) == 5 * len(groups)
    for source, decade, percentile, count, quantile in result:
        values = groups[source, decade]
        assert count == len(values) and quantile in values
        assert (
            (values < quantile).mean() - 0.002
            <= percentile / 100
            <= (values <= quantile).mean() + 0.002
        )


def test_country_counts_are_within_tolerance_and_row_counts_are_exact(spark, folder):
    period_counts = connect_duckdb(folder).sql(
        f"""SELECT source, ['year', 'decade', 'all'][grouping(year, decade)], coalesce(year, decade),
                   count(*), count(DISTINCT country)
            FROM {CONSUMPTION_SQL} WHERE amount > 0 AND country IS NOT NULL
            GROUP BY source, GROUPING SETS (year, decade, ())"""
    )
    expected = {row[:3]: row[3:] for row in period_counts.fetchall()}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(
            sketches.run_approx_reporting_countries(spark, folder)
        )
    }
    assert actual == {
        key: (row_count, pytest.approx(country_count, abs=1))
        for key, (row_count, country_count) in expected.items()
    }


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    def estimate_counts(df) -> dict:
        feed_df = df.selectExpr(
            "string(id) AS country",
            "2000 AS year",
            *(f"1D AS {s}_consumption" for s in SOURCES),
        )
        return dict(
            collect_tuples(
                sketches.estimate_reporting_countries(
                    sketches.country_sketches(feed_df)
                ),
                "grain",
                "countries",
            )
        )

    ids_df = spark.range(0, 100_000, numPartitions=1)
    baseline = estimate_counts(ids_df)
    assert baseline["all"] == pytest.approx(100_000, rel=0.03)
    assert baseline == estimate_counts(
        ids_df.union(ids_df.sample(0.5, seed=1)).repartition(5)
    )
