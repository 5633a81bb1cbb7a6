"""Streaming jobs that monitor both feeds for late arrivals, data readiness and country rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from joulebook.analytics.figures import COUNTRY_YEAR_KEYS
from joulebook.functions.expressions import all_not_null, any_not_null, exprs
from joulebook.functions.measures import (
    HAS_COUNTRY_YEAR,
    RENEWABLE_PRODUCTION,
    YearRange,
    within,
)
from joulebook.model import FEEDS, RANKING_YEARS, RENEWABLES, source_columns
from joulebook.operators.ranking import combined_rank
from joulebook.sources.keyed_table import KeyedTable
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.streaming.runner import StreamJob, replay


def _union_feeds(streams: TableProvider) -> DataFrame:
    """Union both streams by name and add a `feed` column. Columns missing from either stream are filled with nulls."""
    energy, education = (
        streams[feed.table].withColumn("feed", lit(feed.name)) for feed in FEEDS
    )
    return energy.unionByName(education, allowMissingColumns=True)


class _RunningAggregate(StreamJob):
    """Base class for stateful aggregations that upsert their updated groups into `table`."""

    table: KeyedTable

    def apply(self, tables: TableSet, batch: DataFrame) -> None:
        self.table.upsert(tables, batch)

    def result(self, tables: TableSet) -> DataFrame:
        return tables[self.table.name]


class LateDeliveries(_RunningAggregate):
    """Track row counts and arrival delays per feed and release day. Late rows update their original release day."""

    inputs = {
        feed.table: [*COUNTRY_YEAR_KEYS, "released_at", "received_at"] for feed in FEEDS
    }
    table = KeyedTable("release_day", ("feed", "release_day"))

    def __init__(self, late_after_hours: int = 24):
        self.late_after_hours = late_after_hours

    def changes(self, streams: TableProvider) -> DataFrame:
        delay_expr = "double(CAST(received_at - released_at AS decimal(19, 6))) / 3600"
        return (
            _union_feeds(streams)
            .filter("released_at IS NOT NULL")
            .selectExpr(
                "*", "date(released_at) AS release_day", f"{delay_expr} AS delay_hours"
            )
            .groupBy(*self.table.key)
            .agg(
                *exprs(
                    "count(*) AS total_rows",
                    f"count_if(delay_hours > {self.late_after_hours:d}) AS late_rows",
                    f"count_if(NOT {HAS_COUNTRY_YEAR}) AS unusable_rows",
                    "max(delay_hours) AS max_delay_hours",
                    "max(received_at) AS last_received",
                )
            )
        )


class FeedPairing(_RunningAggregate):
    """Emit each country-year once both its energy and schooling data have arrived.

    The state is two timestamps per country-year, whereas a stream-stream join would buffer every row of both feeds.
    """

    inputs = {
        "energy_feed": [
            *COUNTRY_YEAR_KEYS,
            "received_at",
            *source_columns("consumption"),
        ],
        "education_feed": [*COUNTRY_YEAR_KEYS, "received_at", "yr_sch"],
    }
    table = KeyedTable("ready_country_year", tuple(COUNTRY_YEAR_KEYS))

    def changes(self, streams: TableProvider) -> DataFrame:
        has_measures = any_not_null([*source_columns("consumption"), "yr_sch"])
        first_arrival_exprs = (
            f"min(if(feed = '{feed.name}', received_at, NULL)) AS {feed.name}_at"
            for feed in FEEDS
        )
        return (
            _union_feeds(streams)
            .filter(f"{HAS_COUNTRY_YEAR} AND {has_measures}")
            .groupBy(*COUNTRY_YEAR_KEYS)
            .agg(*exprs(*first_arrival_exprs))
            .filter(all_not_null(["energy_at", "education_at"]))
            .selectExpr(
                "*",
                "greatest(energy_at, education_at) AS ready_at",
                """CASE
                    WHEN energy_at > education_at THEN 'energy'
                    WHEN energy_at < education_at THEN 'education'
                    ELSE 'neither'
                END AS waited_for""",
            )
        )


class RenewablesRank(_RunningAggregate):
    """Maintain the combined renewables and schooling ranking from running means, without rescanning earlier rows."""

    inputs = {
        "energy_feed": [
            *COUNTRY_YEAR_KEYS,
            *source_columns("production", sources=RENEWABLES),
        ],
        "education_feed": [*COUNTRY_YEAR_KEYS, "yr_sch"],
    }
    table = KeyedTable("country_mean", ("country", "feed"))
    scores = {"mean_renewables": "energy", "mean_schooling": "education"}

    def __init__(self, years: YearRange = RANKING_YEARS):
        self.years = years

    def changes(self, streams: TableProvider) -> DataFrame:
        filtered_df = _union_feeds(streams).filter(
            f"country IS NOT NULL AND {within(self.years)}"
        )
        mean_expr = expr(
            f"avg(if(feed = 'energy', {RENEWABLE_PRODUCTION}, yr_sch)) AS mean"
        )
        return filtered_df.groupBy(*self.table.key).agg(mean_expr)

    def apply(self, tables: TableSet, batch: DataFrame) -> None:
        super().apply(tables, batch)
        means = tables[self.table.name]
        scores = {
            name: means.filter(f"feed = '{feed}'").withColumnRenamed("mean", name)
            for name, feed in self.scores.items()
        }
        tables.write({"ranking": combined_rank(scores, "country")}, "replace")

    def result(self, tables: TableSet) -> DataFrame:
        return tables["ranking"]


def run_stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through `LateDeliveries` and return the final metrics per feed and release day."""
    return replay(LateDeliveries(), Dataset(spark, data_dir))


def run_stream_feed_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through `FeedPairing` and return the country-years that became ready."""
    return replay(FeedPairing(), Dataset(spark, data_dir))


def run_stream_renewables_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through `RenewablesRank` and return the final ranking."""
    return replay(RenewablesRank(), Dataset(spark, data_dir))
