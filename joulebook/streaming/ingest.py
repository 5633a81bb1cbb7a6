"""Streaming jobs for CSV ingestion, running energy totals and education cohort upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from joulebook.analytics.figures import AREA_YEAR_KEYS
from joulebook.functions.expressions import any_not_null, exprs
from joulebook.functions.measures import AGE_BAND, HAS_COUNTRY_YEAR, POPULATION
from joulebook.model import EDUCATION_FEED, FEEDS, SCHEMAS, source_columns
from joulebook.operators.joins import broadcast_if_small
from joulebook.operators.latest import timestamped_value_expr, get_max_row_per_key
from joulebook.operators.reshape import union_all, unpivot_sources
from joulebook.plans.feed_loads import filter_invalid_rows, filter_valid_rows
from joulebook.plans.file_loads import write_typed_records
from joulebook.sources.csv_files import (
    FILE_COLUMNS,
    filter_files_by_feed,
    filter_files_by_id,
)
from joulebook.sources.keyed_table import KeyedTable
from joulebook.sources.scratch import checkpoint_rows, staged
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.streaming.runner import StreamJob, replay


class CsvIngest(StreamJob):
    """Ingest incoming CSV files, quarantining invalid files and skipping duplicates.

    Files are deduplicated by the SHA-256 content hash stored in `seen_text`, so duplicates are dropped before any
    content is shuffled or parsed. `skipped_file` records each duplicate with the original's id in `first_copy`.
    """

    inputs = {"csv_files": SCHEMAS["csv_files"]}

    def apply(self, tables: TableSet, batch: DataFrame) -> None:
        files = filter_files_by_feed(batch, FEEDS)
        dedup_keys = ["feed", "digest"]
        hashed_files = checkpoint_rows(
            files.selectExpr(
                *FILE_COLUMNS, "unhex(sha2(coalesce(csv_text, ''), 256)) AS digest"
            )
        )
        seen_hashes = hashed_files.selectExpr(
            *dedup_keys, "file_id AS first_copy"
        ).limit(0)
        if "seen_text" in tables:
            batch_hashes = broadcast_if_small(
                hashed_files.select(*dedup_keys), hashed_files.count(), row_bytes=96
            )
            seen_hashes = checkpoint_rows(
                tables["seen_text"].join(batch_hashes, dedup_keys, "left_semi")
            )
        new_hashes = (
            hashed_files.groupBy(*dedup_keys)
            .agg(F.min("file_id").alias("first_copy"))
            .join(seen_hashes, dedup_keys, "left_anti")
        )
        tables.write({"seen_text": new_hashes}, "append")
        duplicates = hashed_files.join(
            seen_hashes.unionByName(tables.last_written("seen_text")), dedup_keys
        ).filter("file_id != first_copy")
        tables.write(
            {"skipped_file": duplicates.select(*FILE_COLUMNS, "first_copy")}, "append"
        )
        new_file_ids = tables.last_written("seen_text").selectExpr(
            "first_copy AS file_id"
        )
        write_typed_records(tables, filter_files_by_id(files, new_file_ids))

    def result(self, tables: TableSet) -> DataFrame:
        records = union_all(
            tables[f"{feed.name}_record"].selectExpr(
                f"'{feed.name}' AS feed", "country", "year", "file_id"
            )
            for feed in FEEDS
        )
        return records.groupBy("feed", "country").agg(
            *exprs(
                "count(DISTINCT file_id) AS files",
                "count(*) AS records",
                "min(year) AS first_year",
                "max(year) AS last_year",
            )
        )


class EnergyTotals(StreamJob):
    """Maintain energy totals per country and source, with revisions replacing earlier values.

    The only state is `area_figure`, which stores the latest values and their release timestamps per area and year.
    Each of its buckets has subtotals by country. A batch re-aggregates the buckets it rewrote, then rolls up the
    subtotals of the affected countries. Old values are never subtracted, so rounding error does not accumulate.
    """

    measures = ("production", "consumption")
    inputs = {
        "energy_feed": [*AREA_YEAR_KEYS, "released_at", *source_columns(*measures)]
    }
    figures = KeyedTable(
        "area_figure", tuple(AREA_YEAR_KEYS), bucketed_by=("country", "area")
    )
    subtotals = KeyedTable(
        "subtotal", ("country", "source", "figure_bucket"), bucketed_by=("country",)
    )
    totals = KeyedTable(
        "country_total", ("country", "source"), bucketed_by=("country",)
    )

    def changes(self, streams: TableProvider) -> DataFrame:
        value_exprs = (
            f"{timestamped_value_expr(name, 'released_at')} AS {name}"
            for name in source_columns(*self.measures)
        )
        return (
            streams["energy_feed"]
            .filter(HAS_COUNTRY_YEAR)
            .selectExpr(*AREA_YEAR_KEYS, *value_exprs)
        )

    def apply(self, tables: TableSet, batch: DataFrame) -> None:
        columns = source_columns(*self.measures)
        merged_df = self.figures.merge(
            tables, batch, [f"max({name}) AS {name}" for name in columns]
        )
        yearly_values = merged_df.withColumn(
            "figure_bucket", self.figures.bucket(tables)
        ).selectExpr(
            "country",
            "figure_bucket",
            "year AS last_year",
            *(f"{name}.value AS {name}" for name in columns),
        )
        total_columns = {f"total_{name}": name for name in self.measures}
        amounts = unpivot_sources(
            yearly_values, ["country", "figure_bucket", "last_year"], total_columns
        ).filter(any_not_null(total_columns))
        subtotals = self._added_up(amounts, self.subtotals).join(
            batch.select("country").distinct(), "country"
        )
        self.totals.upsert(
            tables,
            self._added_up(self.subtotals.upsert(tables, subtotals), self.totals),
        )

    def result(self, tables: TableSet) -> DataFrame:
        return tables[self.totals.name]

    def _added_up(self, df: DataFrame, target: KeyedTable) -> DataFrame:
        sum_exprs = (f"sum(total_{name}) AS total_{name}" for name in self.measures)
        return df.groupBy(*target.key).agg(
            *exprs(*sum_exprs, "max(last_year) AS last_year")
        )


class EducationUpsert(StreamJob):
    """Upsert the latest release and row count for each cohort, and quarantine invalid rows.

    The state store holds each cohort's latest row and count. Invalid rows bypass the aggregation within the same
    stream, so both tables are committed atomically.
    """

    inputs = {"education_feed": SCHEMAS["education_feed"]}
    cohorts = KeyedTable("latest_cohort", (*AREA_YEAR_KEYS, "sex", "age_band"))

    def changes(self, streams: TableProvider) -> DataFrame:
        feed_df = streams["education_feed"]
        key_columns = self.cohorts.key
        valid_df = filter_valid_rows(feed_df, EDUCATION_FEED).withColumn(
            "age_band", expr(AGE_BAND)
        )
        latest_df = get_max_row_per_key(
            valid_df,
            key_columns,
            ["released_at", "pop", "yr_sch"],
            "count(*) AS rows_seen",
        ).selectExpr(
            *key_columns,
            f"{POPULATION} AS population",
            "yr_sch AS years_total",
            "released_at",
            "rows_seen",
        )
        invalid_df = filter_invalid_rows(feed_df, EDUCATION_FEED).selectExpr(
            "struct(*) AS set_aside"
        )
        return latest_df.unionByName(invalid_df, allowMissingColumns=True)

    def apply(self, tables: TableSet, batch: DataFrame) -> None:
        with staged(batch) as staged_df:
            tables.write(
                {
                    "education_quarantine": staged_df.filter(
                        "set_aside IS NOT NULL"
                    ).select("set_aside.*")
                },
                "append",
            )
            self.cohorts.upsert(
                tables, staged_df.filter("set_aside IS NULL").drop("set_aside")
            )

    def result(self, tables: TableSet) -> DataFrame:
        return tables[self.cohorts.name]


def run_stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `csv_files` through `CsvIngest` and return file and record counts by feed and country."""
    return replay(CsvIngest(), Dataset(spark, data_dir))


def run_stream_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the energy feed through `EnergyTotals` and return the final totals."""
    return replay(EnergyTotals(), Dataset(spark, data_dir))


def run_stream_education_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the education feed through `EducationUpsert` and return the final table."""
    return replay(EducationUpsert(), Dataset(spark, data_dir))
