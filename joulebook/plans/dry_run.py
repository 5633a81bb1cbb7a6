"""Preview the output of each step of a feed load without writing it.

Ids are derived from row positions in the feed files, so they match the ids that the real load would assign.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from joulebook.model import EDUCATION_FEED, ENERGY_FEED, ID_COLUMNS, Feed
from joulebook.plans.feed_loads import (
    get_distinct_country_names,
    read_feed,
    filter_valid_rows,
)
from joulebook.sources.tables import Dataset
from joulebook.warehouse import normalize
from joulebook.warehouse.store import Warehouse


@dataclass(frozen=True)
class LoadPreview:
    """A feed's valid `records` with the ids they would be assigned, and the rows they would insert into `tables`."""

    records: DataFrame
    tables: dict[str, DataFrame]


def preview_load(warehouse: Warehouse, feed: Feed, path: str) -> LoadPreview:
    """Return the rows that `load_feed` would insert into the warehouse."""
    records = filter_valid_rows(read_feed(warehouse.spark, feed, path).rows, feed)
    first_ids = warehouse.reserve_ids(normalize.count_required_ids([feed], span=0))
    new_countries = normalize.build_new_countries(
        records, warehouse["country"], first_ids
    )
    all_countries = warehouse["country"].unionByName(new_countries)
    table_name = normalize.record_table(feed)
    records_with_ids = normalize.with_country_id(records, all_countries).selectExpr(
        f"{first_ids[table_name]} + row_no AS {ID_COLUMNS[table_name]}",
        "country_id",
        *feed.columns,
    )
    return LoadPreview(
        records_with_ids,
        {
            "country": new_countries,
            **normalize.build_fact_tables(feed, records, all_countries, first_ids),
        },
    )


def _preview_dataset_feed(
    spark: SparkSession, data_dir: str, feed: Feed
) -> LoadPreview:
    return preview_load(
        Warehouse.scratch(spark, data_dir),
        feed,
        Dataset(spark, data_dir).path(feed.table),
    )


def run_country_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country names across both feeds."""
    return get_distinct_country_names(*Dataset(spark, data_dir).feeds())


def run_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy feed in the loader's schema: all 48 measures, with nulls for those missing from the files."""
    return Dataset(spark, data_dir)[ENERGY_FEED.table].selectExpr(*ENERGY_FEED.columns)


def run_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `cohort_id` that each valid education row would be assigned. Duplicate rows get distinct ids."""
    records = _preview_dataset_feed(spark, data_dir, EDUCATION_FEED).records
    return records.select("cohort_id", "country", "year", "sex", "agefrom", "ageto")


def run_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing or new `country_id` that each valid energy row would resolve to."""
    return _preview_dataset_feed(spark, data_dir, ENERGY_FEED).records.select(
        "country_year_id", "country", "year", "country_id"
    )


def run_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `cohort` rows that the education feed would insert, with their age band labels and populations."""
    return _preview_dataset_feed(spark, data_dir, EDUCATION_FEED).tables["cohort"]


def run_schooling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years-of-schooling rows that the education feed would insert."""
    return _preview_dataset_feed(spark, data_dir, EDUCATION_FEED).tables["schooling"]


def run_attainment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attainment percentage rows that the education feed would insert."""
    return _preview_dataset_feed(spark, data_dir, EDUCATION_FEED).tables["attainment"]


def run_energy_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight `energy` rows unpivoted from each energy feed row, including those with all-null measures."""
    return _preview_dataset_feed(spark, data_dir, ENERGY_FEED).tables["energy"]


def run_electricity_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight `electricity` rows unpivoted from each energy feed row, including those with all-null measures."""
    return _preview_dataset_feed(spark, data_dir, ENERGY_FEED).tables["electricity"]


def run_source_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table rows that would link each new `energy` row to its `electricity` row."""
    return _preview_dataset_feed(spark, data_dir, ENERGY_FEED).tables["source_link"]


def run_source_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `country_year` rows that the energy feed would insert, with a link id for each of the eight sources."""
    return _preview_dataset_feed(spark, data_dir, ENERGY_FEED).tables["country_year"]
