"""Load parsed feed rows into the warehouse, quarantining rows with missing required values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from joulebook.functions.expressions import all_not_null, exprs
from joulebook.model import (
    EDUCATION_FEED,
    ENERGY_FEED,
    ENERGY_MEASURES,
    MEASURES,
    SCHEMAS,
    Feed,
)
from joulebook.operators.numbering import NumberedRows, numbered, read_with_row_numbers
from joulebook.operators.reshape import union_all
from joulebook.plans import audits
from joulebook.plans.file_loads import FaultyFilesError
from joulebook.sources.files import list_data_files
from joulebook.sources.table_set import WriteMode, is_replace_mode
from joulebook.sources.tables import Dataset, nullify_non_finite
from joulebook.warehouse import normalize, views
from joulebook.warehouse.store import Warehouse


def filter_valid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows in which all of the feed's required values are non-null."""
    return df.filter(all_not_null(feed.required_values))


def filter_invalid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows with a null required value, listing the affected columns in `missing_values`."""
    missing_columns_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in feed.required_values
    )
    invalid_df = df.filter(f"NOT {all_not_null(feed.required_values)}")
    return invalid_df.withColumn(
        "missing_values", expr(f"concat_ws(',', {missing_columns_sql})")
    )


def validate_feed_schema(spark: SparkSession, feed: Feed, path: str) -> None:
    """Raise unless the path contains Parquet files with the feed's required columns. Zero rows are allowed."""
    list_data_files(spark, path)
    if missing_columns := set(feed.required_columns) - set(
        spark.read.parquet(path).columns
    ):
        raise FaultyFilesError(
            f"{path} is no {feed.name} feed: absent_column {min(missing_columns)}"
        )


def read_feed(spark: SparkSession, feed: Feed, path: str) -> NumberedRows:
    """Read a feed's Parquet files with row numbers. Columns resolve by name; missing optional ones are null."""
    validate_feed_schema(spark, feed, path)
    raw_feed = read_with_row_numbers(spark, path, SCHEMAS[feed.table])
    return NumberedRows(
        nullify_non_finite(raw_feed.rows, only=feed.required_values), raw_feed.span
    )


def write_feed(warehouse: Warehouse, feed: Feed, path: str, mode: WriteMode) -> None:
    """Perform the writes of `load_feed` without committing, for callers that manage their own transaction."""
    feed_data = read_feed(warehouse.spark, feed, path)
    valid_df = filter_valid_rows(feed_data.rows, feed)
    first_ids = warehouse.reserve_ids(
        normalize.count_required_ids([feed], feed_data.span)
    )
    country_df = warehouse.register_countries(valid_df, first_ids)
    fact_tables = normalize.build_fact_tables(feed, valid_df, country_df, first_ids)
    if is_replace_mode(mode):
        warehouse.forget(feed)
    warehouse.write(
        {
            **fact_tables,
            f"{feed.name}_quarantine": filter_invalid_rows(feed_data.rows, feed),
        },
        mode,
    )


def load_feed(warehouse: Warehouse, feed: Feed, path: str, mode: WriteMode) -> None:
    """Load a feed's Parquet files into its tables in "append" or "replace" mode.

    Existing countries keep their ids and the other feed's tables are unaffected. Duplicates and revisions are
    all loaded, and invalid rows go to `<feed>_quarantine`. A failed load leaves the warehouse unchanged.
    """
    with warehouse.transaction():
        write_feed(warehouse, feed, path, mode)


def rebuild_from_feeds(
    warehouse: Warehouse, energy_path: str, education_path: str
) -> None:
    """Clear the warehouse, then load energy followed by education. The old data stays visible until commit."""
    with warehouse.transaction():
        warehouse.clear()
        write_feed(warehouse, ENERGY_FEED, energy_path, "replace")
        write_feed(warehouse, EDUCATION_FEED, education_path, "replace")


def get_distinct_country_names(*feed_dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null `country` values across the feeds."""
    return (
        union_all(df.select("country") for df in feed_dfs)
        .filter("country IS NOT NULL")
        .distinct()
    )


def upsert_countries(warehouse: Warehouse, *feed_dfs: DataFrame) -> None:
    """Insert the feeds' country names that are not yet in the warehouse. This operation is idempotent."""
    with warehouse.transaction(), numbered(
        get_distinct_country_names(*feed_dfs)
    ) as country_names:
        warehouse.register_countries(
            country_names.rows, warehouse.reserve_ids({"country": country_names.span})
        )


def _load_into_scratch_copy(
    spark: SparkSession, data_dir: str, feed: Feed, mode: WriteMode
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    load_feed(warehouse, feed, Dataset(spark, data_dir).path(feed.table), mode)
    return warehouse


def _with_before_and_added_counts(
    summary: DataFrame, existing_df: DataFrame, count_col: str, prefix: str
) -> DataFrame:
    """Split each country's `count_col` into `<prefix>_before` (its rows in `existing_df`) and `<prefix>_added`."""
    existing_counts = existing_df.groupBy("country_id").count()
    return summary.join(existing_counts, "country_id", "left").selectExpr(
        "*",
        f"coalesce(count, 0) AS {prefix}_before",
        f"{count_col} - coalesce(count, 0) AS {prefix}_added",
    )


def run_append_energy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the energy feed to the stored tables and return existing and added row counts and totals by country."""
    warehouse = _load_into_scratch_copy(spark, data_dir, ENERGY_FEED, "append")
    summary = audits.aggregate_energy(
        warehouse, ["country_id"], ["consumption", "electricity"]
    )
    counts_df = _with_before_and_added_counts(
        summary, Dataset(spark, data_dir)["country_year"], "country_years", "rows"
    )
    return audits.named(counts_df, warehouse).select(
        "country", "rows_before", "rows_added", "total_consumption", "total_electricity"
    )


def run_append_education_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the education feed to the stored tables and return existing and added cohort counts by country."""
    warehouse = _load_into_scratch_copy(spark, data_dir, EDUCATION_FEED, "append")
    summary = audits.aggregate_education(warehouse, ["country_id"])
    counts_df = _with_before_and_added_counts(
        summary, Dataset(spark, data_dir)["cohort"], "cohorts", "cohorts"
    )
    return audits.named(counts_df, warehouse).select(
        "country",
        "cohorts_before",
        "cohorts_added",
        "population",
        "mean_schooling",
        "mean_pct_none",
    )


def run_reload_energy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored energy facts with the feed and aggregate the result by year and source."""
    warehouse = _load_into_scratch_copy(spark, data_dir, ENERGY_FEED, "replace")
    yearly_counts = (
        warehouse["country_year"]
        .groupBy("year")
        .agg(*exprs("count(*) AS records", "count(DISTINCT country_id) AS countries"))
    )
    sum_exprs = (
        f"sum({measure}) AS {measure}" for measure in (*ENERGY_MEASURES, "electricity")
    )
    totals = (
        views.get_source_facts(warehouse, MEASURES)
        .groupBy("year", "source")
        .agg(*exprs(*sum_exprs, "avg(electricity_share) AS mean_share"))
    )
    return yearly_counts.join(totals, "year").select(
        "year", "source", "records", "countries", *totals.columns[2:]
    )


def run_reload_education_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored education facts with the feed and aggregate the result by year, sex and age band."""
    warehouse = _load_into_scratch_copy(spark, data_dir, EDUCATION_FEED, "replace")
    group_keys = ["year", "sex", "age_band"]
    summary = audits.aggregate_education(
        warehouse, group_keys, "count(DISTINCT country_id) AS countries"
    )
    return summary.select(
        *group_keys,
        "cohorts",
        "countries",
        "population",
        "mean_schooling",
        "mean_pct_none",
    )


def run_country_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert countries from both feeds and return the country table with each row's previous id, if any."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, data_dir)
    upsert_countries(warehouse, *dataset.feeds())
    existing_ids = dataset["country"].selectExpr(
        "country_id", "country_id AS stored_id"
    )
    return (
        warehouse["country"]
        .join(existing_ids, "country_id", "left")
        .withColumn("is_new", isnull("stored_id"))
    )
