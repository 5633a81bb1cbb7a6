"""Migrate a populated warehouse to add oil as a ninth energy source without reloading its facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from joulebook.functions.measures import HAS_COUNTRY_YEAR
from joulebook.model import (
    AMOUNT_MEASURES,
    ID_COLUMNS,
    MEASURES,
    OIL_FOREIGN_KEY,
    WAREHOUSE_SCHEMAS,
    source_columns,
)
from joulebook.operators.latest import get_max_row_per_key
from joulebook.operators.numbering import numbered
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.warehouse.normalize import with_country_id
from joulebook.warehouse.store import Warehouse

_OIL_SLOT_COLUMN = OIL_FOREIGN_KEY.column
_LINKED_TABLES = ("source_link", "energy", "electricity")


def add_oil_source(warehouse: Warehouse, energy_feed: DataFrame) -> None:
    """Backfill the `oil_id` foreign key of every `country_year` row with a link to new energy and electricity rows.

    The new rows contain the latest national release for that country and year, or nulls if there is none.
    `oil_backfill` records which rows `matched` a release. Existing ids and values are preserved, and all tables are
    updated atomically. Only null `oil_id`s are filled, so the migration is idempotent, and rerunning it after
    another load backfills only that load's rows.
    """
    country_years = warehouse["country_year"]
    if _OIL_SLOT_COLUMN not in country_years.columns:
        country_years = country_years.withColumn(
            _OIL_SLOT_COLUMN, lit(None).cast("bigint")
        )
    elif country_years.filter(isnull(_OIL_SLOT_COLUMN)).isEmpty():
        return
    pending_df = country_years.filter(isnull(_OIL_SLOT_COLUMN))
    backfill_df = pending_df.join(
        _get_latest_oil_amounts(energy_feed, warehouse["country"]),
        ["country_id", "year"],
        "left",
    )
    with warehouse.transaction(), numbered(backfill_df) as numbered_backfill:
        first_ids = warehouse.reserve_ids(
            dict.fromkeys(_LINKED_TABLES, numbered_backfill.span)
        )
        oil_df = numbered_backfill.rows.selectExpr(
            "*",
            *(
                f"{first_ids[table]} + row_no AS {ID_COLUMNS[table]}"
                for table in _LINKED_TABLES
            ),
            *(
                f"double(NULL) AS {measure}"
                for measure in MEASURES
                if measure not in AMOUNT_MEASURES
            ),
        )
        inserts = {
            table: oil_df.select(*WAREHOUSE_SCHEMAS[table]) for table in _LINKED_TABLES
        }
        inserts["oil_backfill"] = oil_df.selectExpr(
            "country_year_id", "matched IS TRUE AS matched", "released_at"
        )
        warehouse.write(inserts, "append")
        updated_df = oil_df.withColumn(_OIL_SLOT_COLUMN, col("source_id")).select(
            *country_years.columns
        )
        warehouse.write(
            {
                "country_year": country_years.filter(
                    isnotnull(_OIL_SLOT_COLUMN)
                ).unionByName(updated_df)
            },
            "replace",
        )


def get_oil_facts(tables: TableProvider) -> DataFrame:
    """Return each `country_year` row with a non-null `oil_id`, joined to its oil amounts."""
    return (
        tables["country_year"]
        .join(
            tables["source_link"].withColumnRenamed("source_id", _OIL_SLOT_COLUMN),
            _OIL_SLOT_COLUMN,
        )
        .join(tables["energy"], "energy_id")
        .join(tables["electricity"], "electricity_id")
        .selectExpr(
            "country_year_id",
            "country_id",
            "year",
            _OIL_SLOT_COLUMN,
            *(f"{measure} AS oil_{measure}" for measure in AMOUNT_MEASURES),
        )
    )


def _get_latest_oil_amounts(energy_feed: DataFrame, country_df: DataFrame) -> DataFrame:
    """Return the latest national release's oil amounts per `country_id` and year, breaking ties by largest amounts."""
    national_df = energy_feed.filter(f"area IS NULL AND {HAS_COUNTRY_YEAR}")
    latest_df = get_max_row_per_key(
        national_df,
        ["country", "year"],
        ["released_at", *source_columns(*AMOUNT_MEASURES, sources=["oil"])],
    )
    return with_country_id(latest_df, country_df).selectExpr(
        "country_id",
        "year",
        "true AS matched",
        "released_at",
        *(f"oil_{measure} AS {measure}" for measure in AMOUNT_MEASURES),
    )


def run_add_oil_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill oil in a scratch copy of the stored tables and return every energy record with its oil amounts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    add_oil_source(warehouse, Dataset(spark, data_dir)["energy_feed"])
    oil_facts = get_oil_facts(warehouse).join(
        warehouse["oil_backfill"], "country_year_id"
    )
    amount_cols = source_columns(*AMOUNT_MEASURES, sources=["oil"])
    return oil_facts.select(
        "country_year_id",
        "country_id",
        "year",
        _OIL_SLOT_COLUMN,
        "matched",
        *amount_cols,
    )
