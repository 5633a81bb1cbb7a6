"""Reset and compact the warehouse, and deduplicate energy facts that were loaded more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr

from joulebook.model import ID_COLUMNS, MEASURES, WAREHOUSE_SCHEMAS
from joulebook.operators.joins import salted_join
from joulebook.operators.reshape import union_all
from joulebook.quality.constraints import get_foreign_keys
from joulebook.sources.scratch import checkpoint_rows, staged
from joulebook.sources.tables import Dataset, TableProvider, create_literal_table
from joulebook.warehouse import views
from joulebook.warehouse.store import Warehouse


def reset_warehouse(warehouse: Warehouse) -> None:
    """Reset the warehouse to eight empty tables, ready for loading."""
    with warehouse.transaction():
        warehouse.clear()


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact tables written by multiple loads, including log tables, into fewer, evenly sized files.

    Fact tables with a `year` column are sorted by it, so that queries filtering on year can skip files.
    """
    compacted_tables = {}
    for table in warehouse.appended_to():
        df = warehouse[table]
        if table in WAREHOUSE_SCHEMAS:
            compacted_tables[table] = df.orderBy(
                *(["year"] if "year" in df.columns else []), ID_COLUMNS[table]
            )
        else:
            compacted_tables[table] = df.hint("rebalance")
    with warehouse.transaction():
        warehouse.write(compacted_tables, "replace")


def count_table_rows(tables: TableProvider, count_col: str = "rows") -> DataFrame:
    """Return the row count of each warehouse table."""
    return union_all(
        tables[table].selectExpr(f"'{table}' AS table_name", f"count(*) AS {count_col}")
        for table in WAREHOUSE_SCHEMAS
    )


def describe_stored_columns(warehouse: Warehouse) -> DataFrame:
    """Return the name, position and data type of every column, as read from the warehouse's Parquet schemas."""
    schema = {
        "table_name": "string",
        "column_name": "string",
        "column_no": "int",
        "column_type": "string",
    }
    columns = (
        (table, name, position, dtype)
        for table in WAREHOUSE_SCHEMAS
        for position, (name, dtype) in enumerate(
            warehouse.spark.read.parquet(*warehouse.folders(table)).dtypes, 1
        )
    )
    return create_literal_table(warehouse.spark, schema, columns)


def compute_content_hashes(tables: TableProvider) -> DataFrame:
    """Compute a SHA-256 `digest` of each `country_year` row's country, year and per-source measures."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    measures_sql = ", ".join(f"{measure} + 0D" for measure in MEASURES)
    sources_sql = (
        f"sort_array(collect_list(struct(source, array({measures_sql}) AS measures)))"
    )
    return (
        views.get_source_facts(tables, MEASURES)
        .groupBy("country_year_id", "country_id", "year")
        .agg(
            expr(
                f"unhex(sha2(to_json(struct(country_id, year, {sources_sql} AS slots)), 256)) AS digest"
            )
        )
    )


def deduplicate_country_years(warehouse: Warehouse) -> None:
    """Deduplicate `country_year` rows by content hash, keeping the row with the smallest id.

    Deletes cascade to link and measure rows unless a remaining row still references them. The `removed_copy`
    table lists the duplicates removed by the latest run, each with the `kept_id` of the retained row.
    """
    with warehouse.transaction(), staged(compute_content_hashes(warehouse)) as hashes:
        duplicate_groups = (
            hashes.groupBy("digest")
            .agg(F.min("country_year_id").alias("kept_id"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        duplicates = salted_join(
            duplicate_groups, hashes, ["digest"], ["country_year_id"]
        ).filter("country_year_id > kept_id")
        warehouse.write(
            {
                "removed_copy": duplicates.select(
                    "country_year_id", "country_id", "year", "kept_id"
                )
            },
            "replace",
        )
        if not warehouse["removed_copy"].isEmpty():
            _cascade_delete(warehouse, warehouse["removed_copy"])


def find_exclusively_referenced_ids(
    tables: TableProvider, country_year_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the `source_link`, `energy` and `electricity` ids reachable only from the given `country_year_id`s."""
    source_fk_cols = [
        fk.column for fk in get_foreign_keys(tables) if fk.parent == "source_link"
    ]
    referencing_df = _with_flag(
        tables["country_year"], country_year_ids, "country_year_id"
    )
    referencing_df = referencing_df.withColumn(
        "source_id", explode(array(*source_fk_cols))
    )
    link_ids = checkpoint_rows(
        _find_ids_referenced_only_by_flagged(referencing_df, tables, "source_link")
    )
    referencing_df = _with_flag(tables["source_link"], link_ids, "source_id")
    return {"source_link": link_ids} | {
        table: _find_ids_referenced_only_by_flagged(referencing_df, tables, table)
        for table in ("energy", "electricity")
    }


def _cascade_delete(warehouse: Warehouse, country_year_ids: DataFrame) -> None:
    """Rewrite the four energy tables without the given `country_year` rows and the rows only they reference."""
    ids_to_delete = {
        "country_year": country_year_ids,
        **find_exclusively_referenced_ids(warehouse, country_year_ids),
    }
    remaining = {
        table: warehouse[table].join(ids, ID_COLUMNS[table], "left_anti")
        for table, ids in ids_to_delete.items()
    }
    warehouse.write(remaining, "replace")


def _with_flag(df: DataFrame, flagged_ids: DataFrame, join_key: str) -> DataFrame:
    return df.join(
        flagged_ids.selectExpr(join_key, "true AS is_flagged"), join_key, "left"
    )


def _find_ids_referenced_only_by_flagged(
    referencing_df: DataFrame, tables: TableProvider, table: str
) -> DataFrame:
    """Return the table's ids that are referenced by at least one flagged row and by no unflagged rows."""
    id_col = ID_COLUMNS[table]
    referenced_ids = referencing_df.groupBy(id_col).agg(
        expr("every(is_flagged IS NOT NULL) AS is_lost")
    )
    return (
        tables[table]
        .select(id_col)
        .join(referenced_ids.filter("is_lost"), id_col, "left_semi")
    )


def run_reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a materialized copy of the stored tables and return the new schema with row counts before and after."""
    dataset = Dataset(spark, data_dir)
    populated_warehouse = Warehouse.scratch(spark)
    with populated_warehouse.transaction():
        populated_warehouse.write(
            {table: dataset[table] for table in WAREHOUSE_SCHEMAS}, "replace"
        )
    warehouse = Warehouse(spark, populated_warehouse.root)
    reset_warehouse(warehouse)
    return (
        describe_stored_columns(warehouse)
        .join(count_table_rows(populated_warehouse, "rows_dropped"), "table_name")
        .join(count_table_rows(warehouse, "rows_left"), "table_name")
    )


def run_remove_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a scratch copy of the stored tables and return the removed rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    deduplicate_country_years(warehouse)
    return warehouse["removed_copy"]
