"""Restore referential integrity in a warehouse with dangling foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from joulebook.model import ID_COLUMNS, ForeignKey
from joulebook.operators.reshape import union_all
from joulebook.plans.maintenance import find_exclusively_referenced_ids
from joulebook.quality.constraints import (
    STORED_NOT_NULL,
    check_foreign_keys,
    get_foreign_keys,
)
from joulebook.sources.scratch import staged
from joulebook.warehouse.store import Warehouse


def repair_references(warehouse: Warehouse) -> DataFrame:
    """Repair foreign key violations and return the new `repair_log` entries, one per changed row.

    A row whose required parent is missing is deleted as an `orphan`. Children of deleted rows, and rows that only
    deleted rows reference, are deleted by `cascade`. Deleted rows are archived in full in `<table>_removed`. In the
    remaining rows, dangling optional foreign keys are set to null (`cleared`). The tables are revalidated before
    being committed atomically.
    """
    with warehouse.transaction(), staged(check_foreign_keys(warehouse)) as violations:
        warehouse.write(
            {"repair_log": _plan_repair_actions(warehouse, violations)}, "append"
        )
        actions = warehouse.last_written("repair_log")
        affected_tables = [
            table for (table,) in actions.select("table_name").distinct().collect()
        ]
        annotated_tables = {
            table: _with_repair_action(warehouse[table], table, actions)
            for table in affected_tables
        }
        _write_repaired_tables(warehouse, annotated_tables)
        if affected_tables and not check_foreign_keys(warehouse).isEmpty():
            raise RuntimeError("References still dangle after the repair.")
    return actions


def _is_required(fk: ForeignKey) -> bool:
    return fk.column in STORED_NOT_NULL[fk.child]


def _plan_repair_actions(warehouse: Warehouse, violations: DataFrame) -> DataFrame:
    """Return the `action` for each affected `table_name` and `row_id`, with `cleared_columns` for retained rows."""
    required_fks = [fk for fk in get_foreign_keys(warehouse) if _is_required(fk)]
    is_orphan = col("child_column").isin([fk.column for fk in required_fks])
    orphans = {
        child: violations.filter(is_orphan & (col("child_table") == child))
        .select("child_id")
        .toDF(ID_COLUMNS[child])
        for child, _, _ in required_fks
    }
    cascades = find_exclusively_referenced_ids(warehouse, orphans["country_year"])
    for table in ("schooling", "attainment"):
        cascades[table] = warehouse[table].join(
            orphans["cohort"], "cohort_id", "left_semi"
        )
    deletions = union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"{ID_COLUMNS[table]} AS row_id",
            f"'{action}' AS action",
        )
        for action, tables in (("orphan", orphans), ("cascade", cascades))
        for table, df in tables.items()
    )
    fks_to_clear = violations.filter(~is_orphan).selectExpr(
        "child_table AS table_name", "child_id AS row_id", "child_column"
    )
    return (
        deletions.unionByName(fks_to_clear, allowMissingColumns=True)
        .groupBy("table_name", "row_id")
        .agg(
            F.max("action").alias("removal"),
            sort_array(collect_list("child_column")).alias("columns"),
        )
        .selectExpr(
            "table_name",
            "row_id",
            "coalesce(removal, 'cleared') AS action",
            "if(removal IS NULL, columns, array()) AS cleared_columns",
        )
    )


def _with_repair_action(df: DataFrame, table: str, actions: DataFrame) -> DataFrame:
    table_actions = actions.filter(col("table_name") == table).drop("table_name")
    return df.join(
        table_actions.withColumnRenamed("row_id", ID_COLUMNS[table]),
        ID_COLUMNS[table],
        "left",
    )


def _write_repaired_tables(
    warehouse: Warehouse, annotated_tables: Mapping[str, DataFrame]
) -> None:
    optional_fks = {
        (fk.child, fk.column)
        for fk in get_foreign_keys(warehouse)
        if not _is_required(fk)
    }
    repaired_tables, archive_tables = {}, {}
    for table, df in annotated_tables.items():
        select_exprs = (
            (
                f"if(array_contains(cleared_columns, '{column}'), NULL, {column}) AS {column}"
                if (table, column) in optional_fks
                else column
            )
            for column in warehouse[table].columns
        )
        repaired_tables[table] = df.filter(
            "action IS NULL OR action = 'cleared'"
        ).selectExpr(*select_exprs)
        archive_tables[f"{table}_removed"] = df.filter("action != 'cleared'").drop(
            "cleared_columns"
        )
    warehouse.write(archive_tables, "append")
    warehouse.write(repaired_tables, "replace")


def run_repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair foreign keys in a scratch copy of the stored tables and list the deleted or updated rows."""
    actions = repair_references(Warehouse.scratch(spark, data_dir))
    return actions.selectExpr(
        "table_name", "row_id", "action", "size(cleared_columns) AS cleared_references"
    )
