"""Transactional storage and surrogate key allocation for the eight warehouse tables."""

from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from joulebook.model import FOREIGN_KEYS, ID_COLUMNS, WAREHOUSE_SCHEMAS, Feed
from joulebook.operators.reshape import stack, union_all
from joulebook.sources.files import StoragePath
from joulebook.sources.scratch import new_scratch_path
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset, create_literal_table, nullify_non_finite
from joulebook.warehouse.normalize import ROWS_PER_RECORD, FirstIds, build_new_countries


class Warehouse(TableSet):
    """The warehouse tables under one root path. Tables that have not been written yet read as empty."""

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        data_dir: str | None = None,
        table_names: Iterable[str] = WAREHOUSE_SCHEMAS,
    ) -> Self:
        """Create a warehouse in scratch space, either empty or as a shallow clone of tables in `data_dir`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        if data_dir is not None:
            with warehouse.transaction():
                warehouse.adopt(Dataset(spark, data_dir), table_names)
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_SCHEMAS and name not in self:
            return create_literal_table(self.spark, WAREHOUSE_SCHEMAS[name])
        return nullify_non_finite(super().__getitem__(name))

    def adopt(
        self, dataset: Dataset, table_names: Iterable[str] = WAREHOUSE_SCHEMAS
    ) -> None:
        """Shallow-clone the dataset's existing tables. Their files are shared, and later writes leave them intact."""
        for name in table_names:
            if StoragePath(self.spark, dataset.path(name)).exists():
                self.link(name, dataset.path(name), WAREHOUSE_SCHEMAS[name])
        self.notes.pop("next_ids", None)

    def clear(self) -> None:
        """Drop all tables, including load logs, and recreate the eight warehouse tables empty."""
        self.drop(self._tables)
        self.notes = {"next_ids": dict.fromkeys(WAREHOUSE_SCHEMAS, 1)}
        self.write({name: self[name] for name in WAREHOUSE_SCHEMAS}, "replace")

    def forget(self, feed: Feed) -> None:
        """Drop a feed's fact tables along with its lineage and release timestamp tables."""
        self.drop(
            [*ROWS_PER_RECORD[feed.name], f"{feed.name}_origin", f"{feed.name}_release"]
        )

    def reserve_ids(self, counts: dict[str, int]) -> FirstIds:
        """Reserve an id range per table, above all stored or referenced ids, and return the first id of each range.

        The next free ids are persisted in the metadata, so only the first load after `adopt` has to scan the tables.
        """
        next_ids = self.notes.setdefault("next_ids", {})
        next_ids.update(
            self._scan_next_ids([table for table in counts if table not in next_ids])
        )
        first_ids = {table: next_ids[table] for table in counts}
        next_ids.update(
            {table: first_ids[table] + count for table, count in counts.items()}
        )
        if max(next_ids.values()) >= 2**63:
            raise OverflowError(
                f"The ids of {max(next_ids, key=next_ids.get)} are used up."
            )
        return first_ids

    def register_countries(self, records: DataFrame, first_ids: FirstIds) -> DataFrame:
        """Insert new countries from the numbered records and return the country table. Existing ids are unchanged."""
        self.write(
            {"country": build_new_countries(records, self["country"], first_ids)},
            "append",
        )
        return self["country"]

    def _scan_next_ids(self, tables: list[str]) -> dict[str, int]:
        """Find each table's next free id. Orphaned foreign keys count as used, so new rows cannot silently match them."""
        id_columns_by_table: dict[str, list[tuple[str, str]]] = {}
        for scan_table, column, parent_table in [
            *((table, ID_COLUMNS[table], table) for table in tables),
            *FOREIGN_KEYS,
        ]:
            if parent_table in tables and scan_table in self:
                id_columns_by_table.setdefault(scan_table, []).append(
                    (f"'{parent_table}'", column)
                )
        max_ids = {}
        if id_columns_by_table:
            ids = union_all(
                stack(self[scan_table], [], ["owner", "id"], id_columns)
                for scan_table, id_columns in id_columns_by_table.items()
            )
            max_ids = dict(ids.filter("id > 0").groupBy("owner").max("id").collect())
        return {table: max_ids.get(table, 0) + 1 for table in tables}
