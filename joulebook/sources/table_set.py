"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A versioned manifest lists the directories that make up each table, and
writing the next manifest commits a change. Readers never see a partial load, a crash leaves the last version
intact, and no data is deleted or overwritten in place. Assumes a single writer.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Literal, Self, get_args
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from joulebook.model import Schema, schema_to_ddl
from joulebook.session import run_concurrently
from joulebook.sources.files import StoragePath

WriteMode = Literal["append", "replace"]


def is_replace_mode(mode: WriteMode) -> bool:
    """Validate the write mode and return whether it overwrites the table rather than appending to it."""
    if mode not in get_args(WriteMode):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    return mode == "replace"


def _parse_bucket_id(path: str) -> int:
    return int(path.rpartition("=")[2])


class TableSet:
    """The tables under one root path, as of the latest or a specified version.

    `notes` holds job metadata, such as the last batch applied. It is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root
        self._open(self._latest_version() if version is None else version)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, including this instance's uncommitted writes."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name!r}")
        return self._read(name, self.folders(name))

    def last_written(self, name: str) -> DataFrame:
        """Read only the rows from the most recent write to the table."""
        return self._read(name, self.folders(name)[-1:])

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        parts = self._tables[name]["parts"] if name in self else []
        return [part if ":/" in part else f"{self.root}/{part}" for part in parts]

    def appended_to(self) -> list[str]:
        """Return the names of the tables that contain data from more than one `write` call."""
        return [
            name
            for name, table in self._tables.items()
            if table["parts"][1:] and "=" not in table["parts"][-1]
        ]

    def write(self, tables: Mapping[str, DataFrame], mode: WriteMode) -> None:
        """Write to multiple tables. Other readers see the changes once the enclosing transaction commits.

        Appends merge schemas: a column missing from either the existing or the new rows is null for those rows.
        """
        if is_replace_mode(mode):
            self.drop(tables)
        parts = {name: self._new_part(name) for name in tables}
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(f"{self.root}/{parts[name]}"),
            tables,
        )
        for name, df in tables.items():
            existing_entry = self._tables.get(name, {"schema": {}, "parts": []})
            schema = existing_entry["schema"] | dict(df.dtypes)
            self._tables[name] = {
                "schema": schema,
                "parts": [*existing_entry["parts"], parts[name]],
            }

    def read_buckets(self, name: str, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets of a table written by `replace_buckets`."""
        return self._read(
            name,
            [path for path in self.folders(name) if _parse_bucket_id(path) in buckets],
        )

    def replace_buckets(
        self, name: str, df: DataFrame, buckets: Collection[int]
    ) -> None:
        """Replace each bucket with a new directory. `buckets` must match the distinct `bucket` values in `df`."""
        part = self._new_part(name)
        df.write.parquet(f"{self.root}/{part}", partitionBy="bucket")
        unchanged_parts = (
            [
                path
                for path in self._tables[name]["parts"]
                if _parse_bucket_id(path) not in buckets
            ]
            if name in self
            else []
        )
        new_parts = (f"{part}/bucket={bucket}" for bucket in sorted(buckets))
        self._tables[name] = {
            "schema": dict(df.drop("bucket").dtypes),
            "parts": [*unchanged_parts, *new_parts],
        }

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables from the next version, if they exist. Files from earlier versions are retained."""
        for name in list(names):
            self._tables.pop(name, None)

    def link(self, name: str, path: str, schema: Schema) -> None:
        """Register existing Parquet files as an external table. The files are never copied or modified."""
        self._tables[name] = {
            "schema": dict(schema),
            "parts": [StoragePath(self.spark, path).uri],
        }

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Commit all writes in the block as one new version, or roll back if the block raises."""
        try:
            yield self
            manifest = json.dumps(
                {"tables": self._tables, "notes": self.notes}, indent=1
            )
            self._manifest(self.version + 1).create(manifest)
        except BaseException:
            self._open(self.version)
            raise
        self.version += 1

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(
            schema_to_ddl(self._tables[name]["schema"])
        ).parquet(*paths)

    def _new_part(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid4().hex}"

    def _manifest(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _open(self, version: int) -> None:
        manifest = (
            json.loads(self._manifest(version).read_text())
            if version
            else {"tables": {}, "notes": {}}
        )
        self.version, self._tables, self.notes = (
            version,
            manifest["tables"],
            manifest["notes"],
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._manifest(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
