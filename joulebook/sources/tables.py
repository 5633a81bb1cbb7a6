"""Read Parquet tables using their declared schemas."""

from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.expressions import finite_or_null
from joulebook.model import SCHEMAS, Schema, schema_to_ddl


class TableProvider(Protocol):
    """Interface for looking up tables by name, such as a `Dataset`, a `Warehouse` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def feeds(self) -> tuple[DataFrame, DataFrame]:
        """Return the energy and education feed tables."""
        return self["energy_feed"], self["education_feed"]

    def as_stored(self, name: str) -> DataFrame:
        """Read the raw table, without applying the declared schema or cleaning values."""
        return self.spark.read.parquet(self.path(name))


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet files with the named table's schema. Declared columns missing from the files are null."""
    return nullify_non_finite(
        spark.read.schema(schema_to_ddl(SCHEMAS[name])).parquet(path)
    )


def nullify_non_finite(df: DataFrame, only: Container[str] | None = None) -> DataFrame:
    """Replace NaN and infinity with null in all double columns, or those in `only`, so they cannot corrupt sums."""
    select_exprs = []
    for name, dtype in df.dtypes:
        should_clean = dtype == "double" and (only is None or name in only)
        select_exprs.append(
            f"{finite_or_null(f'`{name}`')} AS `{name}`"
            if should_clean
            else f"`{name}`"
        )
    return df.selectExpr(*select_exprs)


def create_literal_table(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, such as labels or coefficients, via Arrow so reading it needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), schema_to_ddl(schema))
