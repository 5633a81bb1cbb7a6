"""Row numbers that are stable across repeated reads, for generating surrogate keys.

Several tables are written from the same numbered rows. Partition-dependent numbers could change when a task is
retried, leaving parent and child rows with mismatched ids.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from joulebook.model import Schema, schema_to_ddl
from joulebook.operators.joins import broadcast_if_small
from joulebook.sources.scratch import staged

# monotonically_increasing_id stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a unique `row_no` in the range [0, `span`). The numbers may have gaps."""

    rows: DataFrame
    span: int


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: Schema
) -> NumberedRows:
    """Read Parquet files and number the rows by file and row index, without copying or shuffling them.

    One hash and one row count per file are collected to the driver, which is less than the file listing Spark
    already holds. The per-file offsets are broadcast for up to two million files, or 250 TB at 128 MB each.
    """
    with_metadata = (
        spark.read.schema(schema_to_ddl(schema))
        .parquet(path)
        .selectExpr(
            "*", "_metadata.file_path AS _path", "_metadata.row_index AS _index"
        )
        .withColumn("_file", xxhash64("_path"))
    )
    counts_by_file = (
        with_metadata.groupBy("_path", "_file")
        .count()
        .coalesce(1)
        .sortWithinPartitions("_path")
    )
    file_hashes, row_counts = (
        column.to_numpy() for column in counts_by_file.drop("_path").toArrow().columns
    )
    if len(np.unique(file_hashes)) < len(file_hashes):
        raise RuntimeError(
            f"Two file names under {path} have the same hash. Load them separately."
        )
    offsets = spark.createDataFrame(
        pa.table({"_file": file_hashes, "_start": row_counts.cumsum() - row_counts})
    )
    rows = with_metadata.join(
        broadcast_if_small(offsets, len(file_hashes)), "_file"
    ).selectExpr(*schema, "_start + _index AS row_no")
    return NumberedRows(rows, int(row_counts.sum()))


@contextmanager
def numbered(rows: DataFrame) -> Iterator[NumberedRows]:
    """Assign stable row numbers by materialising `rows` once. The result is readable until the context exits."""
    partition_id = f"shiftright(row_no, {_POSITION_BITS})"
    position = f"(row_no & {2**_POSITION_BITS - 1})"
    with staged(rows.withColumn("row_no", monotonically_increasing_id())) as staged_df:
        n_partitions, max_partition_size = staged_df.selectExpr(
            f"coalesce(max({partition_id}) + 1, 0)", f"coalesce(max({position}) + 1, 0)"
        ).first()
        renumbered = staged_df.withColumn(
            "row_no", expr(f"{partition_id} * {max_partition_size} + {position}")
        )
        yield NumberedRows(renumbered, n_partitions * max_partition_size)
