"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from joulebook.sources.files import ManagedFolder


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="joulebook-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{_get_local_root().name}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return ManagedFolder(spark, get_scratch_root(spark), purpose).uri


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for plans that read it multiple times."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return rows.checkpoint()


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path on shared storage and delete it on exit."""
    folder = ManagedFolder(spark, get_scratch_root(spark), purpose)
    try:
        yield folder.uri
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as a temporary Parquet table that is deleted on exit."""
    with temporary_folder(rows.sparkSession, "staging") as path:
        yield write_and_read_back(rows, path)
