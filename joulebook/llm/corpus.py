"""Corpus table access, plus helpers and conventions shared by all operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct, to_json

from joulebook.operators.joins import MAX_BROADCAST_BYTES
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset

# Only ASCII whitespace counts as whitespace. A word is a sequence of any other characters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_ID = 32


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory: `documents`, `labels` or `embeddings`."""
    return Dataset(spark, data_dir).as_stored(table)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, by default under `TOKENIZER_DIR`. The file is only read on the driver."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in the given fold, based on the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_column_refs(rows: DataFrame) -> list[Column]:
    """Return references to all columns, backtick-quoted to handle special characters in names."""
    return [col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose output references other rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `content_col` value is kept.
    When ids are unique, as expected, only the id column is read and shuffled.
    """
    non_null_df = rows.filter(col(key).isNotNull())
    duplicate_ids_df = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids_df.isEmpty():
        return non_null_df
    row_struct = struct(*get_column_refs(rows))
    max_row = max_by(row_struct, struct(content_col, to_json(row_struct))).alias("row")
    deduplicated_df = (
        non_null_df.join(duplicate_ids_df, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated_df.unionByName(
        non_null_df.join(duplicate_ids_df, key, "left_anti")
    )


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` appears in `excluded_df`, preserving column order.

    Small id sets are broadcast. Otherwise a shuffle hash join shuffles the documents once without sorting them.
    """
    ids_df = checkpoint_rows(excluded_df.select("doc_id"))
    join_hint = (
        "broadcast"
        if ids_df.count() * _BYTES_PER_ID <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    return docs_df.join(ids_df.hint(join_hint), "doc_id", "left_anti").select(
        *get_column_refs(docs_df)
    )
