"""Extract CSV files embedded in tables to storage, byte for byte.

Spark's built-in writers append a separator to every row, so tasks write the files directly. A bulk file's chunks are
range-partitioned, sorted and written as part files in parallel, then concatenated by a single task. No task holds an
entire bulk file in memory.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from joulebook.model import FEEDS
from joulebook.session import get_shuffle_partitions
from joulebook.sources.csv_files import filter_files_by_feed
from joulebook.sources.files import ManagedFolder

_COPY_BUFFER_BYTES = 2**23


def unpack_files(
    inbox_df: DataFrame, bulk_df: DataFrame, folder: str
) -> dict[str, str]:
    """Write each inbox file, and each chunked file in `bulk_df`, as a single file under the `folder` URI.

    Returns the subdirectory of each feed that has at least one file. Task retries are idempotent. Each file is
    written under a hidden temporary name and then renamed, so readers never see a partial file.
    """
    spark = bulk_df.sparkSession
    staging_dir = ManagedFolder(spark, folder, "_parts")
    inbox_feeds_df = (
        filter_files_by_feed(inbox_df, FEEDS)
        .selectExpr(
            "feed",
            "'file_' || file_id AS name",
            "binary(coalesce(csv_text, '')) AS piece",
        )
        .mapInArrow(partial(_write_files, folder), "feed string")
    )
    bulk_feeds_df = (
        filter_files_by_feed(bulk_df, FEEDS)
        .repartitionByRange("feed", "bulk_id", "piece_id")
        .sortWithinPartitions("feed", "bulk_id", "piece_id")
        .selectExpr(
            "feed", "'bulk_' || bulk_id AS name", "piece_id", "binary(piece) AS piece"
        )
        .mapInArrow(
            partial(_write_parts, staging_dir.uri),
            "feed string, name string, piece_id bigint, part string",
        )
        # These rows are tiny, so without an explicit partition count AQE would coalesce all files into one task.
        .repartition(get_shuffle_partitions(spark), "feed", "name")
        .sortWithinPartitions("feed", "name", "piece_id")
        .mapInArrow(partial(_write_files, folder), "feed string")
    )
    try:
        return {
            feed: f"{folder}/{feed}"
            for (feed,) in inbox_feeds_df.unionByName(bulk_feeds_df)
            .distinct()
            .collect()
        }
    finally:
        staging_dir.remove()


def _write_parts(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file's sorted chunks to one part file, and yield its path with its first `piece_id`.

    Each task attempt uses unique file names, so output left by a failed attempt is never referenced.
    """
    fs, root = _resolve_filesystem(folder)
    for (feed, name), chunks in _group_rows_by_file(batches):
        fs.create_dir(root)
        first_chunk, part_path = next(chunks), f"{root}/{uuid4().hex}"
        with fs.open_output_stream(part_path) as file:
            file.writelines(row["piece"] for row in chain([first_chunk], chunks))
        yield pa.record_batch(
            {
                "feed": [feed],
                "name": [name],
                "piece_id": [first_chunk["piece_id"]],
                "part": [part_path],
            }
        )


def _write_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file from its sorted rows, and yield the feeds for which files were written."""
    fs, root = _resolve_filesystem(folder)
    written_feeds = set()
    for (feed, name), rows in _group_rows_by_file(batches):
        if feed not in written_feeds:
            fs.create_dir(f"{root}/{feed}")
            written_feeds.add(feed)
        temp_path = f"{root}/{feed}/_{uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            file.writelines(block for row in rows for block in _iter_row_bytes(fs, row))
        fs.move(temp_path, f"{root}/{feed}/{name}.csv")
    yield pa.record_batch({"feed": pa.array(list(written_feeds), pa.string())})


def _iter_row_bytes(fs: FileSystem, row: dict) -> Iterator[bytes]:
    """Yield the row's inline `piece` bytes, or stream the contents of the `part` file it references."""
    if "piece" in row:
        yield row["piece"]
    else:
        with fs.open_input_stream(row["part"]) as part_file:
            yield from iter(partial(part_file.read, _COPY_BUFFER_BYTES), b"")


def _group_rows_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("feed", "name"),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # PyArrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
