"""Parse CSV files with varying headers into typed records and validation errors.

Input is either an inbox table with one file's full text per row, or paths on storage. Both are converted to
*lines*: `file_id, feed, file_name, received_at, record_no, line` plus header metadata. Every file has a line
with `record_no` 0 that represents the file itself, so empty files are not dropped.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lead, when

from joulebook.functions import csv_cells
from joulebook.functions.expressions import (
    exprs,
    bind_once,
    quoted,
    string_array_literal,
)
from joulebook.model import EDUCATION_FEED, ENERGY_FEED, FEEDS, Feed
from joulebook.operators.joins import broadcast_if_small
from joulebook.session import settings
from joulebook.sources.files import read_text_files
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset, create_literal_table

FILE_COLUMNS = ("file_id", "feed", "file_name", "received_at")
LINES_PER_BLOCK = 2000

# Opening a file costs at most as much as parsing this many bytes. Spark's default gives large files too few tasks.
_OPEN_COST_BYTES = 16_384
# Estimated size of a block metadata row, which is mostly the file path and column positions.
_BLOCK_ROW_BYTES = 512


@dataclass(frozen=True)
class CsvLines:
    """A DataFrame of CSV lines and the specs of the feeds their files may belong to."""

    lines: DataFrame
    feeds: Sequence[Feed]


def filter_files_by_feed(inbox_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the inbox rows that belong to the given feeds."""
    return inbox_df.filter(f"feed IN ({quoted(feed.name for feed in feeds)})")


def filter_files_by_id(inbox_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter the inbox by `file_id`, broadcasting the IDs when small enough to avoid shuffling file contents."""
    return inbox_df.join(
        broadcast_if_small(ids_df.select("file_id"), ids_df.count()),
        "file_id",
        "left_semi",
    )


def header_names_expr(header_line: str) -> str:
    """Build a SQL expression for the column names in a header line. A missing header gives an empty array."""
    return f"coalesce({csv_cells.split_cells(header_line)}, array())"


def read_inbox(
    inbox_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    lines_per_block: int = LINES_PER_BLOCK,
) -> CsvLines:
    """Read the files in an inbox table as lines. Large files are split into blocks for parallel processing."""
    files_df = filter_files_by_feed(inbox_df, feeds).selectExpr(
        *FILE_COLUMNS, f"{csv_cells.split_lines('csv_text')} AS lines"
    )
    blocks_df = (
        files_df.selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(lines) - 1, 0), {lines_per_block})) AS start",
        )
        .selectExpr(
            *FILE_COLUMNS,
            "get(lines, 0) AS header_line",
            "start",
            f"slice(lines, start + 1, {lines_per_block}) AS block",
        )
        .repartition("file_id", "start")
    )
    lines_df = (
        _parse_header(blocks_df, feeds)
        .selectExpr("*", "posexplode_outer(block) AS (offset, line)")
        .withColumn("record_no", expr("bigint(start) + coalesce(offset, 0)"))
    )
    return CsvLines(lines_df.drop("block", "start", "offset"), feeds)


def read_paths(spark: SparkSession, paths: str | list[str], feed: Feed) -> CsvLines:
    """Read one feed's files or directories from storage as lines. Spark splits large files across tasks.

    `file_id` is a hash of the file's path and modification time. The modification time is also used as
    `received_at`. Raises `FileNotFoundError` if a path matches no files.
    """
    text_df, file_paths = read_text_files(
        spark, [paths] if isinstance(paths, str) else paths
    )
    file_names_df = _list_file_names(spark, file_paths)
    lines_df = _index_lines(text_df)
    blocks_df = _summarize_blocks(lines_df)
    # Files without a header get one null line so that they are validated like any other file.
    empty_files_df = file_names_df.join(
        blocks_df.filter("size > 0"), "file_name", "left_anti"
    )
    metadata_df = blocks_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).selectExpr(
        "*",
        "xxhash64(file_name, received_at) AS file_id",
        f"{quoted([feed.name])} AS feed",
    )
    metadata_df = checkpoint_rows(_parse_header(metadata_df, [feed]))
    metadata_cols = [*FILE_COLUMNS, "width", "absent", "positions"]
    numbered_df = (
        lines_df.drop("received_at")
        .join(
            broadcast_if_small(metadata_df, metadata_df.count(), _BLOCK_ROW_BYTES),
            ["file_name", "block"],
        )
        .selectExpr(
            *metadata_cols,
            f"{_strip_carriage_return_expr('value', 'place')} AS line",
            "lines_before + coalesce(position - start, size) AS record_no",
        )
        .filter(f"width > 0 AND NOT {csv_cells.is_blank('line')}")
    )
    headerless_df = metadata_df.filter("block IS NULL").selectExpr(
        *metadata_cols, "string(NULL) AS line", "0L AS record_no"
    )
    return CsvLines(numbered_df.unionByName(headerless_df), [feed])


def parse_records(source: CsvLines) -> DataFrame:
    """Parse each line into a row of file metadata, `record_no`, the typed feed columns and `faults`.

    A value is null if its column is absent or its cell is missing or unparseable. `faults` is an array of
    `(fault, column_name, expected_type, cell)` structs. Record 0 has no values and reports `absent_column`
    errors; all other records report `long_record`, `missing_value` and `bad_number` errors.
    """
    column_types = _get_column_types(source.feeds)
    selected_cells_expr = bind_once(
        "cells",
        f"transform(positions, position -> {csv_cells.unquote_cell('get(cells, position)')})",
    )
    numbers_expr = f"""
        zip_with(texts, {string_array_literal(column_types.values())}, (cell, kind) -> CASE
            WHEN cell IS NULL THEN NULL
            WHEN kind = 'double' THEN {csv_cells.read_decimal("cell")}
            WHEN kind = 'int' THEN {csv_cells.read_integer("cell")}
        END)"""
    value_exprs = (
        (
            f"texts[{i}] AS {name}"
            if dtype == "string"
            else f"CAST(numbers[{i}] AS {dtype}) AS {name}"
        )
        for i, (name, dtype) in enumerate(column_types.items())
    )
    return (
        source.lines.selectExpr(
            "*",
            f"if(record_no > 0, {csv_cells.split_raw_cells('line')}, NULL) AS cells",
        )
        .selectExpr(
            "*",
            f"transform({selected_cells_expr}, cell -> {csv_cells.null_if_missing('cell')}) AS texts",
        )
        .selectExpr("*", f"{numbers_expr} AS numbers")
        .selectExpr(
            *FILE_COLUMNS,
            "record_no",
            *value_exprs,
            f"{_line_errors_expr(source.feeds)} AS faults",
        )
    )


def explode_errors(records_df: DataFrame) -> DataFrame:
    """Explode parsed records into one row per validation error."""
    # A non-outer `inline` would add a filter on `faults`, causing Spark to parse each line again.
    return records_df.selectExpr(
        "file_id", "feed", "record_no", "inline_outer(faults)"
    ).filter("fault IS NOT NULL")


def select_feed_records(
    records_df: DataFrame, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Return one feed's parsed records with `file_id`, `record_no`, the feed's columns and any `extra_cols`."""
    feed_df = records_df.filter((col("feed") == feed.name) & (col("record_no") > 0))
    return feed_df.selectExpr("file_id", "record_no", *feed.columns, *extra_cols)


def scan_csv(inbox_df: DataFrame, feed: Feed) -> DataFrame:
    """Return all of a feed's records as typed rows, including those from files that fail validation."""
    return select_feed_records(parse_records(read_inbox(inbox_df, [feed])), feed)


def _list_file_names(spark: SparkSession, file_paths: Iterable[str]) -> DataFrame:
    """Build a `file_name` DataFrame from Spark's file listing, since a scan would skip empty files."""
    file_names = {path.replace(":///", ":/") for path in file_paths}
    return create_literal_table(spark, {"file_name": "string"}, zip(file_names))


def _index_lines(text_df: DataFrame) -> DataFrame:
    """Add each line's file metadata and `block`. `place` indexes all lines and `position` only non-blank ones."""
    lines_df = text_df.selectExpr(
        "replace(_metadata.file_path, ':///', ':/') AS file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "value",
        "monotonically_increasing_id() AS place",
        r"if(ltrim(value) IN ('', '\r'), NULL, monotonically_increasing_id()) AS position",
    )
    with settings(
        text_df.sparkSession, {"spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES)}
    ):
        return checkpoint_rows(lines_df)


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Compute each block's `size`, `start`, `header_line` and `lines_before`.

    `unended` is the index of the file's last line if it has no trailing line feed.
    """
    file_window = Window.partitionBy("file_name").orderBy("block")
    size_aggs = exprs(
        "count(position) AS size",
        "min(position) AS start",
        "sum(octet_length(value) + 1) AS bytes",
    )
    boundary_aggs = exprs(
        "min_by(struct(value, place), position) AS first", "max(place) AS last"
    )
    # The reader strips line feeds and the 3-byte BOM, so use the file size to detect a missing trailing line feed.
    lacks_line_feed = (col("file_size") - F.sum("bytes").over(file_window)).isin(-1, 2)
    return (
        lines_df.groupBy("file_name", "received_at", "file_size", "block")
        .agg(*size_aggs, *boundary_aggs)
        .withColumn(
            "unended",
            when(
                lead("block").over(file_window).isNull() & lacks_line_feed, col("last")
            ),
        )
        .withColumn(
            "header_line",
            first(
                expr(_strip_carriage_return_expr("first.value", "first.place")), True
            ).over(file_window),
        )
        .withColumn("lines_before", F.sum("size").over(file_window) - col("size"))
        .drop("file_size", "bytes", "first", "last")
    )


def _strip_carriage_return_expr(line_col: str, index_col: str) -> str:
    """Build a SQL expression that strips a line's trailing carriage return if it was part of a CRLF."""
    return rf"if(endswith({line_col}, '\r') AND NOT {index_col} <=> unended, left({line_col}, length({line_col}) - 1), {line_col})"


def _get_column_types(feeds: Sequence[Feed]) -> dict[str, str]:
    return {name: dtype for feed in feeds for name, dtype in feed.columns.items()}


def _line_errors_expr(feeds: Sequence[Feed]) -> str:
    """Build a SQL expression for a line's validation errors from its `cells`, `texts` and `numbers` arrays."""
    column_types = _get_column_types(feeds)
    name_expr = f"{string_array_literal(column_types)}[i]"
    type_expr = f"{string_array_literal(column_types.values())}[i]"
    required_cols = quoted(column for feed in feeds for column in feed.required_values)
    cell_errors = f"""
        transform(texts, (cell, i) -> CASE
            WHEN numbers[i] IS NOT NULL OR positions[i] < 0 THEN NULL
            WHEN cell IS NULL AND {name_expr} IN ({required_cols}) THEN {_error_struct_expr("missing_value", name_expr, type_expr)}
            WHEN cell IS NOT NULL AND {type_expr} != 'string' THEN {_error_struct_expr("bad_number", name_expr, type_expr, "cell")}
        END)"""
    length_error = f"if(size(cells) > width, {_error_struct_expr('long_record', cell='line')}, NULL)"
    header_errors = (
        f"transform(absent, name -> {_error_struct_expr('absent_column', 'name')})"
    )
    return f"if(record_no = 0, {header_errors}, array_compact({bind_once('numbers', cell_errors)} || array({length_error})))"


def _error_struct_expr(
    error_type: str,
    column_name: str = "NULL",
    expected_type: str = "NULL",
    cell: str = "NULL",
) -> str:
    return (
        f"named_struct('fault', '{error_type}', 'column_name', string({column_name}), "
        f"'expected_type', string({expected_type}), 'cell', string({cell}))"
    )


def _parse_header(blocks_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse `header_line` into `width` (column count), `absent` (missing required columns) and column `positions`.

    Positions are zero-based, with -1 for a column that is missing from the header or not loaded by the file's feed.
    """

    def feed_columns_expr(get_columns: Callable[[Feed], Iterable[str]]) -> str:
        cases = (
            f"WHEN {quoted([feed.name])} THEN {string_array_literal(get_columns(feed))}"
            for feed in feeds
        )
        return f"CASE feed {' '.join(cases)} END"

    is_loaded = f"array_contains({feed_columns_expr(lambda feed: feed.columns)}, name)"
    position_expr = f"if({is_loaded}, int(array_position(header, name)) - 1, -1)"
    positions_expr = bind_once(
        "header",
        f"transform({string_array_literal(_get_column_types(feeds))}, name -> {position_expr})",
    )
    return (
        blocks_df.selectExpr("*", f"{header_names_expr('header_line')} AS header")
        .selectExpr(
            "*",
            "size(header) AS width",
            f"array_except({feed_columns_expr(lambda feed: feed.required_columns)}, header) AS absent",
            f"{positions_expr} AS positions",
        )
        .drop("header_line", "header")
    )


def run_scan_energy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all energy files. Measures missing from a file are null."""
    return scan_csv(Dataset(spark, data_dir)["csv_files"], ENERGY_FEED)


def run_scan_education_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all education files."""
    return scan_csv(Dataset(spark, data_dir)["csv_files"], EDUCATION_FEED)
