"""Helpers for building small test inputs and comparing results."""

import io
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from joulebook.model import SCHEMAS, WAREHOUSE_SCHEMAS, schema_to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(number: int, hour: int = 0) -> datetime:
    return datetime(2023, 1, 1) + timedelta(days=number - 1, hours=hour)


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null, except `received_at` (day 1)."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [{"received_at": day(1), **row} for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows), schema_to_ddl(SCHEMAS[name])
    )


def create_time_series_feed(
    spark: SparkSession,
    column: str,
    values: dict[str, dict[int, float]],
    **constant_columns,
) -> DataFrame:
    """Build a feed DataFrame from one column's values, keyed by country and year."""
    rows = [
        {"country": country, "year": year, column: value, **constant_columns}
        for country in values
        for year, value in values[country].items()
    ]
    return table(spark, "education_feed" if column == "yr_sch" else "energy_feed", rows)


def create_warehouse_tables(
    spark: SparkSession, coal: Mapping[str, dict], schooling: Mapping[str, dict]
) -> dict[str, DataFrame]:
    """Build warehouse tables from value lists keyed by country and year. Coal values set both production and consumption."""
    country_ids = {
        name: country_id
        for country_id, name in enumerate(sorted({*coal, *schooling}), 1)
    }

    def build_records(
        values: Mapping[str, dict],
        id_columns: Sequence[str],
        value_columns: Sequence[str],
    ) -> list[dict]:
        flattened = (
            (country_ids[name], year, value)
            for name in values
            for year in values[name]
            for value in values[name][year]
        )
        return [
            {"country_id": country_id, "year": year}
            | dict.fromkeys(id_columns, record_id)
            | dict.fromkeys(value_columns, value)
            for record_id, (country_id, year, value) in enumerate(flattened)
        ]

    energy_rows = build_records(
        coal,
        ["country_year_id", "coal_id", "source_id", "energy_id"],
        ["production", "consumption"],
    )
    rows_by_table = {
        "country": [
            {"country_id": country_id, "country": name}
            for name, country_id in country_ids.items()
        ],
        **dict.fromkeys(["country_year", "source_link", "energy"], energy_rows),
        **dict.fromkeys(
            ["cohort", "schooling"],
            build_records(schooling, ["cohort_id", "schooling_id"], ["years_total"]),
        ),
    }
    return {
        name: table(spark, name, rows_by_table.get(name, ())).coalesce(1)
        for name in WAREHOUSE_SCHEMAS
    }


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Write rows to a Parquet file, omitting the fossil fuel electricity columns as the real energy feed does."""
    rows = create_arrow_table(name, rows)
    columns_to_drop = {
        "fossil_fuel_electricity",
        "fossil_fuel_share_elec",
    }.intersection(rows.column_names)
    pq.write_table(rows.drop_columns(list(columns_to_drop)), path)
    return str(path)


def write_dataset(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, ()))
    return str(directory)


def build_inbox_rows(feed: str, *texts: str | None, first_id: int = 1) -> list[dict]:
    """Build `csv_files` rows, setting each file's `received_at` to `day(file_id)`."""
    return [
        {
            "file_id": file_id,
            "feed": feed,
            "file_name": f"{file_id}.csv",
            "received_at": day(file_id),
            "csv_text": text,
        }
        for file_id, text in enumerate(texts, first_id)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After a `collect`, this is the final plan that AQE executed."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that pass through a shuffle in the physical plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(directory) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (1, value) if value is not None and not isinstance(value, float) else (0,)
        for value in row
    ]
    return exact_key, [
        float(f"{value:.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, comparing doubles within a floating-point tolerance."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    expected = [
        tuple(
            float(value) if i in float_indices and value is not None else value
            for i, value in enumerate(row)
        )
        for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, directory: str, sql: str) -> int:
    """Assert that the columns, types and rows match DuckDB's result for the query, and return the row count."""
    expected = connect_duckdb(directory).sql(sql)
    assert actual.columns == expected.columns
    assert [DUCKDB_TYPES[dtype] for _, dtype in actual.dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    expected_rows = expected.fetchall()
    assert_rows_equal(actual, expected_rows)
    return len(expected_rows)
