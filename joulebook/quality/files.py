"""Checks for schema drift and unparseable values in incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from joulebook.functions.csv_cells import first_line
from joulebook.functions.expressions import exprs
from joulebook.model import FEEDS
from joulebook.sources import csv_files
from joulebook.sources.tables import Dataset, create_literal_table


def check_csv_headers(inbox_df: DataFrame) -> DataFrame:
    """Return the role, file counts and first and last seen times of each feed's expected and observed columns."""
    files_df = csv_files.filter_files_by_feed(inbox_df, FEEDS)
    observed_df = (
        files_df.selectExpr(
            "feed", "received_at", f"{first_line('csv_text')} AS header_line"
        )
        .withColumn(
            "column_name",
            expr(
                f"explode(array_distinct({csv_files.header_names_expr('header_line')}))"
            ),
        )
        .groupBy("feed", "column_name")
        .agg(
            *exprs(
                "count(*) AS files_with",
                "min(received_at) AS first_seen",
                "max(received_at) AS last_seen",
            )
        )
    )
    expected_df = create_literal_table(
        inbox_df.sparkSession,
        dict.fromkeys(["feed", "column_name", "column_role"], "string"),
        (
            (
                feed.name,
                name,
                "required" if name in feed.required_columns else "optional",
            )
            for feed in FEEDS
            for name in feed.columns
        ),
    )
    file_counts_df = broadcast(files_df.groupBy("feed").count())
    return (
        expected_df.join(observed_df, ["feed", "column_name"], "full")
        .join(file_counts_df, "feed", "left")
        .fillna({"column_role": "ignored", "files_with": 0, "count": 0})
        .selectExpr(
            "feed",
            "column_name",
            "column_role",
            "files_with",
            "count - files_with AS files_without",
            "first_seen",
            "last_seen",
        )
    )


def check_types(csv_lines: csv_files.CsvLines) -> DataFrame:
    """Return each non-missing value in a loaded numeric column that fails to parse, with its file, record and column."""
    errors_df = csv_files.explode_errors(csv_files.parse_records(csv_lines)).filter(
        "fault = 'bad_number'"
    )
    return errors_df.select(
        "file_id", "record_no", "column_name", "expected_type", "cell"
    )


def run_check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are present in or missing from the inbox files, and which the loaders ignore."""
    return check_csv_headers(Dataset(spark, data_dir)["csv_files"])


def run_check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the inbox files that do not match their column's type."""
    return check_types(csv_files.read_inbox(Dataset(spark, data_dir)["csv_files"]))
