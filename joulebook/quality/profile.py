"""Pre-load data profiling of the feeds: numeric column statistics and country coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.expressions import exprs, finite_or_null
from joulebook.model import FEEDS, Schema
from joulebook.operators.reshape import union_all, fill_missing_labels
from joulebook.sources.tables import Dataset

_NUMERIC_TYPES = ("int", "bigint", "double")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, min, max and mean for every numeric column.

    All statistics are derived from value frequencies, so the exact distinct counts for all columns together
    need only one scan and one large shuffle.
    """
    labels, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        numeric_columns = {
            name: dtype for name, dtype in df.dtypes if dtype in _NUMERIC_TYPES
        }
        unpivoted_dfs.append(_unpivot_cells(df, numeric_columns, first_no=len(labels)))
        labels += [
            (column_no, table_name, name)
            for column_no, name in enumerate(numeric_columns, len(labels))
        ]
    count_exprs = {
        "total_rows": "sum(count)",
        "null_rows": "sum(count) FILTER (WHERE value IS NULL)",
        "zero_rows": "sum(count) FILTER (WHERE value = 0)",
        "negative_rows": "sum(count) FILTER (WHERE value < 0)",
        "distinct_values": "count(value)",
    }
    agg_exprs = count_exprs | {
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "sum(value * count) / sum(count) FILTER (WHERE value IS NOT NULL)",
    }
    summary = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value", "exact")
        .count()
        .groupBy("column_no")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in agg_exprs.items())))
    )
    label_schema = {"column_no": "int", "table_name": "string", "column_name": "string"}
    return fill_missing_labels(summary, label_schema, labels, list(count_exprs)).drop(
        "column_no"
    )


def _unpivot_cells(df: DataFrame, columns: Schema, first_no: int) -> DataFrame:
    """Unpivot to one row per cell. `exact` distinguishes bigints that round to the same double `value`."""
    double_casts = ", ".join(f"double(`{name}`)" for name in columns)
    exact_exprs = (
        f"if(place = {i}, `{name}`, NULL)"
        for i, (name, dtype) in enumerate(columns.items())
        if dtype == "bigint"
    )
    return df.selectExpr(
        "*", f"posexplode(array({double_casts})) AS (place, cell)"
    ).selectExpr(
        f"place + {first_no} AS column_no",
        f"{finite_or_null('cell')} AS value",
        f"coalesce({', '.join([*exact_exprs, '0L'])}) AS exact",
    )


def compute_country_coverage(
    country: DataFrame, energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """For each country name in any input, report whether it is in the warehouse and its row and year counts per feed."""
    mentions = union_all(
        [
            country.selectExpr("country", "int(NULL) AS year", "'stored' AS place"),
            energy_feed.selectExpr("country", "year", "'energy' AS place"),
            education_feed.selectExpr("country", "year", "'education' AS place"),
        ]
    )
    yearly_counts = (
        mentions.filter("country IS NOT NULL")
        .groupBy("country", "year")
        .agg(
            *exprs(
                *(
                    f"count_if(place = '{origin}') AS {origin}"
                    for origin in ("stored", "energy", "education")
                )
            )
        )
        .selectExpr("*", "if(energy > 0 AND education > 0, year, NULL) AS shared_year")
    )
    return yearly_counts.groupBy("country").agg(
        *exprs(
            "sum(stored) > 0 AS is_stored",
            "sum(energy) AS energy_rows",
            "sum(education) AS education_rows",
            "count(year) FILTER (WHERE energy > 0) AS energy_years",
            "count(year) FILTER (WHERE education > 0) AS education_years",
            "count(shared_year) AS shared_years",
            "min(shared_year) AS first_shared",
            "max(shared_year) AS last_shared",
        )
    )


def run_feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in the stored schemas of both feeds."""
    dataset = Dataset(spark, data_dir)
    return profile_columns(
        {feed.table: dataset.as_stored(feed.table) for feed in FEEDS}
    )


def run_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which countries would be dropped from a report that joins the feeds and the warehouse."""
    dataset = Dataset(spark, data_dir)
    return compute_country_coverage(
        dataset["country"], dataset["energy_feed"], dataset["education_feed"]
    )
