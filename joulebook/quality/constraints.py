"""Not-null, unique and foreign key checks for the warehouse, and their counterparts for the feeds."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.expressions import all_not_null, quoted
from joulebook.model import FEEDS, FOREIGN_KEYS, ID_COLUMNS, OIL_FOREIGN_KEY, ForeignKey
from joulebook.operators.reshape import stack, union_all
from joulebook.sources.tables import Dataset, TableProvider

ColumnsByTable = Mapping[str, Sequence[str]]

_REQUIRED_NON_ID_COLUMNS = {
    "cohort": ("year", "country_id"),
    "schooling": ("cohort_id",),
    "attainment": ("cohort_id",),
    "country_year": ("country_id",),
}
STORED_NOT_NULL = {
    table: (id_column, *_REQUIRED_NON_ID_COLUMNS.get(table, ()))
    for table, id_column in ID_COLUMNS.items()
}
FEED_NOT_NULL = {feed.table: feed.required_values for feed in FEEDS}

STORED_NATURAL_KEYS = {
    "country": ("country",),
    "cohort": ("country_id", "year", "sex", "age_band"),
    "country_year": ("country_id", "year"),
}
# Excludes `area` because the loaders drop it, so rows for different areas of a country end up sharing a key.
FEED_NATURAL_KEYS = {
    "energy_feed": ("country", "year"),
    "education_feed": ("country", "year", "sex", "agefrom", "ageto"),
}


def check_not_null(
    tables: TableProvider, required_columns: ColumnsByTable = STORED_NOT_NULL
) -> DataFrame:
    """Return the null count of each required column, scanning each table once."""

    def count_nulls(table: str, columns: Sequence[str]) -> DataFrame:
        counts_df = tables[table].selectExpr(
            "count(*) AS total_rows", *(f"count({c}) AS {c}" for c in columns)
        )
        null_count_exprs = (
            [quoted([table, name]), f"total_rows - {name}"] for name in columns
        )
        return stack(
            counts_df,
            ["total_rows"],
            ["table_name", "column_name", "null_rows"],
            null_count_exprs,
        )

    null_counts_df = union_all(
        count_nulls(table, columns) for table, columns in required_columns.items()
    )
    return null_counts_df.selectExpr(
        "table_name",
        "column_name",
        "total_rows",
        "null_rows",
        "null_rows = 0 AS passed",
    )


def check_unique(
    tables: TableProvider, natural_keys: ColumnsByTable = STORED_NATURAL_KEYS
) -> DataFrame:
    """Return one row per duplicated id or natural key. Keys that contain a null are ignored."""

    def find_duplicates(
        table: str, key_name: str, key_columns: Sequence[str]
    ) -> DataFrame:
        counts_df = (
            tables[table]
            .filter(all_not_null(key_columns))
            .groupBy(*key_columns)
            .count()
        )
        return counts_df.filter("count > 1").selectExpr(
            f"'{table}' AS table_name",
            f"'{key_name}' AS key_name",
            f"concat_ws('|', {', '.join(key_columns)}) AS key_value",
            "count AS copies",
        )

    duplicate_id_dfs = (
        find_duplicates(table, "id", [column]) for table, column in ID_COLUMNS.items()
    )
    return union_all(
        [
            *duplicate_id_dfs,
            *(
                find_duplicates(table, "natural", key)
                for table, key in natural_keys.items()
            ),
        ]
    )


def get_foreign_keys(tables: TableProvider) -> list[ForeignKey]:
    """Return the warehouse's foreign keys, including the oil foreign key if its column exists."""
    return [
        *FOREIGN_KEYS,
        *(
            [OIL_FOREIGN_KEY]
            if OIL_FOREIGN_KEY.column in tables[OIL_FOREIGN_KEY.child].columns
            else []
        ),
    ]


def check_foreign_keys(
    tables: TableProvider, foreign_keys: Sequence[ForeignKey] | None = None
) -> DataFrame:
    """Return one row per non-null foreign key value with no parent row, using one join per child-parent table pair."""

    def find_dangling_references(
        child: str, parent: str, columns: list[str]
    ) -> DataFrame:
        references_df = stack(
            tables[child],
            [
                f"'{child}' AS child_table",
                f"{ID_COLUMNS[child]} AS child_id",
                f"'{parent}' AS parent_table",
            ],
            ["child_column", "missing_id"],
            ([quoted([column]), column] for column in columns),
        )
        parent_ids_df = tables[parent].selectExpr(f"{ID_COLUMNS[parent]} AS missing_id")
        return references_df.filter("missing_id IS NOT NULL").join(
            parent_ids_df, "missing_id", "left_anti"
        )

    columns_by_table_pair = defaultdict(list)
    for child, column, parent in foreign_keys or get_foreign_keys(tables):
        columns_by_table_pair[child, parent].append(column)
    violations_df = union_all(
        find_dangling_references(*pair, columns)
        for pair, columns in columns_by_table_pair.items()
    )
    return violations_df.select(
        "child_table", "child_column", "child_id", "parent_table", "missing_id"
    )


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the required columns of both feeds and the stored tables."""
    return check_not_null(Dataset(spark, data_dir), FEED_NOT_NULL | STORED_NOT_NULL)


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids, country names and natural keys in the stored tables and both feeds."""
    return check_unique(
        Dataset(spark, data_dir), STORED_NATURAL_KEYS | FEED_NATURAL_KEYS
    )


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dangling references in the stored tables."""
    return check_foreign_keys(Dataset(spark, data_dir))
