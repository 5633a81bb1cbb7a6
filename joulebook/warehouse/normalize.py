"""Normalize feed records into warehouse table rows.

Each record has a unique `row_no`, and every surrogate key is derived from it, offset by the table's first free id.
Parent and child rows therefore get matching keys without a join, and only the country name needs a lookup.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from joulebook.functions.measures import AGE_BAND, POPULATION
from joulebook.model import (
    ID_COLUMNS,
    SOURCE_ID_COLUMNS,
    SOURCES,
    WAREHOUSE_SCHEMAS,
    Feed,
)
from joulebook.operators.reshape import stack
from joulebook.sources.tables import nullify_non_finite

FirstIds = Mapping[str, int]

# Number of rows one record adds to each table, by feed. The first entry is the feed's parent table.
ROWS_PER_RECORD = {
    "energy": {
        "country_year": 1,
        **dict.fromkeys(["source_link", "energy", "electricity"], len(SOURCES)),
    },
    "education": {"cohort": 1, "schooling": 1, "attainment": 1},
}


def record_table(feed: Feed) -> str:
    """Return the name of the feed's parent table, which has one row per loaded record."""
    return next(iter(ROWS_PER_RECORD[feed.name]))


def count_required_ids(feeds: Iterable[Feed], span: int) -> dict[str, int]:
    """Return the number of ids to reserve per table for records with row numbers below `span`."""
    counts = {
        table: row_count * span
        for feed in feeds
        for table, row_count in ROWS_PER_RECORD[feed.name].items()
    }
    return {"country": span, **counts}


def build_new_countries(
    records: DataFrame, country_df: DataFrame, first_ids: FirstIds
) -> DataFrame:
    """Build `country` rows for names in `records` that are not yet in the table. Names are matched exactly."""
    candidates = records.groupBy("country").agg(
        expr(_new_id_expr("country", "min(row_no)", first_ids))
    )
    return candidates.join(country_df, "country", "left_anti").select(
        "country_id", "country"
    )


def with_country_id(records: DataFrame, country_df: DataFrame) -> DataFrame:
    """Add `country_id` to each record. Spark broadcasts the lookup table if small, and otherwise splits skewed keys."""
    return records.join(country_df, "country")


def build_fact_tables(
    feed: Feed, records: DataFrame, country_df: DataFrame, first_ids: FirstIds
) -> dict[str, DataFrame]:
    """Build each feed table's new rows from valid, numbered records. `country_df` must contain all their countries."""
    build_rows = _build_energy_rows if feed.name == "energy" else _build_education_rows
    parent_df, child_df = build_rows(feed, records, first_ids)
    parent_table, *child_tables = ROWS_PER_RECORD[feed.name]
    dfs_by_table = {
        parent_table: with_country_id(parent_df, country_df),
        **dict.fromkeys(child_tables, child_df),
    }
    return {
        table: nullify_non_finite(df.select(*WAREHOUSE_SCHEMAS[table]))
        for table, df in dfs_by_table.items()
    }


def _build_energy_rows(
    feed: Feed, records: DataFrame, first_ids: FirstIds
) -> tuple[DataFrame, DataFrame]:
    """Build a parent row with eight source foreign keys per record, and a child row of ids and measures per source."""
    link_offsets = [
        f"row_no * {len(SOURCES)} + {position}" for position in range(len(SOURCES))
    ]
    country_years = records.selectExpr(
        _new_id_expr("country_year", "row_no", first_ids),
        "year",
        "country",
        *(
            f"{first_ids['source_link']} + {offset} AS {column}"
            for column, offset in zip(SOURCE_ID_COLUMNS, link_offsets)
        ),
    )
    source_exprs = (
        [offset, *(f"{source}_{suffix}" for suffix in feed.measures.values())]
        for source, offset in zip(SOURCES, link_offsets)
    )
    id_exprs = (
        _new_id_expr(table, "link_no", first_ids)
        for table in ("source_link", "energy", "electricity")
    )
    return country_years, stack(
        records, [], ["link_no", *feed.measures], source_exprs
    ).selectExpr("*", *id_exprs)


def _build_education_rows(
    feed: Feed, records: DataFrame, first_ids: FirstIds
) -> tuple[DataFrame, DataFrame]:
    """Build a cohort row and a child row of schooling and attainment measures per record."""
    id_exprs = [
        _new_id_expr(table, "row_no", first_ids)
        for table in ("cohort", "schooling", "attainment")
    ]
    cohorts = records.selectExpr(
        *id_exprs,
        "year",
        "sex",
        f"{AGE_BAND} AS age_band",
        f"{POPULATION} AS population",
        "country",
    )
    return cohorts, records.selectExpr(
        *id_exprs,
        *(f"{feed_column} AS {name}" for name, feed_column in feed.measures.items()),
    )


def _new_id_expr(table: str, offset_expr: str, first_ids: FirstIds) -> str:
    return f"{first_ids[table]} + {offset_expr} AS {ID_COLUMNS[table]}"
