"""Denormalized fact views. Foreign keys may be null or orphaned, so each one is resolved with a join."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from joulebook.functions.expressions import quoted
from joulebook.functions.measures import YearRange, within
from joulebook.model import (
    ATTAINMENT_COLUMNS,
    ELECTRICITY_MEASURES,
    ENERGY_MEASURES,
    ID_COLUMNS,
    MEASURES,
    SCHOOLING_COLUMNS,
    SOURCE_ID_COLUMNS,
    SOURCES,
)
from joulebook.operators.joins import estimate_hot_keys, salted_join
from joulebook.operators.reshape import stack, union_all
from joulebook.sources.scratch import staged
from joulebook.sources.tables import TableProvider

JoinType = Literal["inner", "left"]
_MEASURE_TABLES = {"energy": ENERGY_MEASURES, "electricity": ELECTRICITY_MEASURES}


@dataclass(frozen=True)
class PrejoinedTables:
    """A table provider with precomputed source joins. `get_source_facts` reads `facts` instead of joining again."""

    tables: TableProvider
    facts: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


@contextmanager
def prejoined(
    tables: TableProvider, measures: Sequence[str]
) -> Iterator[PrejoinedTables]:
    """Materialize the `source_link` joins for reuse across reports, since they are by far the largest shuffles."""
    with staged(get_source_facts(tables, measures)) as facts:
        yield PrejoinedTables(tables, facts)


def filter_by_years(df: DataFrame, years: YearRange | None) -> DataFrame:
    """Filter rows to a year range. If `years` is None, return all rows, including those with a null year."""
    return df if years is None else df.filter(within(years))


def unpivot_source_slots(
    country_year: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Unpivot the source foreign keys to one row per source. `repeats` flags a `source_id` seen earlier in the row.

    Unpivoting allows an equi-join on `source_id`, whereas an array membership test would need a nested loop join.
    """
    base_columns = [
        name for name in country_year.columns if name not in SOURCE_ID_COLUMNS
    ]
    source_exprs = (
        [quoted([source]), f"{source}_id", str(SOURCES.index(source) + 1)]
        for source in sources
    )
    unpivoted_df = stack(
        country_year,
        [*base_columns, f"array({', '.join(SOURCE_ID_COLUMNS)}) AS ids"],
        ["source", "source_id", "place"],
        source_exprs,
    )
    is_duplicate_expr = "(array_position(ids, source_id) < place) IS TRUE AS repeats"
    return unpivoted_df.selectExpr(
        *base_columns, "source", "source_id", is_duplicate_expr
    )


def get_source_facts(
    tables: TableProvider,
    measures: Sequence[str],
    years: YearRange | None = None,
    sources: Sequence[str] = SOURCES,
    how: JoinType = "left",
) -> DataFrame:
    """Join the output of `unpivot_source_slots` to the requested measures, skipping measure tables not needed.

    "left" keeps unmatched rows with null measures. "inner" keeps only rows that match in every required table.
    """
    required_tables = [
        table
        for table, table_measures in _MEASURE_TABLES.items()
        if set(table_measures) & set(measures)
    ]
    if isinstance(tables, PrejoinedTables):
        match_conditions = (
            f"has_{table}" for table in required_tables if how == "inner"
        )
        return filter_by_years(tables.facts, years).filter(
            " AND ".join([f"source IN ({quoted(sources)})", *match_conditions])
        )
    unpivoted_df = unpivot_source_slots(
        filter_by_years(tables["country_year"], years), sources
    )
    facts = unpivoted_df.join(tables["source_link"], "source_id", how)
    for table in required_tables:
        facts = facts.join(
            tables[table].selectExpr("*", f"true AS has_{table}"), f"{table}_id", how
        )
    return facts.selectExpr(
        *dict.fromkeys([*unpivoted_df.columns, *measures]),
        *(f"has_{table}" for table in required_tables),
    )


def get_source_amounts(
    tables: TableProvider,
    measure_by_source: Mapping[str, str],
    years: YearRange | None = None,
) -> DataFrame:
    """Return `country_id`, `source` and non-null `amount` rows, using the measure selected by `measure_by_source`.

    The measures are unpivoted so that each source row joins `source_link` once and looks up only the measure it needs.
    """
    measures = dict.fromkeys(measure_by_source.values())
    table_by_measure = {
        name: table
        for table, table_measures in _MEASURE_TABLES.items()
        for name in table_measures
    }

    def build_case_expr(measure_to_expr: Callable[[str], str]) -> str:
        cases = (
            f"WHEN {quoted([source])} THEN {measure_to_expr(name)}"
            for source, name in measure_by_source.items()
        )
        return f"CASE source {' '.join(cases)} END"

    if isinstance(tables, PrejoinedTables):
        facts = filter_by_years(tables.facts, years).selectExpr(
            "country_id", "source", f"{build_case_expr(str)} AS amount"
        )
        return facts.filter("amount IS NOT NULL")
    unpivoted_df = unpivot_source_slots(filter_by_years(tables["country_year"], years))
    lookup_keys = unpivoted_df.join(tables["source_link"], "source_id").selectExpr(
        "country_id",
        "source",
        f"{build_case_expr(lambda name: str(MEASURES.index(name)))} AS measure_no",
        f"{build_case_expr(lambda name: ID_COLUMNS[table_by_measure[name]])} AS row_id",
    )
    measure_values = union_all(
        tables[table_by_measure[name]].selectExpr(
            f"{MEASURES.index(name)} AS measure_no",
            f"{ID_COLUMNS[table_by_measure[name]]} AS row_id",
            f"{name} AS amount",
        )
        for name in measures
    )
    amounts = lookup_keys.join(measure_values, ["measure_no", "row_id"]).filter(
        "amount IS NOT NULL"
    )
    return amounts.select("country_id", "source", "amount")


def add_country_name(
    df: DataFrame, tables: TableProvider, how: JoinType = "inner"
) -> DataFrame:
    """Add the `country` name column by joining on `country_id`."""
    return df.join(tables["country"], "country_id", how)


def join_cohort_columns(
    tables: TableProvider, table: str = "schooling", years: YearRange | None = None
) -> DataFrame:
    """Join each `schooling` or `attainment` row to its cohort."""
    return filter_by_years(tables["cohort"], years).join(tables[table], "cohort_id")


def energy_facts(tables: TableProvider) -> DataFrame:
    """Return eight rows per `country_year` row, one per source, with the country name and all six measures."""
    input_tables = {name: tables[name] for name in ("source_link", *_MEASURE_TABLES)}
    # Join the country name before unpivoting, which shuffles an eighth as many rows.
    input_tables["country_year"] = add_country_name(
        tables["country_year"], tables, "left"
    )
    return get_source_facts(input_tables, MEASURES).selectExpr(
        "country_year_id",
        "source",
        "country_id",
        "country",
        "year",
        "source_id",
        *MEASURES,
    )


def education_facts(tables: TableProvider, one_to_one: bool = False) -> DataFrame:
    """Return each cohort with its country name, once per combination of its schooling and attainment rows.

    Tables written only by the load jobs are one-to-one, so callers can set `one_to_one` to skip hot key detection.
    """
    facts = add_country_name(tables["cohort"], tables, "left")
    for table in ("schooling", "attainment"):
        if one_to_one:
            facts = facts.join(tables[table], "cohort_id", "left")
        else:
            hot_keys = estimate_hot_keys(tables[table], ["cohort_id"], f"{table}_id")
            facts = salted_join(
                facts, tables[table], ["cohort_id"], [f"{table}_id"], "left", hot_keys
            )
    id_columns = ["cohort_id", "schooling_id", "attainment_id", "country_id"]
    cohort_columns = ["country", "year", "sex", "age_band", "population"]
    return facts.selectExpr(
        *id_columns, *cohort_columns, *SCHOOLING_COLUMNS, *ATTAINMENT_COLUMNS
    )
