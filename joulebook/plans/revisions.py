"""Merge revised records so that the latest release wins, and build the history of all releases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from joulebook.functions.expressions import all_not_null, exprs, string_array_literal
from joulebook.functions.measures import AGE_BAND, POPULATION
from joulebook.model import (
    AMOUNT_MEASURES,
    ATTAINMENT_COLUMNS,
    EDUCATION_FEED,
    ENERGY_FEED,
    SCHOOLING_COLUMNS,
    SOURCES,
)
from joulebook.operators.batches import build_arrival_time_filters
from joulebook.operators.history import build_scd2_history
from joulebook.operators.joins import prepare_skew_lookup, null_safe_join
from joulebook.operators.latest import get_max_row_per_key
from joulebook.operators.numbering import numbered
from joulebook.plans.feed_loads import filter_invalid_rows, filter_valid_rows
from joulebook.sources.keyed_table import KeyedTable
from joulebook.sources.scratch import write_and_read_back, new_scratch_path
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset
from joulebook.warehouse import normalize, views
from joulebook.warehouse.store import Warehouse

# One row per area and year, with one `versions` array entry per source, so each key is shuffled only once.
CURRENT_ENERGY = KeyedTable("current_energy", ("country", "area", "year"))

_COHORT_KEY = ("country_id", "year", "sex", "age_band")
_RELEASE_KEY = ("country", "year", "sex", "age_band")
# Releases of a cohort are compared on these columns in order, and the greatest wins.
_PRECEDENCE_COLUMNS = tuple(
    dict.fromkeys(
        [
            "released_at",
            "pop",
            "yr_sch",
            *ATTAINMENT_COLUMNS.values(),
            *SCHOOLING_COLUMNS.values(),
        ]
    )
)
_EDUCATION_MEASURE_TABLES = ("schooling", "attainment")


def merge_energy_revisions(tables: TableSet, feed_df: DataFrame) -> None:
    """Upsert a batch of energy feed rows into `CURRENT_ENERGY`, and quarantine invalid rows in `energy_set_aside`.

    The latest release wins for each key and source, with ties broken by the greatest values, so late-arriving older
    rows and replayed batches have no effect. The table is separate from the warehouse and, unlike it, is keyed by area.
    """
    updates_df = filter_valid_rows(feed_df, ENERGY_FEED).selectExpr(
        *CURRENT_ENERGY.key,
        f"array({', '.join(map(_source_version_expr, SOURCES))}) AS versions",
    )
    latest_versions = ", ".join(
        f"max(versions[{source_index}])" for source_index in range(len(SOURCES))
    )
    with tables.transaction():
        _quarantine_rows(
            tables, "energy_set_aside", filter_invalid_rows(feed_df, ENERGY_FEED)
        )
        CURRENT_ENERGY.merge(
            tables, updates_df, [f"array({latest_versions}) AS versions"]
        )


def get_current_energy_facts(tables: TableSet) -> DataFrame:
    """Return `CURRENT_ENERGY` exploded to one row per country, area, year and source."""
    key_columns = CURRENT_ENERGY.key
    return (
        tables[CURRENT_ENERGY.name]
        .selectExpr(*key_columns, "posexplode(versions) AS (source_no, version)")
        .selectExpr(
            *key_columns,
            f"{string_array_literal(SOURCES)}[source_no] AS source",
            "version.*",
        )
        .select(*key_columns, "source", *AMOUNT_MEASURES, "released_at")
    )


def merge_education_revisions(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Upsert the latest national records from the education feed into the stored cohorts.

    Each matched cohort keeps its id and gets the new population, exactly one schooling row and exactly one attainment
    row. Unmatched keys are inserted as new cohorts. The warehouse has no area dimension, so area-level rows are
    quarantined along with invalid rows. `merged_cohort` lists the cohorts updated or inserted by the last merge.

    `education_release` stores the latest release of each merged key, so a later call cannot overwrite it with an older
    one. Cohorts written by a load have no release timestamp, so any revision overwrites them.
    """
    is_valid_national = (
        f"area IS NULL AND {all_not_null(EDUCATION_FEED.required_values)}"
    )
    candidates_df = (
        feed_df.filter(is_valid_national)
        .withColumn("age_band", expr(AGE_BAND))
        .select(*_RELEASE_KEY, *_PRECEDENCE_COLUMNS)
    )
    candidates_df = candidates_df.withColumn("is_offered", lit(True))
    if "education_release" in warehouse:
        candidates_df = candidates_df.unionByName(
            warehouse["education_release"].withColumn("is_offered", lit(False))
        )
    latest_df = get_max_row_per_key(
        candidates_df,
        _RELEASE_KEY,
        _PRECEDENCE_COLUMNS,
        "any(is_offered) AS is_offered",
    )
    with warehouse.transaction(), numbered(latest_df) as releases:
        _quarantine_rows(
            warehouse,
            "education_set_aside",
            feed_df.filter(f"NOT ({is_valid_national})"),
        )
        revisions_df = releases.rows.filter("is_offered")
        start_ids = warehouse.reserve_ids(
            {"country": releases.span, "cohort": releases.span}
        )
        warehouse.register_countries(revisions_df, start_ids)
        with numbered(
            _build_revised_cohorts(warehouse, revisions_df, start_ids["cohort"])
        ) as revised_cohorts:
            start_ids = warehouse.reserve_ids(
                dict.fromkeys(_EDUCATION_MEASURE_TABLES, revised_cohorts.span)
            )
            merged_df = revised_cohorts.rows.withColumns(
                {
                    f"{name}_id": expr(f"coalesce({name}_id, {start_id} + row_no)")
                    for name, start_id in start_ids.items()
                }
            )
            tables = {
                name: _upsert_cohorts(warehouse[name], merged_df)
                for name in ("cohort", *_EDUCATION_MEASURE_TABLES)
            }
            tables["merged_cohort"] = merged_df.select("cohort_id", "outcome")
            tables["education_release"] = releases.rows.select(
                *_RELEASE_KEY, *_PRECEDENCE_COLUMNS
            )
            warehouse.write(tables, "replace")


def revision_history(education_feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each cohort's `yr_sch`, with version numbers and validity periods."""
    key_columns = ["country", "area", "year", "sex", "agefrom", "ageto"]
    releases_df = (
        education_feed.filter(all_not_null(["country", "year", "released_at"]))
        .groupBy(*key_columns, "released_at")
        .agg(F.max("yr_sch").alias("yr_sch"))
    )
    return build_scd2_history(releases_df, key_columns, "released_at", "yr_sch")


def get_schooling_as_of(history_df: DataFrame, moment: datetime) -> DataFrame:
    """Return each country-year's mean schooling as of `moment` and its current value, from `revision_history` output."""
    as_of_literal = f"timestamp_ntz'{moment}'"
    mean_exprs = exprs(
        f"avg(yr_sch) FILTER (WHERE valid_from <= {as_of_literal} AND coalesce(valid_to > {as_of_literal}, true)) AS schooling_then",
        "avg(yr_sch) FILTER (WHERE valid_to IS NULL) AS schooling_now",
    )
    return (
        history_df.groupBy("country", "year")
        .agg(*mean_exprs)
        .filter("schooling_then IS NOT NULL")
    )


def _source_version_expr(source: str) -> str:
    """Return a SQL struct expression of a source's release timestamp and measures, in order of precedence."""
    return f"struct(released_at, {', '.join(f'{source}_{measure} AS {measure}' for measure in AMOUNT_MEASURES)})"


def _quarantine_rows(tables: TableSet, table_name: str, rejected_df: DataFrame) -> None:
    """Append only the rows that are not already in the quarantine table, so that replays are idempotent."""
    new_df = rejected_df.selectExpr("sha2(to_json(struct(*)), 256) AS digest", "*")
    if table_name in tables:
        new_df = new_df.join(
            prepare_skew_lookup(tables[table_name].select("digest").distinct()),
            "digest",
            "left_anti",
        )
    tables.write({table_name: new_df}, "append")


def _upsert_cohorts(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return updates_df.select(*stored_df.columns).unionByName(
        stored_df.join(updates_df, "cohort_id", "left_anti")
    )


def _build_revised_cohorts(
    warehouse: Warehouse, revisions_df: DataFrame, start_id: int
) -> DataFrame:
    """Return one row per stored cohort matched by a revision, plus one with a new id per unmatched revision.

    `schooling_id` and `attainment_id` are the cohort's lowest existing ids in those tables, or null if it has none.
    """
    stored_df = warehouse["cohort"].select("cohort_id", *_COHORT_KEY)
    id_columns = [f"{name}_id" for name in _EDUCATION_MEASURE_TABLES]
    min_ids_df = _aggregate_by_cohort(
        warehouse, *(f"min({name}) AS {name}" for name in id_columns)
    )
    keyed_df = normalize.with_country_id(revisions_df, warehouse["country"])
    # An inner join can split skewed partitions when many cohorts share a key. A single outer join for both cases cannot.
    updated_df = null_safe_join(stored_df, keyed_df, _COHORT_KEY).join(
        min_ids_df, "cohort_id", "left"
    )
    inserted_df = null_safe_join(
        keyed_df, stored_df.select(*_COHORT_KEY).distinct(), _COHORT_KEY, "left_anti"
    )
    return updated_df.unionByName(inserted_df, allowMissingColumns=True).selectExpr(
        f"coalesce(cohort_id, {start_id} + row_no) AS cohort_id",
        *id_columns,
        *_COHORT_KEY,
        f"{POPULATION} AS population",
        *(
            f"{feed_column} AS {name}"
            for name, feed_column in EDUCATION_FEED.measures.items()
        ),
        "if(cohort_id IS NULL, 'inserted', 'updated') AS outcome",
    )


def _aggregate_by_cohort(warehouse: Warehouse, *agg_exprs: str) -> DataFrame:
    """Aggregate the schooling and attainment tables by cohort in a single shuffle."""
    measures_df = warehouse["schooling"].unionByName(
        warehouse["attainment"], allowMissingColumns=True
    )
    return measures_df.groupBy("cohort_id").agg(*exprs(*agg_exprs))


def run_merge_energy_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the energy feed into an empty table in three batches by arrival time, and return the result."""
    feed_df = Dataset(spark, data_dir)["energy_feed"]
    tables = TableSet(spark, new_scratch_path(spark, "current-energy"))
    for batch_filter in build_arrival_time_filters([feed_df], 3):
        merge_energy_revisions(tables, feed_df.filter(batch_filter))
    return get_current_energy_facts(tables)


def run_merge_education_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the education feed into the stored tables, and label every cohort as kept, updated or inserted."""
    warehouse = Warehouse.scratch(spark, data_dir)
    merge_education_revisions(warehouse, Dataset(spark, data_dir)["education_feed"])
    measure_columns = ["years_total", *ATTAINMENT_COLUMNS]
    return (
        views.add_country_name(warehouse["cohort"], warehouse, "left")
        .join(
            _aggregate_by_cohort(
                warehouse, *(f"avg({name}) AS {name}" for name in measure_columns)
            ),
            "cohort_id",
            "left",
        )
        .join(warehouse["merged_cohort"], "cohort_id", "left")
        .selectExpr(
            "if(outcome = 'inserted', NULL, cohort_id) AS stored_id",
            "country",
            "year",
            "sex",
            "age_band",
            "population",
            *measure_columns,
            "coalesce(outcome, 'kept') AS outcome",
        )
    )


def run_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the education feed's revision history, from which earlier reports can be reproduced."""
    history_df = revision_history(Dataset(spark, data_dir)["education_feed"])
    return write_and_read_back(history_df, new_scratch_path(spark, "revision-history"))


def run_schooling_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Compare mean schooling as of `moment` (by default the start of 2024) with the current values."""
    return get_schooling_as_of(
        revision_history(Dataset(spark, data_dir)["education_feed"]), moment
    )
