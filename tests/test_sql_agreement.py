"""Test that every job with an SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from joulebook.analytics import education, energy, rankings, relations
from joulebook.analytics import sql as analytics_sql
from joulebook.plans import (
    dry_run,
    exports,
    feed_loads,
    file_loads,
    integrity,
    maintenance,
    migrations,
    reporting,
    revisions,
)
from joulebook.plans import sql as plan_sql
from joulebook.quality import anomalies, constraints, files, names, profile
from joulebook.quality import sql as quality_sql
from joulebook.reports import comparisons, questions, workings
from joulebook.reports import sql as report_sql
from joulebook.sources import csv_files
from joulebook.sources import sql as source_sql
from joulebook.streaming import ingest, monitors
from joulebook.streaming import sql as streaming_sql
from joulebook.warehouse import sql as warehouse_sql
from tests.support import assert_matches_sql, data_dir, collect_tuples

ANALYSIS_SQL = {
    questions.run_education_variation: report_sql.EDUCATION_VARIATION,
    questions.run_consumption_vs_education: report_sql.CONSUMPTION_VS_EDUCATION,
    questions.run_production_vs_education: report_sql.PRODUCTION_VS_EDUCATION,
    questions.run_source_education_correlation: report_sql.SOURCE_EDUCATION_CORRELATION,
    questions.run_renewables_education_rank: report_sql.RENEWABLES_EDUCATION_RANK,
    comparisons.run_education_growth_percent: report_sql.EDUCATION_GROWTH_PERCENT,
    comparisons.run_consumption_per_school_year: report_sql.CONSUMPTION_PER_SCHOOL_YEAR,
    comparisons.run_attainment_correlation_matrix: report_sql.ATTAINMENT_CORRELATION_MATRIX,
    csv_files.run_scan_energy_csv: source_sql.ENERGY_CSV_RECORDS,
    csv_files.run_scan_education_csv: source_sql.EDUCATION_CSV_RECORDS,
    exports.run_flatten_energy_tables: warehouse_sql.ENERGY_FACTS,
    exports.run_flatten_education_tables: warehouse_sql.EDUCATION_FACTS,
    exports.run_export_energy_wide: plan_sql.ENERGY_WIDE,
    files.run_check_csv_headers: quality_sql.HEADER_DRIFT,
    files.run_check_types: quality_sql.UNPARSEABLE_CELLS,
    constraints.run_check_not_null: quality_sql.NULL_COUNTS,
    constraints.run_check_unique: quality_sql.DUPLICATE_KEYS,
    constraints.run_check_foreign_keys: quality_sql.DANGLING_REFERENCES,
    profile.run_feed_column_profile: quality_sql.FEED_COLUMN_PROFILE,
    profile.run_country_coverage: quality_sql.COUNTRY_COVERAGE,
    anomalies.run_reporting_gaps: quality_sql.REPORTING_GAPS,
    anomalies.run_annual_change_mismatches: quality_sql.ANNUAL_CHANGE_MISMATCHES,
    anomalies.run_education_consistency: quality_sql.EDUCATION_CONSISTENCY,
    anomalies.run_consumption_outliers: quality_sql.CONSUMPTION_OUTLIERS,
    anomalies.run_revision_inflation: quality_sql.REVISION_INFLATION,
    names.run_country_identity_groups: quality_sql.COUNTRY_IDENTITY_GROUPS,
    energy.run_energy_mix_with_oil: analytics_sql.ENERGY_MIX_WITH_OIL,
    energy.run_energy_balance_rollup: analytics_sql.ENERGY_BALANCE_ROLLUP,
    energy.run_top_producers: analytics_sql.TOP_PRODUCERS,
    energy.run_consumption_trends: analytics_sql.CONSUMPTION_TRENDS,
    energy.run_renewable_crossover: analytics_sql.RENEWABLE_CROSSOVER,
    education.run_weighted_schooling: analytics_sql.WEIGHTED_SCHOOLING,
    education.run_schooling_gender_gap: analytics_sql.SCHOOLING_GENDER_GAP,
    education.run_attainment_cube: analytics_sql.ATTAINMENT_CUBE,
    education.run_birth_cohort_progress: analytics_sql.BIRTH_COHORT_PROGRESS,
    education.run_schooling_yearly_interpolation: analytics_sql.SCHOOLING_YEARLY_INTERPOLATION,
    relations.run_country_year_panel: analytics_sql.COUNTRY_YEAR_PANEL,
    relations.run_renewable_growth_vs_schooling_gain: analytics_sql.RENEWABLE_GROWTH_VS_SCHOOLING_GAIN,
    relations.run_source_rank_correlation: analytics_sql.SOURCE_RANK_CORRELATION,
    relations.run_lagged_correlation: analytics_sql.LAGGED_CORRELATION,
    relations.run_energy_use_by_schooling_level: analytics_sql.ENERGY_USE_BY_SCHOOLING_LEVEL,
    rankings.run_renewables_rank_by_decade: analytics_sql.RENEWABLES_RANK_BY_DECADE,
    rankings.run_renewables_education_fronts: analytics_sql.RENEWABLES_EDUCATION_FRONTS,
}
WRITE_JOB_SQL = {
    file_loads.run_load_csv_paths: plan_sql.ALL_FILES_TOTALS,
    reporting.run_csv_to_reports: plan_sql.ALL_FILES_HEADLINES,
    integrity.run_repair_references: plan_sql.REFERENCE_REPAIRS,
    file_loads.run_load_energy: plan_sql.LOADED_ENERGY,
    file_loads.run_load_education: plan_sql.LOADED_EDUCATION,
    file_loads.run_validated_publish: plan_sql.PUBLISHED_FILES,
    file_loads.run_resume_interrupted_load: plan_sql.LOAD_PROGRESS,
    feed_loads.run_append_energy_feed: plan_sql.APPENDED_ENERGY,
    feed_loads.run_append_education_feed: plan_sql.APPENDED_EDUCATION,
    feed_loads.run_reload_energy_feed: plan_sql.RELOADED_ENERGY,
    feed_loads.run_reload_education_feed: plan_sql.RELOADED_EDUCATION,
    revisions.run_merge_energy_revisions: plan_sql.MERGED_ENERGY,
    revisions.run_merge_education_revisions: plan_sql.MERGED_COHORTS,
    revisions.run_revision_history: plan_sql.REVISION_HISTORY,
    revisions.run_schooling_as_of: plan_sql.SCHOOLING_AS_OF,
    maintenance.run_reset_warehouse: plan_sql.RESET_COLUMNS,
    maintenance.run_remove_double_loads: plan_sql.DUPLICATE_COUNTRY_YEARS,
    reporting.run_named_reports: plan_sql.REPORT_RUNS,
    reporting.run_rebuild_and_report: plan_sql.REBUILT_HEADLINES,
    ingest.run_stream_csv_ingest: streaming_sql.INGESTED_FILES,
    ingest.run_stream_energy_totals: streaming_sql.ENERGY_TOTALS,
    ingest.run_stream_education_upsert: streaming_sql.LATEST_COHORTS,
    monitors.run_stream_late_deliveries: streaming_sql.LATE_DELIVERIES,
    monitors.run_stream_feed_pairing: streaming_sql.READY_COUNTRY_YEARS,
    monitors.run_stream_renewables_rank: streaming_sql.RENEWABLES_RANKING,
}
STEP_SQL = {
    dry_run.run_country_distinct: plan_sql.FEED_COUNTRIES,
    dry_run.run_optional_columns: plan_sql.ALL_ENERGY_MEASURES,
    dry_run.run_surrogate_keys: plan_sql.NEW_COHORT_IDS,
    dry_run.run_country_lookup: plan_sql.LOOKED_UP_COUNTRIES,
    dry_run.run_cohort_rows: plan_sql.NEW_COHORTS,
    dry_run.run_schooling_rows: plan_sql.NEW_SCHOOLING,
    dry_run.run_attainment_rows: plan_sql.NEW_ATTAINMENT,
    dry_run.run_energy_unpivot: plan_sql.NEW_ENERGY,
    dry_run.run_electricity_unpivot: plan_sql.NEW_ELECTRICITY,
    dry_run.run_source_bridge: plan_sql.NEW_LINKS,
    dry_run.run_source_pivot: plan_sql.NEW_COUNTRY_YEARS,
    workings.run_join_cohort_schooling: report_sql.COHORT_SCHOOLING,
    workings.run_mean_schooling_year: report_sql.MEAN_SCHOOLING_IN_YEAR,
    workings.run_mean_schooling_period: report_sql.MEAN_SCHOOLING_IN_PERIOD,
    workings.run_join_periods: report_sql.SCHOOLING_IN_BOTH_YEARS,
    workings.run_join_country_name: report_sql.RECORDS_WITH_COUNTRY_NAME,
    workings.run_join_source_slots: report_sql.SLOT_AMOUNTS,
    workings.run_join_any_source: report_sql.DISTINCT_LINKS,
    workings.run_join_bridge_energy: report_sql.LINKED_ENERGY,
    workings.run_energy_totals: report_sql.ENERGY_TOTALS,
    workings.run_source_totals: report_sql.SOURCE_TOTALS,
    workings.run_source_totals_period: report_sql.SOURCE_OUTPUTS,
    workings.run_left_join_cohorts: report_sql.TOTALS_BY_COHORT,
    workings.run_join_energy_education: report_sql.CORRELATION_PAIRS,
    workings.run_pearson_corr: report_sql.CORRELATION_BY_COUNTRY,
    workings.run_mean_renewables: report_sql.MEAN_RENEWABLES,
    workings.run_rank_renewables: report_sql.RENEWABLES_RANKS,
    workings.run_rank_schooling: report_sql.SCHOOLING_RANKS,
    workings.run_join_rankings: report_sql.BOTH_RANKS,
}
SQL_BY_JOB = ANALYSIS_SQL | WRITE_JOB_SQL | STEP_SQL


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    assert assert_matches_sql(result_df, awkward_dir, SQL_BY_JOB[job]) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ANALYSIS_SQL)
def test_analysis_job_matches_sql_with_large_data_plans(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, ANALYSIS_SQL[job])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", WRITE_JOB_SQL)
def test_write_job_matches_sql_with_large_data_plans(spark, job):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(job(spark, input_dir), input_dir, WRITE_JOB_SQL[job])


def test_oil_backfill_assigns_unique_link_per_energy_record(spark, awkward_dir):
    result_df = migrations.run_add_oil_source(spark, awkward_dir)
    record_count = assert_matches_sql(
        result_df.drop("oil_id"), awkward_dir, plan_sql.BACKFILLED_OIL
    )
    assert len(set(collect_tuples(result_df, "oil_id")) - {(None,)}) == record_count


def test_rebuild_assigns_unique_id_per_country(spark, awkward_dir):
    result_df = file_loads.run_rebuild_warehouse(spark, awkward_dir)
    country_count = assert_matches_sql(
        result_df.drop("country_id"), awkward_dir, plan_sql.REBUILT_COUNTRY_TOTALS
    )
    assert (
        len(set(collect_tuples(result_df, "country_id")) - {(None,)}) == country_count
    )


def test_upsert_preserves_existing_ids_and_assigns_higher_ids_to_new_countries(
    spark, awkward_dir
):
    result_df = feed_loads.run_country_upsert(spark, awkward_dir)
    country_count = assert_matches_sql(
        result_df.drop("country_id"), awkward_dir, plan_sql.UPSERTED_COUNTRIES
    )
    stored_ids = dict(collect_tuples(result_df, "country_id", "stored_id"))
    max_stored_id = max(filter(None, stored_ids.values()))
    assert len(stored_ids) == country_count
    assert all(
        new_id > max_stored_id if stored_id is None else new_id == stored_id
        for new_id, stored_id in stored_ids.items()
    )
