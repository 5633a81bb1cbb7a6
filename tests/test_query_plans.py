"""Test physical plan properties that affect performance at scale but go unnoticed on small data."""

import re

import pytest

from joulebook.analytics import energy
from joulebook.model import EDUCATION_FEED, FEEDS
from joulebook.operators.joins import prepare_skew_lookup, estimate_hot_keys
from joulebook.plans.dry_run import preview_load
from joulebook.plans.file_loads import iter_pending_batches
from joulebook.quality import files
from joulebook.reports import questions
from joulebook.session import settings
from joulebook.sources import csv_files
from joulebook.sources.tables import Dataset
from joulebook.warehouse.normalize import ROWS_PER_RECORD, build_fact_tables
from joulebook.warehouse.store import Warehouse
from tests.support import get_physical_plan, get_shuffled_columns, collect_tuples
from tests.test_sql_agreement import ANALYSIS_SQL

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("job", ANALYSIS_SQL)
def test_analysis_jobs_avoid_cross_joins_and_python_udfs(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InPandas", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(questions.run_education_variation(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(year,1970), LessThanOrEqual(year,2010)" in plan
        and "In(year, [2000,2010])" in plan
    )
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "production:" in read_schemas and not re.search(
        "consumption|years_primary|age_band|electricity_share", read_schemas
    )


def test_variation_report_scans_each_table_once(spark, awkward_dir):
    plan = get_physical_plan(questions.run_education_variation(spark, awkward_dir))
    scans = re.findall(r"ReadSchema: struct<(\w+):", plan)
    assert scans.count("source_id") == 1 and len(scans) == 7


def test_building_correlation_report_triggers_no_spark_jobs(spark, awkward_dir):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    questions.run_source_education_correlation(spark, awkward_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not get_job_ids("building")


@pytest.mark.parametrize("feed", FEEDS)
def test_surrogate_keys_are_assigned_without_shuffle(spark, awkward_dir, feed):
    preview = preview_load(
        Warehouse.scratch(spark), feed, Dataset(spark, awkward_dir).path(feed.table)
    )
    _, *child_tables = ROWS_PER_RECORD[feed.name]
    assert not any(get_shuffled_columns(preview.tables[name]) for name in child_tables)


def test_pending_file_lookup_does_not_shuffle_csv_text(spark, awkward_dir, warehouse):
    inbox_df = Dataset(spark, awkward_dir)["csv_files"]
    warehouse.write({"file_log": inbox_df.select("file_id").limit(5)}, "append")
    shuffled_columns = get_shuffled_columns(
        csv_files.read_inbox(next(iter_pending_batches(warehouse, inbox_df, 2))).lines
    )
    assert "block" in shuffled_columns and "csv_text" not in shuffled_columns


def test_top_producers_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"rank\(.*\), 10, Partial",
        get_physical_plan(energy.run_top_producers(spark, awkward_dir)),
    )


@pytest.mark.parametrize("job", [csv_files.run_scan_energy_csv, files.run_check_types])
def test_csv_line_is_split_only_once(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert len(re.findall(r"split\(line#", plan)) == 1 and re.search(
        r"lambda cells#\d+\[lambda position", plan
    )


def splits_skewed_partition(spark, df) -> bool:
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, low_threshold_conf):
        summary_df = df.selectExpr("max(hash(*))")
        summary_df.collect()
        return "skew=true" in get_physical_plan(summary_df)


def test_aqe_splits_hot_key_in_self_join_with_aggregate(spark):
    ids_df = spark.range(0, 300_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 < 2, 0, id) AS key", "md5(string(id)) AS text"
    )
    assert splits_skewed_partition(
        spark,
        skewed_df.join(prepare_skew_lookup(skewed_df.groupBy("key").count()), "key"),
    )


def test_aqe_splits_skewed_country_partition_during_load(spark):
    records_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "string(if(id % 10 < 8, 0, id % 1000)) AS country",
        *(
            f"CAST(hash(id) AS {dtype}) AS {name}"
            for name, dtype in EDUCATION_FEED.columns.items()
            if name != "country"
        ),
    )
    country_df = spark.range(1000).selectExpr(
        "id AS country_id", "string(id) AS country"
    )
    fact_tables = build_fact_tables(
        EDUCATION_FEED,
        records_df,
        country_df,
        dict.fromkeys(ROWS_PER_RECORD["education"], 1),
    )
    assert splits_skewed_partition(spark, fact_tables["cohort"])


def test_estimate_hot_keys_detects_key_with_one_third_of_rows(spark):
    skewed_df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert collect_tuples(estimate_hot_keys(skewed_df, ["key"], "id")) == [(0, 3)]
