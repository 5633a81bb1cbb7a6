"""Tests for streaming jobs, including restarts and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset
from joulebook.streaming import runner
from joulebook.streaming.ingest import CsvIngest, EducationUpsert, EnergyTotals
from joulebook.streaming.monitors import FeedPairing, LateDeliveries
from tests.support import (
    assert_rows_equal,
    day,
    build_inbox_rows,
    table,
    collect_tuples,
    write_dataset,
)

COHORT_ROW = {
    "country": "A",
    "year": 2000,
    "agefrom": 15,
    "ageto": 24,
    "pop": 2.5,
    "released_at": day(1),
    "yr_sch": 5.0,
}


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def catch_up(spark, tmp_path, output):
    """Return a helper that appends rows to the landing directory, runs a job to completion and returns its result."""

    def run_job(job: runner.StreamJob, **rows_by_input: list[dict]):
        landing_dir = str(tmp_path / "landing")
        runner.append_to_landing(
            spark,
            landing_dir,
            {
                name: table(spark, name, rows_by_input.get(name, ()))
                for name in job.inputs
            },
        )
        runner.start(job, spark, landing_dir, str(output)).awaitTermination()
        return job.result(TableSet(spark, str(output)))

    return run_job


def test_energy_totals_apply_newer_revisions_and_ignore_stale_ones(catch_up):
    def build_energy_row(
        area: str | None, release_day: int, gas_production: float
    ) -> dict:
        return {
            "country": "A",
            "area": area,
            "year": 2000,
            "released_at": day(release_day),
            "gas_production": gas_production,
        }

    initial_df = catch_up(
        EnergyTotals(),
        energy_feed=[
            build_energy_row(None, 2, 1e15),
            build_energy_row("North", 2, 0.125),
        ],
    )
    assert_rows_equal(initial_df, [("A", "gas", 1e15 + 0.125, None, 2000)])
    revised_df = catch_up(
        EnergyTotals(),
        energy_feed=[
            build_energy_row(None, 3, 0.001),
            build_energy_row("North", 1, 500.0),
        ],
    )
    assert_rows_equal(revised_df, [("A", "gas", 0.126, None, 2000)])


def test_published_batch_missing_checkpoint_commit_is_not_reapplied(catch_up, output):
    catch_up(LateDeliveries(), education_feed=[COHORT_ROW])
    for commit_file in (output / "_progress" / "commits").iterdir():
        commit_file.unlink()
    assert collect_tuples(
        catch_up(LateDeliveries(), education_feed=[COHORT_ROW]), "total_rows"
    ) == [(2,)]


def test_batch_failing_after_write_is_applied_exactly_once_on_restart(
    spark, catch_up, output
):
    class FailingUpsert(EducationUpsert):
        def apply(self, tables, batch):
            super().apply(tables, batch)
            raise OSError("storage is away")

    with pytest.raises(StreamingQueryException, match="storage is away"):
        catch_up(FailingUpsert(), education_feed=[COHORT_ROW, {"country": "A"}])
    result_df = catch_up(
        EducationUpsert(),
        education_feed=[{**COHORT_ROW, "released_at": None, "yr_sch": 9.0}],
    )
    assert collect_tuples(result_df, "population", "years_total", "rows_seen") == [
        (2000, 5.0, 2)
    ]
    assert TableSet(spark, str(output))["education_quarantine"].count() == 1


def test_rejects_checkpoint_older_than_tables(spark, catch_up, output):
    with TableSet(spark, str(output)).transaction() as tables:
        tables.notes["batch_id"] = 5
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        catch_up(LateDeliveries(), education_feed=[COHORT_ROW])


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path, output
):
    landing_dir = str(tmp_path / "landing")
    job = EducationUpsert()
    original_conf = spark.conf.getAll
    input_dfs = {"education_feed": table(spark, "education_feed", [COHORT_ROW])}
    runner.append_to_landing(spark, landing_dir, input_dfs)
    query = runner.start(
        job,
        spark,
        landing_dir,
        str(output),
        interval="100 milliseconds",
        state_partitions=2,
    )
    try:
        query.processAllAvailable()
        runner.append_to_landing(spark, landing_dir, input_dfs)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result(TableSet(spark, str(output))), "rows_seen") == [
        (2,)
    ]
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions == 2
        and spark.conf.getAll == original_conf
    )


def test_replay_scales_partition_count_with_feed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 50, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 2
    rows = [{**COHORT_ROW, "area": f"Area {i}"} for i in range(50 * num_partitions)]
    result_df = runner.replay(
        EducationUpsert(),
        Dataset(spark, write_dataset(tmp_path, {"education_feed": rows})),
    )
    assert len({Path(file).parent for file in result_df.inputFiles()}) == num_partitions
    assert_rows_equal(
        collect_tuples(result_df, "area", "rows_seen"),
        [(row["area"], 1) for row in rows],
    )


def test_csv_ingest_deduplicates_files_by_content(spark, catch_up, output):
    # Synthetic CSV files. The second is intentionally malformed.
    valid_csv = "country,year\nA,2000\nA,2000"
    malformed_csv = "country,year\nA,soon"
    catch_up(
        CsvIngest(),
        csv_files=build_inbox_rows("energy", valid_csv, valid_csv, malformed_csv),
    )
    result_df = catch_up(
        CsvIngest(),
        csv_files=build_inbox_rows(
            "energy", valid_csv, "country,year\nA,1990", malformed_csv, first_id=4
        ),
    )
    assert_rows_equal(result_df, [("energy", "A", 2, 3, 1990, 2000)])
    tables = TableSet(spark, str(output))
    assert collect_tuples(tables["quarantined_file"], "csv_text") == [(malformed_csv,)]
    assert_rows_equal(
        collect_tuples(tables["skipped_file"], "file_id", "first_copy"),
        [(2, 1), (4, 1), (6, 3)],
    )


def test_country_year_is_ready_only_after_both_feeds_have_data(catch_up):
    assert catch_up(
        FeedPairing(),
        education_feed=[COHORT_ROW],
        energy_feed=[{"country": "A", "year": 2000}],
    ).isEmpty()
    energy_row = {
        "country": "A",
        "year": 2000,
        "wind_consumption": 0.0,
        "received_at": day(700),
    }
    assert_rows_equal(
        catch_up(FeedPairing(), energy_feed=[energy_row]),
        [("A", 2000, day(700), day(1), day(700), "energy")],
    )
