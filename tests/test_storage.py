"""Test multi-table transactions, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException

from joulebook.session import settings
from joulebook.sources.keyed_table import KeyedTable
from joulebook.sources.scratch import write_and_read_back, get_scratch_root, staged
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import read_table, create_literal_table
from tests.support import assert_rows_equal, collect_tuples, write_table


@pytest.fixture
def tables(spark, tmp_path):
    with TableSet(spark, str(tmp_path / "tables")).transaction() as tables:
        tables.write({"a": spark.range(1), "b": spark.range(2)}, "append")
    return tables


def sizes(tables: TableSet) -> tuple[int, int]:
    return tables["a"].count(), tables["b"].count()


def test_changes_are_visible_only_after_commit(spark, tables):
    with tables.transaction():
        tables.write({"a": spark.range(10)}, "append")
        tables.write({"b": spark.range(20)}, "replace")
        assert sizes(TableSet(spark, tables.root)) == (1, 2)
    assert sizes(TableSet(spark, tables.root)) == (11, 20)
    assert sizes(TableSet(spark, tables.root, version=1)) == (1, 2)


def test_failed_write_rolls_back_transaction(spark, tables):
    failing_df = spark.range(3).selectExpr("id DIV (id - 2) AS id")
    with pytest.raises(PySparkException), tables.transaction():
        tables.notes["progress"] = 1
        tables.write({"a": spark.range(10)}, "replace")
        tables.write({"b": failing_df}, "replace")
    assert sizes(tables) == sizes(TableSet(spark, tables.root)) == (1, 2)
    assert tables.notes == {}


def test_commit_from_stale_writer_is_rejected(spark, tables):
    stale_writer = TableSet(spark, tables.root)
    with tables.transaction():
        tables.write({"a": spark.range(5)}, "replace")
    with pytest.raises(FileExistsError), stale_writer.transaction():
        stale_writer.write({"a": spark.range(9)}, "replace")
    assert sizes(TableSet(spark, tables.root)) == (5, 2)


def test_latest_version_is_resolved_after_many_commits(spark, tables):
    for version in range(2, 20):
        with tables.transaction():
            tables.notes["progress"] = version
        assert TableSet(spark, tables.root).notes == {"progress": version}


def test_append_allows_missing_and_new_columns(spark, tables):
    tables.write({"a": spark.range(1).selectExpr("'new' AS note")}, "append")
    assert_rows_equal(tables["a"], [(0, None), (None, "new")])


def test_upsert_replaces_entire_rows(spark, tables):
    keyed_table = KeyedTable("keyed", ("key",))
    expected = {}
    for updates in [
        {},
        {"a": 1, None: 1},
        {"a": None},
        {"b": 3, None: 3},
        {"b": 4},
        {},
        {"c": 6},
    ]:
        with tables.transaction():
            keyed_table.upsert(
                tables,
                create_literal_table(
                    spark, {"key": "string", "value": "int"}, updates.items()
                ),
            )
        expected |= updates
        assert_rows_equal(TableSet(spark, tables.root)["keyed"], expected.items())


def test_single_key_upsert_reads_and_writes_one_bucket(spark, tables):
    keyed_table = KeyedTable("keyed", ("id",))
    keyed_table.upsert(tables, spark.range(1000).selectExpr("id", "0 AS value"))
    dirs_before = set(tables.folders("keyed"))
    (bucket,) = spark.range(7, 8).select(keyed_table.bucket(tables)).first()
    # Corrupt the other buckets so that the upsert fails if it reads them.
    for bucket_dir in dirs_before:
        if not bucket_dir.endswith(f"={bucket}"):
            (Path(bucket_dir) / "broken.parquet").write_text("no Parquet")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rewritten_df = keyed_table.upsert(
            tables, spark.range(7, 8).selectExpr("id", "1 AS value")
        )
    dirs_after = set(tables.folders("keyed"))
    assert (
        len(dirs_before) == len(dirs_after) == 8 and len(dirs_after - dirs_before) == 1
    )
    assert (
        collect_tuples(rewritten_df.filter("value = 1")) == [(7, 1)]
        and 50 < rewritten_df.count() < 200
    )


@pytest.mark.parametrize("keys", [5, 1000])
def test_merge_uses_one_task_per_affected_bucket(spark, tables, keys):
    updates_df = spark.range(keys).selectExpr("id", "0 AS value")
    rewritten_df = KeyedTable("keyed", ("id",)).merge(
        tables, updates_df, ["max(value) AS value"]
    )
    partition_ids = [
        int(Path(file).name.split("-")[1]) for file in rewritten_df.inputFiles()
    ]
    assert (
        sorted(partition_ids) == list(range(len(tables.folders("keyed"))))
        and rewritten_df.count() == keys
    )


def test_write_and_read_back_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_read_back(spark.range(1), str(tmp_path))


def test_staging_uses_scratch_root_and_cleans_up(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.parent == Path(urlparse(get_scratch_root(spark)).path)
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_scratch_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_scratch_root(make_stub_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", {}))


def test_missing_columns_and_non_finite_values_are_read_as_null(spark, tmp_path):
    rows = [
        {"gdp": value} for value in (float("nan"), float("inf"), float("-inf"), -1e308)
    ]
    feed_df = read_table(
        spark,
        "energy_feed",
        write_table(tmp_path / "feed.parquet", "energy_feed", rows),
    )
    assert collect_tuples(feed_df, "gdp", "fossil_fuel_electricity") == [
        (None, None)
    ] * 3 + [(-1e308, None)]
