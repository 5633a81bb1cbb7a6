"""End-to-end tests for the CLI commands. The CSV data is synthetic, and one input is intentionally malformed."""

import pytest

from joulebook.cli import discover_jobs, main
from joulebook.model import EDUCATION_FEED
from joulebook.plans.revisions import get_current_energy_facts
from joulebook.sources.table_set import TableSet
from joulebook.streaming.ingest import EducationUpsert
from joulebook.streaming.runner import append_to_landing
from joulebook.warehouse.store import Warehouse
from tests.support import table, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def test_loads_csv_files_and_generates_reports(spark, tmp_path, capsys):
    root = tmp_path / "warehouse"
    energy_csv = tmp_path / "energy.csv"
    education_csv = tmp_path / "education.csv"
    energy_csv.write_text(
        'country,year,coal_consumption\nAland,2010,5\n"Borea, Rep.",2010,7\n'
    )
    education_csv.write_text(
        ",".join(EDUCATION_FEED.columns)
        + "\nAland,2010,F,15,24,12.9,1,2,3,6.5"
        + ",10" * 7
    )

    def run_consumption_report(output_dir: str) -> list[tuple]:
        assert run_cli("report", root, "consumo-educacao", tmp_path / output_dir) == 0
        report_df = spark.read.parquet(
            str(tmp_path / output_dir / "01-consumo-educacao")
        )
        return collect_tuples(report_df.drop("country_id"))

    assert (
        run_cli(
            "rebuild",
            root,
            energy_csv,
            education_csv,
            "--reports",
            "consumption_per_school_year",
            tmp_path / "first",
        )
        == 0
    )
    ratios_df = spark.read.parquet(
        str(tmp_path / "first" / "01-consumption_per_school_year")
    )
    assert dict(collect_tuples(ratios_df, "country", "per_school_year")) == {
        "Aland": 5 / 6.5,
        "Borea, Rep.": None,
    }
    assert run_cli("load", root, "energy", energy_csv, "--mode", "append") == 0
    assert run_consumption_report("doubled") == [
        ("Borea, Rep.", 14, None),
        ("Aland", 10, 6.5),
    ]
    assert (
        run_cli("repair", root)
        == run_cli("check", root)
        == run_cli("export", root, tmp_path / "export")
        == 0
    )

    energy_csv.write_text("country;year\nAland;2010\n")
    assert run_cli("load", root, "energy", energy_csv, "--mode", "replace") == 1
    assert "absent_column" in capsys.readouterr().err
    assert run_consumption_report("repaired") == [
        ("Borea, Rep.", 7, None),
        ("Aland", 5, 6.5),
    ]


def test_adopted_warehouse_can_be_checked_extended_and_reset(
    spark, awkward_dir, tmp_path, capsys
):
    root = tmp_path / "warehouse"
    assert run_cli("check", root) == 1 and "no warehouse" in capsys.readouterr().err
    assert run_cli("adopt", root, awkward_dir) == 0
    assert run_cli("check", root) == 1 and "missing_id" in capsys.readouterr().out
    assert (
        run_cli("inbox", root, f"{awkward_dir}/csv_files.parquet", "--batches", 1) == 0
    )
    assert "held back" in capsys.readouterr().out
    assert (
        run_cli(
            "merge-energy", f"{awkward_dir}/energy_feed.parquet", tmp_path / "current"
        )
        == 0
    )
    assert not get_current_energy_facts(
        TableSet(spark, str(tmp_path / "current"))
    ).isEmpty()
    assert run_cli("merge-education", root, f"{awkward_dir}/energy_feed.parquet") == 1
    assert run_cli("add-oil", root, f"{awkward_dir}/energy_feed.parquet") == 0
    assert (
        run_cli("repair-references", root)
        == run_cli("compact", root)
        == run_cli("check", root)
        == 0
    )
    assert (
        run_cli("reset", root) == 0 and Warehouse(spark, str(root))["country"].isEmpty()
    )
    assert not spark.read.parquet(f"{awkward_dir}/country.parquet").isEmpty()


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    feed_df = table(
        spark,
        "education_feed",
        [{"country": "A", "year": 2000, "agefrom": 15, "ageto": 24, "pop": 1.0}],
    )
    append_to_landing(spark, str(tmp_path / "landing"), {"education_feed": feed_df})
    assert (
        run_cli("stream", "education-upsert", tmp_path / "landing", tmp_path / "output")
        == 0
    )
    assert (
        EducationUpsert().result(TableSet(spark, str(tmp_path / "output"))).count() == 1
    )


def test_jobs_are_documented_and_runnable_by_name(spark, awkward_dir, tmp_path):
    assert all(job.__doc__ for job in discover_jobs().values())
    assert run_cli("query", "check_not_null", awkward_dir, tmp_path / "nulls") == 0
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 20
