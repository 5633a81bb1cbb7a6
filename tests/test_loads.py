"""Tests for warehouse state after loads, merges and repairs. CSV inputs are synthetic, some deliberately malformed."""

import pytest

from joulebook.model import EDUCATION_FEED, ENERGY_FEED, WAREHOUSE_SCHEMAS
from joulebook.plans import (
    exports,
    feed_loads,
    file_loads,
    integrity,
    maintenance,
    migrations,
    revisions,
)
from joulebook.plans.dry_run import preview_load
from joulebook.quality.constraints import (
    check_foreign_keys,
    check_not_null,
    check_unique,
)
from joulebook.sources.csv_files import (
    parse_records,
    read_inbox,
    read_paths,
    select_feed_records,
)
from joulebook.sources.tables import Dataset, create_literal_table
from joulebook.warehouse import views
from joulebook.warehouse.store import Warehouse
from tests.support import (
    assert_rows_equal,
    day,
    build_inbox_rows,
    table,
    collect_tuples,
    write_dataset,
    write_table,
)

VALID_CSV = "country,year,coal_production\nPeru,2000,1\nperu,2000,2\nPeru,2000,1\n"
MALFORMED_CSV = "country,year,coal_production\nChile,2000,1\nChile,2001,much\n"


def read_energy_files(spark, *texts: str, first_id: int = 1):
    return read_inbox(
        table(
            spark, "csv_files", build_inbox_rows("energy", *texts, first_id=first_id)
        ),
        [ENERGY_FEED],
    )


def published(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def collect_coal_facts(warehouse: Warehouse) -> list[tuple]:
    facts_df = views.energy_facts(published(warehouse)).filter("source = 'coal'")
    return sorted(collect_tuples(facts_df, "country", "production"))


def contents(warehouse: Warehouse) -> dict[str, set]:
    return {name: set(collect_tuples(warehouse[name])) for name in WAREHOUSE_SCHEMAS}


def test_each_file_loads_atomically(spark, warehouse):
    file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV, MALFORMED_CSV))
    assert collect_coal_facts(warehouse) == [("Peru", 1), ("Peru", 1), ("peru", 2)]
    assert sorted(collect_tuples(warehouse["country"], "country")) == [
        ("Peru",),
        ("peru",),
    ]
    assert collect_tuples(
        file_loads.get_rejected_files(warehouse), "file_name", "bad_numbers"
    ) == [("2.csv", 1)]
    assert collect_tuples(warehouse["file_fault"], "file_id", "record_no", "cell") == [
        (2, 2, "much")
    ]


def test_replace_load_requires_all_files_to_be_valid(spark, warehouse):
    file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV))
    with pytest.raises(
        file_loads.FaultyFilesError, match="record 2: bad_number coal_production 'much'"
    ):
        file_loads.load_files(
            warehouse, read_energy_files(spark, MALFORMED_CSV), "replace"
        )
    assert len(collect_coal_facts(warehouse)) == 3
    file_loads.load_files(
        warehouse,
        read_energy_files(spark, MALFORMED_CSV.replace("much", "7")),
        "replace",
    )
    assert collect_coal_facts(warehouse) == [("Chile", 1), ("Chile", 7)]


def test_replace_load_from_invalid_path_fails_and_leaves_warehouse_unchanged(
    spark, warehouse, tmp_path
):
    file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV))
    empty_path = tmp_path / "empty"
    valid_path = tmp_path / "sound.csv"
    empty_path.mkdir()
    valid_path.write_text(VALID_CSV)
    for paths in (
        str(empty_path),
        str(tmp_path / "absent"),
        [str(valid_path), str(empty_path)],
    ):
        with pytest.raises(FileNotFoundError):
            file_loads.load_paths(warehouse, {"energy": paths}, "replace")
    with pytest.raises(FileNotFoundError):
        file_loads.load_files(warehouse, read_energy_files(spark), "replace")
    with pytest.raises(FileNotFoundError):
        feed_loads.load_feed(warehouse, ENERGY_FEED, str(empty_path), "replace")
    with pytest.raises(file_loads.FaultyFilesError, match="absent_column country"):
        feed_loads.load_feed(
            warehouse,
            ENERGY_FEED,
            write_table(tmp_path / "other", "cohort", [{"year": 1}]),
            "replace",
        )
    assert published(warehouse).version == 1 and len(collect_coal_facts(warehouse)) == 3

    feed_loads.load_feed(
        warehouse,
        ENERGY_FEED,
        write_table(tmp_path / "no-rows", "energy_feed", []),
        "replace",
    )
    assert collect_coal_facts(warehouse) == [] and "energy_origin" not in warehouse


def test_repeated_replace_load_keeps_one_lineage_row_per_fact(spark, warehouse):
    for _ in range(2):
        file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV), "replace")
    key = "country_year_id"
    assert_rows_equal(
        collect_tuples(warehouse["energy_origin"], key),
        collect_tuples(warehouse["country_year"], key),
    )
    assert collect_tuples(
        file_loads.get_load_progress(warehouse), "files", "records_loaded"
    ) == [(1, 3)]


def test_append_preserves_existing_rows_and_does_not_reuse_dangling_ids(
    spark, awkward_dir
):
    dataset, warehouse = Dataset(spark, awkward_dir), Warehouse.scratch(
        spark, awkward_dir
    )
    before = contents(warehouse)
    fk_violations = collect_tuples(check_foreign_keys(warehouse))
    for feed in (ENERGY_FEED, EDUCATION_FEED, ENERGY_FEED):
        feed_loads.load_feed(
            published(warehouse), feed, dataset.path(feed.table), "append"
        )
    warehouse = published(warehouse)
    file_loads.load_files(warehouse, read_inbox(dataset["csv_files"]))
    assert all(before[name] < rows for name, rows in contents(warehouse).items())
    assert_rows_equal(check_foreign_keys(warehouse), fk_violations)
    assert check_unique(warehouse, {"country": ["country"]}).isEmpty()
    assert check_not_null(warehouse).filter("NOT passed").isEmpty()


def test_reload_does_not_duplicate_facts_or_modify_other_feed(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse.scratch(spark, awkward_dir)
    energy_folders = warehouse.folders("energy")
    for _ in range(2):
        feed_loads.load_feed(
            warehouse, EDUCATION_FEED, dataset.path("education_feed"), "replace"
        )
    assert (
        warehouse["cohort"].count() + warehouse["education_quarantine"].count()
        == dataset["education_feed"].count()
    )
    assert warehouse.folders("energy") == energy_folders


def test_compaction_merges_folders_and_preserves_rows(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    feed_loads.load_feed(
        warehouse, EDUCATION_FEED, f"{awkward_dir}/education_feed.parquet", "append"
    )
    before = contents(warehouse)
    maintenance.compact_warehouse(warehouse)
    assert contents(warehouse) == before and {
        len(warehouse.folders(name)) for name in WAREHOUSE_SCHEMAS
    } == {1}


def test_failed_rebuild_preserves_existing_tables(spark, awkward_dir, tmp_path):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    before = contents(warehouse)
    with pytest.raises(FileNotFoundError):
        feed_loads.rebuild_from_feeds(
            warehouse, f"{awkward_dir}/energy_feed.parquet", str(tmp_path / "absent")
        )
    assert contents(published(warehouse)) == before


def test_education_load_derives_age_band_and_population_and_quarantines_incomplete_rows(
    warehouse, tmp_path
):
    cohort = {"country": "A", "year": 2000, "agefrom": 15, "ageto": 24}
    rows = [
        {**cohort, "pop": pop} for pop in (12.9, -12.9, 3_000_000, float("nan"))
    ] + [{"year": 2000, "pop": 1}]
    feed_loads.load_feed(
        warehouse,
        EDUCATION_FEED,
        write_table(tmp_path / "feed", "education_feed", rows),
        "append",
    )
    expected = [("15_24", 12_000), ("15_24", -12_000), ("15_24", 3_000_000_000)]
    assert_rows_equal(
        collect_tuples(warehouse["cohort"], "age_band", "population"), expected
    )
    assert_rows_equal(
        collect_tuples(warehouse["education_quarantine"], "missing_values"),
        [("pop",), ("country,agefrom,ageto",)],
    )


def test_dry_run_matches_actual_load(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    path = f"{awkward_dir}/energy_feed.parquet"
    preview = {
        name: collect_tuples(df)
        for name, df in preview_load(warehouse, ENERGY_FEED, path).tables.items()
    }
    feed_loads.load_feed(warehouse, ENERGY_FEED, path, "append")
    for name, rows in preview.items():
        assert_rows_equal(warehouse.last_written(name), rows)


def test_load_raises_on_surrogate_key_overflow(spark, tmp_path):
    warehouse = Warehouse.scratch(
        spark, write_dataset(tmp_path, {"source_link": [{"energy_id": 2**63 - 5}]})
    )
    with pytest.raises(OverflowError, match="energy"):
        file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV))


def test_country_upsert_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    feeds = Dataset(spark, awkward_dir).feeds()
    feed_loads.upsert_countries(warehouse, *feeds)
    after_first_run = collect_tuples(warehouse["country"])
    feed_loads.upsert_countries(warehouse, *feeds)
    assert_rows_equal(warehouse["country"], after_first_run)


def test_reset_handles_missing_tables_and_clears_load_history(spark, warehouse):
    maintenance.reset_warehouse(warehouse)
    file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV))
    maintenance.reset_warehouse(warehouse)
    warehouse = published(warehouse)
    assert (
        contents(warehouse) == dict.fromkeys(WAREHOUSE_SCHEMAS, set())
        and "file_log" not in warehouse
    )
    assert all(
        warehouse[name].dtypes == list(schema.items())
        for name, schema in WAREHOUSE_SCHEMAS.items()
    )


def test_interrupted_load_resumes_with_different_batch_count_and_rerun_is_noop(
    spark, warehouse
):
    inbox_df = table(
        spark,
        "csv_files",
        build_inbox_rows("energy", VALID_CSV, VALID_CSV, MALFORMED_CSV),
    )
    first_batch, second_batch, _ = file_loads.iter_pending_batches(
        warehouse, inbox_df, 3
    )
    file_loads.load_files(warehouse, read_inbox(first_batch))
    file_loads.write_files(warehouse, read_inbox(second_batch))
    assert len(collect_coal_facts(warehouse)) == 3

    file_loads.load_pending_files(published(warehouse), inbox_df, batches=2)
    assert len(collect_coal_facts(warehouse)) == 6 and published(warehouse).version == 3
    file_loads.load_pending_files(published(warehouse), inbox_df, batches=4)
    assert published(warehouse).version == 3


def test_malformed_file_is_quarantined_without_affecting_published_records(
    spark, warehouse
):
    for file_id, text in enumerate([VALID_CSV, MALFORMED_CSV], 1):
        file_loads.publish_files(
            warehouse,
            table(
                spark, "csv_files", build_inbox_rows("energy", text, first_id=file_id)
            ),
        )
    assert_rows_equal(
        collect_tuples(warehouse["energy_record"], "file_id", "record_no"),
        [(1, 1), (1, 2), (1, 3)],
    )
    assert collect_tuples(warehouse["quarantined_file"], "csv_text") == [
        (MALFORMED_CSV,)
    ]


def test_energy_merge_ignores_stale_rows_and_replayed_batches(spark, warehouse):
    def build_batch(release_day: int, amount: float):
        row = {
            "country": "A",
            "year": 2000,
            "released_at": day(release_day),
            "coal_production": amount,
        }
        return table(spark, "energy_feed", [row, {"country": "A"}])

    revisions.merge_energy_revisions(warehouse, build_batch(2, 5.0))
    merged_rows = collect_tuples(revisions.get_current_energy_facts(warehouse))
    for noop_batch in (build_batch(1, 9.0), build_batch(2, 5.0)):
        revisions.merge_energy_revisions(warehouse, noop_batch)
        assert_rows_equal(revisions.get_current_energy_facts(warehouse), merged_rows)
    revisions.merge_energy_revisions(warehouse, build_batch(3, None))
    coal_df = revisions.get_current_energy_facts(warehouse).filter("source = 'coal'")
    assert collect_tuples(coal_df, "production", "released_at") == [(None, day(3))]
    assert warehouse["energy_set_aside"].count() == 1


def test_education_merge_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    feed_df = Dataset(spark, awkward_dir)["education_feed"]
    fk_violations = collect_tuples(check_foreign_keys(warehouse))
    revisions.merge_education_revisions(warehouse, feed_df)
    after_first_run = contents(warehouse)
    revisions.merge_education_revisions(warehouse, feed_df)
    assert contents(warehouse) == after_first_run
    merged_df = warehouse["merged_cohort"]
    for name in ("schooling", "attainment"):
        assert_rows_equal(
            collect_tuples(warehouse[name].join(merged_df, "cohort_id"), "cohort_id"),
            collect_tuples(merged_df, "cohort_id"),
        )
    assert check_unique(warehouse, {}).isEmpty()
    assert_rows_equal(check_foreign_keys(warehouse), fk_violations)


def test_education_merge_ignores_older_release_until_facts_are_replaced(
    spark, warehouse, tmp_path
):
    def merge_and_collect(release_day: int, schooling_years: float) -> list[tuple]:
        row = {
            "country": "A",
            "year": 2000,
            "agefrom": 15,
            "ageto": 24,
            "pop": 1.0,
            "released_at": day(release_day),
        }
        feed_df = table(
            spark,
            "education_feed",
            [{**row, "yr_sch": schooling_years, "lu": 10 * schooling_years}],
        )
        revisions.merge_education_revisions(published(warehouse), feed_df)
        return collect_tuples(
            views.education_facts(published(warehouse), one_to_one=True),
            "years_total",
            "pct_none",
        )

    assert merge_and_collect(500, 6.0) == merge_and_collect(100, 9.0) == [(6, 60)]
    empty_feed_path = write_table(tmp_path / "feed", "education_feed", [])
    feed_loads.load_feed(
        published(warehouse), EDUCATION_FEED, empty_feed_path, "replace"
    )
    assert merge_and_collect(100, 9.0) == [(9, 90)]


def test_oil_migration_is_idempotent_and_backfills_only_new_rows(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    feed_df = Dataset(spark, awkward_dir)["energy_feed"]
    before = contents(warehouse)
    fk_violations = collect_tuples(check_foreign_keys(warehouse))
    migrations.add_oil_source(warehouse, feed_df)
    after_first_run = contents(warehouse)
    version = warehouse.version
    assert {row[:-1] for row in after_first_run["country_year"]} == before[
        "country_year"
    ]
    assert all(
        len(after_first_run[name] - before[name]) == len(before["country_year"])
        for name in ("source_link", "energy")
    )
    migrations.add_oil_source(warehouse, feed_df)
    assert published(warehouse).version == version

    file_loads.load_files(warehouse, read_energy_files(spark, VALID_CSV))
    oil_df = table(
        spark, "energy_feed", [{"country": "peru", "year": 2000, "oil_production": 4.0}]
    )
    migrations.add_oil_source(warehouse, oil_df)
    assert all(
        after_first_run[name] <= rows for name, rows in contents(warehouse).items()
    )
    backfilled_df = migrations.get_oil_facts(warehouse).join(
        warehouse["energy_origin"], "country_year_id"
    )
    assert_rows_equal(
        collect_tuples(backfilled_df, "record_no", "oil_production"),
        [(1, None), (2, 4.0), (3, None)],
    )
    assert_rows_equal(check_foreign_keys(warehouse), fk_violations)
    assert check_unique(warehouse, {}).isEmpty()


def test_orphan_removal_cascades_without_deleting_shared_rows(spark, tmp_path):
    # Country 9, cohort 8, link 99 and energy row 77 do not exist. Link 30 is shared, and link 40 was never referenced.
    country_years = [(1, 1, 30, 99), (2, 9, 20, 30), (3, 9, 99, None)]
    links = [(20, 2, 2), (30, 77, None), (40, None, 2)]
    seed_tables = {
        "country": [{"country_id": 1}],
        "cohort": [
            {"cohort_id": 1, "country_id": 1},
            {"cohort_id": 2, "country_id": 9},
        ],
        "schooling": [
            {"schooling_id": n, "cohort_id": n, "years_total": n / 2} for n in (1, 2, 8)
        ],
        "country_year": [
            dict(zip(["country_year_id", "country_id", "gas_id", "wind_id"], row))
            for row in country_years
        ],
        "source_link": [
            dict(zip(WAREHOUSE_SCHEMAS["source_link"], link)) for link in links
        ],
        "energy": [{"energy_id": n} for n in (2, 5)],
        "electricity": [{"electricity_id": 2}],
    }
    warehouse = Warehouse.scratch(spark, write_dataset(tmp_path, seed_tables))
    assert sorted(collect_tuples(integrity.repair_references(warehouse))) == [
        ("cohort", 2, "orphan", []),
        ("country_year", 1, "cleared", ["wind_id"]),
        ("country_year", 2, "orphan", []),
        ("country_year", 3, "orphan", []),
        ("energy", 2, "cascade", []),
        ("schooling", 2, "cascade", []),
        ("schooling", 8, "orphan", []),
        ("source_link", 20, "cascade", []),
        ("source_link", 30, "cleared", ["energy_id"]),
    ]
    after_first_run = contents(published(warehouse))
    assert after_first_run["source_link"] == {(30, None, None), (40, None, 2)}
    assert_rows_equal(
        collect_tuples(warehouse["schooling_removed"], "years_total", "action"),
        [(1, "cascade"), (4, "orphan")],
    )
    assert (
        integrity.repair_references(warehouse).isEmpty()
        and contents(warehouse) == after_first_run
    )


def test_deduplication_preserves_rows_referenced_elsewhere(spark, tmp_path):
    # Rows 2 and 3 duplicate row 1. Row 4 shares row 3's link, and unreferenced link 50 shares row 2's electricity row.
    country_years = [(1, 2000, 10), (2, 2000, 20), (3, 2000, 30), (4, 2001, 30)]
    links = [(10, 1, 1), (20, 2, 2), (30, 3, 3), (50, None, 2)]
    seed_tables = {
        "country_year": [
            {"country_year_id": n, "country_id": 1, "year": y, "gas_id": link}
            for n, y, link in country_years
        ],
        "source_link": [
            dict(zip(WAREHOUSE_SCHEMAS["source_link"], link)) for link in links
        ],
        "energy": [
            {"energy_id": n, "production": 5.0, "consumption": 0.0 * (2 - n)}
            for n in (1, 2, 3, 4)
        ],
        "electricity": [{"electricity_id": n} for n in (1, 2, 3)],
    }
    warehouse = Warehouse.scratch(spark, write_dataset(tmp_path, seed_tables))
    maintenance.deduplicate_country_years(warehouse)
    assert_rows_equal(
        collect_tuples(warehouse["removed_copy"], "country_year_id", "kept_id"),
        [(2, 1), (3, 1)],
    )
    remaining_ids = {
        name: sorted(row[0] for row in collect_tuples(warehouse[name]))
        for name in seed_tables
    }
    assert remaining_ids == {
        "country_year": [1, 4],
        "source_link": [10, 30, 50],
        "energy": [1, 3, 4],
        "electricity": [1, 2, 3],
    }
    maintenance.deduplicate_country_years(warehouse)
    assert warehouse["removed_copy"].isEmpty()


def test_csv_export_round_trips_through_loader(spark, awkward_dir, tmp_path):
    wide_df = (
        exports.build_energy_wide(Dataset(spark, awkward_dir))
        .filter("country != ''")
        .drop("country_id")
    )
    exports.export_csv(wide_df, str(tmp_path / "export"))
    parsed_df = parse_records(read_paths(spark, str(tmp_path / "export"), ENERGY_FEED))
    assert parsed_df.filter("size(faults) > 0").isEmpty()
    assert_rows_equal(
        collect_tuples(select_feed_records(parsed_df, ENERGY_FEED), *wide_df.columns),
        collect_tuples(wide_df),
    )


def test_csv_export_preserves_special_characters_and_null_like_names(spark, tmp_path):
    names = [
        " a ",
        '"',
        '""',
        'a,"b"',
        "a\\",
        '\\"',
        "#a",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\ta",
        "NA",
        "null",
        "a\0b",
    ]
    df = create_literal_table(
        spark, {"country_id": "bigint", "country": "string"}, enumerate(names)
    )
    assert_rows_equal(
        exports.export_csv(df, str(tmp_path / "export")), enumerate(names)
    )
