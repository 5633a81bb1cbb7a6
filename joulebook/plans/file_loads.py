"""Load CSV files, accepting or rejecting each file as a whole.

Files are parsed once into a staging table and validated there before any facts are written. Every load records
each file's validation result in `file_log` and the errors of rejected files in `file_fault`.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from joulebook.functions.expressions import exprs
from joulebook.model import (
    AMOUNT_MEASURES,
    EDUCATION_FEED,
    ENERGY_FEED,
    FEEDS,
    ID_COLUMNS,
    MEASURES,
    Feed,
)
from joulebook.operators.batches import build_arrival_time_filters
from joulebook.operators.joins import prepare_skew_lookup
from joulebook.operators.numbering import NumberedRows, numbered
from joulebook.operators.reshape import union_all
from joulebook.plans import audits
from joulebook.sources import csv_files
from joulebook.sources.csv_files import CsvLines, read_inbox
from joulebook.sources.scratch import (
    checkpoint_rows,
    new_scratch_path,
    temporary_folder,
)
from joulebook.sources.table_set import WriteMode, TableSet, is_replace_mode
from joulebook.sources.tables import Dataset, create_literal_table
from joulebook.sources.unpacking import unpack_files
from joulebook.warehouse import normalize, views
from joulebook.warehouse.store import Warehouse

ERROR_TYPES = ("absent_column", "long_record", "missing_value", "bad_number")

FeedPaths = Mapping[str, str | list[str]]


class FaultyFilesError(ValueError):
    """Raised when a file fails validation in a load that requires all files to be valid."""


@dataclass(frozen=True)
class ValidatedFiles:
    """Parsed records and their per-file validation results."""

    parsed: NumberedRows
    verdicts: DataFrame

    @property
    def faulty(self) -> DataFrame:
        """The validation results of the rejected files."""
        return self.verdicts.filter("NOT sound")

    def sound_records(self, feed: Feed) -> DataFrame:
        """Return the numbered records from the feed's valid files."""
        return csv_files.select_feed_records(self.parsed.rows, feed, "row_no").join(
            self.faulty, "file_id", "left_anti"
        )

    def faults(self) -> DataFrame:
        """Return one row per validation error."""
        return csv_files.explode_errors(self.parsed.rows)

    def require_files_of(self, feeds: Sequence[Feed]) -> None:
        """Raise if any of the feeds has no files."""
        present_feeds = {
            name for (name,) in self.verdicts.select("feed").distinct().collect()
        }
        if missing_feeds := [
            feed.name for feed in feeds if feed.name not in present_feeds
        ]:
            raise FileNotFoundError(
                f"There is no {missing_feeds[0]} file to replace the stored facts with"
            )

    def require_sound(self) -> None:
        """Raise if any file failed validation, reporting one of the errors."""
        error = (
            self.faults()
            .join(self.faulty.select("file_id", "file_name"), "file_id")
            .first()
        )
        if error is not None:
            detail = " ".join(
                filter(
                    None,
                    [error.fault, error.column_name, error.cell and repr(error.cell)],
                )
            )
            raise FaultyFilesError(
                f"{error.file_name}, record {error.record_no}: {detail}"
            )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its `records` count, a count per error type and the `sound` validity flag."""
    error_counts = (
        f"sum(size(filter(faults.fault, kind -> kind = '{error}'))) AS {error}s"
        for error in ERROR_TYPES
    )
    return parsed_df.groupBy(*csv_files.FILE_COLUMNS).agg(
        *exprs(
            "count_if(record_no > 0) AS records",
            *error_counts,
            "every(size(faults.fault) = 0) AS sound",
        )
    )


@contextmanager
def checked(tables: TableSet, files: CsvLines) -> Iterator[ValidatedFiles]:
    """Parse and validate files, appending the results to `file_log`. The data is readable until the context exits."""
    with numbered(csv_files.parse_records(files)) as parsed:
        tables.write({"file_log": validate_files(parsed.rows)}, "append")
        yield ValidatedFiles(parsed, tables.last_written("file_log"))


def write_files(
    warehouse: Warehouse,
    files: CsvLines,
    mode: WriteMode = "append",
    strict: bool = False,
) -> None:
    """Perform the writes of `load_files` without committing, for callers that manage their own transaction."""
    is_replace = is_replace_mode(mode)
    with checked(warehouse, files) as batch:
        if is_replace:
            batch.require_files_of(files.feeds)
        if strict or is_replace:
            batch.require_sound()
        valid_dfs = [batch.sound_records(feed) for feed in files.feeds]
        first_ids = warehouse.reserve_ids(
            normalize.count_required_ids(files.feeds, batch.parsed.span)
        )
        country_names = union_all(
            records.select("country", "row_no") for records in valid_dfs
        )
        country_df = warehouse.register_countries(country_names, first_ids)
        fact_tables = {}
        for feed, records in zip(files.feeds, valid_dfs):
            if is_replace:
                warehouse.forget(feed)
            fact_tables |= normalize.build_fact_tables(
                feed, records, country_df, first_ids
            )
            table = normalize.record_table(feed)
            record_id_expr = f"{first_ids[table]} + row_no AS {ID_COLUMNS[table]}"
            fact_tables[f"{feed.name}_origin"] = records.selectExpr(
                record_id_expr, "file_id", "record_no"
            )
        warehouse.write({**fact_tables, "file_fault": batch.faults()}, "append")


def load_files(
    warehouse: Warehouse,
    files: CsvLines,
    mode: WriteMode = "append",
    strict: bool = False,
) -> None:
    """Load the valid files into the normalized tables and commit the result as a single version.

    If `strict`, any invalid file fails the whole load. Replace mode is always strict and requires at least one
    file per feed, so that existing facts are not deleted without a replacement. `<feed>_origin` records the
    lineage of each loaded `country_year` or `cohort` row: its source file and record number.
    """
    with warehouse.transaction():
        write_files(warehouse, files, mode, strict)


def load_paths(
    warehouse: Warehouse,
    paths: FeedPaths,
    mode: WriteMode = "append",
    strict: bool = False,
) -> None:
    """Like `load_files`, but read from CSV file or directory paths keyed by feed name."""
    feed_inputs = read_feed_paths(warehouse.spark, paths)
    with warehouse.transaction():
        for files in feed_inputs:
            write_files(warehouse, files, mode, strict)


def read_feed_paths(spark: SparkSession, paths: FeedPaths) -> list[CsvLines]:
    """Read the files of each feed in `paths`, energy first."""
    if unknown_feeds := set(paths) - {feed.name for feed in FEEDS}:
        raise ValueError(f"There is no feed named {min(unknown_feeds)!r}")
    return [
        csv_files.read_paths(spark, paths[feed.name], feed)
        for feed in FEEDS
        if feed.name in paths
    ]


def rebuild_from_files(
    warehouse: Warehouse, *feed_inputs: CsvLines, strict: bool = False
) -> None:
    """Clear the warehouse, then load the inputs in order. The old data stays visible until commit."""
    with warehouse.transaction():
        warehouse.clear()
        for files in feed_inputs:
            write_files(warehouse, files, strict=strict)


def get_rejected_files(tables: TableSet) -> DataFrame:
    """Return the files rejected by previous loads, with their error counts."""
    return tables["file_log"].filter("NOT sound").drop("sound")


def write_typed_records(tables: TableSet, inbox: DataFrame) -> None:
    """Append valid files' records as is to `<feed>_record`, and invalid files' raw text to `quarantined_file`."""
    with checked(tables, read_inbox(inbox)) as batch:
        record_tables = {
            f"{feed.name}_record": batch.sound_records(feed).drop("row_no")
            for feed in FEEDS
        }
        rejected_df = csv_files.filter_files_by_id(inbox, batch.faulty)
        tables.write(
            {
                **record_tables,
                "file_fault": batch.faults(),
                "quarantined_file": rejected_df,
            },
            "append",
        )


def publish_files(tables: TableSet, inbox: DataFrame) -> None:
    """Validate an inbox, then commit the valid files' records and the quarantined files as a single version."""
    with tables.transaction():
        write_typed_records(tables, inbox)


def iter_pending_batches(
    warehouse: Warehouse, inbox: DataFrame, batches: int
) -> Iterator[DataFrame]:
    """Yield the files not yet in `file_log`, split by arrival time into at most `batches` batches."""
    files = csv_files.filter_files_by_feed(inbox, FEEDS)
    pending = files.select("file_id", "received_at")
    if "file_log" in warehouse:
        pending = checkpoint_rows(
            pending.join(warehouse["file_log"], "file_id", "left_anti")
        )
    for time_filter in build_arrival_time_filters([pending], batches):
        if not pending.filter(time_filter).isEmpty():
            yield csv_files.filter_files_by_id(
                files.filter(time_filter), pending.filter(time_filter)
            )


def load_pending_files(
    warehouse: Warehouse, inbox: DataFrame, batches: int = 3
) -> None:
    """Load the inbox incrementally in batches, resuming where the previous run stopped.

    A batch's facts and its `file_log` rows are committed atomically, so a file is either both logged and loaded
    or neither, even if a run is interrupted or the next run uses different batch boundaries.
    """
    for batch in iter_pending_batches(warehouse, inbox, batches):
        load_files(warehouse, read_inbox(batch))


def get_load_progress(warehouse: Warehouse) -> DataFrame:
    """Count processed files, loaded files, stored records and countries by feed and arrival month."""
    group_keys = ["feed", "received_month"]
    loaded_feeds = [feed for feed in FEEDS if f"{feed.name}_origin" in warehouse]
    files = (
        warehouse["file_log"]
        .groupBy(
            "feed",
            "file_id",
            expr("trunc(date(received_at), 'month') AS received_month"),
        )
        .agg(expr("any(sound) AS sound"))
    )
    file_counts = files.groupBy(*group_keys).agg(
        *exprs("count(*) AS files", "count_if(sound) AS files_loaded")
    )
    record_dfs = [
        create_literal_table(
            warehouse.spark,
            {"feed": "string", "file_id": "bigint", "country_id": "bigint"},
        )
    ]
    for feed, table in zip(loaded_feeds, map(normalize.record_table, loaded_feeds)):
        lineage_df = warehouse[table].join(
            warehouse[f"{feed.name}_origin"], ID_COLUMNS[table]
        )
        record_dfs.append(
            lineage_df.selectExpr(f"'{feed.name}' AS feed", "file_id", "country_id")
        )
    record_counts = (
        union_all(record_dfs)
        .groupBy("feed", "file_id", "country_id")
        .count()
        .join(prepare_skew_lookup(files, "file_id"), ["feed", "file_id"])
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(count) AS records_loaded",
                "count(DISTINCT country_id) AS countries",
            )
        )
    )
    return file_counts.join(record_counts, group_keys, "left").fillna(
        0, ["records_loaded", "countries"]
    )


def _load_with_existing_countries(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir, ["country"])
    load_files(warehouse, read_inbox(Dataset(spark, data_dir)["csv_files"], [feed]))
    return warehouse


def run_load_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the energy files into a warehouse seeded only with countries and return the denormalized facts."""
    warehouse = _load_with_existing_countries(spark, data_dir, ENERGY_FEED)
    return views.energy_facts(warehouse).select("country", "year", "source", *MEASURES)


def run_load_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the education files into a warehouse seeded only with countries and return the denormalized facts."""
    warehouse = _load_with_existing_countries(spark, data_dir, EDUCATION_FEED)
    return views.education_facts(warehouse, one_to_one=True).drop(*ID_COLUMNS.values())


def run_rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from all energy files followed by all education files, and aggregate it by country."""
    inbox = Dataset(spark, data_dir)["csv_files"]
    warehouse = Warehouse.scratch(spark)
    rebuild_from_files(
        warehouse, read_inbox(inbox, [ENERGY_FEED]), read_inbox(inbox, [EDUCATION_FEED])
    )
    energy_summary = audits.aggregate_energy(
        warehouse, ["country_id"], ["production", "electricity"]
    )
    summary = energy_summary.join(
        audits.aggregate_education(warehouse, ["country_id"]), "country_id", "full"
    )
    count_cols = ["country_years", "source_links", "cohorts"]
    return audits.named(summary.fillna(0, count_cols), warehouse).select(
        "country",
        "country_id",
        *count_cols,
        "total_production",
        "total_electricity",
        "mean_schooling",
        "mean_pct_none",
    )


@contextmanager
def unpacked_files(data: Dataset) -> Iterator[FeedPaths]:
    """Extract the `csv_files` and `bulk_csv` tables to temporary files on shared storage and yield their paths."""
    with temporary_folder(data.spark, "csv") as temp_dir:
        yield unpack_files(data["csv_files"], data["bulk_csv"], temp_dir)


def run_load_csv_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all CSV files to storage, load them by path and aggregate the result by country and year."""
    warehouse = Warehouse.scratch(spark, data_dir, ["country"])
    with unpacked_files(Dataset(spark, data_dir)) as paths:
        load_paths(warehouse, paths)
    keys = ["country_id", "year"]
    count_cols = ["country_years", "cohorts"]
    total_cols = [f"total_{measure}" for measure in AMOUNT_MEASURES]
    summary = audits.aggregate_energy(warehouse, keys, AMOUNT_MEASURES).join(
        audits.aggregate_education(warehouse, keys), keys, "full"
    )
    return audits.named(summary.fillna(0, count_cols), warehouse).select(
        "country",
        "year",
        *count_cols,
        *total_cols,
        "population",
        "mean_schooling",
        "mean_pct_none",
    )


def run_validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inbox and return each file's error counts and published record count."""
    tables = TableSet(spark, new_scratch_path(spark, "published"))
    publish_files(tables, Dataset(spark, data_dir)["csv_files"])
    published_counts = (
        union_all(tables[f"{feed.name}_record"].select("file_id") for feed in FEEDS)
        .groupBy("file_id")
        .count()
    )
    return (
        tables["file_log"]
        .join(published_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "feed",
            "records",
            *(f"{error}s" for error in ERROR_TYPES),
            "sound AS published",
            "coalesce(count, 0) AS published_records",
        )
    )


def run_resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: commit one batch, write the next without committing it, then resume the load."""
    inbox = Dataset(spark, data_dir)["csv_files"]
    interrupted_warehouse = Warehouse.scratch(spark)
    batches = iter_pending_batches(interrupted_warehouse, inbox, batches=3)
    load_files(interrupted_warehouse, read_inbox(next(batches, inbox)))
    uncommitted_batch = next(batches, None)
    if uncommitted_batch is not None:
        write_files(interrupted_warehouse, read_inbox(uncommitted_batch))

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    load_pending_files(resumed_warehouse, inbox, batches=2)
    return get_load_progress(resumed_warehouse)
