"""Command-line interface for running jobs from spark-submit or a scheduler."""

import argparse
import importlib
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import joulebook
from joulebook.model import EDUCATION_FEED, ENERGY_FEED, FEEDS, Feed
from joulebook.plans import (
    exports,
    feed_loads,
    file_loads,
    integrity,
    maintenance,
    migrations,
    reporting,
    revisions,
)
from joulebook.quality import constraints
from joulebook.session import build_session
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset, read_table
from joulebook.streaming import ingest, monitors, runner
from joulebook.warehouse.store import Warehouse

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
JOB_PACKAGES = (
    "analytics",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)
STREAMS = {
    "csv-ingest": ingest.CsvIngest,
    "energy-totals": ingest.EnergyTotals,
    "education-upsert": ingest.EducationUpsert,
    "late-deliveries": monitors.LateDeliveries,
    "feed-pairing": monitors.FeedPairing,
    "renewables-rank": monitors.RenewablesRank,
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every `run_*` function in `JOB_PACKAGES`, keyed by its name without the prefix."""
    packages = (importlib.import_module(f"joulebook.{name}") for name in JOB_PACKAGES)
    module_infos = (
        info
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    modules = (importlib.import_module(info.name) for info in module_infos)
    functions = (
        item
        for module in modules
        for item in vars(module).items()
        if item[0].startswith("run_")
    )
    return {name.removeprefix("run_"): function for name, function in functions}


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset the warehouse to eight empty tables."""
    maintenance.reset_warehouse(Warehouse(spark, args.warehouse))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from existing tables in a directory, without copying them."""
    with Warehouse(spark, args.warehouse).transaction() as warehouse:
        warehouse.adopt(Dataset(spark, args.data_dir))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load one feed, appending to or replacing its stored facts."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.format == "parquet":
        feed_loads.load_feed(warehouse, FEEDS_BY_NAME[args.feed], args.path, args.mode)
    else:
        file_loads.load_paths(
            warehouse, {args.feed: args.path}, args.mode, not args.skip_faulty
        )
        _show_rejected_files(warehouse)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from both feeds. With --reports, also save the requested reports."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.format == "parquet":
        feed_loads.rebuild_from_feeds(warehouse, args.energy_path, args.education_path)
    else:
        files = file_loads.read_feed_paths(
            spark, {"energy": args.energy_path, "education": args.education_path}
        )
        file_loads.rebuild_from_files(warehouse, *files, strict=not args.skip_faulty)
        _show_rejected_files(warehouse)
    if args.reports:
        _show_reports(reporting.save_reports(warehouse, *args.reports), args.rows)


def inbox(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the unprocessed files from an inbox table."""
    warehouse = Warehouse(spark, args.warehouse)
    file_loads.load_pending_files(
        warehouse, read_table(spark, "csv_files", args.path), args.batches
    )
    _show_rejected_files(warehouse)


def merge_education(spark: SparkSession, args: Namespace) -> None:
    """Upsert national education revisions from Parquet files into the cohorts, keeping the latest release."""
    revisions.merge_education_revisions(
        Warehouse(spark, args.warehouse), _feed(spark, EDUCATION_FEED, args.path)
    )


def merge_energy(spark: SparkSession, args: Namespace) -> None:
    """Upsert each area's latest energy release into a separate directory. The warehouse and reports are unaffected."""
    revisions.merge_energy_revisions(
        TableSet(spark, args.output), _feed(spark, ENERGY_FEED, args.path)
    )


def add_oil(spark: SparkSession, args: Namespace) -> None:
    """Backfill oil as a ninth source for the stored energy records, from the energy feed's Parquet files."""
    migrations.add_oil_source(
        _open_existing_warehouse(spark, args.warehouse),
        _feed(spark, ENERGY_FEED, args.path),
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Save a comma-separated list of reports and show the first rows of each."""
    _show_reports(
        reporting.save_reports(
            _open_existing_warehouse(spark, args.warehouse), args.request, args.output
        ),
        args.rows,
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Check the warehouse's constraints. Exit with status 1 if any is violated."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    check_results = [
        constraints.check_not_null(warehouse).filter("NOT passed"),
        constraints.check_unique(warehouse, {"country": ["country"]}),
        constraints.check_foreign_keys(warehouse),
    ]
    violations = [df for df in check_results if not df.isEmpty()]
    for df in violations:
        df.show()
    return 1 if violations else 0


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate energy facts that were loaded more than once."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    maintenance.deduplicate_country_years(warehouse)
    print(f"Removed {warehouse['removed_copy'].count()} copies.")


def repair_references(spark: SparkSession, args: Namespace) -> None:
    """Quarantine orphaned rows and their dependents, and set dangling optional foreign keys to null."""
    actions_df = integrity.repair_references(
        _open_existing_warehouse(spark, args.warehouse)
    )
    actions_df.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by incremental loads."""
    maintenance.compact_warehouse(_open_existing_warehouse(spark, args.warehouse))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored energy facts as CSV in the feed's wide format."""
    exports.export_csv(
        exports.build_energy_wide(_open_existing_warehouse(spark, args.warehouse)),
        args.output,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory until it catches up, or indefinitely with --interval."""
    options = {"interval": args.interval, "state_partitions": args.state_partitions}
    runner.start(
        STREAMS[args.job](), spark, args.landing, args.output, **options
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis, check or model on a directory of tables and save the result as Parquet."""
    discover_jobs()[args.job](spark, args.data_dir).write.parquet(args.output)


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse or raise, since a mistyped path would otherwise read as empty and pass every check."""
    warehouse = Warehouse(spark, root)
    if not warehouse.version:
        raise FileNotFoundError(f"There is no warehouse at {root}")
    return warehouse


def _feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    feed_loads.validate_feed_schema(spark, feed, path)
    return read_table(spark, feed.table, path)


def _show_reports(runs: Sequence[reporting.ReportRun], num_rows: int) -> None:
    for run in runs:
        if run.result is not None:
            print(f"{run.name}: saved to {run.path}")
            reporting.get_top_rows(run.result, num_rows).show(num_rows)


def _show_rejected_files(warehouse: Warehouse) -> None:
    if (
        "file_log" in warehouse
        and not (rejected_df := file_loads.get_rejected_files(warehouse)).isEmpty()
    ):
        print("Files held back so far, latest first:")
        rejected_df.orderBy("received_at", ascending=False).show(truncate=False)


_ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "data_dir": {"help": "folder with one <table>.parquet for each table"},
    "feed": {"choices": FEEDS_BY_NAME},
    "path": {"help": "file or folder to read"},
    "energy_path": {"help": "file or folder with the energy feed"},
    "education_path": {"help": "file or folder with the education feed"},
    "request": {
        "help": f"'all' for the five standard reports, or any of: {', '.join(reporting.CATALOGUE)}"
    },
    "landing": {
        "help": "folder in which Parquet files arrive, in a subfolder for each table"
    },
    "output": {"help": "folder to write to"},
    "--format": {"choices": ["csv", "parquet"], "default": "csv"},
    "--mode": {"choices": ["append", "replace"], "required": True},
    "--skip-faulty": {
        "action": "store_true",
        "help": "hold back faulty CSV files, instead of failing the load",
    },
    "--reports": {
        "nargs": 2,
        "metavar": ("REQUEST", "OUTPUT"),
        "help": "as the arguments of the command `report`",
    },
    "--batches": {
        "type": int,
        "default": 3,
        "help": "number of batches, each published by itself",
    },
    "--rows": {
        "type": int,
        "default": 10,
        "help": "number of rows to show of each report",
    },
    "--interval": {"help": "time between batches, such as '1 minute'"},
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed by its first start",
    },
}
_COMMANDS = {
    reset: ["warehouse"],
    adopt: ["warehouse", "data_dir"],
    load: ["warehouse", "feed", "path", "--mode", "--format", "--skip-faulty"],
    rebuild: [
        "warehouse",
        "energy_path",
        "education_path",
        "--format",
        "--skip-faulty",
        "--reports",
        "--rows",
    ],
    inbox: ["warehouse", "path", "--batches"],
    merge_education: ["warehouse", "path"],
    merge_energy: ["path", "output"],
    add_oil: ["warehouse", "path"],
    report: ["warehouse", "request", "output", "--rows"],
    check: ["warehouse"],
    repair: ["warehouse"],
    repair_references: ["warehouse"],
    compact: ["warehouse"],
    export: ["warehouse", "output"],
    stream: ["landing", "output", "--interval", "--state-partitions"],
    query: ["data_dir", "output"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function in `_COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="joulebook", description=joulebook.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    job_choices = {stream: list(STREAMS), query: sorted(discover_jobs())}
    for command, arguments in _COMMANDS.items():
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command in job_choices:
            subparser.add_argument(
                "job",
                choices=job_choices[command],
                metavar="job",
                help=", ".join(job_choices[command]),
            )
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    try:
        return (
            args.command(build_session(f"joulebook {args.command.__name__}"), args) or 0
        )
    except (file_loads.FaultyFilesError, FileNotFoundError) as error:
        print(f"Nothing was changed. {error}", file=sys.stderr)
        return 1
