"""Run the standard reports by name and save their results, optionally after a full rebuild."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.expressions import exprs
from joulebook.model import AMOUNT_MEASURES
from joulebook.operators.reshape import union_all
from joulebook.plans.feed_loads import rebuild_from_feeds
from joulebook.plans.file_loads import (
    FeedPaths,
    read_feed_paths,
    rebuild_from_files,
    unpacked_files,
)
from joulebook.reports import comparisons, questions
from joulebook.session import run_concurrently
from joulebook.sources.scratch import write_and_read_back, new_scratch_path
from joulebook.sources.tables import Dataset, TableProvider, create_literal_table
from joulebook.warehouse import views
from joulebook.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report definition, including the names of its dimension (`subject`) and headline metric (`figure`) columns."""

    title: str
    build: Callable[[TableProvider], DataFrame]
    subject: str
    figure: str


# Standard reports keyed by request name, in the order that "all" runs them.
REPORTS = {
    "education-variation": Report(
        "education_variation",
        questions.education_variation,
        "country",
        "schooling_change",
    ),
    "consumo-educacao": Report(
        "consumption_vs_education",
        partial(questions.energy_vs_education, measure="consumption"),
        "country",
        "total_consumption",
    ),
    "producao-educacao": Report(
        "production_vs_education",
        partial(questions.energy_vs_education, measure="production"),
        "country",
        "total_production",
    ),
    "correlacao": Report(
        "source_education_correlation",
        questions.source_education_correlation,
        "source",
        "correlation",
    ),
    "education-disparity-energy": Report(
        "renewables_education_rank",
        questions.renewables_education_rank,
        "country",
        "combined_rank",
    ),
}
COMPARISONS = (
    Report(
        "education_growth_percent",
        comparisons.education_growth_percent,
        "country",
        "growth_pct",
    ),
    Report(
        "consumption_per_school_year",
        comparisons.consumption_per_school_year,
        "country",
        "per_school_year",
    ),
)
# Every report can also be requested by title. Comparisons are available only by title and are excluded from "all".
REPORTS_BY_TITLE = {
    report.title: report for report in (*REPORTS.values(), *COMPARISONS)
}
CATALOGUE = REPORTS | REPORTS_BY_TITLE


class ReportRun(NamedTuple):
    """The outcome of one requested report. `path` and `result` are None if the report name is unknown."""

    run_no: int
    name: str
    path: str | None = None
    result: DataFrame | None = None


def parse_report_names(request: str) -> list[str]:
    """Split a comma-separated request into report names, expanding "all". Case and whitespace are significant."""
    return [
        name
        for token in request.split(",")
        for name in (REPORTS if token == "all" else [token])
    ]


def save_reports(
    tables: TableProvider,
    request: str,
    output_dir: str,
    registry: Mapping[str, Report] = CATALOGUE,
) -> list[ReportRun]:
    """Save each requested report, sorted, to `<output_dir>/<run_no>-<name>`. Unknown names are logged and skipped."""

    def run_report(numbered_name: tuple[int, str], source: TableProvider) -> ReportRun:
        run_no, name = numbered_name
        if name not in registry:
            log.warning(
                "There is no report named %r. The known ones are: %s",
                name,
                ", ".join(registry),
            )
            return ReportRun(run_no, name)
        path = f"{output_dir}/{run_no:02d}-{name}"
        return ReportRun(
            run_no, name, path, write_and_read_back(registry[name].build(source), path)
        )

    names = parse_report_names(request)
    should_prejoin = sum(name in registry for name in names) > 1
    with (
        views.prejoined(tables, AMOUNT_MEASURES)
        if should_prejoin
        else nullcontext(tables)
    ) as source:
        return run_concurrently(
            tables["country"].sparkSession,
            partial(run_report, source=source),
            enumerate(names, 1),
        )


def get_top_rows(report_df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows of a saved report.

    Sorting by file name and row index restores the written order, which Spark does not preserve on read.
    """
    return report_df.orderBy("_metadata.file_name", "_metadata.row_index").limit(n)


def rebuild_and_report(
    warehouse: Warehouse, energy_path: str, education_path: str, output_dir: str
) -> list[ReportRun]:
    """Rebuild the warehouse from both feeds, then run and save all reports against the written tables."""
    rebuild_from_feeds(warehouse, energy_path, education_path)
    return save_reports(warehouse, "all", output_dir)


def load_csv_and_report(
    warehouse: Warehouse,
    paths: FeedPaths,
    report_names: Sequence[str],
    output_dir: str,
    strict: bool = False,
) -> list[ReportRun]:
    """Rebuild the warehouse from each feed's CSV files, then run and save the named reports against it.

    Unless `strict`, invalid files are skipped and can be listed with `get_rejected_files`.
    """
    rebuild_from_files(
        warehouse, *read_feed_paths(warehouse.spark, paths), strict=strict
    )
    return save_reports(warehouse, ",".join(report_names), output_dir)


def get_headline_metrics(runs: Sequence[ReportRun]) -> DataFrame:
    """Return the headline metric (`figure`) and row count (`result_rows`) for each saved report and `subject`."""
    reports = (CATALOGUE[run.name] for run in runs)
    metrics_df = union_all(
        run.result.selectExpr(
            f"'{title}' AS report",
            f"{subject_col} AS subject",
            f"{metric_col} AS figure",
        )
        for run, (title, _, subject_col, metric_col) in zip(runs, reports)
    )
    return metrics_df.groupBy("report", "subject").agg(
        *exprs("max(figure) AS figure", "count(*) AS result_rows")
    )


def run_named_reports(
    spark: SparkSession, data_dir: str, request: str = "correlacao,Correlacao,all"
) -> DataFrame:
    """Run and save the requested reports against the stored tables, and return each run's status and row count."""
    runs = save_reports(
        Dataset(spark, data_dir), request, new_scratch_path(spark, "reports"), REPORTS
    )
    schema = {
        "run_no": "int",
        "report": "string",
        "status": "string",
        "result_rows": "bigint",
    }
    skipped_df = create_literal_table(
        spark,
        schema,
        ((run_no, name, "skipped", None) for run_no, name, _, df in runs if df is None),
    )
    completed_dfs = (
        df.selectExpr(
            f"{run_no} AS run_no",
            f"'{name}' AS report",
            "'done' AS status",
            "count(*) AS result_rows",
        )
        for run_no, name, _, df in runs
        if df is not None
    )
    return union_all([skipped_df, *completed_dfs]).orderBy("run_no")


def run_rebuild_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from both feeds and return the headline metric for each report and subject."""
    dataset = Dataset(spark, data_dir)
    runs = rebuild_and_report(
        Warehouse.scratch(spark),
        dataset.path("energy_feed"),
        dataset.path("education_feed"),
        new_scratch_path(spark, "reports"),
    )
    return get_headline_metrics(runs).drop("result_rows")


def run_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all CSV files to storage, rebuild a warehouse from them and return all seven reports' headline metrics."""
    with unpacked_files(Dataset(spark, data_dir)) as paths:
        runs = load_csv_and_report(
            Warehouse.scratch(spark),
            paths,
            list(REPORTS_BY_TITLE),
            new_scratch_path(spark, "reports"),
        )
    return get_headline_metrics(runs)
