"""Pivot and unpivot between wide format (a column per source) and long format (a `source` column)."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from joulebook.functions.expressions import exprs, quoted
from joulebook.model import SOURCES, Schema
from joulebook.sources.tables import create_literal_table


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    output_cols: Sequence[str],
    values: Iterable[Sequence[str]],
) -> DataFrame:
    """Unpivot each row into one row per entry of `values`, whose expressions populate `output_cols`."""
    row_exprs = [", ".join(entry) for entry in values]
    return df.selectExpr(
        *id_cols,
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(output_cols)})",
    )


def unpivot_sources(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str] | Mapping[str, str],
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Unpivot to one row per source, including sources whose measures are all null.

    `measures` lists the suffixes of the wide columns, or maps each output column name to its suffix.
    """
    suffixes = measures.values() if isinstance(measures, Mapping) else measures
    values = (
        [quoted([source]), *(f"{source}_{suffix}" for suffix in suffixes)]
        for source in sources
    )
    return stack(df, id_cols, ["source", *measures], values)


def sum_by_source(
    facts: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    name: str = "{source}_{measure}",
) -> DataFrame:
    """Pivot long rows to one row per key, with a sum for each source and measure, in a single aggregation."""
    sum_exprs = (
        f"sum(if(source = '{source}', {measure}, NULL)) AS {name.format(source=source, measure=measure)}"
        for source in SOURCES
        for measure in measures
    )
    return facts.groupBy(*key).agg(*exprs(*sum_exprs))


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, since Spark sizes partitions by bytes alone."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_labels(
    summary: DataFrame,
    schema: Schema,
    labels: Iterable[Sequence],
    counts: Sequence[str],
) -> DataFrame:
    """Add a row for each label missing from `summary`, with 0 in `counts` and null in the other measures.

    `summary` must have at most one row per label.
    """
    join_key = [name for name in schema if name in summary.columns]
    all_labels = create_literal_table(summary.sparkSession, schema, labels)
    return all_labels.join(broadcast(summary), join_key, "left").fillna(0, list(counts))


def fill_missing_sources(summary: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Add a row for each `source` missing from `summary`, so that sources without data are listed too."""
    return fill_missing_labels(summary, {"source": "string"}, zip(SOURCES), counts)
