"""Export warehouse data as denormalized fact tables or as CSV in the energy feed's wide format."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.model import AMOUNT_MEASURES
from joulebook.operators.reshape import sum_by_source
from joulebook.sources.scratch import write_and_read_back, new_scratch_path
from joulebook.sources.tables import Dataset, TableProvider
from joulebook.warehouse import views

# The feeds' CSV dialect: a header, doubled quotes, empty cells for null, and no trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_energy_wide(tables: TableProvider) -> DataFrame:
    """Sum energy facts into `<source>_<measure>` columns, with one row per non-null country name and year."""
    facts = views.get_source_facts(tables, AMOUNT_MEASURES).filter("year IS NOT NULL")
    wide_df = sum_by_source(facts, ["country_id", "year"], AMOUNT_MEASURES)
    with_country_df = views.add_country_name(wide_df, tables).filter(
        "country IS NOT NULL"
    )
    return with_country_df.selectExpr(
        "country_id", "year", "country", *wide_df.columns[2:]
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new directory as loader-compatible CSV and read it back."""
    df.write.options(**CSV_OPTIONS).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def run_flatten_energy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the energy tables into one long-format fact table that can be queried without joins."""
    return write_and_read_back(
        views.energy_facts(Dataset(spark, data_dir)),
        new_scratch_path(spark, "energy-facts"),
    )


def run_flatten_education_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the education tables into one fact table that can be queried without joins."""
    return write_and_read_back(
        views.education_facts(Dataset(spark, data_dir)),
        new_scratch_path(spark, "education-facts"),
    )


def run_export_energy_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored energy facts as wide-format CSV and return the exported data."""
    exported_df = export_csv(
        build_energy_wide(Dataset(spark, data_dir)),
        new_scratch_path(spark, "energy-export"),
    )
    # Null country names are never exported, so any null read back was originally an empty string.
    return exported_df.fillna("", ["country"])
