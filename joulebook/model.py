"""Data model: energy sources, the two input feeds, the eight warehouse tables and their constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

Schema = Mapping[str, str]

# Sources stored in the warehouse, in ID column order. fossil_fuel overlaps coal, gas and oil.
SOURCES = ("biofuel", "coal", "solar", "wind", "gas", "fossil_fuel", "hydro", "nuclear")
RENEWABLES = ("biofuel", "solar", "wind", "hydro")
FOSSIL_FUELS = ("coal", "gas", "oil")
# Non-overlapping sources, which can be summed without double counting.
FUELS = ("biofuel", "coal", "solar", "wind", "gas", "oil", "hydro", "nuclear")

# Default years and year ranges for reports.
START_YEAR = 2000
REPORT_YEAR = 2010
ENERGY_YEARS = (1970, 2010)
RANKING_YEARS = (1980, 2010)

# Maps each warehouse measure to the suffix of its `<source>_<suffix>` column in the energy feed.
MEASURE_SUFFIXES = {
    "consumption": "consumption",
    "production": "production",
    "production_change": "prod_change_twh",
    "consumption_change": "cons_change_twh",
    "electricity": "electricity",
    "electricity_share": "share_elec",
}
ENERGY_MEASURES = (
    "production",
    "consumption",
    "production_change",
    "consumption_change",
)
ELECTRICITY_MEASURES = ("electricity", "electricity_share")
MEASURES = ENERGY_MEASURES + ELECTRICITY_MEASURES
# Measures that are absolute amounts in TWh.
AMOUNT_MEASURES = ("production", "consumption", "electricity")

# Maps each warehouse education indicator to its column in the education feed.
SCHOOLING_COLUMNS = {
    "years_primary": "yr_sch_pri",
    "years_secondary": "yr_sch_sec",
    "years_tertiary": "yr_sch_ter",
    "years_total": "yr_sch",
}
ATTAINMENT_COLUMNS = {
    "pct_none": "lu",
    "pct_primary_attained": "lp",
    "pct_primary_completed": "lpc",
    "pct_secondary_attained": "ls",
    "pct_secondary_completed": "lsc",
    "pct_tertiary_attained": "lh",
    "pct_tertiary_completed": "lhc",
}


def source_columns(*suffixes: str, sources: Iterable[str] = SOURCES) -> list[str]:
    """Return the wide-format `<source>_<suffix>` column names, grouped by source."""
    return [f"{source}_{suffix}" for source in sources for suffix in suffixes]


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def _double_fields(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


@dataclass(frozen=True)
class Feed:
    """Schema, required fields and column mapping used to load an input feed.

    `measures` maps each warehouse measure to its feed column or suffix. Override it to load a feed with
    mislabelled columns.
    """

    name: str
    columns: Schema
    required_columns: tuple[str, ...]
    required_values: tuple[str, ...]
    measures: Mapping[str, str]

    @property
    def table(self) -> str:
        """Name of the table that holds this feed's parsed rows."""
        return f"{self.name}_feed"


_EDUCATION_COLUMNS = {
    "country": "string",
    "year": "int",
    "sex": "string",
    "agefrom": "int",
    "ageto": "int",
    **_double_fields(
        ["pop", *SCHOOLING_COLUMNS.values(), *ATTAINMENT_COLUMNS.values()]
    ),
}

ENERGY_FEED = Feed(
    name="energy",
    columns={
        "country": "string",
        "year": "int",
        **_double_fields(source_columns(*MEASURE_SUFFIXES.values())),
    },
    required_columns=("country", "year"),
    required_values=("country", "year"),
    measures=MEASURE_SUFFIXES,
)
EDUCATION_FEED = Feed(
    name="education",
    columns=_EDUCATION_COLUMNS,
    required_columns=tuple(_EDUCATION_COLUMNS),
    required_values=("country", "year", "agefrom", "ageto", "pop"),
    measures=SCHOOLING_COLUMNS | ATTAINMENT_COLUMNS,
)
FEEDS = (ENERGY_FEED, EDUCATION_FEED)

_INGESTION_METADATA_COLUMNS = {
    "area": "string",
    "country_code": "string",
    "released_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

INCOMING_SCHEMAS: dict[str, Schema] = {
    "energy_feed": {
        **ENERGY_FEED.columns,
        **_double_fields(
            ["oil_consumption", "oil_production", "oil_electricity", "gdp"]
        ),
        "population": "bigint",
        "footnote": "string",
        **_INGESTION_METADATA_COLUMNS,
    },
    "education_feed": {
        **EDUCATION_FEED.columns,
        "world_region": "string",
        **_INGESTION_METADATA_COLUMNS,
    },
    "csv_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "bulk_csv": {
        "piece_id": "bigint",
        "bulk_id": "bigint",
        "feed": "string",
        "piece": "string",
    },
}

SOURCE_ID_COLUMNS = tuple(source_columns("id"))

# The first column of each table is its primary key.
WAREHOUSE_SCHEMAS: dict[str, Schema] = {
    "country": {"country_id": "bigint", "country": "string"},
    "cohort": {
        "cohort_id": "bigint",
        "year": "int",
        "sex": "string",
        "age_band": "string",
        "population": "bigint",
        "country_id": "bigint",
    },
    "schooling": {
        "schooling_id": "bigint",
        **_double_fields(SCHOOLING_COLUMNS),
        "cohort_id": "bigint",
    },
    "attainment": {
        "attainment_id": "bigint",
        **_double_fields(ATTAINMENT_COLUMNS),
        "cohort_id": "bigint",
    },
    "country_year": {
        "country_year_id": "bigint",
        "year": "int",
        "country_id": "bigint",
        **dict.fromkeys(SOURCE_ID_COLUMNS, "bigint"),
    },
    "source_link": {
        "source_id": "bigint",
        "energy_id": "bigint",
        "electricity_id": "bigint",
    },
    "energy": {
        "energy_id": "bigint",
        **_double_fields(
            ["production", "consumption", "consumption_change", "production_change"]
        ),
    },
    "electricity": {"electricity_id": "bigint", **_double_fields(ELECTRICITY_MEASURES)},
}
SCHEMAS = INCOMING_SCHEMAS | WAREHOUSE_SCHEMAS
ID_COLUMNS = {table: next(iter(schema)) for table, schema in WAREHOUSE_SCHEMAS.items()}


class ForeignKey(NamedTuple):
    """A column in the `child` table that references the primary key of the `parent` table."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("cohort", "country_id", "country"),
    ForeignKey("schooling", "cohort_id", "cohort"),
    ForeignKey("attainment", "cohort_id", "cohort"),
    ForeignKey("country_year", "country_id", "country"),
    *(
        ForeignKey("country_year", id_column, "source_link")
        for id_column in SOURCE_ID_COLUMNS
    ),
    ForeignKey("source_link", "energy_id", "energy"),
    ForeignKey("source_link", "electricity_id", "electricity"),
)
# Foreign key for the ninth source ID column, which exists only after oil has been added to the warehouse.
OIL_FOREIGN_KEY = ForeignKey("country_year", "oil_id", "source_link")
