"""DuckDB reference queries that compute each job's expected output directly from the input.

The tests compare these results with the tables that the Spark jobs write and read back.
"""

from joulebook.functions.expressions import all_not_null, quoted
from joulebook.model import (
    ATTAINMENT_COLUMNS,
    EDUCATION_FEED,
    ENERGY_FEED,
    FOREIGN_KEYS,
    ID_COLUMNS,
    MEASURE_SUFFIXES,
    MEASURES,
    SCHOOLING_COLUMNS,
    SOURCE_ID_COLUMNS,
    SOURCES,
    WAREHOUSE_SCHEMAS,
    Feed,
)
from joulebook.reports.sql import (
    GROWTH_RANKING,
    RATIO_RANKING,
    REPORT_TABLES,
    WITH_REPORTS,
)
from joulebook.sources.sql import ALL_CSV_TABLES, CSV_TABLES
from joulebook.warehouse.sql import FACT_TABLES

AGE_BAND = "agefrom || '_' || ageto"
POPULATION = "trunc(pop)::bigint * 1000"


def unpivot_sources_sql(table: str, id_columns: str) -> str:
    """Return SQL that unpivots each wide energy row into eight rows, one per source, using warehouse measure names."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{source}' AS source, "
        + ", ".join(
            f"{source}_{MEASURE_SUFFIXES[measure]} AS {measure}" for measure in MEASURES
        )
        + f" FROM {table}"
        for source in SOURCES
    )


VALID_FEED_TABLES = f"""
usable_energy AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM (FROM energy_feed UNION ALL BY NAME
          SELECT NULL::double AS fossil_fuel_electricity, NULL::double AS fossil_fuel_share_elec)
    WHERE country IS NOT NULL AND year IS NOT NULL
),
long_energy AS ({unpivot_sources_sql("usable_energy", "row_no, country, area, year, released_at")}),
usable_education AS (
    SELECT *, {AGE_BAND} AS age_band, {POPULATION} AS population FROM education_feed
    WHERE country IS NOT NULL AND year IS NOT NULL AND age_band IS NOT NULL AND pop IS NOT NULL
)"""

LOADED_ENERGY = (
    f"WITH {CSV_TABLES} {unpivot_sources_sql('sound_energy', 'country, year')}"
)

LOADED_EDUCATION = f"""
WITH {CSV_TABLES}
SELECT country, year, sex, {AGE_BAND} AS age_band, {POPULATION} AS population,
       {", ".join(f"{feed_column} AS {name}" for name, feed_column in (SCHOOLING_COLUMNS | ATTAINMENT_COLUMNS).items())}
FROM sound_education"""

# Excludes `country_id`, because the load may assign any value.
REBUILT_COUNTRY_TOTALS = f"""
WITH {CSV_TABLES},
e AS (
    SELECT country, count(*) AS links, sum(production) AS total_production, sum(electricity) AS total_electricity
    FROM ({unpivot_sources_sql("sound_energy", "country")}) GROUP BY ALL
),
s AS (
    SELECT country, count(*) AS records, avg(yr_sch) AS mean_schooling, avg(lu) AS mean_pct_none
    FROM sound_education GROUP BY ALL
)
SELECT country, coalesce(links, 0) // 8 AS country_years, coalesce(links, 0) AS source_links,
       coalesce(records, 0) AS cohorts, total_production, total_electricity, mean_schooling, mean_pct_none
FROM e FULL JOIN s USING (country)"""

PUBLISHED_FILES = f"""
WITH {CSV_TABLES}
SELECT file_id, feed, records, absent_columns, long_records, missing_values, bad_numbers, sound AS published,
       if(sound, records, 0) AS published_records
FROM verdict"""

LOAD_PROGRESS = f"""
WITH {CSV_TABLES}
SELECT feed, date_trunc('month', received_at)::date AS received_month, count(DISTINCT file_id) AS files,
       count(DISTINCT file_id) FILTER (sound) AS files_loaded, count(country) AS records_loaded,
       count(DISTINCT country) AS countries
FROM verdict LEFT JOIN sound_record USING (feed, file_id) GROUP BY ALL"""

RESET_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, row_number() OVER ()::int AS column_no,
               CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                    ELSE lower(column_type) END AS column_type,
               (SELECT count(*) FROM {table}) AS rows_dropped, 0::bigint AS rows_left
        FROM (DESCRIBE {table})"""
    for table in WAREHOUSE_SCHEMAS
)

APPENDED_ENERGY = f"""
WITH {FACT_TABLES}, {VALID_FEED_TABLES}
SELECT country, count(*) FILTER (NOT added) // 8 AS rows_before, count(*) FILTER (added) // 8 AS rows_added,
       sum(consumption) AS total_consumption, sum(electricity) AS total_electricity
FROM (
    SELECT country, false AS added, consumption, electricity FROM energy_fact JOIN named USING (country_id)
    UNION ALL SELECT country, true, consumption, electricity FROM long_energy
) WHERE country IS NOT NULL GROUP BY country"""

APPENDED_EDUCATION = f"""
WITH {FACT_TABLES}, {VALID_FEED_TABLES},
stored AS (SELECT * FROM cohort JOIN named USING (country_id))
SELECT country, count(*) FILTER (NOT added) AS cohorts_before, count(*) FILTER (added) AS cohorts_added,
       sum(population)::bigint AS population, avg(years_total) AS mean_schooling, avg(pct_none) AS mean_pct_none
FROM (
    SELECT country, true AS added, population, yr_sch AS years_total, lu AS pct_none FROM usable_education
    UNION ALL BY NAME SELECT country, false AS added, population FROM stored
    UNION ALL BY NAME SELECT country, years_total FROM stored JOIN schooling USING (cohort_id)
    UNION ALL BY NAME SELECT country, pct_none FROM stored JOIN attainment USING (cohort_id)
) WHERE country IS NOT NULL GROUP BY country"""

RELOADED_ENERGY = f"""
WITH {VALID_FEED_TABLES}
SELECT year, source, count(*) AS records, count(DISTINCT country) AS countries,
       {", ".join(f"sum({measure}) AS {measure}" for measure in MEASURES[:5])}, avg(electricity_share) AS mean_share
FROM long_energy GROUP BY ALL"""

RELOADED_EDUCATION = f"""
WITH {VALID_FEED_TABLES}
SELECT year, sex, age_band, count(*) AS cohorts, count(DISTINCT country) AS countries,
       sum(population)::bigint AS population, avg(yr_sch) AS mean_schooling, avg(lu) AS mean_pct_none
FROM usable_education GROUP BY ALL"""

# Excludes `country_id`, because the job may assign any value to new countries.
UPSERTED_COUNTRIES = """
SELECT c.country, country_id AS stored_id, false AS is_new FROM country c
UNION ALL
SELECT country, NULL, true
FROM (SELECT country FROM energy_feed UNION SELECT country FROM education_feed EXCEPT SELECT c.country FROM country c)
WHERE country IS NOT NULL"""

MERGED_ENERGY = f"""
WITH {VALID_FEED_TABLES}
SELECT country, area, year, source, production, consumption, electricity, released_at FROM long_energy
QUALIFY row_number() OVER (
    PARTITION BY country, area, year, source
    ORDER BY released_at DESC NULLS LAST, production DESC NULLS LAST, consumption DESC NULLS LAST,
             electricity DESC NULLS LAST
) = 1"""

_REVISED_COLUMNS = {"years_total": "yr_sch", **ATTAINMENT_COLUMNS}

MERGED_COHORTS = f"""
WITH {FACT_TABLES}, {VALID_FEED_TABLES},
latest AS (
    SELECT * FROM usable_education WHERE area IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, year, sex, age_band
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ["released_at", "pop", *_REVISED_COLUMNS.values()])}
    ) = 1
),
stored AS (
    FROM cohort LEFT JOIN named USING (country_id)
    LEFT JOIN (SELECT cohort_id, avg(years_total) AS years_total FROM schooling GROUP BY ALL) USING (cohort_id)
    LEFT JOIN (SELECT cohort_id, avg(COLUMNS('pct_.*')) FROM attainment GROUP BY ALL) USING (cohort_id)
)
SELECT cohort_id AS stored_id, coalesce(s.country, n.country) AS country, coalesce(s.year, n.year) AS year,
       coalesce(s.sex, n.sex) AS sex, coalesce(s.age_band, n.age_band) AS age_band,
       coalesce(n.population, s.population) AS population,
       {", ".join(f"if(n.year IS NULL, s.{name}, {feed_column}) AS {name}" for name, feed_column in _REVISED_COLUMNS.items())},
       CASE WHEN n.year IS NULL THEN 'kept' WHEN cohort_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored s FULL JOIN latest n
  ON s.country = n.country AND s.year = n.year AND s.sex IS NOT DISTINCT FROM n.sex AND s.age_band = n.age_band"""

REVISION_HISTORY = """
WITH starts AS (
    SELECT country, area, year, sex, agefrom, ageto, max(yr_sch) AS figure, released_at FROM education_feed
    WHERE country IS NOT NULL AND year IS NOT NULL AND released_at IS NOT NULL
    GROUP BY country, area, year, sex, agefrom, ageto, released_at
    WINDOW releases AS (PARTITION BY country, area, year, sex, agefrom, ageto ORDER BY released_at)
    QUALIFY row_number() OVER releases = 1 OR figure IS DISTINCT FROM lag(figure) OVER releases
)
SELECT * EXCLUDE (figure, released_at), (row_number() OVER releases)::int AS version_no, figure AS yr_sch,
       released_at AS valid_from, lead(released_at) OVER releases AS valid_to
FROM starts WINDOW releases AS (PARTITION BY country, area, year, sex, agefrom, ageto ORDER BY released_at)"""


def _latest_schooling_sql(alias: str, release_condition: str) -> str:
    return f"""(
    SELECT country, year, avg(yr_sch) AS {alias} FROM (
        FROM education_feed WHERE released_at {release_condition}
        QUALIFY row_number() OVER (PARTITION BY country, area, year, sex, agefrom, ageto
                                   ORDER BY released_at DESC, yr_sch DESC NULLS LAST) = 1
    ) GROUP BY ALL)"""


SCHOOLING_AS_OF = f"""
FROM {_latest_schooling_sql("schooling_then", "<= '2024-01-01'")}
JOIN {_latest_schooling_sql("schooling_now", "IS NOT NULL")} USING (country, year)
WHERE schooling_then IS NOT NULL"""

DUPLICATE_COUNTRY_YEARS = f"""
WITH {FACT_TABLES}
SELECT country_year_id, country_id, year, min(country_year_id) OVER (PARTITION BY country_id, year, held) AS kept_id
FROM (
    SELECT country_year_id, country_id, year, list([{", ".join(MEASURES)}] ORDER BY source) AS held
    FROM energy_fact GROUP BY ALL
) QUALIFY country_year_id != kept_id"""

_WIDE_SUMS = ", ".join(
    f"sum({measure}) FILTER (source = '{source}') AS {source}_{measure}"
    for source in SOURCES
    for measure in ("production", "consumption", "electricity")
)

ENERGY_WIDE = f"""
WITH {FACT_TABLES}
SELECT country_id, year, country, {_WIDE_SUMS}
FROM energy_fact JOIN named USING (country_id) WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

REPORT_RUNS = f"""{WITH_REPORTS}
SELECT * FROM (VALUES
    (1, 'correlacao', 'done', (SELECT count(*) FROM source_correlation)),
    (2, 'Correlacao', 'skipped', NULL),
    (3, 'education-variation', 'done', (SELECT count(*) FROM variation)),
    (4, 'consumo-educacao', 'done', (SELECT count(*) FROM totals_by_cohort)),
    (5, 'producao-educacao', 'done', (SELECT count(*) FROM totals_by_cohort)),
    (6, 'correlacao', 'done', (SELECT count(*) FROM source_correlation)),
    (7, 'education-disparity-energy', 'done', (SELECT count(*) FROM combined))
) runs(run_no, report, status, result_rows)"""


def _report_tables_sql(energy_table: str, education_table: str) -> str:
    """Return the report and `headline` CTEs over wide energy and education records, using names as ids."""
    return f"""
named AS (SELECT country AS country_id, country FROM {energy_table} UNION SELECT country, country FROM {education_table}),
counted AS MATERIALIZED (SELECT *, row_number() OVER () AS record_id FROM {energy_table}),
energy_fact AS (
    SELECT * EXCLUDE (country), country AS country_id, record_id AS country_year_id, source AS source_id,
           record_id AS energy_id
    FROM ({unpivot_sources_sql("counted", "record_id, country, year")})
),
schooling_fact AS (SELECT country AS country_id, year, yr_sch AS years_total FROM {education_table}),
{REPORT_TABLES},
headline AS (
    SELECT 'education_variation' AS report, country AS subject, schooling_change AS figure FROM variation
    UNION ALL SELECT 'consumption_vs_education', country, total_consumption FROM totals_by_cohort
    UNION ALL SELECT 'production_vs_education', country, total_production FROM totals_by_cohort
    UNION ALL SELECT 'source_education_correlation', source, correlation FROM source_correlation
    UNION ALL SELECT 'renewables_education_rank', country, combined_rank FROM combined
)"""


REBUILT_HEADLINES = f"""
WITH {VALID_FEED_TABLES}, {_report_tables_sql("usable_energy", "usable_education")} SELECT DISTINCT * FROM headline"""

ALL_FILES_HEADLINES = f"""
WITH {ALL_CSV_TABLES}, {_report_tables_sql("sound_energy", "sound_education")}
SELECT report, subject, max(figure) AS figure, count(*) AS result_rows
FROM (
    FROM headline
    UNION ALL SELECT 'education_growth_percent', country, growth_pct FROM ({GROWTH_RANKING})
    UNION ALL SELECT 'consumption_per_school_year', country, per_school_year FROM ({RATIO_RANKING})
) GROUP BY ALL"""

ALL_FILES_TOTALS = f"""
WITH {ALL_CSV_TABLES},
e AS (
    SELECT country, year, count(*) // 8 AS headers, sum(production) AS total_production,
           sum(consumption) AS total_consumption, sum(electricity) AS total_electricity
    FROM ({unpivot_sources_sql("sound_energy", "country, year")}) GROUP BY ALL
),
s AS (
    SELECT country, year, count(*) AS records, sum({POPULATION})::bigint AS population,
           avg(yr_sch) AS mean_schooling, avg(lu) AS mean_pct_none
    FROM sound_education GROUP BY ALL
)
SELECT country, year, coalesce(headers, 0) AS country_years, coalesce(records, 0) AS cohorts, total_production,
       total_consumption, total_electricity, population, mean_schooling, mean_pct_none
FROM e FULL JOIN s USING (country, year)"""

# Excludes `oil_id`, because the job may assign any value.
BACKFILLED_OIL = """
WITH latest AS (
    SELECT *, true AS found FROM energy_feed WHERE area IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, year
        ORDER BY released_at DESC NULLS LAST, oil_production DESC NULLS LAST, oil_consumption DESC NULLS LAST,
                 oil_electricity DESC NULLS LAST
    ) = 1
)
SELECT country_year_id, country_id, year, found IS NOT NULL AS matched, oil_production, oil_consumption, oil_electricity
FROM country_year LEFT JOIN (FROM country) USING (country_id) LEFT JOIN latest USING (country, year)"""

REFERENCE_REPAIRS = f"""
WITH {FACT_TABLES},
lost_cohort AS (SELECT cohort_id FROM cohort ANTI JOIN named USING (country_id)),
lost_header AS (SELECT country_year_id FROM country_year ANTI JOIN named USING (country_id)),
lost_link AS (
    SELECT source_id FROM source_link SEMI JOIN slot USING (source_id)
    EXCEPT SELECT source_id FROM slot ANTI JOIN lost_header USING (country_year_id)
),
link AS (FROM source_link ANTI JOIN lost_link USING (source_id)),
removed(table_name, row_id, action) AS (
    SELECT 'cohort', cohort_id, 'orphan' FROM lost_cohort
    UNION ALL SELECT 'country_year', country_year_id, 'orphan' FROM lost_header
    UNION ALL SELECT 'schooling', schooling_id, 'orphan' FROM schooling ANTI JOIN cohort USING (cohort_id)
    UNION ALL SELECT 'attainment', attainment_id, 'orphan' FROM attainment ANTI JOIN cohort USING (cohort_id)
    UNION ALL SELECT 'schooling', schooling_id, 'cascade' FROM schooling JOIN lost_cohort USING (cohort_id)
    UNION ALL SELECT 'attainment', attainment_id, 'cascade' FROM attainment JOIN lost_cohort USING (cohort_id)
    UNION ALL SELECT 'source_link', source_id, 'cascade' FROM lost_link
    UNION ALL SELECT 'energy', energy_id, 'cascade'
    FROM energy SEMI JOIN source_link USING (energy_id) ANTI JOIN link USING (energy_id)
    UNION ALL SELECT 'electricity', electricity_id, 'cascade'
    FROM electricity SEMI JOIN source_link USING (electricity_id) ANTI JOIN link USING (electricity_id)
),
broken(table_name, row_id) AS (
    SELECT 'country_year', country_year_id
    FROM slot ANTI JOIN lost_header USING (country_year_id) ANTI JOIN source_link USING (source_id)
    WHERE source_id IS NOT NULL
    UNION ALL SELECT 'source_link', source_id FROM link ANTI JOIN energy USING (energy_id) WHERE energy_id IS NOT NULL
    UNION ALL SELECT 'source_link', source_id FROM link ANTI JOIN electricity USING (electricity_id)
    WHERE electricity_id IS NOT NULL
)
SELECT *, 0 AS cleared_references FROM removed
UNION ALL SELECT table_name, row_id, 'cleared', count(*)::int FROM broken GROUP BY table_name, row_id"""


def _new_id_sql(table: str, offset_expr: str = "row_no") -> str:
    """Return a SQL expression for new ids, starting after the table's highest stored or referenced id."""
    id_columns = [
        (table, ID_COLUMNS[table]),
        *((fk.child, fk.column) for fk in FOREIGN_KEYS if fk.parent == table),
    ]
    max_id_subqueries = ", ".join(
        f"(SELECT max({column}) FROM {table_name})" for table_name, column in id_columns
    )
    return f"greatest(0, {max_id_subqueries}) + 1 + {offset_expr}"


def _dry_run_sql(feed: Feed, select_list: str, from_clause: str = "record") -> str:
    """Return a query over the feed's valid rows, where `row_no` is each row's position in the feed's single file."""
    return f"""
    WITH placed AS MATERIALIZED (SELECT *, row_number() OVER () - 1 AS row_no FROM {feed.table}),
    record AS (
        SELECT * EXCLUDE (country_id), NULL::double AS fossil_fuel_electricity, NULL::double AS fossil_fuel_share_elec,
               coalesce(country_id, {_new_id_sql("country", "min(row_no) OVER (PARTITION BY country)")}) AS country_id
        FROM placed LEFT JOIN (FROM country) USING (country) WHERE {all_not_null(feed.required_values)}
    )
    SELECT {select_list} FROM {from_clause}"""


def _dry_run_by_source_sql(select_list: str) -> str:
    return _dry_run_sql(
        ENERGY_FEED, select_list, f"({unpivot_sources_sql('record', 'row_no')})"
    )


def _alias_columns_sql(column_mapping: dict[str, str]) -> str:
    return ", ".join(
        f"{feed_column} AS {alias}" for alias, feed_column in column_mapping.items()
    )


_LINK_NO = f"8 * row_no + list_position([{quoted(SOURCES)}], source) - 1"
_COHORT_ID = f"{_new_id_sql('cohort')} AS cohort_id"
_COUNTRY_YEAR_ID = f"{_new_id_sql('country_year')} AS country_year_id"
_ENERGY_ID = f"{_new_id_sql('energy', _LINK_NO)} AS energy_id"
_ELECTRICITY_ID = f"{_new_id_sql('electricity', _LINK_NO)} AS electricity_id"
_NEW_SLOTS = ", ".join(
    f"{_new_id_sql('source_link', f'8 * row_no + {i}')} AS {column}"
    for i, column in enumerate(SOURCE_ID_COLUMNS)
)

FEED_COUNTRIES = """
FROM (SELECT country FROM energy_feed UNION SELECT country FROM education_feed) WHERE country IS NOT NULL"""

ALL_ENERGY_MEASURES = f"""
SELECT {", ".join(ENERGY_FEED.columns)}
FROM (SELECT *, NULL::double AS fossil_fuel_electricity, NULL::double AS fossil_fuel_share_elec FROM energy_feed)"""

NEW_COHORT_IDS = _dry_run_sql(
    EDUCATION_FEED, f"{_COHORT_ID}, country, year, sex, agefrom, ageto"
)

LOOKED_UP_COUNTRIES = _dry_run_sql(
    ENERGY_FEED, f"{_COUNTRY_YEAR_ID}, country, year, country_id"
)

NEW_COHORTS = _dry_run_sql(
    EDUCATION_FEED,
    f"{_COHORT_ID}, year, sex, {AGE_BAND} AS age_band, {POPULATION} AS population, country_id",
)

NEW_SCHOOLING = _dry_run_sql(
    EDUCATION_FEED,
    f"{_new_id_sql('schooling')} AS schooling_id, {_alias_columns_sql(SCHOOLING_COLUMNS)}, {_COHORT_ID}",
)

NEW_ATTAINMENT = _dry_run_sql(
    EDUCATION_FEED,
    f"{_new_id_sql('attainment')} AS attainment_id, {_alias_columns_sql(ATTAINMENT_COLUMNS)}, {_COHORT_ID}",
)

NEW_ENERGY = _dry_run_by_source_sql(
    f"{_ENERGY_ID}, production, consumption, consumption_change, production_change"
)

NEW_ELECTRICITY = _dry_run_by_source_sql(
    f"{_ELECTRICITY_ID}, electricity, electricity_share"
)

NEW_LINKS = _dry_run_by_source_sql(
    f"{_new_id_sql('source_link', _LINK_NO)} AS source_id, {_ENERGY_ID}, {_ELECTRICITY_ID}"
)

NEW_COUNTRY_YEARS = _dry_run_sql(
    ENERGY_FEED, f"{_COUNTRY_YEAR_ID}, year, country_id, {_NEW_SLOTS}"
)
