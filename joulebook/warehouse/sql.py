"""DuckDB reference queries for the denormalized warehouse views. Tests compare the Spark results against them."""

from joulebook.functions.expressions import quoted
from joulebook.model import MEASURES, SOURCES

SOURCE_LIST = f"(SELECT unnest([{quoted(SOURCES)}]) AS source)"

_SLOTS = " UNION ALL ".join(
    f"SELECT country_year_id, '{source}' AS source, country_id, year, {source}_id AS source_id FROM country_year"
    for source in SOURCES
)

FACT_TABLES = f"""
slot AS ({_SLOTS}),
energy_fact AS (
    SELECT slot.*, energy.energy_id, {", ".join(MEASURES[:4])}, electricity.electricity, electricity_share
    FROM slot
    LEFT JOIN source_link USING (source_id)
    LEFT JOIN energy ON energy.energy_id = source_link.energy_id
    LEFT JOIN electricity ON electricity.electricity_id = source_link.electricity_id
),
schooling_fact AS (SELECT * FROM cohort JOIN schooling USING (cohort_id)),
named AS (SELECT * FROM country)"""

ENERGY_FACTS = f"""
WITH {FACT_TABLES}
SELECT country_year_id, source, country_id, country, year, source_id, {", ".join(MEASURES)}
FROM energy_fact LEFT JOIN named USING (country_id)"""

EDUCATION_FACTS = """
SELECT cohort_id, schooling_id, attainment_id, country_id, country.country, year, sex, age_band, population,
       schooling.* EXCLUDE (schooling_id, cohort_id), attainment.* EXCLUDE (attainment_id, cohort_id)
FROM cohort
LEFT JOIN country USING (country_id)
LEFT JOIN schooling USING (cohort_id)
LEFT JOIN attainment USING (cohort_id)"""
