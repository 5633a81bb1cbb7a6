"""DuckDB reference queries for the warehouse reports. Tests compare the Spark job output against them."""

from joulebook.functions.expressions import quoted
from joulebook.model import ATTAINMENT_COLUMNS, SOURCES
from joulebook.warehouse.sql import FACT_TABLES, SOURCE_LIST


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs, null if either column is constant up to rounding error."""
    both_vary = " AND ".join(
        f"max({column}) - min({column}) > 1e-12 * max(abs({column}))"
        for column in (x, y)
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) END"


def descending_rank_sql(value_expr: str, partition_clause: str = "") -> str:
    """Build SQL that ranks by a value rounded to nine decimal places, descending with nulls first."""
    return f"rank() OVER ({partition_clause} ORDER BY round({value_expr}, 9) DESC NULLS FIRST)"


_OUTPUTS = ", ".join(
    f"sum({'electricity' if source in ('hydro', 'nuclear') else 'production'}) "
    f"FILTER (source = '{source}') AS total_{source}"
    for source in SOURCES
)

# CTEs for the five reports, built on `energy_fact`, `schooling_fact` and `named`.
REPORT_TABLES = f"""
yearly_mean AS (SELECT country_id, year, avg(years_total) AS mean_schooling FROM schooling_fact GROUP BY ALL),
both_years AS (
    SELECT country_id, a.mean_schooling AS start_mean, b.mean_schooling AS end_mean
    FROM yearly_mean a JOIN yearly_mean b USING (country_id)
    WHERE a.year = 2000 AND b.year = 2010 AND start_mean IS NOT NULL AND end_mean IS NOT NULL
),
outputs AS (SELECT country_id, {_OUTPUTS} FROM energy_fact WHERE year BETWEEN 1970 AND 2010 GROUP BY ALL),
variation AS (
    SELECT country_id, country, round(end_mean - start_mean, 9) AS schooling_change,
           outputs.* EXCLUDE (country_id)
    FROM both_years JOIN outputs USING (country_id) JOIN named USING (country_id)
    WHERE {" AND ".join(f"total_{source} IS NOT NULL" for source in SOURCES)}
),
reached AS (
    SELECT DISTINCT country_year_id, country_id, year, source_id, production, consumption
    FROM energy_fact WHERE energy_id IS NOT NULL
),
totals AS (
    SELECT country_id, sum(production) AS total_production, sum(consumption) AS total_consumption
    FROM reached GROUP BY ALL
),
cohorts_2010 AS (SELECT country_id, years_total FROM schooling_fact WHERE year = 2010),
totals_by_cohort AS (SELECT * FROM totals JOIN named USING (country_id) LEFT JOIN cohorts_2010 USING (country_id)),
source_total AS (
    SELECT country_id, source, sum(production) AS production, sum(consumption) AS consumption,
           sum(electricity) AS electricity
    FROM energy_fact GROUP BY ALL
),
source_correlation AS (
    SELECT source, count(production) AS pairs, {correlation("production", "years_total")} AS correlation
    FROM {SOURCE_LIST} LEFT JOIN (
        SELECT * FROM source_total JOIN cohorts_2010 USING (country_id)
        WHERE production IS NOT NULL AND years_total IS NOT NULL
    ) USING (source)
    GROUP BY source
),
renewable_mean AS (
    SELECT country_id, avg(total) AS mean_renewables
    FROM (
        SELECT country_id, country_year_id, sum(coalesce(production, 0)) AS total FROM energy_fact
        WHERE source IN ('biofuel', 'solar', 'wind', 'hydro') AND year BETWEEN 1980 AND 2010 GROUP BY ALL
    ) GROUP BY ALL
),
schooling_mean AS (
    SELECT country_id, avg(years_total) AS mean_schooling
    FROM schooling_fact WHERE year BETWEEN 1980 AND 2010 GROUP BY ALL
),
renewable_rank AS (
    SELECT *, {descending_rank_sql("mean_renewables")} AS place FROM renewable_mean JOIN named USING (country_id)
),
schooling_rank AS (
    SELECT *, {descending_rank_sql("mean_schooling")} AS place FROM schooling_mean JOIN named USING (country_id)
),
combined AS (
    SELECT r.country_id, country, mean_renewables, mean_schooling, (r.place + s.place) / 2 AS combined_rank
    FROM renewable_rank r JOIN schooling_rank s USING (country)
)"""

WITH_REPORTS = f"WITH {FACT_TABLES}, {REPORT_TABLES}"

EDUCATION_VARIATION = (
    f"{WITH_REPORTS} SELECT * FROM variation ORDER BY schooling_change DESC, country"
)

CONSUMPTION_VS_EDUCATION = f"""{WITH_REPORTS}
SELECT country_id, country, total_consumption, years_total FROM totals_by_cohort
ORDER BY total_consumption DESC NULLS FIRST, country, years_total"""

PRODUCTION_VS_EDUCATION = f"""{WITH_REPORTS}
SELECT country_id, country, total_production, years_total FROM totals_by_cohort
ORDER BY total_production DESC NULLS FIRST, country, years_total"""

SOURCE_EDUCATION_CORRELATION = f"""{WITH_REPORTS}
SELECT source, source_label, pairs, correlation
FROM source_correlation JOIN (
    SELECT unnest([{quoted(SOURCES)}]) AS source,
           unnest(['bio', 'carvao', 'solar', 'eolica', 'gas', 'fossil', 'hidro', 'nuclear']) AS source_label
) USING (source)
ORDER BY correlation DESC NULLS FIRST, source"""

RENEWABLES_EDUCATION_RANK = (
    f"{WITH_REPORTS} SELECT * FROM combined ORDER BY combined_rank, country"
)

GROWTH_RANKING = """
SELECT country_id, country, start_mean, end_mean,
       round(100 * (end_mean - start_mean) / start_mean, 9) AS growth_pct,
       rank() OVER (ORDER BY growth_pct DESC) AS growth_rank, total_production, total_consumption
FROM both_years JOIN named USING (country_id) LEFT JOIN (
    SELECT country_id, sum(production) AS total_production, sum(consumption) AS total_consumption
    FROM reached WHERE year BETWEEN 1970 AND 2010 GROUP BY ALL
) USING (country_id)
WHERE start_mean > 0"""

EDUCATION_GROWTH_PERCENT = f"{WITH_REPORTS} {GROWTH_RANKING}"

RATIO_RANKING = """
SELECT country_id, country, total_consumption, mean_schooling,
       CASE WHEN mean_schooling > 0 THEN total_consumption / mean_schooling END AS per_school_year,
       CASE WHEN per_school_year IS NOT NULL
            THEN rank() OVER (ORDER BY round(per_school_year, 9) DESC NULLS LAST) END AS ratio_rank
FROM named
LEFT JOIN totals USING (country_id)
LEFT JOIN (SELECT * FROM yearly_mean WHERE year = 2010) USING (country_id)
WHERE country_id IN (SELECT country_id FROM energy_fact)"""

CONSUMPTION_PER_SCHOOL_YEAR = f"{WITH_REPORTS} {RATIO_RANKING}"

ATTAINMENT_CORRELATION_MATRIX = f"""{WITH_REPORTS},
xs AS (UNPIVOT source_total ON production, consumption, electricity INTO NAME measure VALUE x),
ys AS (
    SELECT country_id, indicator, avg(y) AS y FROM (
        SELECT country_id, indicator, y FROM (
            UNPIVOT (SELECT * FROM cohort JOIN attainment USING (cohort_id) WHERE year = 2010)
            ON {", ".join(ATTAINMENT_COLUMNS)} INTO NAME indicator VALUE y
        )
        UNION ALL SELECT country_id, 'years_total', years_total FROM cohorts_2010 WHERE years_total IS NOT NULL
    ) GROUP BY ALL
),
grid AS (
    SELECT *, unnest(['years_total', {quoted(ATTAINMENT_COLUMNS)}]) AS indicator
    FROM (SELECT source, unnest(['production', 'consumption', 'electricity']) AS measure FROM {SOURCE_LIST})
)
SELECT source, measure, indicator, count(x) AS countries, {correlation("x", "y")} AS correlation
FROM grid LEFT JOIN (SELECT * FROM xs JOIN ys USING (country_id)) USING (source, measure, indicator)
GROUP BY source, measure, indicator"""

_SLOT_COLUMNS = "country_year_id, country_id, year, source, source_id"
_FIRST_SLOT_FILTER = f"""QUALIFY row_number() OVER (
    PARTITION BY country_year_id, source_id ORDER BY list_position([{quoted(SOURCES)}], source)) = 1"""

COHORT_SCHOOLING = """
SELECT schooling_id, cohort_id, country_id, year, years_primary, years_secondary, years_tertiary, years_total
FROM cohort JOIN schooling USING (cohort_id)"""

MEAN_SCHOOLING_IN_YEAR = f"{WITH_REPORTS} SELECT country_id, mean_schooling FROM yearly_mean WHERE year = 2010"

MEAN_SCHOOLING_IN_PERIOD = f"{WITH_REPORTS} SELECT * FROM schooling_mean"

SCHOOLING_IN_BOTH_YEARS = f"{WITH_REPORTS} SELECT * FROM both_years"

RECORDS_WITH_COUNTRY_NAME = """
SELECT country_year_id, country_id, year, c.country FROM country_year JOIN country c USING (country_id)"""

SLOT_AMOUNTS = f"{WITH_REPORTS} SELECT {_SLOT_COLUMNS}, production, consumption, electricity FROM energy_fact"

DISTINCT_LINKS = f"{WITH_REPORTS} SELECT {_SLOT_COLUMNS} FROM slot JOIN source_link USING (source_id) {_FIRST_SLOT_FILTER}"

LINKED_ENERGY = f"""{WITH_REPORTS}
SELECT {_SLOT_COLUMNS}, production, consumption FROM energy_fact WHERE energy_id IS NOT NULL {_FIRST_SLOT_FILTER}"""

ENERGY_TOTALS = f"{WITH_REPORTS} SELECT * FROM totals"

SOURCE_TOTALS = f"""{WITH_REPORTS}
SELECT * FROM source_total SEMI JOIN (FROM slot WHERE source_id IS NOT NULL) USING (country_id, source)"""

SOURCE_OUTPUTS = f"""{WITH_REPORTS}
SELECT * FROM outputs WHERE coalesce({", ".join(f"total_{source}" for source in SOURCES)}) IS NOT NULL"""

TOTALS_BY_COHORT = f"""{WITH_REPORTS}
SELECT totals.*, schooling_id, years_total
FROM totals LEFT JOIN (FROM schooling_fact WHERE year = 2010) USING (country_id)"""

CORRELATION_PAIRS = f"""{WITH_REPORTS}
SELECT country_id, source, production, schooling_id, years_total
FROM source_total JOIN schooling_fact USING (country_id) WHERE year = 2010 AND production + years_total IS NOT NULL"""

CORRELATION_BY_COUNTRY = f"""{WITH_REPORTS}
SELECT source, count(production) AS pairs, {correlation("production", "mean_schooling")} AS correlation
FROM {SOURCE_LIST} LEFT JOIN (
    FROM source_total JOIN yearly_mean USING (country_id) WHERE year = 2010 AND production + mean_schooling IS NOT NULL
) USING (source)
GROUP BY source"""

MEAN_RENEWABLES = f"{WITH_REPORTS} SELECT * FROM renewable_mean"

RENEWABLES_RANKS = f"""{WITH_REPORTS}
SELECT country_id, country, mean_renewables, place AS renewables_rank FROM renewable_rank"""

SCHOOLING_RANKS = f"""{WITH_REPORTS}
SELECT country_id, country, mean_schooling, place AS schooling_rank FROM schooling_rank"""

BOTH_RANKS = f"""{WITH_REPORTS}
SELECT country, r.place AS renewables_rank, s.place AS schooling_rank
FROM renewable_rank r JOIN schooling_rank s USING (country)"""
