"""DuckDB reference queries for the data quality checks. Tests compare the Spark job output against them."""

from joulebook.analytics.sql import FEED_CTES
from joulebook.model import FOREIGN_KEYS, ID_COLUMNS
from joulebook.quality.constraints import (
    FEED_NATURAL_KEYS,
    FEED_NOT_NULL,
    STORED_NATURAL_KEYS,
    STORED_NOT_NULL,
)
from joulebook.sources.sql import CSV_TABLES

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({column} IS NULL) AS null_rows, null_rows = 0 AS passed FROM {table}"""
    for table, columns in (FEED_NOT_NULL | STORED_NOT_NULL).items()
    for column in columns
)

_KEYS = [
    *((table, "id", (column,)) for table, column in ID_COLUMNS.items()),
    *(
        (table, "natural", key_columns)
        for table, key_columns in (STORED_NATURAL_KEYS | FEED_NATURAL_KEYS).items()
    ),
]

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name,
               {" || '|' || ".join(f"t.{column}::varchar" for column in key_columns)} AS key_value, count(*) AS copies
        FROM {table} t GROUP BY {", ".join(f"t.{column}" for column in key_columns)}
        HAVING count(*) > 1 AND key_value IS NOT NULL"""
    for table, key_name, key_columns in _KEYS
)

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {ID_COLUMNS[child]} AS child_id,
               '{parent}' AS parent_table, {column} AS missing_id
        FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {ID_COLUMNS[parent]} FROM {parent})"""
    for child, column, parent in FOREIGN_KEYS
)

HEADER_DRIFT = f"""
WITH {CSV_TABLES},
candidate AS (SELECT feed, column_name FROM loaded_column UNION SELECT feed, unnest(names) FROM header)
SELECT feed, column_name,
       CASE needs_column WHEN true THEN 'required' WHEN false THEN 'optional' ELSE 'ignored' END AS column_role,
       count(*) FILTER (list_contains(names, column_name)) AS files_with,
       count(*) FILTER (NOT list_contains(names, column_name)) AS files_without,
       min(received_at) FILTER (list_contains(names, column_name)) AS first_seen,
       max(received_at) FILTER (list_contains(names, column_name)) AS last_seen
FROM candidate LEFT JOIN loaded_column USING (feed, column_name) LEFT JOIN header USING (feed)
GROUP BY ALL"""

UNPARSEABLE_CELLS = f"""
WITH {CSV_TABLES}
SELECT file_id, record_no, column_name, kind AS expected_type, cell FROM bad_cell"""

_NON_NUMERIC_COLUMNS = {
    "energy_feed": "footnote",
    "education_feed": "sex, world_region",
}

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, count(*) AS total_rows,
               count(*) FILTER (x IS NULL) AS null_rows, count(*) FILTER (x = 0) AS zero_rows,
               count(*) FILTER (x < 0) AS negative_rows, count(DISTINCT x) AS distinct_values,
               min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
        FROM (SELECT COLUMNS(* EXCLUDE (country, area, country_code, released_at, received_at, {excluded_columns}))::double
              FROM {table})
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
        GROUP BY ALL""" for table, excluded_columns in _NON_NUMERIC_COLUMNS.items()
)

COUNTRY_COVERAGE = """
WITH e AS (SELECT country, count(*) AS n, list_distinct(list(year)) AS covered FROM energy_feed GROUP BY ALL),
s AS (SELECT country, count(*) AS n, list_distinct(list(year)) AS covered FROM education_feed GROUP BY ALL),
known AS (
    SELECT country, country_id IS NOT NULL AS is_stored,
           coalesce(e.n, 0) AS energy_rows, coalesce(s.n, 0) AS education_rows,
           coalesce(len(e.covered), 0) AS energy_years, coalesce(len(s.covered), 0) AS education_years,
           list_intersect(e.covered, s.covered) AS shared
    FROM (FROM country) FULL JOIN e USING (country) FULL JOIN s USING (country)
)
SELECT * EXCLUDE (shared), coalesce(len(shared), 0) AS shared_years,
       list_min(shared) AS first_shared, list_max(shared) AS last_shared
FROM known WHERE country IS NOT NULL"""

REPORTING_GAPS = f"""
WITH {FEED_CTES},
gap AS (
    SELECT country, source, lag(year) OVER (PARTITION BY country, source ORDER BY year) + 1 AS gap_start,
           year - 1 AS gap_end
    FROM national WHERE measure = 'consumption' AND source != 'oil' QUALIFY gap_start <= gap_end
)
SELECT *, (gap_end - gap_start + 1)::bigint AS gap_years,
       (SELECT count(DISTINCT year) FROM energy_row r
        WHERE r.country = gap.country AND year BETWEEN gap_start AND gap_end) AS blank_years
FROM gap"""

ANNUAL_CHANGE_MISMATCHES = f"""
WITH {FEED_CTES}
SELECT country, this.area, this.year, source, this.measure,
       round(change.amount, 6) AS reported_change, round(this.amount - earlier.amount, 6) AS computed_change
FROM area_value this
JOIN area_value earlier USING (country, source, measure)
JOIN area_value change USING (country, source)
WHERE earlier.area IS NOT DISTINCT FROM this.area AND earlier.year = this.year - 1
  AND change.area IS NOT DISTINCT FROM this.area AND change.year = this.year
  AND this.measure IN ('consumption', 'production') AND change.measure = left(this.measure, 4) || '_change_twh'
  AND round(abs(reported_change - computed_change), 6) > 0.0015"""

EDUCATION_CONSISTENCY = """
WITH tested AS (
    SELECT country,
        CASE WHEN lu + lp + lpc + ls + lsc + lh + lhc IS NOT NULL THEN
            len(list_filter([lu, lp, lpc, ls, lsc, lh, lhc], lambda pct: pct NOT BETWEEN 0 AND 100)) > 0
        END AS pct_range,
        round(abs(lu + lp + ls + lh - 100), 6) > 0.5 AS pct_sum,
        (lpc > lp)::int + (lsc > ls)::int + (lhc > lh)::int > 0 AS completed,
        round(abs(yr_sch_pri + yr_sch_sec + yr_sch_ter - yr_sch), 6) > 0.05 AS years_sum
    FROM education_feed
)
SELECT country, rule_name, count(*) AS rows_tested, count(*) FILTER (failed) AS rows_failed
FROM (UNPIVOT tested ON pct_range, pct_sum, completed, years_sum INTO NAME rule_name VALUE failed)
GROUP BY country, rule_name HAVING rows_failed > 0"""

CONSUMPTION_OUTLIERS = f"""
WITH {FEED_CTES},
tested AS (
    SELECT country, area, year, source, amount AS consumption,
           CASE WHEN count(*) OVER nearby >= 3 THEN median(amount) OVER nearby END AS local_median
    FROM area_value WHERE measure = 'consumption' AND source != 'oil'
    WINDOW nearby AS (PARTITION BY country, area, source ORDER BY year RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT *, CASE
    WHEN consumption < 0 THEN 'negative'
    WHEN local_median > 0 AND round(consumption / local_median, 6) > 10 THEN 'high'
    WHEN local_median > 0 AND round(consumption / local_median, 6) < 0.1 THEN 'low'
END AS reason
FROM tested WHERE reason IS NOT NULL"""

REVISION_INFLATION = f"""
WITH {FEED_CTES},
surplus AS (SELECT country, count(*) - count(DISTINCT (area, year)) AS surplus_rows FROM energy_row GROUP BY ALL),
amounts AS (
    FROM (SELECT *, amount AS loaded FROM reported UNION ALL BY NAME SELECT *, amount AS latest FROM area_value)
    WHERE measure = 'consumption' AND source != 'oil'
)
SELECT country, surplus_rows, coalesce(sum(loaded), 0) AS loaded_total, coalesce(sum(latest), 0) AS current_total,
       CASE WHEN round(current_total, 9) > 0 THEN 100 * loaded_total / current_total - 100 END AS overstated_pct
FROM surplus LEFT JOIN amounts USING (country) WHERE surplus_rows > 0 GROUP BY country, surplus_rows"""

COUNTRY_IDENTITY_GROUPS = """
WITH RECURSIVE mention AS (
    SELECT country, nullif(country_code, '') AS code FROM energy_feed WHERE country IS NOT NULL
    UNION SELECT country, nullif(country_code, '') FROM education_feed WHERE country IS NOT NULL
),
reach(country, other) AS (
    SELECT country, country FROM mention
    UNION
    SELECT reach.country, b.country FROM reach JOIN mention a ON a.country = other JOIN mention b USING (code)
),
member AS (SELECT country, min(other) AS group_name, count(*) AS group_names FROM reach GROUP BY ALL),
codes AS (
    SELECT group_name, count(DISTINCT code) AS group_codes FROM member JOIN mention USING (country) GROUP BY ALL
)
SELECT country, group_name, group_names, group_codes FROM member JOIN codes USING (group_name)"""
