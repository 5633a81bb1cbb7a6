"""DuckDB statements of what the streams hold once all rows have arrived. The tests compare the jobs with them."""

from joulebook.analytics.sql import FEED_CTES, RENEWABLE_TOTAL
from joulebook.model import source_columns
from joulebook.plans.sql import VALID_FEED_TABLES
from joulebook.reports.sql import descending_rank_sql
from joulebook.sources.sql import CSV_TABLES

INGESTED_FILES = f"""
WITH {CSV_TABLES}
SELECT feed, country, count(DISTINCT file_id) AS files, count(*) AS records,
       min(year) AS first_year, max(year) AS last_year
FROM sound_record WHERE file_id IN (SELECT min(file_id) FROM known_file GROUP BY feed, csv_text) GROUP BY ALL"""

ENERGY_TOTALS = f"""
WITH {FEED_CTES}
SELECT country, source, sum(amount) FILTER (measure = 'production') AS total_production,
       sum(amount) FILTER (measure = 'consumption') AS total_consumption, max(year) AS last_year
FROM area_value WHERE measure IN ('production', 'consumption') AND source != 'oil' GROUP BY ALL"""

LATEST_COHORTS = f"""
WITH {VALID_FEED_TABLES}
SELECT country, area, year, sex, age_band, population, yr_sch AS years_total, released_at,
       count(*) OVER (PARTITION BY country, area, year, sex, age_band) AS rows_seen
FROM usable_education
QUALIFY row_number() OVER (PARTITION BY country, area, year, sex, age_band
                           ORDER BY released_at DESC NULLS LAST, pop DESC, yr_sch DESC NULLS LAST) = 1"""

LATE_DELIVERIES = """
SELECT feed, released_at::date AS release_day, count(*) AS total_rows,
       count(*) FILTER (received_at > released_at + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (country IS NULL OR year IS NULL) AS unusable_rows,
       max(epoch_us(received_at) - epoch_us(released_at)) / 3.6e9 AS max_delay_hours,
       max(received_at) AS last_received
FROM (SELECT 'energy' AS feed, * FROM energy_feed UNION ALL BY NAME SELECT 'education' AS feed, * FROM education_feed)
WHERE released_at IS NOT NULL GROUP BY ALL"""

READY_COUNTRY_YEARS = f"""
SELECT *, greatest(energy_at, education_at) AS ready_at,
       CASE WHEN energy_at = education_at THEN 'neither' WHEN energy_at = ready_at THEN 'energy'
            ELSE 'education' END AS waited_for
FROM (SELECT country, year, min(received_at) AS energy_at FROM energy_feed
      WHERE coalesce({", ".join(source_columns("consumption"))}) IS NOT NULL GROUP BY ALL)
JOIN (SELECT country, year, min(received_at) AS education_at FROM education_feed
      WHERE yr_sch IS NOT NULL GROUP BY ALL) USING (country, year)"""

RENEWABLES_RANKING = f"""
WITH {FEED_CTES},
r AS (
    SELECT country, avg({RENEWABLE_TOTAL}) AS mean_renewables, {descending_rank_sql("mean_renewables")} AS place
    FROM energy_row WHERE year BETWEEN 1980 AND 2010 GROUP BY country
),
s AS (
    SELECT country, avg(yr_sch) AS mean_schooling, {descending_rank_sql("mean_schooling")} AS place
    FROM education_row WHERE year BETWEEN 1980 AND 2010 GROUP BY country
)
SELECT country, mean_renewables, mean_schooling, (r.place + s.place) / 2 AS combined_rank
FROM r JOIN s USING (country)"""
