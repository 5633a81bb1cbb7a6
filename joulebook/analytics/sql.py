"""Reference DuckDB queries for the feed analyses. Tests compare the Spark job output against them."""

from joulebook.reports.sql import correlation, descending_rank_sql
from joulebook.warehouse.sql import SOURCE_LIST

RENEWABLE_TOTAL = """(coalesce(biofuel_production, 0) + coalesce(solar_production, 0)
    + coalesce(wind_production, 0) + coalesce(hydro_production, 0))"""
_IS_RENEWABLE = "source IN ('biofuel', 'solar', 'wind', 'hydro')"
_DECADE = "(floor(year / 10) * 10)::int"
_MEASURE_SUFFIX_PATTERN = (
    "(consumption|production|prod_change_twh|cons_change_twh|electricity|share_elec)"
)

FEED_CTES = f"""
energy_row AS (SELECT * FROM energy_feed WHERE country IS NOT NULL AND year IS NOT NULL),
education_row AS (SELECT * FROM education_feed WHERE country IS NOT NULL AND year IS NOT NULL),
reported AS (
    SELECT country, area, year, population, released_at, amount,
           regexp_extract(name, '^(.*)_{_MEASURE_SUFFIX_PATTERN}$', 1) AS source,
           regexp_extract(name, '^(.*)_{_MEASURE_SUFFIX_PATTERN}$', 2) AS measure
    FROM (UNPIVOT energy_row ON COLUMNS('_{_MEASURE_SUFFIX_PATTERN}$') INTO NAME name VALUE amount)
),
area_value AS (
    SELECT * FROM reported
    QUALIFY row_number() OVER (
        PARTITION BY country, area, year, source, measure ORDER BY released_at DESC NULLS LAST, amount DESC
    ) = 1
),
national AS (SELECT country, year, source, measure, sum(amount) AS amount FROM area_value GROUP BY ALL),
schooled AS (SELECT country, year, avg(yr_sch) AS schooling FROM education_row WHERE yr_sch IS NOT NULL GROUP BY ALL),
per_person AS (
    SELECT country, year, source, 1e9 * sum(amount) / sum(population) AS kwh FROM reported
    WHERE measure = 'consumption' AND source != 'oil' AND population > 0 GROUP BY ALL
)"""

COUNTRY_YEAR_PANEL = f"""
WITH {FEED_CTES},
consumption AS (
    SELECT country, year,
           sum(amount) FILTER (source = 'fossil_fuel') AS fossil_consumption,
           sum(amount) FILTER ({_IS_RENEWABLE}) AS renewable_consumption,
           sum(amount) FILTER (source = 'nuclear') AS nuclear_consumption
    FROM (SELECT DISTINCT country, year FROM energy_row)
    LEFT JOIN (SELECT * FROM national WHERE measure = 'consumption') USING (country, year)
    GROUP BY ALL
)
SELECT c.*, s.year AS survey_year, s.schooling AS mean_schooling
FROM consumption c ASOF LEFT JOIN schooled s ON c.country = s.country AND c.year >= s.year"""

RENEWABLE_GROWTH_VS_SCHOOLING_GAIN = f"""
WITH {FEED_CTES},
point AS (
    SELECT country, year, schooling, sum(amount) AS renewables FROM national JOIN schooled USING (country, year)
    WHERE measure = 'production' AND {_IS_RENEWABLE} GROUP BY ALL HAVING sum(amount) > 0
),
change AS (
    SELECT a.year AS start_year, round(ln(b.renewables / a.renewables), 9) AS growth,
           round(b.schooling - a.schooling, 9) AS gain
    FROM point a JOIN point b ON a.country = b.country AND b.year = a.year + 10
)
SELECT start_year, count(*) AS countries, avg(growth) AS mean_growth, avg(gain) AS mean_gain,
       {correlation("growth", "gain")} AS correlation
FROM change GROUP BY start_year"""


def _average_rank_expr(value: str) -> str:
    return f"""rank() OVER (PARTITION BY year, source ORDER BY round({value}, 9))
        + (count(*) OVER (PARTITION BY year, source, round({value}, 9)) - 1) / 2"""


SOURCE_RANK_CORRELATION = f"""
WITH {FEED_CTES}
SELECT year, source, count(*) AS countries, {correlation("x", "y")} AS rank_correlation
FROM (
    SELECT year, source, {_average_rank_expr("amount")} AS x, {_average_rank_expr("schooling")} AS y
    FROM national JOIN schooled USING (country, year) WHERE measure = 'production' AND source != 'oil'
) GROUP BY year, source"""

LAGGED_CORRELATION = f"""
WITH {FEED_CTES},
pair AS (
    SELECT source, s.year - u.year AS lag_years, ln(kwh) AS x, schooling AS y
    FROM (SELECT * FROM per_person WHERE round(kwh, 9) > 0) u JOIN schooled s USING (country)
)
SELECT source, lag_years, count(x) AS pairs, {correlation("x", "y")} AS correlation
FROM (SELECT source, unnest(range(-20, 21, 5))::int AS lag_years FROM {SOURCE_LIST})
LEFT JOIN pair USING (source, lag_years)
GROUP BY source, lag_years"""

ENERGY_USE_BY_SCHOOLING_LEVEL = f"""
WITH {FEED_CTES},
fifth AS (
    SELECT *, 1 + 5 * (rank() OVER (PARTITION BY year ORDER BY round(schooling, 9)) - 1)
                  // count(*) OVER (PARTITION BY year) AS quintile
    FROM schooled
)
SELECT year, quintile::int AS quintile, source, count(*) AS countries, median(kwh) AS median_kwh,
       avg(schooling) AS mean_schooling
FROM fifth JOIN per_person USING (country, year) GROUP BY ALL"""

RENEWABLES_RANK_BY_DECADE = f"""
WITH {FEED_CTES},
r AS (SELECT country, {_DECADE} AS decade, avg({RENEWABLE_TOTAL}) AS mean_renewables FROM energy_row GROUP BY ALL),
s AS (SELECT country, {_DECADE} AS decade, avg(yr_sch) AS mean_schooling FROM education_row GROUP BY ALL),
combined AS (
    SELECT country, decade, mean_renewables, mean_schooling, (a.place + b.place) / 2 AS combined_rank
    FROM (SELECT *, {descending_rank_sql("mean_renewables", "PARTITION BY decade")} AS place FROM r) a
    JOIN (SELECT *, {descending_rank_sql("mean_schooling", "PARTITION BY decade")} AS place FROM s) b
    USING (country, decade)
)
SELECT this.*, earlier.combined_rank - this.combined_rank AS places_gained
FROM combined this LEFT JOIN combined earlier ON earlier.country = this.country AND earlier.decade = this.decade - 10"""

_PARETO_FRONT_CTES = ", ".join(
    f"""rest_{front + 1} AS (
        SELECT * FROM rest_{front} p WHERE EXISTS (
            FROM rest_{front} q WHERE q.x >= p.x AND q.y >= p.y AND (q.x > p.x OR q.y > p.y)))"""
    for front in range(1, 6)
)

RENEWABLES_EDUCATION_FRONTS = f"""
WITH rest_1 AS (
    SELECT *, round(mean_renewables, 9) AS x, round(mean_schooling, 9) AS y
    FROM (SELECT country, avg({RENEWABLE_TOTAL}) AS mean_renewables FROM energy_feed
          WHERE year BETWEEN 1980 AND 2010 GROUP BY ALL)
    JOIN (SELECT country, avg(yr_sch) AS mean_schooling FROM education_feed
          WHERE year BETWEEN 1980 AND 2010 AND yr_sch IS NOT NULL GROUP BY ALL) USING (country)
), {_PARETO_FRONT_CTES}
SELECT country, count(*)::int AS front_no, mean_renewables, mean_schooling
FROM ({" UNION ALL ".join(f"FROM rest_{front}" for front in range(1, 7))})
GROUP BY ALL HAVING count(*) <= 5"""

ENERGY_MIX_WITH_OIL = f"""
WITH {FEED_CTES}
SELECT country, year, source AS fuel, amount AS consumption,
       CASE WHEN round(sum(amount) OVER mix, 9) > 0 THEN 100 * amount / sum(amount) OVER mix END AS share_pct,
       row_number() OVER (PARTITION BY country, year ORDER BY round(amount, 9) DESC, source) = 1 AS is_leading
FROM national WHERE measure = 'consumption' AND source != 'fossil_fuel'
WINDOW mix AS (PARTITION BY country, year)"""

ENERGY_BALANCE_ROLLUP = f"""
WITH {FEED_CTES},
balance AS (
    SELECT source, {_DECADE} AS decade, country, p.amount AS produced, c.amount AS consumed
    FROM (SELECT * FROM area_value WHERE measure = 'production') p
    JOIN (SELECT * FROM area_value WHERE measure = 'consumption') c USING (country, year, source)
    WHERE p.area IS NOT DISTINCT FROM c.area AND source != 'oil'
)
SELECT CASE WHEN country IS NOT NULL THEN 'country' WHEN decade IS NOT NULL THEN 'decade' ELSE 'source' END AS grain,
       source, decade, country, count(DISTINCT country) AS countries,
       sum(produced) AS production, sum(consumed) AS consumption,
       CASE WHEN round(consumption, 9) > 0 THEN production / consumption END AS self_sufficiency
FROM balance GROUP BY source, ROLLUP (decade, country)"""

TOP_PRODUCERS = f"""
WITH {FEED_CTES}
SELECT year, source, country, {descending_rank_sql("amount", "PARTITION BY year, source")} AS producer_rank,
       amount AS production, 100 * amount / sum(amount) OVER (PARTITION BY year, source) AS share_pct
FROM national WHERE measure = 'production' AND source != 'oil' AND round(amount, 9) > 0
QUALIFY producer_rank <= 10"""

CONSUMPTION_TRENDS = f"""
WITH {FEED_CTES}
SELECT country, source, year, amount AS consumption,
       CASE WHEN round(max(amount) OVER year_before, 9) > 0
            THEN amount / max(amount) OVER year_before END AS growth_factor,
       avg(amount) OVER (PARTITION BY country, source ORDER BY year RANGE 4 PRECEDING) AS mean_5y,
       sum(amount) OVER so_far AS running_total,
       arg_max(year, (round(amount, 9), -year)) OVER so_far AS peak_year
FROM national WHERE measure = 'consumption' AND source != 'oil'
WINDOW so_far AS (PARTITION BY country, source ORDER BY year),
       year_before AS (PARTITION BY country, source ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""

RENEWABLE_CROSSOVER = f"""
WITH {FEED_CTES},
compared AS (
    SELECT country, year, round(sum(amount) FILTER ({_IS_RENEWABLE}), 9)
                          > round(sum(amount) FILTER (source IN ('coal', 'gas', 'oil')), 9) AS ahead
    FROM national WHERE measure = 'electricity' GROUP BY country, year HAVING ahead IS NOT NULL
),
marked AS (
    SELECT *, year - row_number() OVER (PARTITION BY country, ahead ORDER BY year) AS run,
           bool_and(ahead) OVER (PARTITION BY country ORDER BY year DESC) AS stays_ahead
    FROM compared
)
SELECT country, count(*) AS years_compared, count(*) FILTER (ahead) AS years_ahead,
       min(year) FILTER (ahead) AS first_ahead, min(year) FILTER (stays_ahead) AS ahead_since,
       coalesce(max(run_years) FILTER (ahead), 0) AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY country, ahead, run) AS run_years FROM marked) GROUP BY country"""

WEIGHTED_SCHOOLING = f"""
WITH {FEED_CTES},
kept AS (
    SELECT *, (country, area, year) AS place FROM education_row
    WHERE agefrom IS NOT NULL AND ageto IS NOT NULL AND yr_sch IS NOT NULL AND pop > 0 AND sex IN ('F', 'M', 'MF')
    QUALIFY row_number() OVER (PARTITION BY country, area, year, sex, agefrom, ageto
                               ORDER BY released_at DESC NULLS LAST, pop DESC, yr_sch DESC) = 1
),
apart AS (
    SELECT * FROM kept
    QUALIFY sex != 'MF' OR count(DISTINCT sex) OVER (PARTITION BY country, area, year) < 3
)
SELECT country, year, count(*) AS cohorts, sum(pop) AS pop_thousands,
       sum(pop * yr_sch) / sum(pop) AS weighted_years, avg(yr_sch) AS unweighted_years
FROM apart wide
WHERE NOT EXISTS (
    FROM apart narrow
    WHERE narrow.place IS NOT DISTINCT FROM wide.place AND narrow.sex = wide.sex
      AND wide.agefrom <= narrow.agefrom AND wide.ageto >= narrow.ageto
      AND (wide.agefrom != narrow.agefrom OR wide.ageto != narrow.ageto)
) GROUP BY ALL"""

SCHOOLING_GENDER_GAP = f"""
WITH {FEED_CTES},
by_sex AS (
    SELECT country, agefrom, ageto, year, sex, sum(pop * yr_sch) / sum(pop) AS schooling
    FROM education_row WHERE yr_sch IS NOT NULL AND pop > 0 GROUP BY ALL
),
gaps AS (
    SELECT country, agefrom, ageto, year, f.schooling AS female_years, m.schooling AS male_years,
           round(male_years - female_years, 9) AS gap,
           CASE WHEN male_years > 0 THEN female_years / male_years END AS parity
    FROM by_sex f JOIN by_sex m USING (country, agefrom, ageto, year) WHERE f.sex = 'F' AND m.sex = 'M'
)
SELECT *, lag(year) OVER band AS previous_year, round(gap - lag(gap) OVER band, 9) AS gap_change
FROM gaps WINDOW band AS (PARTITION BY country, agefrom, ageto ORDER BY year)"""

ATTAINMENT_CUBE = f"""
WITH {FEED_CTES},
adults AS (
    SELECT * FROM education_row
    WHERE agefrom = 15 AND ageto = 999 AND sex IN ('F', 'M') AND pop > 0 AND lu + lp + ls + lh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, area, year, sex
        ORDER BY released_at DESC NULLS LAST, pop DESC, lu DESC, lp DESC, ls DESC, lh DESC,
                 world_region DESC NULLS LAST
    ) = 1
)
SELECT year, ['region_sex', 'region', 'sex', 'all'][grouping(world_region, sex) + 1] AS grain, world_region, sex,
       sum(pop * 1000) AS people, sum(pop * 10 * lu) AS people_none, sum(pop * 10 * lp) AS people_primary,
       sum(pop * 10 * ls) AS people_secondary, sum(pop * 10 * lh) AS people_tertiary
FROM adults GROUP BY year, CUBE (world_region, sex)"""

BIRTH_COHORT_PROGRESS = f"""
WITH {FEED_CTES},
decade_band AS (
    SELECT country, sex, year, agefrom, sum(pop * yr_sch) / sum(pop) AS schooling
    FROM education_row WHERE yr_sch IS NOT NULL AND pop > 0 AND ageto = agefrom + 9 GROUP BY ALL
)
SELECT country, sex, a.year, a.agefrom, a.year - a.agefrom - 9 AS born_from, a.schooling AS years_before,
       b.schooling AS years_after, round(years_after - years_before, 9) AS years_gained
FROM decade_band a JOIN decade_band b USING (country, sex)
WHERE b.year = a.year + 10 AND b.agefrom = a.agefrom + 10"""

SCHOOLING_YEARLY_INTERPOLATION = f"""
WITH {FEED_CTES},
calendar AS (SELECT country, unnest(range(min(year), max(year) + 1))::int AS year FROM schooled GROUP BY country)
SELECT c.country, c.year,
       CASE WHEN a.year = b.year THEN a.schooling
            ELSE (a.schooling * (b.year - c.year) + b.schooling * (c.year - a.year)) / (b.year - a.year)
       END AS mean_schooling,
       a.year = b.year AS is_surveyed
FROM calendar c
ASOF JOIN schooled a ON a.country = c.country AND c.year >= a.year
ASOF JOIN schooled b ON b.country = c.country AND c.year <= b.year"""
