"""Reference SQL (DuckDB dialect) for the analyst request queries."""

from __future__ import annotations

from yearpanel.operators.analyses_sql import PANEL_CTE, round2_sql, strip_sql

RESOLVED_CTE = """resolved AS (
  SELECT request_id, COALESCE(continent, 'Asia') AS continent,
         CAST(CASE WHEN start_year IS NULL OR end_year IS NULL THEN 2000 ELSE start_year END
              AS INTEGER) AS start_year,
         CAST(CASE WHEN start_year IS NULL OR end_year IS NULL THEN 2020 ELSE end_year END
              AS INTEGER) AS end_year,
         CAST(COALESCE(top_n_year, 2015) AS INTEGER) AS top_n_year,
         CAST(COALESCE(decline_years, 5) AS INTEGER) AS decline_years,
         COALESCE(decline_years, 5) >= 0 AS valid
  FROM (SELECT DISTINCT ON (request_id) * FROM report_requests))"""

RESOLVE_REQUEST_PARAMS_SQL = f"WITH {RESOLVED_CTE} SELECT * FROM resolved"

VALIDATE_REPORT_REQUESTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT request_id, 'negative_decline_years' AS problem, TRUE AS rejected FROM resolved
  WHERE decline_years < 0
UNION ALL SELECT request_id, 'reversed_range', FALSE FROM resolved WHERE start_year > end_year
UNION ALL SELECT request_id, 'single_year_range', FALSE FROM resolved WHERE start_year = end_year
UNION ALL SELECT request_id, 'padded_continent', FALSE FROM resolved
  WHERE continent <> {strip_sql('continent')}
UNION ALL SELECT request_id, 'unknown_continent', FALSE FROM resolved
  WHERE continent NOT IN ('Asia', 'Africa', 'Europe', 'Americas', 'Oceania', 'Global')"""

TOP_N_PER_REQUEST_SQL = f"""WITH {PANEL_CTE}, {RESOLVED_CTE},
s AS (SELECT continent, year, country, SUM(value) AS gdp FROM p
      WHERE country IS NOT NULL GROUP BY ALL),
j AS (SELECT q.request_id, s.country, s.gdp,
             row_number() OVER (PARTITION BY q.request_id ORDER BY s.gdp DESC, s.country) AS rank
      FROM resolved q JOIN s ON s.continent = q.continent AND s.year = q.top_n_year
      WHERE q.valid)
SELECT request_id, CAST(rank AS INTEGER) AS rank, country, gdp FROM j WHERE rank <= 10"""

DECLINE_PER_REQUEST_SQL = f"""WITH {PANEL_CTE}, {RESOLVED_CTE},
d AS (SELECT country, continent, year, value, row_number() OVER w AS rn,
             lead(value) OVER w AS older
      FROM p WHERE continent IS DISTINCT FROM 'Global' AND country IS NOT NULL
      WINDOW w AS (PARTITION BY country ORDER BY year DESC, value DESC)),
s AS (SELECT country,
             COALESCE(MIN(rn) FILTER (WHERE NOT (value < older) OR older IS NULL), 1) - 1
               AS streak,
             arg_max(continent, struct_pack(y := year, v := value, c := continent))
               FILTER (WHERE continent IS NOT NULL) AS continent,
             MAX(year) AS last_year,
             arg_max(value, struct_pack(y := year, v := value)) AS last_value
      FROM d GROUP BY country)
SELECT q.request_id, s.country, s.continent, CAST(s.last_year AS INTEGER) AS last_year,
       {round2_sql('s.last_value')} AS last_gdp, CAST(q.decline_years AS INTEGER) AS years_of_decline
FROM resolved q JOIN s ON s.streak >= q.decline_years WHERE q.valid"""

FASTEST_GROWING_PER_REQUEST_SQL = f"""WITH {PANEL_CTE}, {RESOLVED_CTE},
t AS (SELECT continent, year, SUM(value) AS v FROM p
      WHERE continent IS NOT NULL AND continent <> 'Global' GROUP BY ALL),
g AS (SELECT q.request_id, a.continent, a.v AS s, b.v AS e,
             {round2_sql('(b.v - a.v) / a.v * 100')} AS growth_pct
      FROM resolved q JOIN t a ON a.year = q.start_year
      JOIN t b ON b.year = q.end_year AND b.continent = a.continent WHERE q.valid)
SELECT request_id, continent, {round2_sql('s')} AS gdp_start, {round2_sql('e')} AS gdp_end,
       growth_pct,
       row_number() OVER (PARTITION BY request_id ORDER BY growth_pct DESC, continent) = 1
         AS is_fastest
FROM g"""
