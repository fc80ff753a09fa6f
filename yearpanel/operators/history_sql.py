"""Reference SQL (DuckDB dialect) for past states of the panel, label repair and series."""

from __future__ import annotations

from yearpanel.operators.analyses_sql import CLEAN_CTE, round2_sql
from yearpanel.operators.releases_sql import LATEST_CTE
from yearpanel.operators.requests_sql import RESOLVED_CTE

_BEATS = "(o.published_at, o.file_id) > (u.published_at, u.file_id)"

# A value was current from its receipt if nothing better had arrived by then, until something better did.
HISTORY_CTE = f"""{CLEAN_CTE},
per_file AS (
  SELECT country_code, indicator_code, year, file_id, max(row_no) AS row_no,
         arg_max(struct_pack(v := value, c := country, k := continent), row_no) AS m
  FROM clean WHERE country_code IS NOT NULL GROUP BY ALL),
u AS (SELECT p.*, f.published_at, f.received_at FROM per_file p JOIN source_files f USING (file_id)),
history AS (
  SELECT u.country_code, u.indicator_code, u.year, u.received_at AS valid_from, min(o.received_at) AS valid_to,
         any_value(u.m.v) AS value, any_value(u.m.c) AS country, any_value(u.m.k) AS continent, u.file_id
  FROM u LEFT JOIN u o ON o.country_code = u.country_code AND o.year = u.year
       AND o.indicator_code IS NOT DISTINCT FROM u.indicator_code AND {_BEATS}
  GROUP BY u.country_code, u.indicator_code, u.year, u.received_at, u.file_id
  HAVING count(*) FILTER (WHERE o.received_at <= u.received_at) = 0)"""

PANEL_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

OUTDATED_RANKINGS_SQL = f"""WITH {HISTORY_CTE}, {RESOLVED_CTE},
q AS (SELECT r.request_id, r.continent, r.top_n_year, a.requested_at
      FROM resolved r JOIN (SELECT request_id, min(requested_at) AS requested_at FROM report_requests GROUP BY ALL) a
      USING (request_id) WHERE r.valid),
h AS (SELECT q.request_id, h.country, h.value, h.valid_to IS NULL AS latest,
             h.valid_from <= q.requested_at AND (h.valid_to IS NULL OR h.valid_to > q.requested_at) AS past
      FROM q JOIN history h ON h.continent = q.continent AND h.year = q.top_n_year
      WHERE h.indicator_code = 'EOP.CUR.USD' AND h.country IS NOT NULL),
t AS (SELECT request_id, country, row_number() OVER (PARTITION BY request_id ORDER BY sum(value) DESC, country) AS r
      FROM h WHERE past GROUP BY request_id, country QUALIFY r <= 10),
n AS (SELECT request_id, country, row_number() OVER (PARTITION BY request_id ORDER BY sum(value) DESC, country) AS r
      FROM h WHERE latest GROUP BY request_id, country QUALIFY r <= 10)
SELECT COALESCE(t.request_id, n.request_id), COALESCE(t.country, n.country), CAST(t.r AS INTEGER), CAST(n.r AS INTEGER)
FROM t FULL JOIN n ON t.request_id = n.request_id AND t.country = n.country WHERE t.r IS DISTINCT FROM n.r"""

_CONTINENT = """(CASE lower(continent) WHEN 'asia' THEN 'Asia' WHEN 'africa' THEN 'Africa' WHEN 'europe' THEN 'Europe'
  WHEN 'americas' THEN 'Americas' WHEN 'oceania' THEN 'Oceania' WHEN 'global' THEN 'Global' END)"""

HARMONISED_PANEL_SQL = f"""WITH {CLEAN_CTE},
codes AS (SELECT country, min(country_code) AS code FROM clean WHERE country IS NOT NULL
          GROUP BY country HAVING count(DISTINCT country_code) = 1),
names AS (SELECT country_code AS code, country AS name FROM clean WHERE country IS NOT NULL AND country_code IS NOT NULL
          GROUP BY country_code, country QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, country) = 1),
places AS (SELECT country_code AS code, {_CONTINENT} AS place FROM clean
           WHERE {_CONTINENT} IS NOT NULL AND country_code IS NOT NULL
           GROUP BY country_code, {_CONTINENT} QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, {_CONTINENT}) = 1),
coded AS (SELECT c.* EXCLUDE (country_code), COALESCE(c.country_code, codes.code) AS code
          FROM clean c LEFT JOIN codes ON c.country = codes.country)
SELECT file_id, row_no, CASE WHEN c.code IS NULL THEN c.country ELSE names.name END AS country, c.code AS country_code,
       indicator_name, indicator_code, CASE WHEN c.code IS NULL THEN {_CONTINENT} ELSE place END AS continent, year, value
FROM coded c LEFT JOIN names ON names.code = c.code LEFT JOIN places ON places.code = c.code"""

_SERIES = "WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)"

FILL_SERIES_GAPS_SQL = f"""WITH {LATEST_CTE},
s AS (SELECT *, lead(year) OVER w AS b, lead(value) OVER w AS vb FROM latest {_SERIES}),
y AS (SELECT *, unnest(range(year, COALESCE(b, year + 1))) AS y FROM s)
SELECT country_code, indicator_code, CAST(y AS INTEGER) AS year,
       CASE WHEN y = year THEN value WHEN isinf(value) OR isinf(vb) THEN NULL
            ELSE value * pow(vb / value, (y - year) / (b - year)) END AS value,
       y = year AS observed, country, continent FROM y"""

GROWTH_RATE_ANNUALISED_SQL = f"""WITH {LATEST_CTE},
s AS (SELECT *, lag(year) OVER w AS a, lag(value) OVER w AS va FROM latest {_SERIES})
SELECT country_code, indicator_code, year, country, continent, value, year - a AS years_spanned,
       {round2_sql('(value / va - 1) * 100')} AS growth_pct, {round2_sql('(value / va - 1) * 100 / (year - a)')} AS annual
FROM s WHERE a IS NOT NULL AND NOT (isinf(value) AND isinf(va))"""

INDICATOR_CORRELATION_SQL = f"""WITH {LATEST_CTE},
s AS (SELECT country_code, indicator_code AS i, year, lag(year) OVER w AS a, sign(value - lag(value) OVER w) AS d,
             isinf(value) AND isinf(lag(value) OVER w) AS flat
      FROM latest WHERE indicator_code IS NOT NULL {_SERIES}),
t AS (SELECT country_code, i, year, a, CASE WHEN flat THEN 0 ELSE d END AS d FROM s WHERE a IS NOT NULL)
SELECT x.i, y.i, count(*) AS steps, count(*) FILTER (WHERE x.d * y.d > 0) AS together,
       count(*) FILTER (WHERE x.d * y.d < 0) AS opposite, count(*) FILTER (WHERE x.d * y.d > 0) / count(*) AS agreement
FROM t x JOIN t y ON x.country_code = y.country_code AND x.year = y.year AND x.a = y.a AND x.i < y.i GROUP BY ALL"""
