"""Reference SQL (DuckDB dialect) for sources, ratios between indicators and drivers of growth."""

from __future__ import annotations

from yearpanel.operators.analyses_sql import round2_sql
from yearpanel.operators.releases_sql import LATEST_CTE

# Every value against the newest row of all uploads by other sources.
SOURCE_WITHDRAWALS_SQL = f"""WITH {LATEST_CTE},
others AS (
  SELECT l.country_code, l.indicator_code, l.year,
         max(struct_pack(p := r.published_at, f := r.file_id, n := r.row_no, v := r.value, s := o.source_name)) AS m
  FROM latest l JOIN source_files s USING (file_id)
  JOIN r ON r.country_code = l.country_code AND r.year = l.year AND r.indicator_code IS NOT DISTINCT FROM l.indicator_code
  JOIN source_files o ON o.file_id = r.file_id AND o.source_name IS DISTINCT FROM s.source_name
  GROUP BY ALL)
SELECT l.country_code, l.indicator_code, l.year, s.source_name, l.value, l.file_id, o.m.v, o.m.s, o.m.f
FROM latest l JOIN source_files s USING (file_id)
LEFT JOIN others o ON o.country_code = l.country_code AND o.year = l.year
     AND o.indicator_code IS NOT DISTINCT FROM l.indicator_code"""

REVISION_BY_SOURCE_SQL = f"""WITH {LATEST_CTE},
firsts AS (
  SELECT country_code, indicator_code, year, count(DISTINCT file_id) AS releases,
         min(struct_pack(p := published_at, f := file_id, n := row_no, v := value)).v AS first_value
  FROM r GROUP BY ALL),
v AS (
  SELECT s.source_name, releases > 1 AS again, releases > 1 AND value <> first_value AS revised,
         abs({round2_sql('(value - first_value) / first_value * 100')}) AS change
  FROM latest l JOIN source_files s USING (file_id)
  JOIN firsts f ON f.country_code = l.country_code AND f.year = l.year AND f.indicator_code IS NOT DISTINCT FROM l.indicator_code)
SELECT n.source_name, count(v.again), count(*) FILTER (WHERE again), count(*) FILTER (WHERE revised),
       CASE WHEN count(v.again) > 0 THEN count(*) FILTER (WHERE revised) / count(v.again) * 100 END,
       avg(change) FILTER (WHERE revised AND isfinite(change)), max(change) FILTER (WHERE revised AND isfinite(change))
FROM (SELECT DISTINCT source_name FROM source_files) n LEFT JOIN v ON v.source_name IS NOT DISTINCT FROM n.source_name
GROUP BY ALL"""

_VALUE_OF = "(SELECT value FROM f WHERE f.country_code = o.country_code AND f.year = o.year AND f.indicator_code = '{}')"

ECONOMY_RATIOS_SQL = f"""WITH {LATEST_CTE},
f AS (SELECT * FROM latest WHERE isfinite(value)),
o AS (SELECT * FROM f WHERE indicator_code = 'EOP.CUR.USD')
SELECT country_code, year, country, continent, value, value / {_VALUE_OF.format('POP.TOT.NUM')},
       ({_VALUE_OF.format('EXP.GNS.USD')} - {_VALUE_OF.format('IMP.GNS.USD')}) / value * 100,
       {_VALUE_OF.format('INV.GFC.USD')} / value * 100, {_VALUE_OF.format('GOV.CUR.USD')} / value * 100,
       {_VALUE_OF.format('DBT.EXT.USD')} / value * 100
FROM o"""

GROWTH_DRIVERS_SQL = f"""WITH {LATEST_CTE},
e AS (SELECT * FROM latest WHERE indicator_code = 'EOP.CUR.USD' AND isfinite(value) AND continent <> 'Global'),
t AS (SELECT continent, year, sum(value) AS total FROM e GROUP BY ALL),
steps AS (SELECT a.continent, b.year, a.total FROM t a JOIN t b ON a.continent = b.continent AND b.year = a.year + 1),
b AS (SELECT s.*, e.country_code, e.country, e.value FROM steps s JOIN e ON e.continent = s.continent AND e.year = s.year - 1),
n AS (SELECT s.*, e.country_code, e.country, e.value FROM steps s JOIN e ON e.continent = s.continent AND e.year = s.year)
SELECT continent, year, country_code, CASE WHEN n.value IS NULL THEN b.country ELSE n.country END,
       CASE WHEN n.value IS NULL THEN 'left' WHEN b.value IS NULL THEN 'entered' ELSE 'both' END, b.value, n.value,
       (coalesce(n.value, 0) - coalesce(b.value, 0)) / coalesce(b.total, n.total) * 100
FROM b FULL JOIN n USING (continent, year, country_code)"""
