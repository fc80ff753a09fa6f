"""Reference SQL (DuckDB dialect) for the downturns of a series."""

from __future__ import annotations

from yearpanel.operators.analyses_sql import round2_sql
from yearpanel.operators.releases_sql import LATEST_CTE

# Every row is compared with the rest of its series; nothing here depends on running values.
DOWNTURN_EPISODES_SQL = f"""WITH {LATEST_CTE},
s AS (SELECT *, dense_rank() OVER (ORDER BY country_code, indicator_code) AS series FROM latest),
peaks AS (
  SELECT p.*, (SELECT min(n.year) FROM s n WHERE n.series = p.series AND n.year > p.year AND n.value >= p.value) AS back
  FROM s p
  WHERE NOT EXISTS (FROM s e WHERE e.series = p.series AND e.year < p.year AND e.value > p.value)),
t AS (
  SELECT p.series, p.year, min(struct_pack(v := l.value, y := l.year)) AS low
  FROM peaks p JOIN s l ON l.series = p.series AND l.year > p.year AND l.year < coalesce(p.back, 9999)
  GROUP BY ALL)
SELECT p.country_code, p.indicator_code, p.year, p.value, low.y, low.v,
       {round2_sql('(low.v / p.value - 1) * 100')}, p.back, p.country, p.continent
FROM peaks p JOIN t USING (series, year)"""
