"""Reference SQL (DuckDB dialect) for the release and manifest queries."""

from __future__ import annotations

from yearpanel.operators.analyses_sql import CLEAN_CTE, round2_sql

RELEASED_CTE = f"""{CLEAN_CTE},
r AS (SELECT c.*, f.published_at FROM clean c JOIN source_files f USING (file_id)
      WHERE c.country_code IS NOT NULL)"""

_ORDER = "struct_pack(p := published_at, f := file_id, n := row_no)"

LATEST_CTE = f"""{RELEASED_CTE},
newest AS (
  SELECT country_code, indicator_code, year,
         max(struct_pack(p := published_at, f := file_id, n := row_no, v := value,
                         c := country, k := continent)) AS m
  FROM r GROUP BY country_code, indicator_code, year),
latest AS (
  SELECT country_code, indicator_code, year, m.v AS value, m.c AS country,
         m.k AS continent, m.f AS file_id, m.p AS published_at
  FROM newest)"""

LATEST_RELEASE_PANEL_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

REVISION_CHANGES_SQL = f"""WITH {RELEASED_CTE},
k AS (SELECT country_code, indicator_code, year, COUNT(DISTINCT file_id) AS releases,
             arg_min(value, {_ORDER}) AS first_value, arg_max(value, {_ORDER}) AS latest_value
      FROM r GROUP BY ALL)
SELECT country_code, indicator_code, year, releases, first_value, latest_value,
       {round2_sql('(latest_value - first_value) / first_value * 100')} AS change_pct
FROM k WHERE releases >= 2"""

GLOBAL_AGGREGATE_CHECK_SQL = f"""WITH {LATEST_CTE},
g AS (SELECT indicator_code, year,
             MAX(value) FILTER (WHERE country_code = 'ZZW') AS world_value,
             SUM(value) FILTER (WHERE continent IS NOT NULL AND continent <> 'Global') AS s,
             COUNT(*) FILTER (WHERE continent IS NOT NULL AND continent <> 'Global') AS members
      FROM latest GROUP BY ALL)
SELECT indicator_code, year, world_value, CASE WHEN members > 0 THEN s END AS members_sum,
       members, CASE WHEN members > 0 THEN s / world_value END AS ratio
FROM g WHERE world_value IS NOT NULL"""

LATE_FILE_ARRIVALS_SQL = """SELECT u.file_id, u.source_name, u.published_at, u.received_at,
       COUNT(*) AS overtaken,
       CAST(floor((epoch_us(u.received_at) - epoch_us(u.published_at)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM source_files u JOIN source_files v
  ON u.source_name = v.source_name AND v.published_at > u.published_at
 AND v.received_at < u.received_at
GROUP BY ALL"""
