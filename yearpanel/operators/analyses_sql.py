"""Reference SQL (DuckDB dialect) for the cleaning and the analyses.

Each constant is a complete query over the landed tables registered as views under
their own names (``wide_rows`` ...). The tests run them in DuckDB and compare with the
Spark results; they restate each definition independently of the DataFrame code.
"""

from __future__ import annotations

# Characters stripped from labels and cells: Unicode white space as Python defines it.
WS_CLASS = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


NUMBER_RE2 = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)$"


def number_sql(cell: str) -> str:
    s = strip_sql(cell)
    return f"CASE WHEN regexp_matches({s}, '{NUMBER_RE2}') THEN TRY_CAST({s} AS DOUBLE) END"


def round2_sql(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0 + 0.0)"


CELLS_CTE = f"""
cells AS (
  SELECT file_id, row_no,
         {strip_sql('country')} AS country, {strip_sql('country_code')} AS country_code,
         indicator_name, indicator_code, {strip_sql('continent')} AS continent,
         CAST(substr(yname, 2) AS INTEGER) AS year, cell
  FROM (UNPIVOT (SELECT * EXCLUDE (notes) FROM wide_rows)
        ON COLUMNS('^y[0-9]+$') INTO NAME yname VALUE cell)
)"""

CLEAN_CTE = f"""{CELLS_CTE},
clean AS (
  SELECT file_id, row_no, country, country_code, indicator_name, indicator_code, continent,
         year, {number_sql('cell')} AS value
  FROM cells
  WHERE {number_sql('cell')} > 0
)"""

PANEL_CTE = f"""{CLEAN_CTE},
p AS (SELECT * FROM clean WHERE indicator_code = 'EOP.CUR.USD')"""

CLEAN_WIDE_ROWS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def _top(order: str) -> str:
    return f"""WITH {PANEL_CTE},
g AS (SELECT country, SUM(value) AS gdp FROM p
      WHERE continent = 'Asia' AND year = 2015 AND country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, country, gdp
FROM g ORDER BY {order} LIMIT 10"""


TOP_N_SQL = _top("gdp DESC, country ASC")
BOTTOM_N_SQL = _top("gdp ASC, country ASC")

GROWTH_RATE_SQL = f"""WITH {PANEL_CTE},
f AS (SELECT country, year, value FROM p
      WHERE continent = 'Asia' AND year BETWEEN 2000 AND 2020 AND country IS NOT NULL),
l AS (SELECT country, year, value,
             lag(value) OVER (PARTITION BY country ORDER BY year, value) AS prev FROM f)
SELECT country, CAST(year AS INTEGER) AS year, value,
       {round2_sql('(value / prev - 1) * 100')} AS growth_pct
FROM l WHERE prev IS NOT NULL"""

AVG_BY_CONTINENT_SQL = f"""WITH {PANEL_CTE}
SELECT continent, {round2_sql('AVG(value)')} AS avg_gdp FROM p
WHERE year BETWEEN 2000 AND 2020 AND continent IS NOT NULL
GROUP BY continent ORDER BY AVG(value) DESC, continent"""

GLOBAL_TREND_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(year AS INTEGER) AS year, SUM(value) AS total_gdp FROM p
WHERE year BETWEEN 2000 AND 2020 AND continent IS DISTINCT FROM 'Global'
GROUP BY year ORDER BY year"""

FASTEST_GROWING_SQL = f"""WITH {PANEL_CTE},
t AS (SELECT continent, SUM(value) FILTER (WHERE year = 2000) AS s,
             SUM(value) FILTER (WHERE year = 2020) AS e
      FROM p WHERE continent IS NOT NULL AND continent <> 'Global'
      GROUP BY continent),
g AS (SELECT continent, s, e, {round2_sql('(e - s) / s * 100')} AS growth_pct
      FROM t WHERE s IS NOT NULL AND e IS NOT NULL)
SELECT continent, {round2_sql('s')} AS gdp_start, {round2_sql('e')} AS gdp_end, growth_pct,
       row_number() OVER (ORDER BY growth_pct DESC, continent) = 1 AS is_fastest
FROM g ORDER BY growth_pct DESC, continent"""


def decline_sql(n: int, panel_cte: str = PANEL_CTE, source: str = "p") -> str:
    return f"""WITH {panel_cte},
d AS (SELECT country, continent, year, value,
             row_number() OVER w AS rn, lead(value) OVER w AS older
      FROM {source}
      WHERE continent IS DISTINCT FROM 'Global' AND country IS NOT NULL
      WINDOW w AS (PARTITION BY country ORDER BY year DESC, value DESC)),
q AS (SELECT country FROM d GROUP BY country
      HAVING COUNT(*) FILTER (WHERE rn <= {n} AND value < older) = {n})
SELECT d.country,
       arg_max(d.continent, struct_pack(y := d.year, v := d.value, c := d.continent))
         FILTER (WHERE d.continent IS NOT NULL) AS continent,
       CAST(MAX(d.year) AS INTEGER) AS last_year,
       {round2_sql('arg_max(d.value, struct_pack(y := d.year, v := d.value))')} AS last_gdp,
       CAST({n} AS INTEGER) AS years_of_decline
FROM d JOIN q USING (country) GROUP BY d.country ORDER BY d.country"""


CONSISTENT_DECLINE_SQL = decline_sql(5)

CONTINENT_CONTRIBUTION_SQL = f"""WITH {PANEL_CTE},
t AS (SELECT continent, SUM(value) AS t FROM p
      WHERE year BETWEEN 2000 AND 2020 AND continent IS NOT NULL AND continent <> 'Global'
      GROUP BY continent)
SELECT continent, {round2_sql('t')} AS total_gdp,
       {round2_sql('t / SUM(t) OVER () * 100')} AS contribution_pct
FROM t ORDER BY contribution_pct DESC, continent"""

LATEST_GROWTH_SQL = f"""WITH g AS ({GROWTH_RATE_SQL})
SELECT country, arg_max(year, struct_pack(y := year, v := value, g := growth_pct)) AS year,
       arg_max(value, struct_pack(y := year, v := value, g := growth_pct)) AS value,
       arg_max(growth_pct, struct_pack(y := year, v := value, g := growth_pct)) AS growth_pct,
       CASE WHEN arg_max(growth_pct, struct_pack(y := year, v := value, g := growth_pct)) >= 0
            THEN 'up' ELSE 'down' END AS direction
FROM g GROUP BY country ORDER BY growth_pct DESC, country"""

TOP_LATEST_GROWTH_SQL = f"""SELECT * FROM ({LATEST_GROWTH_SQL}) ORDER BY growth_pct DESC, country
LIMIT 15"""

SCALE_TREND_TO_PEAK_SQL = f"""WITH t AS ({GLOBAL_TREND_SQL})
SELECT year, total_gdp, CAST(floor(total_gdp / MAX(total_gdp) OVER () * 30) AS INTEGER) AS scaled
FROM t ORDER BY year"""

SCALE_CONTRIBUTION_SQL = f"""WITH t AS ({CONTINENT_CONTRIBUTION_SQL})
SELECT continent, total_gdp, contribution_pct,
       CAST(floor(contribution_pct / 100 * 40) AS INTEGER) AS scaled
FROM t ORDER BY contribution_pct DESC, continent"""

# The landed wide table has one text column per year, y1960 to y2024.
YEAR_COLUMNS_SQL = ", ".join(f"y{y}" for y in range(1960, 2025))

UNPIVOT_YEARS_SQL = f"""SELECT file_id, row_no, country, country_code, indicator_name, indicator_code,
       continent, CAST(substr(yname, 2) AS INTEGER) AS year, cell
FROM (SELECT * EXCLUDE (notes) FROM wide_rows)
     UNPIVOT INCLUDE NULLS (cell FOR yname IN ({YEAR_COLUMNS_SQL}))"""

COERCE_NUMERIC_SQL = f"""SELECT file_id, row_no, year, cell, {number_sql('cell')} AS value
FROM ({UNPIVOT_YEARS_SQL}) WHERE cell IS NOT NULL"""

DROP_INVALID_VALUES_SQL = f"""SELECT * FROM ({COERCE_NUMERIC_SQL})
WHERE value IS NOT NULL AND NOT isnan(value) AND value > 0"""

TRIM_LABELS_SQL = f"""SELECT file_id, row_no, {strip_sql('country')} AS country,
       {strip_sql('country_code')} AS country_code, indicator_name, indicator_code,
       {strip_sql('continent')} AS continent
FROM wide_rows"""


def _every(order: str) -> str:
    return f"""WITH {PANEL_CTE},
g AS (SELECT continent, year, country, SUM(value) AS gdp FROM p
      WHERE continent IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY continent, year ORDER BY {order})
                     AS INTEGER) AS rank FROM g)
SELECT continent, CAST(year AS INTEGER) AS year, rank, country, gdp FROM r WHERE rank <= 10"""


TOP_N_EVERY_CONTINENT_YEAR_SQL = _every("gdp DESC, country")
BOTTOM_N_EVERY_CONTINENT_YEAR_SQL = _every("gdp ASC, country")

RANK_HISTORY_SQL = f"""WITH {PANEL_CTE},
g AS (SELECT continent, year, country, SUM(value) AS gdp FROM p
      WHERE continent IS NOT NULL AND country IS NOT NULL GROUP BY ALL)
SELECT continent, CAST(year AS INTEGER) AS year, country, gdp,
       CAST(row_number() OVER (PARTITION BY continent, year ORDER BY gdp DESC, country)
            AS INTEGER) AS rank
FROM g"""

RANK_CHANGES_SQL = f"""WITH r AS ({RANK_HISTORY_SQL}),
l AS (SELECT continent, country, year, rank,
             lag(year) OVER w AS prev_year, lag(rank) OVER w AS prev_rank
      FROM r WINDOW w AS (PARTITION BY continent, country ORDER BY year))
SELECT continent, country, year, rank, CAST(prev_year AS INTEGER) AS prev_year,
       CAST(prev_rank AS INTEGER) AS prev_rank, CAST(prev_rank - rank AS INTEGER) AS rank_change
FROM l WHERE prev_rank IS NOT NULL"""

GROWTH_RATE_EVERY_CONTINENT_SQL = f"""WITH {PANEL_CTE},
l AS (SELECT continent, country, year, value,
             lag(value) OVER (PARTITION BY continent, country ORDER BY year, value) AS prev
      FROM p WHERE continent IS NOT NULL AND country IS NOT NULL)
SELECT continent, country, CAST(year AS INTEGER) AS year, value,
       {round2_sql('(value / prev - 1) * 100')} AS growth_pct
FROM l WHERE prev IS NOT NULL"""

CONTINENT_YEAR_TOTALS_SQL = f"""WITH {PANEL_CTE}
SELECT continent, CAST(year AS INTEGER) AS year, SUM(value) AS total_gdp,
       COUNT(*) AS rows, COUNT(DISTINCT country) AS countries
FROM p WHERE continent IS NOT NULL GROUP BY continent, year"""

CONTRIBUTION_BY_YEAR_SQL = f"""WITH {PANEL_CTE},
t AS (SELECT year, continent, SUM(value) AS t FROM p
      WHERE continent IS NOT NULL AND continent <> 'Global' GROUP BY year, continent)
SELECT CAST(year AS INTEGER) AS year, continent, {round2_sql('t')} AS total_gdp,
       {round2_sql('t / SUM(t) OVER (PARTITION BY year) * 100')} AS contribution_pct
FROM t"""

DECLINE_STREAK_LENGTH_SQL = f"""WITH {PANEL_CTE},
d AS (SELECT country, year, value, row_number() OVER w AS rn, lead(value) OVER w AS older
      FROM p WHERE continent IS DISTINCT FROM 'Global' AND country IS NOT NULL
      WINDOW w AS (PARTITION BY country ORDER BY year DESC, value DESC)),
s AS (SELECT country,
             COALESCE(MIN(rn) FILTER (WHERE NOT (value < older) OR older IS NULL), 1) - 1
               AS streak,
             MAX(year) AS last_year,
             arg_max(value, struct_pack(y := year, v := value)) AS last_value
      FROM d GROUP BY country)
SELECT country, CAST(streak AS INTEGER) AS streak, CAST(last_year AS INTEGER) AS last_year,
       {round2_sql('last_value')} AS last_gdp
FROM s WHERE streak >= 1"""

CELL_QUALITY_BY_FILE_SQL = f"""WITH c AS (
  SELECT file_id, cell, {strip_sql('cell')} AS s, {number_sql('cell')} AS v
  FROM ({UNPIVOT_YEARS_SQL}))
SELECT file_id, CAST(COUNT(*) / 65 AS BIGINT) AS rows,
       COUNT(*) FILTER (WHERE s IS NOT NULL AND s NOT IN ('', '..') AND v > 0) AS valid,
       COUNT(*) FILTER (WHERE s IS NULL OR s IN ('', '..')) AS missing,
       COUNT(*) FILTER (WHERE s IS NOT NULL AND s NOT IN ('', '..') AND v <= 0) AS nonpositive,
       COUNT(*) FILTER (WHERE s IS NOT NULL AND s NOT IN ('', '..') AND v IS NULL) AS junk
FROM c GROUP BY file_id"""

QUARANTINE_BAD_CELLS_SQL = f"""WITH c AS (
  SELECT file_id, row_no, country_code, year, cell, {strip_sql('cell')} AS s,
         {number_sql('cell')} AS v
  FROM ({UNPIVOT_YEARS_SQL}))
SELECT file_id, row_no, {strip_sql('country_code')} AS country_code, year, cell,
       CASE WHEN v <= 0 THEN 'nonpositive' ELSE 'unparsable' END AS reason
FROM c WHERE s IS NOT NULL AND s NOT IN ('', '..') AND (v IS NULL OR v <= 0)"""

DUPLICATE_COUNTRY_YEARS_SQL = f"""WITH {CLEAN_CTE}
SELECT country, indicator_code, CAST(year AS INTEGER) AS year, COUNT(*) AS rows,
       COUNT(DISTINCT file_id) AS uploads, COUNT(DISTINCT value) AS distinct_values,
       MIN(value) AS min_value, MAX(value) AS max_value
FROM clean WHERE country IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2"""

DUPLICATE_LANDINGS_SQL = """WITH r AS (SELECT file_id, row_no, COUNT(*) AS c FROM wide_rows GROUP BY ALL)
SELECT file_id, COUNT(*) AS records, SUM(c)::BIGINT AS rows, MAX(c) AS copies
FROM r GROUP BY file_id HAVING MAX(c) > 1"""

INDICATOR_YEAR_COVERAGE_SQL = f"""WITH {CLEAN_CTE}
SELECT indicator_code, CAST(year AS INTEGER) AS year, COUNT(*) AS rows,
       COUNT(DISTINCT country_code) AS entities, COUNT(DISTINCT file_id) AS uploads
FROM clean GROUP BY ALL"""

COUNTRY_CATALOG_SQL = f"""WITH {CLEAN_CTE}
SELECT country_code,
       COALESCE(list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))),
                []) AS names,
       COALESCE(list_sort(list_distinct(list(continent) FILTER (WHERE continent IS NOT NULL))),
                []) AS continents,
       CAST(MIN(year) AS INTEGER) AS first_year, CAST(MAX(year) AS INTEGER) AS last_year,
       COUNT(DISTINCT indicator_code) AS indicators, COUNT(*) AS rows
FROM clean WHERE country_code IS NOT NULL GROUP BY country_code"""
