"""The eight panel analyses.

Each takes the long panel (``country, continent, year, value``; other columns are
ignored) and returns a DataFrame with a fixed schema, empty or not. The analyses do
not filter alike, on purpose:

============================  =========  ==========  ========  ==============  ============
analysis                      continent  years       Global    null continent  null country
============================  =========  ==========  ========  ==============  ============
top_n, bottom_n               equal      one year    if asked  dropped         dropped
growth_rate                   equal      range       if asked  dropped         dropped
avg_by_continent              ignored    range       kept      dropped         kept
global_trend                  ignored    range       excluded  kept            kept
fastest_growing               ignored    endpoints   excluded  dropped         kept
consistent_decline            ignored    all years   excluded  kept            dropped
continent_contribution        ignored    range       excluded  dropped         kept
============================  =========  ==========  ========  ==============  ============

Sums are taken in the value's own type and cast to double afterwards, so a decimal
panel sums exactly. Every tie is broken by name, ascending. Each analysis takes
``by``: extra grouping columns (an indicator code, a request id) for which it runs
separately inside one plan; grouped results are left unsorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import round2
from yearpanel.operators.series import decline_streaks, step_changes

GLOBAL = "Global"


def check_year(name: str, value) -> int:
    """Years must be integers (bool is rejected)."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer year, got {value!r}")
    return value


def check_count(name: str, value) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
    return value


def not_global(group: str = "continent", label: str = GLOBAL) -> Column:
    """True unless the group is the aggregate label; a null group counts as not global."""
    return ~F.col(group).eqNullSafe(F.lit(label))


def in_range(start: int, end: int) -> Column:
    """``start <= year <= end``; a reversed range matches nothing."""
    return F.col("year").between(F.lit(start), F.lit(end))


def ranked(df: DataFrame, n: int, ascending: bool, by: Sequence[str] = ()) -> DataFrame:
    """Rank ``gdp`` per ``by`` group (name breaks ties) and keep the first ``n``.

    Without groups the limit runs before the ranking window, so Spark plans a top-k
    (TakeOrderedAndProject). With groups, ``row_number() <= n`` becomes a
    WindowGroupLimit that trims each group to ``n`` rows before the shuffle.
    """
    order = [F.col("gdp").asc() if ascending else F.col("gdp").desc(), F.col("country").asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        out = df.withColumn("rank", F.row_number().over(w).cast("int"))
        return out.where(F.col("rank") <= n).select(*by, "rank", "country", "gdp")
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "gdp"
    )


def _country_sums(df: DataFrame, continent: str, year: int, by: Sequence[str]) -> DataFrame:
    return (
        df.where(
            (F.col("continent") == F.lit(continent))
            & (F.col("year") == F.lit(year))
            & F.col("country").isNotNull()
        )
        .groupBy(*by, "country")
        .agg(F.sum("value").cast("double").alias("gdp"))
    )


def top_n(
    df: DataFrame, continent: str = "Asia", year: int = 2015, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """The ``n`` largest countries of one continent in one year by summed value.

    Rows of one country are summed (unrounded). Ranks are 1..n without gaps even on
    ties, which go to the earlier name. ``by`` ranks separately per group.
    """
    check_year("year", year)
    check_count("n", n)
    return ranked(_country_sums(df, continent, year, by), n, False, by)


def bottom_n(
    df: DataFrame, continent: str = "Asia", year: int = 2015, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """The ``n`` smallest countries of one continent in one year; see :func:`top_n`."""
    check_year("year", year)
    check_count("n", n)
    return ranked(_country_sums(df, continent, year, by), n, True, by)


def growth_steps(df: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Rows with their predecessor in the series and the rounded percent change."""
    steps = step_changes(df, keys)
    return steps.withColumn(
        "growth_pct", round2((F.col("value") / F.col("prev_value") - F.lit(1.0)) * F.lit(100.0))
    )


def growth_rate(
    df: DataFrame, continent: str = "Asia", start: int = 2000, end: int = 2020,
    by: Sequence[str] = (),
) -> DataFrame:
    """Percent change from each country's previous observation, one continent and range.

    The range filter runs first, so a country's first row in range has no row. The
    predecessor is the previous row ordered by (year, value): gaps are bridged, rows of
    one year are compared with each other.
    """
    check_year("start", start)
    check_year("end", end)
    rows = df.where(
        (F.col("continent") == F.lit(continent))
        & in_range(start, end)
        & F.col("country").isNotNull()
    ).select(*by, "country", "year", F.col("value").cast("double").alias("value"))
    return growth_steps(rows, (*by, "country")).select(*by, "country", "year", "value", "growth_pct")


def avg_by_continent(
    df: DataFrame, start: int = 2000, end: int = 2020, by: Sequence[str] = ()
) -> DataFrame:
    """Mean value per continent over country-year rows of a range, largest first.

    ``Global`` rows are kept as their own group; null continents are dropped. Sorted by
    the unrounded mean, then rounded.
    """
    check_year("start", start)
    check_year("end", end)
    g = (
        df.where(in_range(start, end) & F.col("continent").isNotNull())
        .groupBy(*by, "continent")
        .agg((F.sum("value").cast("double") / F.count("value")).alias("_mean"))
    )
    if not by:
        g = g.orderBy(F.desc("_mean"), "continent")
    return g.select(*by, "continent", round2("_mean").alias("avg_gdp"))


def global_trend(
    df: DataFrame, start: int = 2000, end: int = 2020, by: Sequence[str] = ()
) -> DataFrame:
    """Total value per year of a range, leaving out ``Global`` rows (null continents kept)."""
    check_year("start", start)
    check_year("end", end)
    out = (
        df.where(in_range(start, end) & not_global())
        .groupBy(*by, "year")
        .agg(F.sum("value").cast("double").alias("total_gdp"))
    )
    return out if by else out.orderBy("year")


def fastest_growing(
    df: DataFrame, start: int = 2000, end: int = 2020, by: Sequence[str] = ()
) -> DataFrame:
    """Growth of each continent's total from ``start`` to ``end``, one winner flagged.

    Each endpoint sum covers whichever countries report that year; a continent lacking
    either year is dropped. The growth is cumulative, ``(e - s) / s * 100``, sorted by
    its rounded value, then continent; exactly the first row has ``is_fastest``. A
    reversed range is computed as given. One grouped pass replaces the join of the two
    endpoint totals.
    """
    check_year("start", start)
    check_year("end", end)
    totals = (
        df.where(
            F.col("continent").isNotNull()
            & not_global()
            & F.col("year").isin(F.lit(start), F.lit(end))
        )
        .groupBy(*by, "continent")
        .agg(
            F.sum(F.when(F.col("year") == F.lit(start), F.col("value"))).cast("double").alias("s"),
            F.sum(F.when(F.col("year") == F.lit(end), F.col("value"))).cast("double").alias("e"),
        )
        .where(F.col("s").isNotNull() & F.col("e").isNotNull())
    )
    return flag_fastest(totals, list(by))


def flag_fastest(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """From endpoint sums ``s`` and ``e`` per ``by`` + continent, the ranked growth rows."""
    growth = totals.withColumn(
        "growth_pct", round2((F.col("e") - F.col("s")) / F.col("s") * F.lit(100.0))
    )
    order = [F.desc("growth_pct"), F.asc("continent")]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    out = growth.select(
        *by,
        "continent",
        round2("s").alias("gdp_start"),
        round2("e").alias("gdp_end"),
        "growth_pct",
        (F.row_number().over(w) == 1).alias("is_fastest"),
    )
    return out if by else out.orderBy(*order)


def decline_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Current decline streak of every country outside ``Global`` (null continents kept)."""
    rows = df.where(not_global() & F.col("country").isNotNull()).select(
        *by, "country", "continent", "year", "value"
    )
    return decline_streaks(rows, [*by, "country"], group="continent")


def consistent_decline(df: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Countries whose last ``n`` observed changes are all strict declines.

    Uses all years. A country qualifies when its current streak (see
    :func:`yearpanel.operators.series.decline_streaks`) is at least ``n``, which needs
    at least ``n + 1`` rows; ``n = 0`` qualifies every country. ``years_of_decline``
    echoes ``n``; ``last_gdp`` is the rounded newest value; the continent is the newest
    non-null one.
    """
    check_count("decline length", n)
    streaks = decline_table(df, by)
    out = streaks.where(F.col("streak") >= F.lit(n)).select(
        *by,
        "country",
        "continent",
        F.col("last_year").cast("int").alias("last_year"),
        round2(F.col("last_value").cast("double")).alias("last_gdp"),
        F.lit(n).cast("int").alias("years_of_decline"),
    )
    return out if by else out.orderBy("country")


def continent_contribution(
    df: DataFrame, start: int = 2000, end: int = 2020, by: Sequence[str] = ()
) -> DataFrame:
    """Each continent's percent share of the range total (``Global``, null excluded).

    Shares come from unrounded totals; the order uses the rounded share. The grand
    total is a window over the aggregated rows (one per continent), not over the panel.
    """
    check_year("start", start)
    check_year("end", end)
    t = (
        df.where(in_range(start, end) & not_global() & F.col("continent").isNotNull())
        .groupBy(*by, "continent")
        .agg(F.sum("value").cast("double").alias("_t"))
    )
    share = round2(F.col("_t") / F.sum("_t").over(Window.partitionBy(*by)) * F.lit(100.0))
    out = t.select(
        *by, "continent", round2("_t").alias("total_gdp"), share.alias("contribution_pct")
    )
    return out if by else out.orderBy(F.desc("contribution_pct"), "continent")
