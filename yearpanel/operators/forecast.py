"""Series of the latest panel continued and compared: gaps, forecasts, and common movement.

All functions take the panel of the latest releases, which has one value for each entity code,
indicator code and year. A series is the values of one entity and indicator; missing indicator
codes count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import round2

SERIES = ("country_code", "indicator_code")
#: How much of a series' own growth a forecast may keep; the rest is its indicator's usual growth.
OWN_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def _by_year() -> Window:
    return Window.partitionBy(*SERIES).orderBy("year")


def fill_series_gaps(latest: DataFrame) -> DataFrame:
    """One row for every year from each series' first to its last, observed or not.

    A missing year gets the value that the same growth in every year of the gap would give, or null
    if a neighbour is infinite, and the names of the year before the gap.
    """
    # Every observation makes the rows up to the next one, so no series is gathered.
    spans = latest.withColumns({"_next": F.lead("year").over(_by_year()), "_to": F.lead("value").over(_by_year())})
    filled = spans.withColumn("_year", F.explode(F.sequence("year", F.coalesce(F.col("_next") - 1, F.col("year")))))
    observed = F.col("_year") == F.col("year")
    share = (F.col("_year") - F.col("year")) / (F.col("_next") - F.col("year"))
    steady = F.when(
        F.greatest("value", "_to") < float("inf"), F.col("value") * F.pow(F.col("_to") / F.col("value"), share)
    )
    return filled.select(
        *SERIES, F.col("_year").alias("year"), F.when(observed, F.col("value")).otherwise(steady).alias("value"),
        observed.alias("observed"), "country", "continent",
    )


def growth_rate_annualised(latest: DataFrame) -> DataFrame:
    """Growth since the previous observation, in all and per year in between (not compounded)."""
    before = latest.withColumns({"_value": F.lag("value").over(_by_year()), "_year": F.lag("year").over(_by_year())})
    growth = (F.col("value") / F.col("_value") - 1) * 100
    spanned = F.col("year") - F.col("_year")
    both_infinite = F.least("value", "_value") == float("inf")
    return before.where(F.col("_year").isNotNull() & ~both_infinite).select(
        *SERIES, "year", "country", "continent", "value", spanned.alias("years_spanned"),
        round2(growth).alias("growth_pct"), round2(growth / spanned).alias("annual_growth_pct"),
    )


def _trends(history: DataFrame, until: int, least: int) -> DataFrame:
    """Per series with ``least`` values up to ``until``: its last value and year, and two growths.

    own is the series' mean growth a year in logarithms, usual the median of its indicator's.
    """
    # Plain numbers are aggregated by hashing; structs would make every task sort all rows it reads.
    series = history.where(F.col("year") <= until).groupBy(*SERIES).agg(
        F.count("*").alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"), F.max_by("value", "year").alias("last_value"),
    ).where(F.col("n") >= least)
    years = F.greatest(F.col("last_year") - F.col("first_year"), F.lit(1))
    series = series.select(
        *SERIES, "last_year", F.log("last_value").alias("last_log"),
        ((F.log("last_value") - F.log("first_value")) / years).alias("own"),
    )
    usual = series.groupBy(F.col("indicator_code").alias("_indicator")).agg(F.percentile_approx("own", 0.5).alias("usual"))
    return series.join(usual, F.col("indicator_code").eqNullSafe(F.col("_indicator"))).drop("_indicator")


def _expected(year: Column, own_share: Column) -> Column:
    growth = own_share * F.col("own") + (1 - own_share) * F.col("usual")
    logarithm = F.col("last_log") + growth * (year - F.col("last_year"))
    return F.exp(F.greatest(F.least(logarithm, F.lit(700.0)), F.lit(-700.0)))


def fitted_own_share(history: DataFrame, until: int, ahead: int, least: int) -> float:
    """The share of a series' own growth that would have forecast the ``ahead`` years up to ``until`` best."""
    known = history.where(F.col("year").between(until - ahead + 1, until)).select(
        *[F.col(c).alias(f"_{c}") for c in (*SERIES, "year", "value")]
    )
    same = (F.col("country_code") == F.col("_country_code")) & F.col("indicator_code").eqNullSafe(F.col("_indicator_code"))
    tested = _trends(history, until - ahead, least).join(known, same).withColumn(
        "share", F.explode(F.array(*map(F.lit, OWN_SHARES)))
    )
    error = F.abs(_expected(F.col("_year"), F.col("share")) / F.col("_value") - 1)
    best = tested.groupBy("share").agg(F.percentile_approx(error, 0.5).alias("error")).orderBy("error", "share").first()
    return best.share if best else 1.0


def forecast_values(latest: DataFrame, until: int = 2019, ahead: int = 5, least: int = 10) -> DataFrame:
    """Forecasts of every series for the ``ahead`` years after ``until``, beside the actual values.

    A series goes on from its last value at a constant growth: its own past growth, drawn towards
    that of its indicator. How far is fitted by forecasting the last known years from those before.
    Nothing after ``until`` enters a forecast. Series with fewer than ``least`` values up to then
    have none; infinite values are left out.
    """
    finite = latest.where(F.col("value") < float("inf"))
    share = fitted_own_share(finite, until, ahead, least)
    coming = range(until + 1, until + ahead + 1)
    # Series meet their actual values while each is one row. Grouping matches missing indicator codes,
    # which a join on equality would lose.
    actual = finite.where(F.col("year").between(until + 1, until + ahead)).select(*SERIES, "year", "value")
    series = _trends(finite, until, least).unionByName(actual, allowMissingColumns=True).groupBy(*SERIES).agg(
        *[F.max(c).alias(c) for c in ("last_year", "last_log", "own", "usual")],
        *[F.max(F.when(F.col("year") == year, F.col("value"))).alias(f"actual_{year}") for year in coming],
    ).where("last_year is not null")
    years = F.array(*[F.struct(F.lit(year).alias("year"), F.col(f"actual_{year}").alias("actual")) for year in coming])
    return series.withColumn("at", F.explode(years)).select(
        *SERIES, "at.year", _expected(F.col("at.year"), F.lit(share)).alias("forecast"), "at.actual"
    )


def indicator_correlation(latest: DataFrame) -> DataFrame:
    """Per pair of indicators, how often they rise and fall together.

    Indicators meet where one entity has a step between the same two observed years in both. An
    entity's steps between two years are at most one for each indicator, so they are gathered and
    paired there: the work is bounded by the number of indicators, not of entities.
    """
    steps = latest.where("indicator_code is not null").withColumns(
        {"_from": F.lag("year").over(_by_year()), "_before": F.lag("value").over(_by_year())}
    ).where("_from is not null")
    way = F.when(F.col("value") > F.col("_before"), 1).when(F.col("value") < F.col("_before"), -1).otherwise(0)
    met = steps.groupBy("country_code", "_from", "year").agg(
        F.sort_array(F.collect_list(F.struct(F.col("indicator_code").alias("i"), way.alias("way")))).alias("all")
    ).where(F.size("all") > 1)
    first = met.select("all", F.posexplode("all").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("b"))
    product = F.col("a.way") * F.col("b.way")
    counts = pairs.groupBy(F.col("a.i").alias("indicator_a"), F.col("b.i").alias("indicator_b")).agg(
        F.count("*").alias("steps"), F.count_if(product > 0).alias("together"), F.count_if(product < 0).alias("opposite")
    )
    return counts.withColumn("agreement", F.col("together") / F.col("steps"))
