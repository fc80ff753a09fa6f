"""Report operators: the data work behind the printed and charted report sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import bar_length, usd_label


def latest_growth(growth: DataFrame) -> DataFrame:
    """Each country's most recent growth row, highest growth first, with a direction.

    The latest row has the greatest year; among those the greatest value, then the
    greatest growth. ``direction`` is ``up`` when growth is at least 0, else ``down``.
    """
    latest = growth.groupBy("country").agg(
        F.max(F.struct("year", "value", "growth_pct")).alias("_r")
    )
    return latest.select(
        "country",
        F.col("_r.year").alias("year"),
        F.col("_r.value").alias("value"),
        F.col("_r.growth_pct").alias("growth_pct"),
        F.when(F.col("_r.growth_pct") >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    ).orderBy(F.desc("growth_pct"), "country")


def top_latest_growth(latest: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` latest-growth rows by signed growth (not absolute), then country."""
    return latest.orderBy(F.desc("growth_pct"), F.asc("country")).limit(n)


def scale_to_peak(
    df: DataFrame, measure: str, width: int, denominator: Column | float | None = None
) -> DataFrame:
    """Add ``scaled = floor(measure / denominator * width)``.

    By default the denominator is the largest value of ``measure`` in ``df``, taken by
    an unpartitioned window: use it on aggregated results (a few rows), not on a panel.
    """
    if denominator is None:
        denom = F.max(measure).over(Window.partitionBy())
    elif isinstance(denominator, (int, float)):
        denom = F.lit(float(denominator))
    else:
        denom = denominator
    return df.withColumn("scaled", bar_length(measure, denom, width))


def scale_trend_to_peak(trend: DataFrame, width: int = 30) -> DataFrame:
    """Yearly totals as bar lengths up to ``width`` against the largest total."""
    return scale_to_peak(trend, "total_gdp", width).orderBy("year")


def scale_contribution(contribution: DataFrame, width: int = 40) -> DataFrame:
    """Rounded percent shares as bar lengths up to ``width`` against 100."""
    return scale_to_peak(contribution, "contribution_pct", width, 100.0).orderBy(
        F.desc("contribution_pct"), "continent"
    )


def with_usd_label(df: DataFrame, measure: str, label: str = "label") -> DataFrame:
    """Add a compact dollar label of ``measure`` to every row."""
    return df.withColumn(label, usd_label(measure))
