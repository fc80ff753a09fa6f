"""Approximate summaries: sketches that merge map-side and never sort a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_countries(panel: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct countries and exact row count per continent (Global included)."""
    return (
        panel.where(F.col("continent").isNotNull())
        .groupBy("continent")
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.approx_count_distinct("country", rsd).cast("double").alias("countries_estimate"),
        )
    )


def approx_median_by_continent_year(
    panel: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate median value per (continent, year) with the exact row count."""
    return (
        panel.where(F.col("continent").isNotNull())
        .groupBy("continent", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_value"),
        )
    )


def approx_growth_percentiles(growth: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of growth per continent."""
    q = F.percentile_approx("growth_pct", [0.1, 0.5, 0.9], accuracy)
    return (
        growth.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "continent",
            "rows",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )
