"""Per-entity series steps that stay balanced when one entity or one row dominates.

Both helpers first collapse exact copies with a grouped count (a map-side partial
aggregate), so a record landed many times costs one row, and then run their windows
over small groups: values of about one size inside a year, and per entity one row for
each year or for each such range of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_range(value: str | Column) -> Column:
    """Number of the range, about 0.1% wide, that a value lies in; larger values, larger number.

    Sorting by range and then by value is sorting by value, so a group too large to sort
    in one task can be sorted range by range.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * F.lit(1000.0))


def step_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row's predecessor in its series ordered by (year, value).

    ``df`` holds ``keys``, ``year`` and ``value``. The result has one row per input row
    except the first of each series, with ``prev_value`` and ``prev_year``: the value
    and year of the row just before it. Copies of one (year, value) follow each other,
    so all but the first copy have themselves as predecessor. A gap in years is
    bridged, not annualised.
    """
    keys = list(keys)
    tuples = df.groupBy(*keys, "year", "value").agg(F.count(F.lit(1)).alias("_copies"))
    tuples = tuples.withColumn("_near", value_range("value"))
    together = Window.partitionBy(*keys, "year", "_near")
    rows = tuples.select(
        "*",
        (F.row_number().over(together.orderBy("value")) == 1).alias("_opens"),
        F.lag("value").over(together.orderBy("value")).alias("_before"),
        F.max("value").over(together).alias("_top"),
    )
    # The rows that open a range form one series per entity; all others stay with their range.
    others = F.when(~F.col("_opens"), F.struct("year", "_near"))
    openers = Window.partitionBy(*keys, others).orderBy("year", "_near")
    first, opens = F.col("_copy") == 1, F.col("_opens")
    linked = rows.select(
        "*", F.lag("_top").over(openers).alias("_top_before"), F.lag("year").over(openers).alias("_year_before")
    )
    out = linked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        *keys,
        "year",
        "value",
        F.when(first & opens, F.col("_top_before"))
        .when(first, F.col("_before"))
        .otherwise(F.col("value"))
        .alias("prev_value"),
        F.when(first & opens, F.col("_year_before")).otherwise(F.col("year")).alias("prev_year"),
    )
    return out.where(F.col("prev_year").isNotNull())


def decline_streaks(df: DataFrame, keys: Sequence[str], group: str | None = None) -> DataFrame:
    """Length of each series' current run of strict declines, newest first.

    Rows are ordered by year descending, then value descending; the streak counts the
    leading rows each strictly below the row that follows. Two rows of one year never
    decline (the later one is not below), so only years with exactly one row can
    extend a streak and each is compared with the largest value of the next older
    year. Output per series: ``streak``, ``last_year``, ``last_value`` (the largest
    value of the newest year), ``rows`` and, when ``group`` is given, the group label
    of the newest row that has one.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("value").alias("_year_max")]
    if group:
        aggs.append(
            F.max(F.when(F.col(group).isNotNull(), F.struct("value", group))).alias("_g")
        )
    years = df.groupBy(*keys, "year").agg(*aggs)
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("year"))
    years = years.withColumn("_j", F.row_number().over(newest_first)).withColumn(
        "_older", F.lead("_year_max").over(newest_first)
    )
    declining = (F.col("_n") == 1) & (F.col("_year_max") < F.col("_older"))
    out_aggs = [
        (F.min(F.when(~F.coalesce(declining, F.lit(False)), F.col("_j"))) - 1)
        .cast("int")
        .alias("streak"),
        F.max("year").alias("last_year"),
        F.max_by("_year_max", "year").alias("last_value"),
        F.sum("_n").alias("rows"),
    ]
    if group:
        out_aggs.append(
            F.max(F.when(F.col("_g").isNotNull(), F.struct("year", "_g")))
            .getField("_g")
            .getField(group)
            .alias(group)
        )
    return years.groupBy(*keys).agg(*out_aggs)
