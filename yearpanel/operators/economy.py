"""Relations between indicators, and what moves a continent's growth. Both read the merged panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUT = "EOP.CUR.USD"
#: The other indicators that the ratios need, by their role.
RELATED = {
    "people": "POP.TOT.NUM", "exports": "EXP.GNS.USD", "imports": "IMP.GNS.USD", "investment": "INV.GFC.USD",
    "spending": "GOV.CUR.USD", "debt": "DBT.EXT.USD",
}


def _finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def economy_ratios(latest: DataFrame) -> DataFrame:
    """Per entity and year with an output value: output per person, and shares of output in percent.

    A ratio is null where an indicator it needs has no value in that year.
    """
    def of(code: str, column: Column) -> Column:
        return F.max(F.when(F.col("indicator_code") == code, column))

    wide = (
        latest.where(F.col("indicator_code").isin(OUTPUT, *RELATED.values()) & _finite(F.col("value")))
        .groupBy("country_code", "year")
        .agg(
            of(OUTPUT, F.struct("value", "country", "continent")).alias("own"),
            *[of(code, F.col("value")).alias(role) for role, code in RELATED.items()],
        )
        .where("own is not null")
    )
    output = F.col("own.value")

    def percent(amount: Column) -> Column:
        return amount / output * F.lit(100.0)

    return wide.select(
        "country_code", "year", "own.country", "own.continent", output.alias("output"),
        (output / F.col("people")).alias("output_per_person"),
        percent(F.col("exports") - F.col("imports")).alias("trade_balance_pct"),
        percent(F.col("investment")).alias("investment_pct"),
        percent(F.col("spending")).alias("public_spending_pct"),
        percent(F.col("debt")).alias("external_debt_pct"),
    )


def growth_drivers(latest: DataFrame, indicator: str = OUTPUT) -> DataFrame:
    """Percentage points that each entity adds to its continent's growth over the year before.

    Entities that report in one of the two years only are marked as entered or left. Each value is
    dealt to its own year and to the next, so one grouping brings both years together.
    """
    rows = latest.where(
        (F.col("indicator_code") == indicator) & _finite(F.col("value")) & (F.col("continent") != "Global")
    ).select("continent", "year", "country_code", F.struct("value", "country").alias("entry"))
    nothing = F.lit(None).cast(rows.schema["entry"].dataType)
    both = rows.select("continent", "year", "country_code", F.col("entry").alias("now"), nothing.alias("before")).union(
        rows.select("continent", F.col("year") + 1, "country_code", nothing, "entry")
    ).groupBy("continent", "year", "country_code").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    totals = both.groupBy("continent", "year").agg(
        F.sum("before.value").alias("total"), F.count("now").alias("reporting")
    ).where("total is not null and reporting > 0")
    change = F.coalesce("now.value", F.lit(0.0)) - F.coalesce("before.value", F.lit(0.0))
    return both.join(totals, ["continent", "year"]).select(
        "continent", "year", "country_code",
        F.when(F.col("now").isNull(), F.col("before.country")).otherwise(F.col("now.country")).alias("country"),
        F.when(F.col("now").isNull(), "left").when(F.col("before").isNull(), "entered").otherwise("both").alias("status"),
        F.col("before.value").alias("value_before"), F.col("now.value").alias("value"),
        (change / F.col("total") * F.lit(100.0)).alias("points"),
    )
