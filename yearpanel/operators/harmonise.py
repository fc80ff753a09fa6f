"""Repair of labels: missing entity codes, and one name and continent per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.operators.analyses import GLOBAL
from yearpanel.operators.cleaning import clean_wide_rows, trim_labels

CONTINENTS = ("Asia", "Africa", "Europe", "Americas", "Oceania", GLOBAL)


def known_continent(name: Column) -> Column:
    """The usual spelling of a continent written in any case; null for anything else."""
    spelling = F.initcap(F.lower(name))
    return F.when(spelling.isin(*CONTINENTS), spelling)


def most_frequent(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Per ``key`` the ``label`` with the largest sum of ``n``, the first by code point on ties.

    Null keys and labels don't count.
    """
    counts = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key, label).agg(F.sum("n").alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(label)))[label].alias(label))


def harmonised_panel(wide: DataFrame) -> DataFrame:
    """The cleaned panel with repaired labels, one row for each row of the panel.

    A missing code is taken from rows of exactly the same name, if those carry a single code. Every
    code then gets the name and the continent that most of its own rows have. Rows that still lack a
    code keep their name and their continent in its usual spelling.

    Labels are counted once over the panel, into one row per combination. They are put right on the
    wide records, before the years of each become rows, so the long panel is never shuffled.
    """
    labels = clean_wide_rows(wide).groupBy(
        "country_code", "country", known_continent(F.col("continent")).alias("continent")
    ).agg(F.count("*").alias("n"))
    codes = labels.where("country_code is not null and country is not null").groupBy(F.col("country").alias("_name")).agg(
        F.min("country_code").alias("_code"), F.max("country_code").alias("_other")
    ).where("_code = _other").drop("_other")
    entities = (
        labels.where("country_code is not null").select(F.col("country_code").alias("_entity")).distinct()
        .join(most_frequent(labels, "country_code", "country").toDF("_entity", "_country"), "_entity", "left")
        .join(most_frequent(labels, "country_code", "continent").toDF("_entity", "_continent"), "_entity", "left")
    )
    records = trim_labels(wide)
    coded = records.join(codes, F.col("country_code").isNull() & (F.col("country") == F.col("_name")), "left").withColumn(
        "country_code", F.coalesce("country_code", "_code")
    )
    repaired = coded.join(entities, F.col("country_code") == F.col("_entity"), "left").withColumns({
        "country": F.when(F.col("country_code").isNull(), F.col("country")).otherwise(F.col("_country")),
        "continent": F.when(F.col("country_code").isNull(), known_continent(F.col("continent"))).otherwise(F.col("_continent")),
    })
    return clean_wide_rows(repaired)
