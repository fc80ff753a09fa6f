"""Display expressions for report sections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usd_label(x: Column | str) -> Column:
    """Compact dollar label.

    By absolute value: at least 1e12 gives ``$<v/1e12 with 2 decimals>T``, at least 1e9
    ``...B``, at least 1e6 ``...M`` (no thousands separators); anything smaller is whole
    dollars with separators. A minus sign follows the ``$``. ``format_number`` rounds
    half to even on the exact binary value, like Python's ``format``.
    """
    v = F.col(x) if isinstance(x, str) else x
    a = F.abs(v)

    def scaled(div: float, suffix: str) -> Column:
        return F.concat(
            F.lit("$"), F.regexp_replace(F.format_number(v / F.lit(div), 2), ",", ""), F.lit(suffix)
        )

    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(a >= 1e12, scaled(1e12, "T"))
        .when(a >= 1e9, scaled(1e9, "B"))
        .when(a >= 1e6, scaled(1e6, "M"))
        .otherwise(F.concat(F.lit("$"), F.format_number(v, 0)))
    )


def bar_length(x: Column | str, denominator: Column, width: int) -> Column:
    """``floor(x / denominator * width)`` as an int: the length of a text bar."""
    v = F.col(x) if isinstance(x, str) else x
    return F.floor(v / denominator * F.lit(float(width))).cast("int")
