"""Numeric expressions: the cell number rule, pandas-compatible rounding, cell classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearpanel.functions.text import strip

# A cell is a number when, after stripping white space, it is an optional sign, then
# digits with an optional point and fraction or a point and digits, then an optional
# exponent; or inf / infinity in any case. Anything else ("1,000", "..", "1d", "0x1p3",
# "NaN") is not a number. Java's \d is ASCII-only here.
NUMBER_PATTERN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$"

# The four classes a year cell falls into.
VALID, MISSING, NONPOSITIVE, JUNK = "valid", "missing", "nonpositive", "junk"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """The cell's number as a double, or null when it breaks the number rule.

    ``try_cast`` alone would accept Java float suffixes and hex floats, so the rule is
    checked first. Zero and negative numbers are returned, not removed. Most cells are bare
    numbers: only the others are stripped, which takes longer than all the rest.
    """
    bare, stripped = (F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double")) for s in (_c(c), strip(_c(c))))
    return F.coalesce(bare, stripped)


def is_valid_value(v: Column | str) -> Column:
    """True for a present, non-NaN value above zero (+infinity included)."""
    v = _c(v)
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def round2(x: Column | str) -> Column:
    """Round to two decimals like NumPy: scale by 100, round half to even, scale back.

    ``rint`` is Java's half-even rounding on the exact binary value; ``+ 0.0`` turns a
    negative zero into zero. Spark's ``round`` (half up) and ``bround`` (half even on
    the decimal value) both differ from NumPy on some inputs.
    """
    return F.rint(_c(x) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def cell_class(c: Column | str) -> Column:
    """Classify a raw year cell as valid, missing, nonpositive or junk.

    missing: null, empty or white space only, or ".." after stripping.
    valid / nonpositive: satisfies the number rule with a value above / at most zero.
    junk: everything else.
    """
    s = strip(_c(c))
    v = parse_number(c)
    return (
        F.when(v > 0, F.lit(VALID))
        .when(v <= 0, F.lit(NONPOSITIVE))
        .when(s.isNull() | s.isin("", ".."), F.lit(MISSING))
        .otherwise(F.lit(JUNK))
    )
