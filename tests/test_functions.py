"""Scalar expressions: rounding, labels, the number rule and white-space stripping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yearpanel.functions import cell_class, parse_number, round2, strip, usd_label


def one_column(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round2_is_numpy_half_even_on_the_binary_value(spark):
    assert one_column(spark, [0.125, 1.015, 8.345, -0.001], round2) == [0.12, 1.01, 8.35, 0.0]


def test_round2_never_returns_negative_zero(spark):
    (value,) = one_column(spark, [-0.001], round2)
    assert str(value) == "0.0"


@pytest.mark.parametrize("value, label", [
    (1e12, "$1.00T"), (17152234637, "$17.15B"), (-1.5e9, "$-1.50B"),
    (999999999, "$1000.00M"), (1125000, "$1.12M"), (999999.5, "$1,000,000"),
    (1234.5, "$1,234"), (0, "$0"),
])
def test_usd_label(spark, value, label):
    assert one_column(spark, [float(value)], usd_label) == [label]


def test_cells_kept_and_dropped(spark):
    kept = ["12", " 12 ", "1e3", "+5", ".5", "7.", "inf", "Infinity"]
    dropped = ["1,000", "..", "N/A", "NaN", "1d", "0x1p3", "0", "-5", "", "-", "x", "1e"]
    values = one_column(spark, kept + dropped, parse_number, "string")
    assert all(v is not None and v > 0 for v in values[: len(kept)])
    assert all(v is None or v <= 0 for v in values[len(kept):])


def test_bare_numbers_are_read_before_anything_is_stripped(spark):
    # Made-up cells: what follows or surrounds a number may be a line end or a wide space.
    cells = ["12\n", "12\r\n", "12\u0085", "\u200312\u2029", "12 d", "12\n3", " inf\n"]
    assert one_column(spark, cells, parse_number, "string") == [12.0, 12.0, 12.0, 12.0, None, None, float("inf")]
    plan = str(parse_number("x")).lower()
    assert 0 < plan.index("rlike") < plan.index("trim")


def test_cell_classes(spark):
    cells = [None, "", "  ", "..", " .. ", "12", "0", "-3", "-inf", "NaN", "1,000", "1d"]
    got = one_column(spark, cells, cell_class, "string")
    assert got == ["missing"] * 5 + ["valid", "nonpositive", "nonpositive", "nonpositive",
                                     "junk", "junk", "junk"]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    # Made-up labels padded with tab, no-break, em, ideographic and separator spaces.
    texts = ["\t\u00a0Gamma, Rep.\u2003", "\u3000\u2028a  b\u0085\x1f", "\u00a0 \t", None]
    assert one_column(spark, texts, strip, "string") == ["Gamma, Rep.", "a  b", "", None]
