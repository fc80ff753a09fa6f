"""Column expressions shared by every operator: stripping, the cell number rule, rounding and labels. All are built-in Spark functions."""

from yearpanel.functions.labels import bar_length, usd_label
from yearpanel.functions.numbers import (
    JUNK,
    MISSING,
    NONPOSITIVE,
    NUMBER_PATTERN,
    VALID,
    cell_class,
    is_valid_value,
    parse_number,
    round2,
)
from yearpanel.functions.text import (
    BYTE_ORDER_MARK,
    NA_TOKENS,
    UNICODE_WHITESPACE,
    null_if_na_token,
    strip,
    strip_bom,
)

__all__ = [
    "BYTE_ORDER_MARK",
    "JUNK",
    "MISSING",
    "NA_TOKENS",
    "NONPOSITIVE",
    "NUMBER_PATTERN",
    "UNICODE_WHITESPACE",
    "VALID",
    "bar_length",
    "cell_class",
    "is_valid_value",
    "null_if_na_token",
    "parse_number",
    "round2",
    "strip",
    "strip_bom",
    "usd_label",
]
