"""Text expressions: Unicode white-space stripping and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators U+001C-U+001F, space, U+0085, no-break space, the Ogham space mark,
# the typographic spaces U+2000-U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"

# Cell texts that the CSV readers turn into missing values, in every column (exact,
# case-sensitive): the default NA tokens of common CSV readers.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Unlike ``trim``, this also removes tabs, no-break, em and ideographic spaces.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(UNICODE_WHITESPACE))


def null_if_na_token(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly, else the text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*tokens), col)


def strip_bom(c: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 1 << 30)).otherwise(c)
