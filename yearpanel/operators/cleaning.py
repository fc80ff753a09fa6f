"""Cleaning: wide records with one text cell per year become the long panel.

The steps can be used one by one or chained by :func:`clean_wide_rows`. Every step is
a narrow transformation (no shuffle): stripping and parsing are built-in column
expressions and the unpivot is a single ``Expand``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions import is_valid_value, parse_number, strip

# Our column names for the five id columns of a wide upload, keyed by the source header.
SOURCE_ID_NAMES = {
    "Country Name": "country",
    "Country Code": "country_code",
    "Indicator Name": "indicator_name",
    "Indicator Code": "indicator_code",
    "Continent": "continent",
}
ID_COLUMNS = tuple(SOURCE_ID_NAMES.values())
# Labels that cleaning strips; the indicator columns are copied unchanged.
STRIPPED_LABELS = ("country", "country_code", "continent")

PANEL_COLUMNS = (*ID_COLUMNS, "year", "value")

_YEAR_NAME = re.compile(r"^y?([0-9]+)$")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names; a later duplicate is dropped."""
    seen: set[str] = set()
    cols = []
    for i, name in enumerate(df.columns):
        clean = name.strip()
        if clean in seen:
            continue
        seen.add(clean)
        cols.append(F.col(f"`{name}`").alias(clean) if name != clean else df[i])
    return df.select(*cols)


def year_columns(df: DataFrame, years: Iterable[int] | None = None) -> list[tuple[str, int]]:
    """Year columns as (name, year): names of digits only, or ``y`` then digits.

    With ``years``, only those years are returned, so the scan reads no other column.
    """
    wanted = None if years is None else {int(y) for y in years}
    out = []
    for name in df.columns:
        m = _YEAR_NAME.match(name)
        if m and (wanted is None or int(m.group(1)) in wanted):
            out.append((name, int(m.group(1))))
    return out


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` naming the first of ``names`` that ``df`` lacks."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ValueError(f"missing required column: {name}")


def _require_years(df: DataFrame) -> None:
    if not year_columns(df):
        raise ValueError("missing required column: no year column (digits or y<digits>)")


def trim_labels(df: DataFrame, labels: Sequence[str] = STRIPPED_LABELS) -> DataFrame:
    """Strip surrounding Unicode white space from the label columns; null stays null."""
    return df.withColumns({c: strip(c) for c in labels if c in df.columns})


def unpivot_years(
    df: DataFrame,
    carry: Sequence[str] = (),
    years: Iterable[int] | None = None,
    cell: str = "cell",
) -> DataFrame:
    """One row per record and year column, null cells included.

    Output: ``carry``, the five id columns, ``year`` (int) and the raw ``cell`` text.
    Columns that are neither carried, id nor year are dropped.
    """
    require_columns(df, ID_COLUMNS)
    _require_years(df)
    ycols = year_columns(df, years)
    ids = [*carry, *ID_COLUMNS]
    df = df.select(*ids, *[F.col(f"`{name}`") for name, _ in ycols])
    if not ycols:
        empty = df.select(*ids, F.lit(None).cast("int").alias("year"),
                          F.lit(None).cast("string").alias(cell))
        return empty.where(F.lit(False))
    long = df.select(
        *ids, *[F.col(f"`{name}`").cast("string").alias(str(y)) for name, y in ycols]
    ).unpivot(ids, [str(y) for _, y in ycols], "year", cell)
    return long.withColumn("year", F.col("year").cast("int"))


def even_parts(wide: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The wide records, with their id and year columns and ``carry``, dealt into parts of limited size.

    A record becomes up to one row per year. Where these are sorted or hashed next, a task's memory
    follows the records it reads; large files would give it too many.
    """
    ids = dict.fromkeys([*carry, *ID_COLUMNS])
    return wide.select(*ids, *[F.col(f"`{name}`") for name, _ in year_columns(wide)]).hint("rebalance")


def coerce_numeric(cells: DataFrame, cell: str = "cell", value: str = "value") -> DataFrame:
    """Keep non-null cells and add their number; unparsable text gives a null value."""
    return cells.where(F.col(cell).isNotNull()).withColumn(value, parse_number(cell))


def drop_invalid_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep rows whose value is present, not NaN and above zero (+infinity kept)."""
    return df.where(is_valid_value(value))


def cells_to_panel(cells: DataFrame, cell: str = "cell") -> DataFrame:
    """Parse raw year cells and keep the valid ones: the shared tail of every reader."""
    value = parse_number(cell)
    return cells.where(value > 0).withColumn("value", value).drop(cell)


def clean_wide_rows(
    wide: DataFrame,
    carry: Sequence[str] = ("file_id", "row_no"),
    years: Iterable[int] | None = None,
    indicator: str | None = None,
) -> DataFrame:
    """Wide records to the long panel: one row per record and year with a valid value.

    A cell is valid when it satisfies the number rule and is above zero. Labels are
    stripped; indicator columns are copied unchanged. Repeated records give repeated
    rows. ``indicator`` keeps one indicator code (a filter that reaches the scan) and
    ``years`` unpivots only those year columns (so the scan prunes the others).
    Raises ``ValueError`` naming a missing id column, or when there is no year column.
    """
    carry = [c for c in carry if c in wide.columns]
    if indicator is not None:
        wide = wide.where(F.col("indicator_code") == F.lit(indicator))
    return records_to_rows(numeric_records(wide, carry, years), carry)


def numeric_records(
    wide: DataFrame, carry: Sequence[str] = (), years: Iterable[int] | None = None
) -> DataFrame:
    """The wide records with stripped labels; each year's column, named ``y`` and the year, holds
    its number above zero or null.
    """
    require_columns(wide, ID_COLUMNS)
    _require_years(wide)
    ids = [*carry, *ID_COLUMNS]
    ycols = year_columns(wide, years)
    labelled = trim_labels(wide.select(*ids, *[F.col(f"`{n}`") for n, _ in ycols]))
    # Every cell is parsed once, below the unpivot.
    parsed = labelled.select(*ids, *[parse_number(F.col(f"`{n}`").cast("string")).alias(f"y{y}") for n, y in ycols])
    return parsed.select(*ids, *[F.when(F.col(f"y{y}") > 0, F.col(f"y{y}")).alias(f"y{y}") for _, y in ycols])


def records_to_rows(records: DataFrame, carry: Sequence[str] = (), value: str = "value") -> DataFrame:
    """One row per record and year whose column is not null."""
    ids = [*carry, *ID_COLUMNS]
    ycols = year_columns(records)
    if not ycols:
        return records.select(*ids, F.lit(None).cast("int").alias("year"),
                              F.lit(None).cast("double").alias(value)).where(F.lit(False))
    long = records.select(*ids, *[F.col(n).alias(str(y)) for n, y in ycols]).unpivot(
        ids, [str(y) for _, y in ycols], "year", value)
    return long.where(F.col(value).isNotNull()).select(*ids, F.col("year").cast("int").alias("year"), value)
