"""Sinks: tables written to storage and read back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv", "json")
#: Keeps nulls, empty text, line breaks, quotes and outer spaces apart in CSV files.
CSV_OPTIONS = {
    "header": True, "nullValue": "\\N", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    gather: bool = True,
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it by default) and return the stored table.

    The returned DataFrame reads the written files with the same schema, so an empty
    result still carries its columns. Partitioned writes first rebalance rows by the
    partition columns (adaptive execution splits a partition value that is too large and
    merges small ones), so each folder gets few files instead of one per task. Without
    ``gather`` every task writes its own file to each folder, and no row is moved.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=True)
    return reader.load(path).select(*[f"`{c}`" for c in df.columns])


def write_results(
    results: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet", mode: str = "overwrite"
) -> dict[str, DataFrame]:
    """Write every result as ``<out_dir>/<key>`` in ``fmt``, by default replacing older output.

    Empty results are written too (with their schema), so no stale table survives.
    Returns the tables read back, by key.
    """
    base = out_dir.rstrip("/")
    return {key: write_table(df, f"{base}/{key}", fmt, mode=mode) for key, df in results.items()}


def write_grouped(results: Mapping[str, DataFrame], path: str, group: str) -> DataFrame:
    """Write the results of all groups in one pass: ``<path>/folder=<group>/analysis=<key>``.

    Every group has one folder with its results. The value of ``group`` is also a column of the
    files, because a folder's name can't tell an empty text from null. Returns the stored table;
    columns that an analysis lacks are null in it.
    """
    rows = None
    for key, df in results.items():
        part = df.withColumns({"folder": F.concat(F.lit("="), F.col(group).cast("string")), "analysis": F.lit(key)})
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return write_table(rows, path, partition_by=["folder", "analysis"], mode="errorifexists")
