"""What each publishing source contributes to the merged panel.

Both operators compare releases while a record is still one row for all its years, and unpivot only
what is current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearpanel.functions import round2
from yearpanel.operators.cleaning import ID_COLUMNS, records_to_rows, year_columns
from yearpanel.operators.releases import PANEL_KEY, newest_values, released_records

_UPLOAD = ("file_id", "source_name")
_SERIES = PANEL_KEY[:2]


def _oldest_first() -> WindowSpec:
    return Window.partitionBy(*_SERIES).orderBy("published_at", "file_id", "row_no")


def _current_rows(records: DataFrame, compare: Callable[[Column], Column]) -> DataFrame:
    """Rows of the merged panel with their upload, and as ``other`` another release of the same key.

    ``compare`` picks it by a window function over the releases: value, file_id and source_name, or
    null for a record without a value.
    """
    years = [name for name, _ in year_columns(records)]
    newest = records.withColumns({f"newest_{name}": value for name, value in newest_values(records).items()})

    def current(name: str) -> Column:
        release = F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("value"), *_UPLOAD))
        value = F.col(f"newest_{name}")
        return F.when(value.isNotNull(), F.struct(value.alias("value"), compare(release).alias("other")))

    rows = newest.select(*_UPLOAD, *ID_COLUMNS, *[current(name).alias(name) for name in years])
    return records_to_rows(rows, _UPLOAD, "current").select(*PANEL_KEY, *_UPLOAD, "current.*")


def source_withdrawals(wide: DataFrame, files: DataFrame) -> DataFrame:
    """Per value of the merged panel, what would replace it if its source withdrew all uploads.

    The fallback is the newest release of any other source; its three columns are null where no
    other source reports the key, so the value would vanish.
    """
    records = released_records(wide, files, ("published_at", "source_name")).repartition(*_SERIES)
    # With one value left for each source, the one before the newest is another source's.
    per_source = records.withColumns(newest_values(records, (*_SERIES, "source_name")))
    before = _oldest_first().rowsBetween(Window.unboundedPreceding, -1)
    rows = _current_rows(per_source, lambda release: F.last(release, ignorenulls=True).over(before))
    return rows.select(
        *PANEL_KEY, "source_name", "value", "file_id", F.col("other.value").alias("fallback_value"),
        F.col("other.source_name").alias("fallback_source"), F.col("other.file_id").alias("fallback_file_id"),
    )


def revision_by_source(wide: DataFrame, files: DataFrame) -> DataFrame:
    """Per source, how many of its current values revise earlier ones, and by how much.

    A revision belongs to the source of the latest value, whoever published the first. Sources
    without current values have a row of zeros. Changes that aren't finite are left out of the
    mean and the maximum.
    """
    records = released_records(wide, files, ("published_at", "source_name"))
    so_far = _oldest_first().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _current_rows(records, lambda release: F.first(release, ignorenulls=True).over(so_far))
    per_key = rows.select(
        (F.col("other.file_id") != F.col("file_id")).alias("reissued"), F.col("other.value").alias("first"),
        F.col("value").alias("last"), F.col("source_name").alias("source"),
    )
    revised = F.col("reissued") & (F.col("last") != F.col("first"))
    change = F.abs(round2((F.col("last") - F.col("first")) / F.col("first") * F.lit(100.0)))
    size = F.when(revised & (change < float("inf")), change)
    counts = per_key.groupBy("source").agg(
        F.count("*").alias("current_values"), F.count_if("reissued").alias("reissued"),
        F.count_if(revised).alias("revised"), F.avg(size).alias("mean_change_pct"), F.max(size).alias("max_change_pct"),
    )
    joined = files.select("source_name").distinct().join(counts, F.col("source_name").eqNullSafe(F.col("source")), "left")
    number = {name: F.coalesce(name, F.lit(0)) for name in ("current_values", "reissued", "revised")}
    return joined.select(
        "source_name", *[column.alias(name) for name, column in number.items()],
        (F.col("revised") / F.col("current_values") * F.lit(100.0)).alias("revised_pct"),
        "mean_change_pct", "max_change_pct",
    )
