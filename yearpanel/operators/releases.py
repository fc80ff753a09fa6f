"""Releases: merging revised uploads, revision sizes and manifest checks.

The same entity, indicator and year recur across uploads with revised values. The
upload manifest (``source_files``) says when each upload was published and received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import round2
from yearpanel.operators.cleaning import (
    clean_wide_rows,
    even_parts,
    numeric_records,
    records_to_rows,
    year_columns,
)

PANEL_KEY = ("country_code", "indicator_code", "year")
# Newest release first: later publication, then larger upload id, then later record.
_RELEASE_ORDER = ("published_at", "file_id", "row_no")


def _released(wide: DataFrame, files: DataFrame, of_upload: tuple[str, ...]) -> DataFrame:
    return wide.where(F.col("country_code").isNotNull()).join(files.select("file_id", *of_upload), "file_id")


def released_rows(
    wide: DataFrame, files: DataFrame, of_upload: tuple[str, ...] = ("published_at",),
    indicator: str | None = None,
) -> DataFrame:
    """Panel rows with a code whose upload is in the manifest, with its columns ``of_upload``.

    The wide records meet the manifest before their years are unpivoted, while there is one
    row for each. Adaptive execution broadcasts the manifest when it is small.
    """
    released = _released(wide, files, of_upload)
    if indicator is not None:
        released = released.where(F.col("indicator_code") == F.lit(indicator))
    carry = ("file_id", "row_no", *of_upload)
    return clean_wide_rows(even_parts(released, carry), carry=carry)


def _newest(columns: tuple[str, ...]) -> Column:
    return F.max(F.struct(*_RELEASE_ORDER, *columns))


def merge_latest(rows: DataFrame) -> DataFrame:
    """Per (country_code, indicator_code, year), the row of the newest release.

    ``rows`` needs the panel key, ``published_at``, ``file_id``, ``row_no``, ``value``,
    ``country`` and ``continent``. A max of a struct is a partial aggregate, so every
    map task keeps one candidate per key; copies of one record are identical and
    collapse. The merge is commutative and idempotent, so it also serves as the upsert
    of a stored panel with new rows.
    """
    newest = rows.groupBy(*PANEL_KEY).agg(
        _newest(("value", "country", "continent")).alias("_n")
    )
    return newest.select(
        *PANEL_KEY,
        F.col("_n.value").alias("value"),
        F.col("_n.country").alias("country"),
        F.col("_n.continent").alias("continent"),
        F.col("_n.file_id").alias("file_id"),
        F.col("_n.published_at").alias("published_at"),
        F.col("_n.row_no").alias("row_no"),
    )


def released_records(wide: DataFrame, files: DataFrame, of_upload: tuple[str, ...] = ("published_at",)) -> DataFrame:
    """The released records as numbers, each still one row for all its years (columns ``y<year>``)."""
    return numeric_records(_released(wide, files, of_upload), ("file_id", "row_no", *of_upload))


def newest_values(records: DataFrame, by: tuple[str, ...] = PANEL_KEY[:2]) -> dict[str, Column]:
    """Per year column, a record's value if no newer record of its group ``by`` has one, else null.

    So releases are compared before their years are unpivoted: a task sorts one row per record, not
    one per record and year. Of several copies of a record, one keeps the values.
    """
    newer = Window.partitionBy(*by).orderBy(*[F.desc(c) for c in _RELEASE_ORDER]).rowsBetween(
        Window.unboundedPreceding, -1)
    return {name: F.when(F.count(name).over(newer) == 0, F.col(name)) for name, _ in year_columns(records)}


def latest_rows(wide: DataFrame, files: DataFrame) -> DataFrame:
    """What :func:`merge_latest` gives for all released rows."""
    records = released_records(wide, files)
    carry = ("file_id", "row_no", "published_at")
    return records_to_rows(records.withColumns(newest_values(records)), carry).select(
        *PANEL_KEY, "value", "country", "continent", "file_id", "published_at", "row_no")


def latest_release_panel(wide: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (code, indicator, year): the value of the latest published release."""
    return latest_rows(wide, files).drop("row_no")


def revision_changes(wide: DataFrame, files: DataFrame) -> DataFrame:
    """Per key reported by two or more uploads: first and latest value and the change."""
    rows = released_rows(wide, files)
    per_key = rows.groupBy(*PANEL_KEY).agg(
        F.countDistinct("file_id").alias("releases"),
        F.min(F.struct(*_RELEASE_ORDER, "value")).getField("value").alias("first_value"),
        _newest(("value",)).getField("value").alias("latest_value"),
    )
    change = (F.col("latest_value") - F.col("first_value")) / F.col("first_value") * F.lit(100.0)
    return per_key.where(F.col("releases") >= 2).select(
        *PANEL_KEY, "releases", "first_value", "latest_value", round2(change).alias("change_pct")
    )


def global_aggregate_check(latest: DataFrame, world_code: str = "ZZW") -> DataFrame:
    """Published World value against the sum of its reporting members, per indicator-year.

    Members are rows whose continent is neither ``Global`` nor null. One grouped pass.
    """
    member = F.col("continent").isNotNull() & (F.col("continent") != F.lit("Global"))
    g = latest.groupBy("indicator_code", "year").agg(
        F.max(F.when(F.col("country_code") == F.lit(world_code), F.col("value"))).alias("world_value"),
        F.sum(F.when(member, F.col("value"))).alias("_sum"),
        F.count_if(member).alias("members"),
    )
    has_members = F.col("members") > 0
    return g.where(F.col("world_value").isNotNull()).select(
        "indicator_code",
        "year",
        "world_value",
        F.when(has_members, F.col("_sum")).alias("members_sum"),
        "members",
        F.when(has_members, F.col("_sum") / F.col("world_value")).alias("ratio"),
    )


def file_manifest_check(
    files: DataFrame, wide: DataFrame, lines: DataFrame, json_validation: DataFrame
) -> DataFrame:
    """Reconcile the manifest with the landed data.

    ``actual_rows`` is the number of distinct records in ``wide_rows``, else the
    non-empty data lines of the CSV upload, else the record count of an accepted JSON
    document. Each source is reduced to one row per upload before they meet, and they
    meet by a union and one grouped pass instead of outer joins.
    """
    null_long = F.lit(None).cast("long")
    null_int = F.lit(None).cast("int")

    def part(df: DataFrame, manifest: Column, declared: Column, w: Column, c: Column,
             j: Column, data: Column) -> DataFrame:
        return df.select(
            "file_id", manifest.alias("m"), declared.alias("declared_rows"),
            w.alias("w"), c.alias("c"), j.alias("j"), data.alias("d"),
        )

    parts = [
        part(files, F.lit(True), F.col("declared_rows"), null_long, null_long, null_long,
             F.lit(False)),
        part(wide.groupBy("file_id").agg(F.countDistinct("row_no").alias("n")), F.lit(False),
             null_int, F.col("n"), null_long, null_long, F.lit(True)),
        part(lines.groupBy("file_id").agg(
                F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("n")),
             F.lit(False), null_int, null_long, F.col("n"), null_long, F.lit(True)),
        part(json_validation, F.lit(False), null_int, null_long, null_long,
             F.when(F.col("accepted"), F.col("records").cast("long")), F.lit(True)),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    g = union.groupBy("file_id").agg(
        F.max("m").alias("m"), F.max("declared_rows").alias("declared_rows"),
        F.max("w").alias("w"), F.max("c").alias("c"), F.max("j").alias("j"),
        F.max("d").alias("d"),
    )
    actual = F.coalesce("w", "c", "j")
    status = (
        F.when(~F.col("m"), F.lit("not_in_manifest"))
        .when(~F.col("d"), F.lit("no_data"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return g.withColumn("actual_rows", actual).select(
        "file_id", "declared_rows", "actual_rows", status.alias("status")
    )


def late_file_arrivals(files: DataFrame) -> DataFrame:
    """Uploads that arrived after a newer release of the same source had arrived.

    ``overtaken`` counts uploads ``v`` of the same source with ``v`` published after
    ``u`` and received before ``u``. Then the periods between publication and receipt of the two
    overlap, whichever comes first in either. Each upload is spread over the days of its period
    and joined on (source, day), counting a pair on its first common day: the work grows with the
    uploads inside delay windows, never with all pairs of a source. An upload received after its
    publication can only be overtaking on its day of publication.
    """
    published, received = F.to_date("published_at"), F.to_date("received_at")
    start = F.least(published, received)
    u = files.select(
        "file_id", "source_name", "published_at", "received_at", start.alias("start"),
        F.explode(F.sequence(start, F.greatest(published, received))).alias("day"),
    )
    v = files.select(
        "source_name", start.alias("v_start"), published.alias("v_end"),
        F.col("published_at").alias("v_pub"), F.col("received_at").alias("v_rec"),
    ).withColumn("v_start", F.when(F.col("v_rec") < F.col("v_pub"), F.col("v_start")).otherwise(F.col("v_end")))
    v = v.withColumn("day", F.explode(F.sequence("v_start", "v_end")))
    hits = u.join(v, ["source_name", "day"]).where(
        (F.col("day") == F.greatest("start", "v_start"))
        & (F.col("v_pub") > F.col("published_at")) & (F.col("v_rec") < F.col("received_at"))
    )
    counts = hits.groupBy("file_id", "source_name", "published_at", "received_at").agg(
        F.count(F.lit(1)).alias("overtaken")
    )
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("published_at")) / F.lit(1_000_000)
    ).cast("long")
    return counts.select(
        "file_id", "source_name", "published_at", "received_at", "overtaken",
        delay.alias("delay_seconds"),
    )
