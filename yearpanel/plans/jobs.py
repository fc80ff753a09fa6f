"""Ready-to-run jobs over a folder of Parquet tables.

Every job takes ``(spark, folder)``: the folder holds ``wide_rows.parquet`` and the
other landed tables. Jobs that write tables put them in a fresh run folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import analyses as A
from yearpanel.operators import approx as X
from yearpanel.operators import cleaning as C
from yearpanel.operators import economy as E
from yearpanel.operators import forecast as FC
from yearpanel.operators import grouped as G
from yearpanel.operators import harmonise as H
from yearpanel.operators import history as HIST
from yearpanel.operators import long_series as LS
from yearpanel.operators import provenance as P
from yearpanel.operators import quality as Q
from yearpanel.operators import releases as REL
from yearpanel.operators import report as R
from yearpanel.operators import requests as REQ
from yearpanel.operators.params import ReportParams
from yearpanel.plans.report_run import DEFAULT_INDICATOR
from yearpanel.sources import csv_text as CSV
from yearpanel.sources import json_text as JSON
from yearpanel.session import load_table, run_dir
from yearpanel.sources.panel_table import panel_view, read_panel_table, upsert_latest
from yearpanel.sources.sinks import write_table

DEFAULTS = ReportParams()
RANGE_YEARS = range(DEFAULTS.start_year, DEFAULTS.end_year + 1)


def wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "wide_rows")


def indicator_panel(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None,
    indicator: str = DEFAULT_INDICATOR,
) -> DataFrame:
    """The cleaned panel of one indicator, reading only the year columns needed."""
    return C.clean_wide_rows(wide_rows(spark, folder), years=years, indicator=indicator)


# Cleaning steps -------------------------------------------------------------------


def clean_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_wide_rows(wide_rows(spark, folder))


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    return C.unpivot_years(wide_rows(spark, folder), carry=("file_id", "row_no"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    cells = C.unpivot_years(wide_rows(spark, folder), carry=("file_id", "row_no"))
    return C.coerce_numeric(cells.select("file_id", "row_no", "year", "cell"))


def drop_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_invalid_values(coerce_numeric(spark, folder))


def trim_labels(spark: SparkSession, folder: str) -> DataFrame:
    wide = wide_rows(spark, folder)
    return C.trim_labels(wide.select("file_id", "row_no", *C.ID_COLUMNS))


# The eight analyses on the default indicator ----------------------------------------


def top_n(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    return A.top_n(indicator_panel(spark, folder, [p.top_n_year]), p.continent, p.top_n_year, p.n)


def bottom_n(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    panel = indicator_panel(spark, folder, [p.top_n_year])
    return A.bottom_n(panel, p.continent, p.top_n_year, p.n)


def growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    panel = indicator_panel(spark, folder, RANGE_YEARS)
    return A.growth_rate(panel, p.continent, p.start_year, p.end_year)


def avg_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    return A.avg_by_continent(indicator_panel(spark, folder, RANGE_YEARS), p.start_year, p.end_year)


def global_trend(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    return A.global_trend(indicator_panel(spark, folder, RANGE_YEARS), p.start_year, p.end_year)


def fastest_growing(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    panel = indicator_panel(spark, folder, [p.start_year, p.end_year])
    return A.fastest_growing(panel, p.start_year, p.end_year)


def consistent_decline(spark: SparkSession, folder: str) -> DataFrame:
    return A.consistent_decline(indicator_panel(spark, folder), DEFAULTS.decline_years)


def continent_contribution(spark: SparkSession, folder: str) -> DataFrame:
    p = DEFAULTS
    panel = indicator_panel(spark, folder, RANGE_YEARS)
    return A.continent_contribution(panel, p.start_year, p.end_year)


# Report additions ------------------------------------------------------------------


def latest_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_growth(growth_rate(spark, folder))


def top_latest_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_latest_growth(latest_growth(spark, folder), 15)


def scale_trend_to_peak(spark: SparkSession, folder: str) -> DataFrame:
    return R.scale_trend_to_peak(global_trend(spark, folder), 30)


def scale_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.scale_contribution(continent_contribution(spark, folder), 40)


def with_usd_label(spark: SparkSession, folder: str) -> DataFrame:
    return R.with_usd_label(global_trend(spark, folder), "total_gdp").orderBy("year")


def top_n_with_usd_labels(spark: SparkSession, folder: str) -> DataFrame:
    return R.with_usd_label(top_n(spark, folder), "gdp").orderBy("rank")


# Every continent and year at once ---------------------------------------------------


def top_n_every_continent_year(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_n_every_continent_year(indicator_panel(spark, folder), 10)


def bottom_n_every_continent_year(spark: SparkSession, folder: str) -> DataFrame:
    return G.bottom_n_every_continent_year(indicator_panel(spark, folder), 10)


def growth_rate_every_continent(spark: SparkSession, folder: str) -> DataFrame:
    return G.growth_rate_every_continent(indicator_panel(spark, folder))


def continent_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return G.continent_year_totals(indicator_panel(spark, folder))


def contribution_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return G.contribution_by_year(indicator_panel(spark, folder))


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    return G.rank_history(indicator_panel(spark, folder))


def rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    return G.rank_changes(indicator_panel(spark, folder))


def decline_streak_length(spark: SparkSession, folder: str) -> DataFrame:
    return G.decline_streak_length(indicator_panel(spark, folder))


# Data quality ----------------------------------------------------------------------


def cell_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cell_quality_by_file(wide_rows(spark, folder))


def quarantine_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Store every dropped year cell with its reason and return the stored table."""
    cells = Q.quarantine_bad_cells(wide_rows(spark, folder))
    return write_table(cells, f"{run_dir(spark, 'bad_cells')}/quarantine")


def duplicate_country_years(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_country_years(C.clean_wide_rows(C.even_parts(wide_rows(spark, folder), ("file_id",))))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_landings(wide_rows(spark, folder).select("file_id", "row_no"))


def indicator_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.indicator_year_coverage(clean_wide_rows(spark, folder))


def country_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return Q.country_catalog(clean_wide_rows(spark, folder))


# Approximate summaries --------------------------------------------------------------


def approx_distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_countries(indicator_panel(spark, folder))


def approx_median_by_continent_year(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_median_by_continent_year(indicator_panel(spark, folder))


def approx_growth_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_growth_percentiles(growth_rate_every_continent(spark, folder))


# Raw CSV and JSON uploads ------------------------------------------------------------


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "csv_lines")


def json_docs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "json_docs")


def read_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.read_wide_csv(csv_lines(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.normalize_headers(csv_lines(spark, folder))


def csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.csv_header_audit(csv_lines(spark, folder))


def csv_row_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.csv_row_shape_audit(csv_lines(spark, folder))


def read_wide_json(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells of array documents; every other document is stored with a reason."""
    docs = json_docs(spark, folder)
    rejects = JSON.json_doc_validation(docs).where(F.col("shape") != JSON.ARRAY)
    write_table(JSON.with_reason(rejects, "an array of records"),
                f"{run_dir(spark, 'json_arrays')}/rejects")
    return JSON.read_wide_json(docs)


def read_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells of data envelopes; every other document is stored with a reason."""
    docs = json_docs(spark, folder)
    rejects = JSON.json_doc_validation(docs).where(F.col("shape") != JSON.ENVELOPE_SHAPE)
    write_table(JSON.with_reason(rejects, "an object with a data array"),
                f"{run_dir(spark, 'json_envelopes')}/rejects")
    return JSON.read_json_envelope(docs)


def json_doc_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every document and store the rejected ones with their reason."""
    docs = json_docs(spark, folder)
    write_table(JSON.json_rejects(docs), f"{run_dir(spark, 'json_validation')}/rejects")
    return JSON.json_doc_validation(docs)


# Releases and the manifest -----------------------------------------------------------


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "source_files")


def latest_release_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the newest value of every key into a stored panel table and read it back."""
    out = run_dir(spark, "latest_release")
    rows = REL.latest_rows(wide_rows(spark, folder), source_files(spark, folder))
    upsert_latest(spark, f"{out}/panel", rows, f"{out}/stage", merged_updates=True)
    return panel_view(read_panel_table(spark, f"{out}/panel"))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    return REL.revision_changes(wide_rows(spark, folder), source_files(spark, folder))


def global_aggregate_check(spark: SparkSession, folder: str) -> DataFrame:
    latest = REL.latest_release_panel(wide_rows(spark, folder), source_files(spark, folder))
    return REL.global_aggregate_check(latest)


def merged_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel of the latest releases, merged anew and not stored."""
    return REL.latest_release_panel(wide_rows(spark, folder), source_files(spark, folder))


def panel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that was ever current, with the period in which it was."""
    return HIST.panel_history(wide_rows(spark, folder), source_files(spark, folder))


def harmonised_panel(spark: SparkSession, folder: str) -> DataFrame:
    return H.harmonised_panel(wide_rows(spark, folder))


def fill_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return FC.fill_series_gaps(merged_panel(spark, folder))


def growth_rate_annualised(spark: SparkSession, folder: str) -> DataFrame:
    return FC.growth_rate_annualised(merged_panel(spark, folder))


def forecast_values(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for 2020 to 2024; the merged panel is stored, as fitting reads it several times."""
    panel = write_table(merged_panel(spark, folder), f"{run_dir(spark, 'forecast')}/panel")
    return FC.forecast_values(panel)


def indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return FC.indicator_correlation(merged_panel(spark, folder))


def economy_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return E.economy_ratios(merged_panel(spark, folder))


def growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return E.growth_drivers(merged_panel(spark, folder))


def source_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return P.source_withdrawals(wide_rows(spark, folder), source_files(spark, folder))


def revision_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return P.revision_by_source(wide_rows(spark, folder), source_files(spark, folder))


def downturn_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return LS.downturn_episodes(merged_panel(spark, folder))


def spliced_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel at one level. The rows of all uploads are stored, as four steps read them."""
    released = write_table(
        REL.released_rows(wide_rows(spark, folder), source_files(spark, folder)),
        f"{run_dir(spark, 'spliced_panel')}/released",
    )
    return LS.spliced_panel(released)


def file_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    validation = JSON.json_doc_validation(json_docs(spark, folder))
    return REL.file_manifest_check(
        source_files(spark, folder), wide_rows(spark, folder).select("file_id", "row_no"),
        csv_lines(spark, folder), validation,
    )


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return REL.late_file_arrivals(source_files(spark, folder))


# Analyst requests --------------------------------------------------------------------


def resolved_requests(spark: SparkSession, folder: str) -> DataFrame:
    return REQ.resolve_request_params(load_table(spark, folder, "report_requests"))


def resolve_request_params(spark: SparkSession, folder: str) -> DataFrame:
    return resolved_requests(spark, folder)


def validate_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Flag request problems and store the rejected requests in a quarantine table."""
    resolved = resolved_requests(spark, folder)
    write_table(REQ.request_quarantine(resolved), f"{run_dir(spark, 'request_checks')}/quarantine")
    return REQ.validate_report_requests(resolved)


def top_n_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return REQ.top_n_per_request(indicator_panel(spark, folder), resolved_requests(spark, folder))


def decline_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return REQ.decline_per_request(indicator_panel(spark, folder), resolved_requests(spark, folder))


def fastest_growing_per_request(spark: SparkSession, folder: str) -> DataFrame:
    panel = indicator_panel(spark, folder)
    return REQ.fastest_growing_per_request(panel, resolved_requests(spark, folder))


def outdated_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose top ten has changed since they were asked, with the countries that moved."""
    history = write_table(
        HIST.panel_history(wide_rows(spark, folder), source_files(spark, folder), DEFAULT_INDICATOR),
        f"{run_dir(spark, 'outdated_rankings')}/history",
    )
    asked = load_table(spark, folder, "report_requests").groupBy("request_id").agg(F.min("requested_at").alias("requested_at"))
    return HIST.outdated_rankings(history, REQ.valid_requests(resolved_requests(spark, folder)).join(asked, "request_id"))
