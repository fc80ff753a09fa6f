"""Report runs that read landed tables, write their results and return row counts.

Every run writes to a fresh folder in the shared checkpoint folder, or to the new folder
``out`` that the caller names; nothing there is replaced. ``params`` overrides the default
continent, years and lengths. Counts are taken from the written tables read back, so the
analyses are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import cleaning as C
from yearpanel.operators import releases as REL
from yearpanel.operators import requests as REQ
from yearpanel.operators.params import ReportParams
from yearpanel.plans.report_run import (
    DEFAULT_INDICATOR,
    REPORT_KEYS,
    console_sections,
    result_counts,
    run_report,
    stored_panel,
)
from yearpanel.plans.ingest import ingest_csv_lines, ingest_json_docs
from yearpanel.session import load_table, run_dir
from yearpanel.sources.sinks import write_grouped, write_results, write_table

DEFAULTS = ReportParams()


def report_and_write(panel: DataFrame, out: str, params: ReportParams = DEFAULTS,
                     fmt: str = "parquet", console: bool = False) -> DataFrame:
    """Run the report on a panel (stored once), write every result, count rows."""
    results = run_report(panel, params, materialize="table")
    if console:
        results = console_sections(results)
    return result_counts(write_results(results, out, fmt, mode="errorifexists"))


def _default_panel(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("indicator_code") == F.lit(DEFAULT_INDICATOR))


def run_report_job(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """The library call: clean the wide table once and count each of the eight results."""
    wide = load_table(spark, folder, "wide_rows")
    panel = C.clean_wide_rows(wide, indicator=DEFAULT_INDICATOR)
    return result_counts(run_report(panel, params, materialize="table"))


def report_from_wide_table(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS,
                           out: str | None = None) -> DataFrame:
    """Clean the wide table once, hand the eight results to the writer, count them."""
    wide = load_table(spark, folder, "wide_rows")
    panel = C.clean_wide_rows(wide, indicator=DEFAULT_INDICATOR)
    return report_and_write(panel, out or run_dir(spark, "report_wide"), params)


def write_results_job(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the eight default results as named tables and count each read back."""
    wide = load_table(spark, folder, "wide_rows")
    panel = C.clean_wide_rows(wide, indicator=DEFAULT_INDICATOR)
    return report_and_write(panel, run_dir(spark, "results"), fmt=fmt)


def report_from_csv_files(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS,
                          out: str | None = None) -> DataFrame:
    """The shipped default run: CSV uploads to panel, eight analyses, one folder of results."""
    out = out or run_dir(spark, "report_csv")
    panel = ingest_csv_lines(load_table(spark, folder, "csv_lines"), f"{out}/ingest")
    panel = _default_panel(panel).withColumnRenamed("line_no", "row_no")
    return report_and_write(panel, f"{out}/results", params)


def report_from_json_files(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS,
                           out: str | None = None) -> DataFrame:
    """The console route: JSON uploads to panel, eight analyses plus report additions."""
    out = out or run_dir(spark, "report_json")
    panel = ingest_json_docs(load_table(spark, folder, "json_docs"), f"{out}/ingest")
    panel = _default_panel(panel).withColumnRenamed("record_no", "row_no")
    return report_and_write(panel, f"{out}/sections", params, console=True)


def latest_panel(spark: SparkSession, folder: str) -> DataFrame:
    wide = load_table(spark, folder, "wide_rows")
    files = load_table(spark, folder, "source_files")
    return REL.latest_release_panel(wide, files)


def report_on_latest_release(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS,
                             out: str | None = None) -> DataFrame:
    """The default report on the merged latest-release panel."""
    panel = _default_panel(latest_panel(spark, folder)).select(
        "country", "country_code", "continent", "year", "value"
    )
    return report_and_write(panel, out or run_dir(spark, "report_latest"), params)


def report_per_indicator(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS,
                         out: str | None = None) -> DataFrame:
    """The default report for every indicator, as one grouped plan.

    Each analysis runs with ``indicator_code`` as an extra grouping key, and every indicator
    has one folder with its results. Counts cover every (indicator, analysis) pair, 0 for an
    empty result.
    """
    # Records are dealt out while they are one row each; their years then stay where they are.
    wide = C.even_parts(load_table(spark, folder, "wide_rows").where(F.col("indicator_code").isNotNull()))
    panel = stored_panel(C.clean_wide_rows(wide), ["indicator_code"], gather=False)
    results = run_report(panel, params, by=["indicator_code"])
    stored = write_grouped(results, f"{out or run_dir(spark, 'report_indicator')}/results", "indicator_code")
    return grouped_counts(stored, panel.select("indicator_code").distinct(), "indicator_code")


def grouped_counts(stored: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Rows per group and analysis of results written together, 0 for an empty result."""
    grid = groups.select(group, F.explode(F.array(*[F.lit(k) for k in REPORT_KEYS])).alias("analysis"))
    counts = stored.groupBy(group, "analysis").count()
    return grid.join(counts, [group, "analysis"], "left").select(
        group, "analysis", F.coalesce(F.col("count"), F.lit(0)).alias("rows"))


def request_results(panel: DataFrame, resolved: DataFrame) -> dict[str, DataFrame]:
    """The eight results of every valid request, each tagged with ``request_id``."""
    reqs = REQ.valid_requests(resolved)
    ranges = reqs.select("request_id", "start_year", "end_year")
    triples = reqs.select("request_id", "continent", "start_year", "end_year")

    def by_range(answers: DataFrame) -> DataFrame:
        return ranges.join(answers, ["start_year", "end_year"]).drop("start_year", "end_year")

    return {
        "top_10": REQ.top_n_per_request(panel, resolved),
        "bottom_10": REQ.top_n_per_request(panel, resolved, ascending=True),
        "growth_rate": triples.join(REQ.growth_for_triples(panel, triples),
                                    ["continent", "start_year", "end_year"])
                              .drop("continent", "start_year", "end_year"),
        "avg_continent": by_range(REQ.averages_for_ranges(panel, ranges)),
        "global_trend": by_range(REQ.trends_for_ranges(panel, ranges)),
        "fastest": REQ.fastest_growing_per_request(panel, resolved),
        "decline": REQ.decline_per_request(panel, resolved),
        "contribution": by_range(REQ.contributions_for_ranges(panel, ranges)),
    }


def serve_report_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the eight-analysis report for every distinct valid request.

    Invalid requests go to a quarantine table. Every request has one folder with its results.
    Counts: one row per valid request and analysis key, 0 for an empty result.
    """
    out = out or run_dir(spark, "requests")
    resolved = REQ.resolve_request_params(load_table(spark, folder, "report_requests"))
    resolved = write_table(resolved, f"{out}/resolved", mode="errorifexists")
    write_table(REQ.request_quarantine(resolved), f"{out}/quarantine", mode="errorifexists")
    panel = stored_panel(C.clean_wide_rows(load_table(spark, folder, "wide_rows"), indicator=DEFAULT_INDICATOR))
    stored = write_grouped(request_results(panel, resolved), f"{out}/results", "request_id")
    return grouped_counts(stored, REQ.valid_requests(resolved).select("request_id"), "request_id")


def write_panel_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned panel partitioned by year and count the stored rows per year."""
    panel = C.clean_wide_rows(load_table(spark, folder, "wide_rows"))
    stored = write_table(panel, f"{run_dir(spark, 'panel_by_year')}/panel", partition_by=["year"])
    return stored.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
