"""Each query against its reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from yearpanel.operators import analyses_sql, economy_sql, history_sql, long_series_sql, releases_sql, requests_sql
from yearpanel.plans import jobs

TABLES = ("wide_rows", "csv_lines", "json_docs", "source_files", "report_requests")

CASES = {
    "clean_wide_rows": analyses_sql.CLEAN_WIDE_ROWS_SQL,
    "unpivot_years": analyses_sql.UNPIVOT_YEARS_SQL,
    "coerce_numeric": analyses_sql.COERCE_NUMERIC_SQL,
    "drop_invalid_values": analyses_sql.DROP_INVALID_VALUES_SQL,
    "trim_labels": analyses_sql.TRIM_LABELS_SQL,
    "top_n": analyses_sql.TOP_N_SQL,
    "bottom_n": analyses_sql.BOTTOM_N_SQL,
    "growth_rate": analyses_sql.GROWTH_RATE_SQL,
    "avg_by_continent": analyses_sql.AVG_BY_CONTINENT_SQL,
    "global_trend": analyses_sql.GLOBAL_TREND_SQL,
    "fastest_growing": analyses_sql.FASTEST_GROWING_SQL,
    "consistent_decline": analyses_sql.CONSISTENT_DECLINE_SQL,
    "continent_contribution": analyses_sql.CONTINENT_CONTRIBUTION_SQL,
    "latest_growth": analyses_sql.LATEST_GROWTH_SQL,
    "top_latest_growth": analyses_sql.TOP_LATEST_GROWTH_SQL,
    "scale_trend_to_peak": analyses_sql.SCALE_TREND_TO_PEAK_SQL,
    "scale_contribution": analyses_sql.SCALE_CONTRIBUTION_SQL,
    "top_n_every_continent_year": analyses_sql.TOP_N_EVERY_CONTINENT_YEAR_SQL,
    "bottom_n_every_continent_year": analyses_sql.BOTTOM_N_EVERY_CONTINENT_YEAR_SQL,
    "rank_history": analyses_sql.RANK_HISTORY_SQL,
    "rank_changes": analyses_sql.RANK_CHANGES_SQL,
    "growth_rate_every_continent": analyses_sql.GROWTH_RATE_EVERY_CONTINENT_SQL,
    "continent_year_totals": analyses_sql.CONTINENT_YEAR_TOTALS_SQL,
    "contribution_by_year": analyses_sql.CONTRIBUTION_BY_YEAR_SQL,
    "decline_streak_length": analyses_sql.DECLINE_STREAK_LENGTH_SQL,
    "cell_quality_by_file": analyses_sql.CELL_QUALITY_BY_FILE_SQL,
    "quarantine_bad_cells": analyses_sql.QUARANTINE_BAD_CELLS_SQL,
    "duplicate_country_years": analyses_sql.DUPLICATE_COUNTRY_YEARS_SQL,
    "duplicate_landings": analyses_sql.DUPLICATE_LANDINGS_SQL,
    "indicator_year_coverage": analyses_sql.INDICATOR_YEAR_COVERAGE_SQL,
    "country_catalog": analyses_sql.COUNTRY_CATALOG_SQL,
    "latest_release_panel": releases_sql.LATEST_RELEASE_PANEL_SQL,
    "revision_changes": releases_sql.REVISION_CHANGES_SQL,
    "global_aggregate_check": releases_sql.GLOBAL_AGGREGATE_CHECK_SQL,
    "late_file_arrivals": releases_sql.LATE_FILE_ARRIVALS_SQL,
    "resolve_request_params": requests_sql.RESOLVE_REQUEST_PARAMS_SQL,
    "validate_report_requests": requests_sql.VALIDATE_REPORT_REQUESTS_SQL,
    "top_n_per_request": requests_sql.TOP_N_PER_REQUEST_SQL,
    "decline_per_request": requests_sql.DECLINE_PER_REQUEST_SQL,
    "fastest_growing_per_request": requests_sql.FASTEST_GROWING_PER_REQUEST_SQL,
    "panel_history": history_sql.PANEL_HISTORY_SQL,
    "outdated_rankings": history_sql.OUTDATED_RANKINGS_SQL,
    "harmonised_panel": history_sql.HARMONISED_PANEL_SQL,
    "fill_series_gaps": history_sql.FILL_SERIES_GAPS_SQL,
    "growth_rate_annualised": history_sql.GROWTH_RATE_ANNUALISED_SQL,
    "indicator_correlation": history_sql.INDICATOR_CORRELATION_SQL,
    "downturn_episodes": long_series_sql.DOWNTURN_EPISODES_SQL,
    "economy_ratios": economy_sql.ECONOMY_RATIOS_SQL,
    "growth_drivers": economy_sql.GROWTH_DRIVERS_SQL,
    "source_withdrawals": economy_sql.SOURCE_WITHDRAWALS_SQL,
    "revision_by_source": economy_sql.REVISION_BY_SOURCE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, landed, name):
    folder, con = landed
    df = getattr(jobs, name)(spark, folder)
    expected = con.execute(CASES[name]).fetchall()
    got = df.collect()
    assert len(got) == len(expected)
    assert same_rows(got, expected)
