"""Physical plans: no Python in the plan, pushed filters, pruned columns, top-k."""

from __future__ import annotations

import pytest

from yearpanel.operators import provenance, releases
from yearpanel.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", [
    "top_n", "growth_rate", "consistent_decline", "clean_wide_rows", "read_wide_csv",
    "csv_header_audit", "cell_quality_by_file", "rank_history", "top_n_per_request",
    "late_file_arrivals", "revision_changes", "file_manifest_check",
])
def test_no_python_in_plans(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_n_is_a_top_k_reading_one_year_column(spark, folder):
    df = jobs.top_n(spark, folder)
    df.collect()
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "y2015" in text and "y2014" not in text and "y2016" not in text
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(indicator_code,EOP.CUR.USD)" in formatted


def test_every_continent_ranking_trims_groups_before_the_shuffle(spark, folder):
    df = jobs.top_n_every_continent_year(spark, folder)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in plan(df)


@pytest.mark.parametrize("name", ["bottom_n", "top_latest_growth", "top_n_with_usd_labels"])
def test_rankings_are_top_k(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    assert "TakeOrderedAndProject" in plan(df)


def test_range_analyses_read_only_their_years(spark, folder):
    df = jobs.global_trend(spark, folder)
    df.collect()
    text = plan(df)
    assert "y2000" in text and "y2020" in text and "y1999" not in text and "y2021" not in text


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [
    releases.latest_release_panel, provenance.source_withdrawals, provenance.revision_by_source,
])
def test_releases_are_compared_before_their_years_are_unpivoted(spark, query):
    wide = spark.createDataFrame([], "file_id long, row_no int, country string, country_code string, indicator_name string, "
                                     "indicator_code string, continent string, notes string, y2000 string, y2001 string")
    files = spark.createDataFrame([], "file_id long, published_at timestamp, source_name string")
    plan = query(wide, files)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.index("Expand") < plan.index("Window")
    assert "Window" not in plan[:plan.index("Expand")]


def test_newest_value_of_each_year_wins_and_copies_count_once(spark):
    # Made-up records: the later release lacks 2001, and one record landed twice.
    wide = spark.createDataFrame(
        [(1, 1, "A", "AA", "I", "i", "Asia", "5", "6"), (2, 1, "A", " AA ", "I", "i", "Asia", "7", ".."),
         (2, 1, "A", " AA ", "I", "i", "Asia", "7", "..")],
        "file_id long, row_no int, country string, country_code string, indicator_name string, "
        "indicator_code string, continent string, y2000 string, y2001 string")
    files = spark.sql("select * from values (1L, timestamp'2020-01-01', 'p'), (2L, timestamp'2021-01-01', 'q') "
                      "as t(file_id, published_at, source_name)")
    latest = releases.latest_release_panel(wide, files).select("country_code", "year", "value", "file_id")
    assert sorted(map(tuple, latest.collect())) == [("AA", 2000, 7.0, 2), ("AA", 2001, 6.0, 1)]
    fallback = provenance.source_withdrawals(wide, files).select("year", "value", "fallback_value", "fallback_source")
    assert sorted(map(tuple, fallback.collect())) == [(2000, 7.0, 5.0, "p"), (2001, 6.0, None, None)]
