"""Requests that share a year range, early releases, and series with missing values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from yearpanel.operators.cleaning import clean_wide_rows
from yearpanel.operators.releases import late_file_arrivals
from yearpanel.operators.series import step_changes
from yearpanel.sources.sinks import write_table


def test_releases_received_before_publication_count(spark):
    rows = [(1, "s", 1, 9), (2, "s", 20, 3), (3, "s", 5, 6), (4, "s", 25, 2), (5, "t", 7, 7)]
    files = spark.createDataFrame(rows, "file_id long, source_name string, p int, r int").select(
        "file_id", "source_name",
        *[F.timestamp_seconds(F.col(c) * 86400).alias(n) for c, n in (("p", "published_at"), ("r", "received_at"))])
    expected = {u[0]: n for u in rows if (n := sum(v[1] == u[1] and v[2] > u[2] and v[3] < u[3] for v in rows))}
    assert {r.file_id: r.overtaken for r in late_file_arrivals(files).collect()} == expected


def test_rows_after_a_missing_value_stay(spark):
    rows = [("a", 2000, None), ("a", 2000, 3.0), ("a", 2002, 4.0), ("b", 2000, None), ("b", 2001, 1.0)]
    steps = step_changes(spark.createDataFrame(rows, "country string, year int, value double"), ["country"]).collect()
    assert sorted((r.country, r.year, r.value, r.prev_year, r.prev_value) for r in steps if r.country == "a") == [
        ("a", 2000, 3.0, 2000, None), ("a", 2002, 4.0, 2000, 3.0)]
    assert [(r.value, r.prev_value) for r in steps if r.country == "b"] == [(1.0, None)]


def test_csv_output_keeps_line_breaks_and_empty_text(spark, scratch):
    rows = [("a\nb", 1), ("", 2), (None, 3), (' "q", ', 4)]
    stored = write_table(spark.createDataFrame(rows, "name string, n int"), f"{scratch}/out", "csv")
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows


def test_steps_follow_the_order_of_year_and_value(spark):
    rows = [("a", 2000 + i % 3, v) for i, v in enumerate([5.0, 5.0, 1.0, 5.001, -2.0, 1e9, 5.0, float("inf"), 0.0, 4.9])]
    steps = step_changes(spark.createDataFrame(rows, "country string, year int, value double"), ["country"]).collect()
    series = sorted((year, value) for _, year, value in rows)
    expected = sorted((*now, *before) for before, now in zip(series, series[1:], strict=False))
    assert sorted((r.year, r.value, r.prev_year, r.prev_value) for r in steps) == expected
