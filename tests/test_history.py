"""Past panels, merged uploads and forecasts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from yearpanel.operators import forecast
from yearpanel.plans import jobs

UTC = dt.timezone.utc
START = dt.datetime(2020, 1, 1, tzinfo=UTC)
HISTORY = ("country_code string, year int, continent string, country string, value double, "
           "valid_from timestamp, valid_to timestamp")


def test_periods_without_end_are_the_latest_panel(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    periods = jobs.panel_history(spark, folder).where("valid_to is null").drop("valid_from", "valid_to")
    latest = jobs.merged_panel(spark, folder).select(*periods.columns)
    assert periods.exceptAll(latest).isEmpty() and latest.exceptAll(periods).isEmpty()


WIDE = "file_id long, row_no int, country string, country_code string, indicator_name string, indicator_code string, continent string, y2000 string"


def test_forecasts_beat_the_last_value(spark, data_dir):
    panel = jobs.merged_panel(spark, f"{data_dir}/sf0.1").where("value < double('infinity')").cache()
    rows = forecast.forecast_values(panel).collect()
    known = panel.where("year <= 2019").groupBy("country_code", "indicator_code").agg(
        F.max_by("value", "year").alias("last"), F.count("*").alias("n")).where("n >= 10").collect()
    last = {(r.country_code, r.indicator_code): r.last for r in known}
    assert {(r.country_code, r.indicator_code) for r in rows} == set(last) and len(rows) == 5 * len(last)
    assert all(0 < r.forecast < float("inf") for r in rows)
    tested = [r for r in rows if r.actual is not None]
    error = statistics.median(abs(r.forecast / r.actual - 1) for r in tested)
    naive = statistics.median(abs(last[r.country_code, r.indicator_code] / r.actual - 1) for r in tested)
    assert error <= 0.8 * naive


def test_later_values_do_not_enter_forecasts(spark):
    rows = [(c, i, y, 100.0 * 1.05 ** (y - 1990) * (n + 1)) for n, (c, i) in enumerate([("a", "I"), ("a", None), ("b", "I")])
            for y in range(1990, 2025) if (c, y) != ("b", 2021)]
    rows += [("short", "I", y, 1.0) for y in range(2015, 2025)] + [("a", "I", 1980, float("inf"))]
    schema = "country_code string, indicator_code string, year int, value double"
    found = {tuple(r[:3]): r for r in forecast.forecast_values(spark.createDataFrame(rows, schema)).collect()}
    changed = [(c, i, y, v * 9 if y > 2019 else v) for c, i, y, v in rows]
    again = {tuple(r[:3]): r.forecast for r in forecast.forecast_values(spark.createDataFrame(changed, schema)).collect()}
    assert again == {key: r.forecast for key, r in found.items()}
    assert len(found) == 15 and found["b", "I", 2021].actual is None
    assert found["a", None, 2024].forecast == pytest.approx(found["a", None, 2024].actual)
    assert forecast.forecast_values(spark.createDataFrame([], schema)).collect() == []


def test_trends_are_aggregated_without_sorting_the_panel(spark, capsys):
    schema = "country_code string, indicator_code string, year int, value double"
    forecast._trends(spark.createDataFrame([("a", "I", 2000, 1.0)], schema), until=2019, least=1).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
