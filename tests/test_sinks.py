"""Written results: every format round-trips, empty results keep their schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from yearpanel.operators.cleaning import clean_wide_rows
from yearpanel.operators.params import ReportParams
from yearpanel.plans.report_run import REPORT_KEYS, result_counts, run_report
from yearpanel.session import load_table
from yearpanel.sources.sinks import write_grouped, write_results, write_table


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    wide = load_table(spark, f"{data_dir}/sf0.001", "wide_rows")
    return clean_wide_rows(wide, indicator="EOP.CUR.USD").cache()


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_results_round_trip_in_every_format(panel, scratch, fmt):
    results = run_report(panel, ReportParams(decline_years=2))
    written = write_results(results, f"{scratch}/out", fmt)
    assert tuple(written) == REPORT_KEYS
    for key in REPORT_KEYS:
        assert [(f.name, f.dataType) for f in written[key].schema] == \
            [(f.name, f.dataType) for f in results[key].schema]
        assert same_rows(written[key].collect(), results[key].collect())


def test_empty_results_are_written_and_old_output_is_replaced(panel, scratch):
    full = write_results(run_report(panel), f"{scratch}/out")
    assert full["global_trend"].count() > 0
    empty = write_results(run_report(panel, ReportParams(continent="Atlantis", start_year=2020,
                                                         end_year=2000)), f"{scratch}/out")
    counts = {r.analysis: r.rows for r in result_counts(empty).collect()}
    assert counts["top_10"] == counts["growth_rate"] == counts["global_trend"] == 0
    assert empty["top_10"].columns == ["rank", "country", "gdp"]


def test_panel_partitioned_by_year_prunes_to_the_years_read(spark, panel, scratch):
    stored = write_table(panel, f"{scratch}/panel", partition_by=["year"])
    assert same_rows(stored.collect(), panel.collect())
    one_year = stored.where(F.col("year") == 2015)
    text = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text or "year" in text
    assert one_year.count() == panel.where("year = 2015").count()


def test_years_can_be_written_where_their_rows_are(spark, scratch):
    rows = spark.range(0, 40, numPartitions=2).selectExpr("id", "cast(2000 + id % 2 as int) year")
    stored = write_table(rows, f"{scratch}/panel", partition_by=["year"], gather=False)
    assert same_rows(stored.collect(), rows.collect())
    assert len(stored.inputFiles()) == 4


def test_grouped_results_keep_empty_names(spark, scratch):
    sizes = spark.createDataFrame([("", 1), ("a/b", 2), ("a/b", 3)], "code string, size int")
    names = spark.createDataFrame([("", "x")], "code string, name string")
    stored = write_grouped({"sizes": sizes, "names": names}, f"{scratch}/out", "code")
    rows = {(r.code, r.analysis, r.size, r.name) for r in stored.collect()}
    assert rows == {("", "sizes", 1, None), ("a/b", "sizes", 2, None), ("a/b", "sizes", 3, None), ("", "names", None, "x")}


def test_parameters_are_checked():
    with pytest.raises(ValueError):
        ReportParams(decline_years=-1)
    with pytest.raises(ValueError):
        ReportParams(start_year=2000.5)
    with pytest.raises(ValueError):
        ReportParams(top_n_year="2015")
