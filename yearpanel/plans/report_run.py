"""The eight-analysis report: parameters, one cleaned panel, results by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.operators import analyses as A
from yearpanel.operators.params import ReportParams
from yearpanel.operators.report import latest_growth, scale_contribution, scale_trend_to_peak
from yearpanel.session import run_dir
from yearpanel.sources.sinks import write_table

# Result keys of a report run, in report order.
REPORT_KEYS = (
    "top_10", "bottom_10", "growth_rate", "avg_continent",
    "global_trend", "fastest", "decline", "contribution",
)

DEFAULT_INDICATOR = "EOP.CUR.USD"


def stored_panel(panel: DataFrame, by: Sequence[str] = (), gather: bool = True) -> DataFrame:
    """The columns that analyses read, written once as a table partitioned by year (see ``write_table``)."""
    needed = panel.select(*by, "country", "continent", "value", "year")
    return write_table(needed, f"{run_dir(panel.sparkSession, 'report_panel')}/panel", partition_by=["year"], gather=gather)


def run_report(
    panel: DataFrame,
    params: ReportParams | None = None,
    materialize: str | None = None,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Run the eight analyses on one panel and return them by key.

    ``materialize`` decides how the panel is shared between the eight plans: ``None``
    leaves them independent, ``"persist"`` caches the panel (the caller unpersists) and
    ``"table"`` writes the columns they need to the session's shared folder, partitioned by
    year. Each analysis then reads only its years, and a lost executor does not recompute
    the cleaning. ``by`` runs the report
    separately for every value of those columns (for example ``indicator_code``).
    """
    p = params or ReportParams()
    if materialize == "persist":
        panel = panel.persist()
    elif materialize == "table":
        panel = stored_panel(panel, by)
    elif materialize is not None:
        raise ValueError(f"unknown materialize mode: {materialize!r}")
    s, e = p.start_year, p.end_year
    return {
        "top_10": A.top_n(panel, p.continent, p.top_n_year, p.n, by=by),
        "bottom_10": A.bottom_n(panel, p.continent, p.top_n_year, p.n, by=by),
        "growth_rate": A.growth_rate(panel, p.continent, s, e, by=by),
        "avg_continent": A.avg_by_continent(panel, s, e, by=by),
        "global_trend": A.global_trend(panel, s, e, by=by),
        "fastest": A.fastest_growing(panel, s, e, by=by),
        "decline": A.consistent_decline(panel, p.decline_years, by=by),
        "contribution": A.continent_contribution(panel, s, e, by=by),
    }


def console_sections(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The console report's sections: growth as latest rows, bars on trend and shares."""
    out = dict(results)
    out["growth_rate"] = latest_growth(results["growth_rate"])
    out["global_trend"] = scale_trend_to_peak(results["global_trend"])
    out["contribution"] = scale_contribution(results["contribution"])
    return out


def result_counts(results: dict[str, DataFrame], label: str = "analysis") -> DataFrame:
    """One row per result key with its row count (0 for an empty result)."""
    parts = [
        df.groupBy().count().select(F.lit(key).alias(label), F.col("count").alias("rows"))
        for key, df in results.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
