"""Report parameters."""

from __future__ import annotations

from dataclasses import dataclass

from yearpanel.operators import analyses as A


@dataclass(frozen=True)
class ReportParams:
    """Report parameters; defaults are the shipped configuration."""

    continent: str = "Asia"
    start_year: int = 2000
    end_year: int = 2020
    top_n_year: int = 2015
    decline_years: int = 5
    n: int = 10

    def __post_init__(self):
        A.check_year("start_year", self.start_year)
        A.check_year("end_year", self.end_year)
        A.check_year("top_n_year", self.top_n_year)
        A.check_count("decline_years", self.decline_years)
        A.check_count("n", self.n)
