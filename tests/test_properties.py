"""Laws that hold on any input, checked on the landed sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest
from yearpanel.operators import analyses as A
from yearpanel.operators.cleaning import clean_wide_rows
from yearpanel.session import load_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wide(request, spark, data_dir):
    return load_table(spark, f"{data_dir}/{request.param}", "wide_rows")


@pytest.fixture(scope="module")
def panel(wide):
    return clean_wide_rows(wide, indicator="EOP.CUR.USD").cache()


def test_decline_sets_shrink_as_the_length_grows(panel):
    previous = None
    for n in range(0, 7):
        current = {r.country for r in A.consistent_decline(panel, n).collect()}
        if previous is not None:
            assert current <= previous
        previous = current


def test_fastest_has_exactly_one_winner(panel):
    for start, end in ((2000, 2020), (2020, 2000), (2010, 2010), (1960, 2024)):
        df = A.fastest_growing(panel, start, end)
        if df.count():
            assert df.where("is_fastest").count() == 1
