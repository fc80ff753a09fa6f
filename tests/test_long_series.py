"""Spliced releases against a plain computation, upload by upload."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from yearpanel.operators.releases import released_rows
from yearpanel.plans import jobs

RELEASED = ("country_code string, indicator_code string, year int, value double, country string, "
            "continent string, published_at timestamp, file_id long, row_no int")


def splice(rows):
    """All series, with the uploads of each taken one after another."""
    series = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        if r.value < math.inf:
            own = series[r.country_code, r.indicator_code][r.published_at, r.file_id]
            if r.year not in own or own[r.year].row_no <= r.row_no:
                own[r.year] = r
    out = []
    for key, uploads in series.items():
        levels = {}
        for upload in sorted(uploads, reverse=True):
            own, present = uploads[upload], dict(levels)
            for year in own.keys() - present.keys():
                link = min(own.keys() & present.keys(), key=lambda y: (abs(y - year), -y), default=None)
                ratio = 1.0 if link is None else present[link] / own[link].value
                levels[year] = own[year].value * ratio
                r = own[year]
                out.append((*key, year, levels[year], r.value, link, r.country, r.continent, r.file_id))
    return out


def same(found, expected):
    order = lambda row: repr(row[:3])
    found, expected = sorted(map(tuple, found), key=order), sorted(expected, key=order)
    assert len(found) == len(expected)
    for a, b in zip(found, expected, strict=True):
        assert a[:3] + a[4:] == b[:3] + b[4:] and math.isclose(a[3], b[3], rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_releases(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    released = released_rows(jobs.wide_rows(spark, folder), jobs.source_files(spark, folder))
    same(jobs.spliced_panel(spark, folder).collect(), splice(released.collect()))
