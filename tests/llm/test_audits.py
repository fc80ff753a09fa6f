"""Audits of sources and filters against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from yearpanel.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, part string, n int, fails int, mark string, term int"


def table(spark, rows):
    """Documents (doc_id, text, lang, source) with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, None, None, None, None, None) for row in rows], SCHEMA)


def rate(count, size, vocabulary):
    return 1 + 10**9 * (count + 2) // (size + 2 * vocabulary)


def test_rates_are_exact_for_counts_of_a_very_large_corpus():
    import numpy as np

    for count, size, vocabulary in [(0, 0, 1), (10**15 - 7, 10**15, 10**7), (123_456_789_012, 10**15, 3), (5, 7, 1)]:
        assert source_divergence.rates(np.array([count]), np.array([size]), vocabulary)[0] == rate(count, size, vocabulary)


def test_divergence_of_no_documents(spark):
    assert source_divergence.source_divergence(table(spark, [])).collect() == []
