"""Sketch estimates against exact keyword statistics."""

from __future__ import annotations

import os

import pytest

from headline_analytics.operators.sketches import count_min_dimensions
from headline_analytics.plans import keyword_reports

from .oracle import duckdb_rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_count_min_never_undercounts_and_stays_within_bound(spark, data_root, size):
    folder = os.path.join(data_root, size)
    _, exact_rows = duckdb_rows(folder, keyword_reports.KEYWORD_COUNTS_SQL)
    exact = dict(exact_rows)
    total = sum(exact.values())
    got = {r.word: r.estimate for r in keyword_reports.approx_keyword_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(got[w] >= exact[w] for w in exact)
    within = sum(got[w] <= exact[w] + 0.001 * total for w in exact)
    assert within >= 0.99 * len(exact)


def test_sketch_dimensions():
    assert count_min_dimensions(0.001, 0.01) == (5, 2719)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_vocabulary_estimate_within_six_percent(spark, data_root, size):
    folder = os.path.join(data_root, size)
    _, exact_rows = duckdb_rows(folder, keyword_reports.KEYWORD_COUNTS_SQL)
    estimate = keyword_reports.approx_vocabulary_size(spark, folder).collect()[0].vocabulary
    assert abs(estimate - len(exact_rows)) <= 0.06 * len(exact_rows)
