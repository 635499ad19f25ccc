"""Snapshot documents: content against SQL, atomic replacement, missing documents."""

from __future__ import annotations

import os

import duckdb
import pytest
from headline_analytics.plans import headline_counts, keyword_reports, snapshot_jobs

from .oracle import duckdb_rows


def _expected(folder):
    _, src = duckdb_rows(folder, headline_counts.SOURCE_COUNTS_SQL)
    _, win = duckdb_rows(folder, headline_counts.HOURLY_WINDOW_COUNTS_SQL)
    _, top = duckdb_rows(folder, keyword_reports.TOP_KEYWORDS_SQL)
    by_source = sorted(src, key=lambda r: (r[0] is not None, r[0] or ""))
    by_window = sorted((w[0], w[2]) for w in win)
    top_words = [(w, c) for _, w, c in sorted(top)]
    return by_source, by_window, top_words


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_build_snapshot_content(spark, data_root, size):
    folder = os.path.join(data_root, size)
    row = snapshot_jobs.build_snapshot(spark, folder).collect()
    assert len(row) == 1
    r = row[0]
    by_source, by_window, top_words = _expected(folder)
    assert [(s.source, s["count"]) for s in r.by_source] == by_source
    assert [(w.window_start, w["count"]) for w in r.by_window] == by_window
    assert [(w.word, w["count"]) for w in r.top_words] == top_words
    assert len(r.updated_at) == 8 and r.updated_at[2] == ":"


def test_serve_adds_fallback_summary(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    r = snapshot_jobs.serve_snapshot_summary(spark, folder).collect()[0]
    words = [w.word for w in r.top_words]
    assert ", ".join(words[:10]) in r.llm_summary


def test_empty_input_gives_empty_arrays(spark):
    empty = spark.createDataFrame([], "source string, title string, url string, ts timestamp")
    r = snapshot_jobs.snapshot_of(empty).collect()[0]
    assert r.by_source == [] and r.by_window == [] and r.top_words == []
