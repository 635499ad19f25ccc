"""Expected values of unusual landed lines, feed documents and dates, stated by hand."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from headline_analytics.__main__ import start_live
from headline_analytics.streaming.articles import ArticleTable


def _fetches(spark, *documents: str):
    rows = [(i, 1, "s", dt.datetime(2025, 3, 1), text) for i, text in enumerate(documents)]
    return spark.createDataFrame(rows, "fetch_id long, feed_id long, source string, fetched_at timestamp, payload string")


def _feed(title: str, after: str = "") -> str:
    return f"<rss><channel><item><title>{title}</title></item></channel></rss>{after}"


def test_unreadable_updates_are_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "folded=0", "batch=0"))
    with open(os.path.join(scratch, "folded=0", "batch=0", "part-0.parquet"), "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception, match="part-0"):
        ArticleTable(spark, scratch).read().collect()
    assert ArticleTable(spark, os.path.join(scratch, "new")).read().count() == 0


def test_live_counts_follow_a_folder(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    monitor, clock = start_live(spark, landing, os.path.join(scratch, "live"))
    try:
        with open(os.path.join(landing, "a.json"), "w") as file:
            file.write('{"source": "s", "title": "harbour opens", "ts": "2025-03-01T10:00:00"}\n')
        until = time.monotonic() + 60
        while monitor.current().by_source.isEmpty() and time.monotonic() < until:
            time.sleep(0.5)
        assert [tuple(row) for row in monitor.current().by_source.collect()] == [("s", 1)]
    finally:
        clock.stop()
        monitor.stop()
