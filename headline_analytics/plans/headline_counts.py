"""Jobs that count headline sightings by source and event-time hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counts, late, report
from ..sources import tables, workspace
from ..streaming.publish import window_table
from .sql_text import KEYWORD_OCCURRENCES_SQL, LIVE_WINDOWS_SQL


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per source, null as its own group."""
    return counts.source_counts(tables.headlines(spark, folder).select("source"))


SOURCE_COUNTS_SQL = "SELECT source, count(*) AS count FROM headlines GROUP BY source"


def hourly_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per one-hour event-time window over the whole table, nothing dropped."""
    h = tables.headlines(spark, folder).select("ts").filter(F.col("ts").isNotNull())
    return counts.window_counts(h, "ts", "1 hour")


HOURLY_WINDOW_COUNTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM headlines WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def source_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings per (source, hour window), for per-outlet volume charts."""
    h = tables.headlines(spark, folder).select("source", "ts").filter(F.col("ts").isNotNull())
    return counts.window_counts(h, "ts", "1 hour", by=["source"])


SOURCE_HOUR_MATRIX_SQL = """
SELECT source, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM headlines WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def rank_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sources ranked by sightings, ties by name, null last."""
    return report.rank_sources(source_counts(spark, folder))


RANK_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, source ASC NULLS LAST) AS INTEGER) AS rank,
       source, count
FROM (SELECT source, count(*) AS count FROM headlines GROUP BY source)
"""


def volume_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume in time order with HH:mm labels."""
    return report.volume_timeline(hourly_window_counts(spark, folder))


VOLUME_TIMELINE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start) AS INTEGER) AS seq,
       window_start, strftime(window_start, '%H:%M') AS label, count
FROM (SELECT date_trunc('hour', ts) AS window_start, count(*) AS count
      FROM headlines WHERE ts IS NOT NULL GROUP BY 1)
"""


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard figures: headlines, sources, hours and keywords."""
    return report.overview(tables.headlines(spark, folder))


DASHBOARD_OVERVIEW_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
src AS (SELECT source, count(*) AS n FROM headlines GROUP BY source)
SELECT CAST(coalesce((SELECT sum(n) FROM src), 0) AS BIGINT) AS total_headlines,
       (SELECT count(*) FROM src) AS active_sources,
       (SELECT count(DISTINCT date_trunc('hour', ts)) FROM headlines WHERE ts IS NOT NULL) AS time_windows,
       (SELECT count(DISTINCT word) FROM keyword_occurrences) AS unique_keywords
"""


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows available for clustering, and how many carry a title."""
    return report.corpus_size(tables.headlines(spark, folder).select("title"))


CORPUS_SIZE_SQL = "SELECT count(*) AS rows, count(title) AS titled FROM headlines"


def watermark_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour: its rows, and how many of them the live hourly counts drop as late."""
    return late.dropped_rows(tables.headlines(spark, folder).select("ts", "landed_at"))


WATERMARK_DROPPED_ROWS_SQL = f"""
WITH {LIVE_WINDOWS_SQL}
SELECT late.batch_hour, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND late_wm IS NOT NULL
                          AND date_trunc('hour', ts) + INTERVAL 1 HOUR <= late_wm) AS dropped
FROM batched JOIN late USING (b) GROUP BY late.batch_hour
"""


def correct_live_windows(spark: SparkSession, folder: str, windows_path: str | None = None) -> DataFrame:
    """Recount all landed headlines per hour and correct the stored live counts of closed hours.

    ``windows_path`` is the folder in which the live hourly counts are kept; without
    one, the counts that they emit are first stored in a new folder.  Run it when the
    live counts have taken in all landed files; a second run changes nothing.
    """
    hours = late.recounted_windows(tables.headlines(spark, folder).select("ts", "landed_at"))
    kept = workspace.run_folder(spark, "recounted-hours")
    hours.write.parquet(kept)
    hours = spark.read.schema(hours.schema).parquet(kept)
    stored = window_table(spark, windows_path or workspace.run_folder(spark, "live-hours"))
    if windows_path is None:
        stored.add(hours.where("live_count > 0").drop("count").withColumnRenamed("live_count", "count"), 0)
    stored.correct(hours.where("closed"), "count")
    return hours


CORRECT_LIVE_WINDOWS_SQL = f"""
WITH {LIVE_WINDOWS_SQL},
live AS (SELECT window_start, count(*) AS live_count FROM kept GROUP BY window_start),
recount AS ({HOURLY_WINDOW_COUNTS_SQL})
SELECT window_start, window_end, count, CASE WHEN window_end <= wm THEN coalesce(live_count, 0) ELSE 0 END AS live_count,
       window_end <= wm AS closed
FROM recount LEFT JOIN live USING (window_start) CROSS JOIN closing
"""
