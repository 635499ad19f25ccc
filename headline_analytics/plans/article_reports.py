"""Jobs that turn sightings into articles and trace them over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import articles, freshness
from ..sources import tables
from .sql_text import KEYWORD_OCCURRENCES_SQL

_ARTICLES_SQL = "SELECT * FROM headlines WHERE source IS NOT NULL AND url IS NOT NULL AND url <> ''"


def article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: sightings and distinct articles (links)."""
    return articles.article_counts(tables.headlines(spark, folder).select("source", "url"))


ARTICLE_COUNTS_SQL = """
SELECT source, count(*) AS sightings,
       count(DISTINCT CASE WHEN url <> '' THEN url END) AS articles
FROM headlines WHERE source IS NOT NULL GROUP BY source
"""


def story_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per article: sightings, first and last landing, title and time changes."""
    return articles.story_lifecycle(tables.headlines(spark, folder))


STORY_LIFECYCLE_SQL = f"""
SELECT source, url, count(*) AS sightings, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       count(DISTINCT title) AS titles, count(DISTINCT ts) AS times, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_ARTICLES_SQL}) GROUP BY source, url
"""


def title_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Successive titles of articles whose headline changed between polls."""
    return articles.title_revisions(tables.headlines(spark, folder).select("source", "url", "title", "landed_at"))


TITLE_REVISIONS_SQL = f"""
WITH t AS (SELECT source, url, title, min(landed_at) AS first_seen
           FROM ({_ARTICLES_SQL}) WHERE title IS NOT NULL GROUP BY source, url, title),
n AS (SELECT *, count(*) OVER (PARTITION BY source, url) AS titles FROM t)
SELECT source, url, title, first_seen,
       CAST(row_number() OVER (PARTITION BY source, url ORDER BY first_seen, title) AS INTEGER) AS revision
FROM n WHERE titles >= 2
"""


def deduplicate_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article: its first sighting."""
    return articles.first_sightings(tables.headlines(spark, folder))


DEDUPLICATE_SIGHTINGS_SQL = f"""
SELECT source, url, title, ts, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, url
                               ORDER BY landed_at, ts ASC NULLS LAST, title ASC NULLS LAST) AS rn
  FROM ({_ARTICLES_SQL})
) WHERE rn = 1
"""


def article_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts with each article counted once, by its first title."""
    return articles.article_keyword_counts(tables.headlines(spark, folder))


ARTICLE_KEYWORD_COUNTS_SQL = f"""
WITH headlines AS (
  SELECT source, url, title FROM (
    SELECT *, row_number() OVER (PARTITION BY source, url
                                 ORDER BY landed_at, ts ASC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM ({_ARTICLES_SQL})
  ) WHERE rn = 1
),
{KEYWORD_OCCURRENCES_SQL}
SELECT word, count(*) AS count FROM keyword_occurrences GROUP BY word
"""


def daily_source_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and landing day: sightings, articles and the span of publish times."""
    return articles.daily_source_report(tables.headlines(spark, folder))


DAILY_SOURCE_REPORT_SQL = """
SELECT source, CAST(landed_at AS DATE) AS day, count(*) AS sightings,
       count(DISTINCT CASE WHEN url <> '' THEN url END) AS articles,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM headlines WHERE source IS NOT NULL GROUP BY 1, 2
"""


def event_time_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: how far publish times lag or lead landing times."""
    return freshness.event_time_lateness(tables.headlines(spark, folder).select("source", "ts", "landed_at"))


EVENT_TIME_LATENESS_SQL = """
WITH l AS (SELECT source, CAST(epoch(landed_at) - epoch(ts) AS BIGINT) AS lag
           FROM headlines WHERE ts IS NOT NULL AND source IS NOT NULL),
r AS (SELECT source, lag, row_number() OVER (PARTITION BY source ORDER BY lag) AS pos,
             count(*) OVER (PARTITION BY source) AS n FROM l)
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE lag > 86400) AS stale,
       count(*) FILTER (WHERE lag < 0) AS ahead,
       max(lag) AS max_lag_seconds,
       max(lag) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag_seconds
FROM r GROUP BY source
"""
