"""Articles, not sightings.

Every poll lands every listed entry again, so one article appears many times.
An article is a ``(source, url)`` pair with a non-null source and a URL other
than null or ``''``.  All operators here are hash aggregates keyed by the
article (or coarser); first and latest sightings are picked with ``min``/``max``
over an ordered struct, so even a live page holding a tenth of all rows is
reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keywords import keyword_counts

ARTICLE_KEY = ("source", "url")


def has_url(url: str = "url") -> Column:
    return F.col(url).isNotNull() & (F.col(url) != "")


def sightings_of_articles(df: DataFrame) -> DataFrame:
    """Rows that belong to an article: non-null source, URL other than null or ''."""
    return df.filter(F.col("source").isNotNull() & has_url())


def article_counts(df: DataFrame) -> DataFrame:
    """Per non-null source: sightings (rows) and articles (distinct non-empty URLs)."""
    return (
        df.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct(F.when(has_url(), F.col("url"))).alias("articles"),
        )
    )


def story_lifecycle(df: DataFrame) -> DataFrame:
    """Per article: sightings, first/last landing, distinct titles and times, ts span."""
    return (
        sightings_of_articles(df)
        .groupBy(*ARTICLE_KEY)
        .agg(
            F.count("*").alias("sightings"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            F.count_distinct("title").alias("titles"),
            F.count_distinct("ts").alias("times"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def title_revisions(df: DataFrame) -> DataFrame:
    """Successive titles of articles that changed headline.

    -> source, url, title, first_seen, revision (1, 2, ... by first_seen, then title).
    The window partitions by article over one row per distinct title, so its
    groups stay small however often the article was re-polled.
    """
    per_title = (
        sightings_of_articles(df)
        .filter(F.col("title").isNotNull())
        .groupBy(*ARTICLE_KEY, "title")
        .agg(F.min("landed_at").alias("first_seen"))
    )
    article = Window.partitionBy(*ARTICLE_KEY)
    ordered = article.orderBy("first_seen", "title")
    return (
        per_title.withColumn("_titles", F.count("*").over(article))
        .filter(F.col("_titles") >= 2)
        .withColumn("revision", F.row_number().over(ordered))
        .select(*ARTICLE_KEY, "title", "first_seen", "revision")
    )


def _first_key() -> Column:
    """Orders sightings earliest first: landed_at, then ts (nulls last), then title (nulls last)."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("ts").isNull().alias("ts_missing"),
        F.col("ts").alias("ts"),
        F.col("title").isNull().alias("title_missing"),
        F.col("title").alias("title"),
    )


def _latest_key() -> Column:
    """Orders sightings so the greatest is the latest: landed_at, then ts and title descending, nulls last."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("ts").isNotNull().alias("ts_present"),
        F.col("ts").alias("ts"),
        F.col("title").isNotNull().alias("title_present"),
        F.col("title").alias("title"),
    )


def first_sightings(df: DataFrame) -> DataFrame:
    """One row per article with title, ts and landed_at of its first sighting."""
    first = (
        sightings_of_articles(df)
        .groupBy(*ARTICLE_KEY)
        .agg(F.min(_first_key()).alias("_first"))
    )
    return first.select(
        *ARTICLE_KEY,
        F.col("_first.title").alias("title"),
        F.col("_first.ts").alias("ts"),
        F.col("_first.landed_at").alias("landed_at"),
    )


def article_summary(df: DataFrame) -> DataFrame:
    """One row per article: first_seen, last_seen, sightings, title and ts of its latest sighting.

    The row layout of the article table; two summaries of the same article
    combine with :func:`merge_article_summaries`.
    """
    agg = (
        sightings_of_articles(df)
        .groupBy(*ARTICLE_KEY)
        .agg(
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            F.count("*").alias("sightings"),
            F.max(_latest_key()).alias("_latest"),
        )
    )
    return agg.select(
        *ARTICLE_KEY,
        "first_seen",
        "last_seen",
        "sightings",
        F.col("_latest.title").alias("title"),
        F.col("_latest.ts").alias("ts"),
    )


def merge_article_summaries(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert: combine an article table with the summary of a new batch.

    Articles only in ``current`` pass through, new ones are inserted and shared
    ones are combined (min/max of times, sum of sightings, latest title).  The
    combine is one hash aggregate over the union, keyed by article.
    """
    cols = ["source", "url", "first_seen", "last_seen", "sightings", "title", "ts"]
    both = current.select(*cols).unionByName(update.select(*cols))
    latest = F.struct(
        F.col("last_seen").alias("landed_at"),
        F.col("ts").isNotNull().alias("ts_present"),
        F.col("ts").alias("ts"),
        F.col("title").isNotNull().alias("title_present"),
        F.col("title").alias("title"),
    )
    merged = both.groupBy(*ARTICLE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").cast("bigint").alias("sightings"),
        F.max(latest).alias("_latest"),
    )
    return merged.select(
        *ARTICLE_KEY,
        "first_seen",
        "last_seen",
        "sightings",
        F.col("_latest.title").alias("title"),
        F.col("_latest.ts").alias("ts"),
    )


def article_keyword_counts(df: DataFrame) -> DataFrame:
    """Keyword occurrences counting each article once, by its first sighting's title."""
    return keyword_counts(first_sightings(df), "title")


def daily_source_report(df: DataFrame) -> DataFrame:
    """Per non-null source and landing day: sightings, articles, first_ts, last_ts."""
    return (
        df.filter(F.col("source").isNotNull())
        .groupBy("source", F.to_date("landed_at").alias("day"))
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct(F.when(has_url(), F.col("url"))).alias("articles"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
