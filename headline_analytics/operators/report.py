"""Dashboard figures and chart tables derived from the count results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keywords
from ..functions.times import hour_label
from .topk import count_order, rank_all


def overview(headlines: DataFrame) -> DataFrame:
    """One row: total_headlines, active_sources, time_windows, unique_keywords.

    The table is read once: each row gives a key for its source, one for its hour and
    one for each of its keywords, and the figures are sums over the counted keys.
    Each is 0 for empty input; the result always has one row.
    """
    key = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
    hour = F.when(F.col("ts").isNotNull(), key("hour", F.floor(F.unix_seconds("ts") / 3600)))
    words = F.transform(F.coalesce(keywords("title"), F.array()), lambda word: key("word", word))
    keys = F.concat(F.array(key("source", F.col("source")), hour), words)
    counted = headlines.select(F.explode(keys).alias("key")).where("key IS NOT NULL").groupBy("key.kind", "key.value").count()
    return counted.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "source", F.col("count"))), F.lit(0)).cast("bigint").alias("total_headlines"),
        *(F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("source", "active_sources"), ("hour", "time_windows"), ("word", "unique_keywords"))),
    )


def corpus_size(df: DataFrame, text: str = "title") -> DataFrame:
    """One row: rows (all rows) and titled (rows with a non-null title)."""
    return df.agg(F.count("*").alias("rows"), F.count(text).alias("titled"))


def rank_sources(by_source: DataFrame) -> DataFrame:
    """Sources by count descending, then name ascending with null last.  -> rank, source, count."""
    return rank_all(by_source, count_order("count", "source")).select("rank", "source", "count")


def volume_timeline(by_window: DataFrame) -> DataFrame:
    """Windows in time order: seq, window_start, label (HH:mm), count."""
    ranked = rank_all(by_window, [F.col("window_start").asc()], rank="seq")
    return ranked.select(
        "seq", "window_start", hour_label("window_start").alias("label"), "count"
    )


def keyword_table(top: DataFrame, k: int = 10) -> DataFrame:
    """The dashboard's keyword table: rank, Keyword, Mentions for the first ``k`` ranks."""
    return top.filter(F.col("rank") <= k).select(
        "rank", F.col("word").alias("Keyword"), F.col("count").alias("Mentions")
    )
