"""The day's news: top keywords with a headline behind each.

A story is a distinct (source, title) pair of one day, so an entry that is polled
again adds nothing.  Sightings are reduced to stories and then to titles before any
title is split into words, and all later steps are partial + final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import keywords


def daily_top_keywords(headlines: DataFrame, k: int = 15) -> DataFrame:
    """Per day with stories: day, stories, top (word, count, title of the ``k`` most frequent keywords).

    ``title`` is the most sighted one with that word on the day, ties to the first.
    """
    sightings = headlines.where("title IS NOT NULL").groupBy(F.to_date("landed_at").alias("day"), "source", "title").count()
    titles = sightings.groupBy("day", "title").agg(F.count("*").alias("stories"), F.sum("count").alias("rows"))
    # A null word in every title counts the stories along with the keywords.
    words = F.explode(F.concat(keywords("title"), F.array(F.lit(None).cast("string"))))
    counted = titles.select("day", "stories", F.struct((-F.col("rows")).alias("order"), "title").alias("seen"), words.alias("word"))
    counted = counted.groupBy("day", "word").agg(F.sum("stories").alias("count"), F.min("seen")["title"].alias("title"))
    order = Window.partitionBy("day").orderBy(F.col("word").isNotNull(), F.desc("count"), "word")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    ranked = F.array_sort(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("rank", "word", "count", "title"))))
    return top.groupBy("day").agg(
        F.max(F.when(F.col("word").isNull(), F.col("count"))).alias("stories"),
        F.transform(ranked, lambda w: F.struct(w["word"].alias("word"), w["count"].alias("count"), w["title"].alias("title"))).alias("top"),
    )
