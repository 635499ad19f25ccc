"""Jobs that publish and serve the dashboard snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counts, keywords, snapshot, topk
from ..operators.summaries import Generator
from ..sources import landed, snapshots, tables, workspace
from . import feed_jobs


def snapshot_of(headlines: DataFrame) -> DataFrame:
    """The snapshot row of a headline table: source counts, hourly windows, top 15 words."""
    return snapshot.build_snapshot(
        counts.source_counts(headlines),
        counts.window_counts(headlines.filter(F.col("ts").isNotNull())),
        topk.top_keywords(keywords.keyword_counts(headlines), 15),
    )


def build_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot of the headline table, publish it as a JSON document and read it back."""
    out = workspace.run_folder(spark, "snapshot")
    snapshots.write_snapshot(snapshot_of(tables.headlines(spark, folder)), out)
    return snapshots.read_snapshot(spark, out)


def serve_snapshot_summary(
    spark: SparkSession, folder: str, generators: Sequence[Generator] = ()
) -> DataFrame:
    """Publish a snapshot, read the latest document back and add a summary of its top words."""
    out = workspace.run_folder(spark, "snapshot")
    snapshots.write_snapshot(snapshot_of(tables.headlines(spark, folder)), out)
    return snapshot.with_summary(snapshots.read_snapshot(spark, out), generators)


def feeds_to_dashboard(spark: SparkSession, folder: str, generators: Sequence[Generator] = ()) -> DataFrame:
    """Rebuild the dashboard's document from fetched feeds: ingest, land, count, publish, summarise."""
    out = workspace.run_folder(spark, "dashboard")
    feed_jobs.ingest(tables.feed_payloads(spark, folder), f"{out}/incoming", f"{out}/failed_feeds")
    headlines = tables.read_if_written(lambda: landed.read_headlines(spark, f"{out}/incoming"))
    if headlines is None:  # no feed had an entry
        headlines = spark.createDataFrame([], landed.HEADLINE_SCHEMA)
    snapshots.write_snapshot(snapshot_of(headlines), f"{out}/snapshot")
    return snapshot.with_summary(snapshots.read_snapshot(spark, f"{out}/snapshot"), generators)
