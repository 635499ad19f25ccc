"""Run a named job over a folder of tables and write its result as Parquet.

    python -m headline_analytics list
    python -m headline_analytics run top_keywords /data/tables /data/out/top_keywords

Two more commands keep running until they are stopped: ``live`` counts the JSON
Lines files that arrive in a folder and refreshes a snapshot of the counts,
``ingest`` lands the records of arriving feed documents (Parquet files).

    python -m headline_analytics live /data/landing /data/live
    python -m headline_analytics ingest /data/fetches /data/ingest
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from .plans import (
    article_reports,
    feed_jobs,
    headline_counts,
    keyword_reports,
    landing_jobs,
    snapshot_jobs,
    summary_jobs,
    topic_jobs,
)
from .sources.landed import read_headline_stream
from .streaming.ingest import start_feed_ingest
from .streaming.monitor import LiveMonitor
from .streaming.snapshots import SnapshotRefresher

MODULES = (
    headline_counts,
    keyword_reports,
    article_reports,
    landing_jobs,
    feed_jobs,
    summary_jobs,
    snapshot_jobs,
    topic_jobs,
)


def jobs() -> dict:
    """Every public job function ``job(spark, folder)`` of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


FETCH_DDL = "fetch_id bigint, feed_id bigint, source string, fetched_at timestamp, payload string"


def start_live(spark: SparkSession, landing: str, root: str) -> tuple[LiveMonitor, StreamingQuery]:
    """Count arriving headlines; results, checkpoints and the snapshot live below ``root``."""
    monitor = LiveMonitor(read_headline_stream(spark, landing), f"{root}/counts")
    return monitor, SnapshotRefresher(monitor, f"{root}/snapshot").start(f"{root}/snapshot-clock")


def start_ingest(spark: SparkSession, fetches: str, root: str) -> StreamingQuery:
    """Land the records of arriving feed documents below ``root``."""
    stream = spark.readStream.schema(FETCH_DDL).parquet(fetches)
    return start_feed_ingest(stream, f"{root}/landing", f"{root}/failures", f"{root}/checkpoint")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="headline_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding one Parquet file per table")
    run.add_argument("output", help="folder to write the result to")
    for command, text in (("live", "count arriving headlines"), ("ingest", "land arriving feeds")):
        service = sub.add_parser(command, help=text)
        service.add_argument("incoming", help="folder where files arrive")
        service.add_argument("root", help="folder for results and checkpoints")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.command in ("live", "ingest"):
        spark = SparkSession.builder.appName(f"headline-analytics-{args.command}").getOrCreate()
        if args.command == "live":
            start_live(spark, args.incoming, args.root)[0].await_completion()
        else:
            start_ingest(spark, args.incoming, args.root).awaitTermination()
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"headline-analytics-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
