"""Parquet tables of a folder, one file per table.

Stored times are UTC wall-clock values.  Parquet files written without a zone
load as ``timestamp_ntz``; we cast them to ``timestamp`` so that windows,
watermarks and formats agree, and jobs pin the session time zone to UTC so that
the cast keeps the wall-clock value.  The cast sits in the scan's projection,
so column pruning and null-filter pushdown still reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def use_utc(spark: SparkSession) -> None:
    """Interpret stored wall-clock times as UTC in this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None when its folder doesn't exist yet.

    Every other failure is raised, so data that can't be read never counts as absent.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp``."""
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, timestamps as UTC ``timestamp`` values."""
    use_utc(spark)
    return with_utc_timestamps(spark.read.parquet(table_path(folder, name)))


def headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed headline sightings: source, title, url, ts, landed_at."""
    return read_table(spark, folder, "headlines")


def headline_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed JSON Lines files: file_name, line_no, landed_at, line."""
    return read_table(spark, folder, "headline_lines")


def feed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched feed documents: fetch_id, feed_id, source, fetched_at, payload."""
    return read_table(spark, folder, "feed_payloads")


def feed_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Configured feeds: feed_id, source, feed_url, lang, section, added_at, active."""
    return read_table(spark, folder, "feed_registry")


def summary_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Logged text-generator attempts for summary requests."""
    return read_table(spark, folder, "summary_replies")
