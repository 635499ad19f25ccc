"""Jobs over landed JSON Lines files: load, quarantine, audit and land records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import archive, landed, tables, workspace


def load_landed_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines read with the fixed headline schema; bad lines as null rows."""
    return landed.load_landed_headlines(tables.headline_lines(spark, folder))


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of bad landed lines with a reason.

    Clean rows go to a headline table and bad lines to a quarantine table, both
    in a new folder of this run; the quarantine table is returned.
    """
    out = workspace.run_folder(spark, "quarantine")
    landed.write_quarantine(tables.headline_lines(spark, folder), f"{out}/headlines", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files repeating an earlier file's content under another name."""
    return landed.duplicate_files(tables.headline_lines(spark, folder))


DUPLICATE_LANDED_FILES_SQL = """
WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS n,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM headline_lines GROUP BY file_name
),
g AS (SELECT *, first_value(file_name) OVER (PARTITION BY n, content ORDER BY landed_at, file_name) AS copy_of FROM f)
SELECT file_name, copy_of FROM g WHERE file_name <> copy_of
"""


def landed_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: line count, malformed and bad-ts lines, and whether it is a copy."""
    return landed.landed_file_stats(tables.headline_lines(spark, folder))


def archive_landed_files(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Fold landed files into the archive in ``archive_path`` (or a new folder) and read it back."""
    path = archive_path or workspace.run_folder(spark, "archive")
    archive.archive_lines(tables.headline_lines(spark, folder), path)
    return archive.read_archive(spark, path)


def land_headline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land every headline row as JSON Lines in a new folder and read the files back."""
    out = workspace.run_folder(spark, "landed")
    records = tables.headlines(spark, folder).select("source", "title", "url", "ts")
    if not landed.write_headlines(records, out):
        return spark.createDataFrame([], landed.HEADLINE_SCHEMA)
    return landed.read_headlines(spark, out)


LAND_HEADLINE_RECORDS_SQL = """
SELECT source, title, url, date_trunc('second', ts) AS ts FROM headlines
"""

