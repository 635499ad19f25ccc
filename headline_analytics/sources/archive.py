"""The archive of landed files: one table by landing day for later batch jobs.

Many small landed files fold into few Parquet files, free of broken lines and of
files that repeat an earlier file's content.  Below the archive's folder lie

* ``records/landed_day=<day>/run=<id>``: the records that a run added;
* ``files/run=<id>``: the files that a run has seen, with a fingerprint of their
  content.  A run writes this table last, and records count only with it, so a
  run that stopped half way leaves nothing in the archive.

Archiving the same files again adds nothing.  Files may come in several runs in
the order of landing, with the same archive as one run over all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import landed
from .tables import read_if_written

RECORD_COLUMNS = ["landed_day", "file_name", "line_no", "landed_at", "source", "title", "url", "ts"]
RECORD_DDL = (
    "file_name string, line_no int, landed_at timestamp, source string, title string, url string, "
    "ts timestamp, landed_day date, run string"
)
FILE_DDL = "file_name string, landed_at timestamp, n_lines bigint, fp1 decimal(38,0), fp2 decimal(38,0), run string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_written(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if found is None else found


def archive_lines(lines: DataFrame, path: str) -> None:
    """Add the files of ``lines`` (file_name, line_no, landed_at, line) not archived yet."""
    spark, run = lines.sparkSession, uuid.uuid4().hex
    known = _read(spark, f"{path}/files", FILE_DDL).drop("run")
    new = landed.file_fingerprints(lines).join(known.select("file_name"), "file_name", "left_anti")
    content = ["n_lines", "fp1", "fp2"]
    every = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    originals = every.groupBy(*content).agg(F.min(F.struct("is_new", "landed_at", "file_name"))["file_name"].alias("original"))
    files = new.join(originals, content).persist()  # one small row for each new file
    try:
        if files.isEmpty():
            return
        first = files.where(F.col("file_name") == F.col("original")).select("file_name")
        records = landed.classify_lines(lines).where(~F.col("reason").eqNullSafe("malformed")).join(first, "file_name", "left_semi")
        dated = records.withColumn("landed_day", F.to_date("landed_at")).select(*RECORD_COLUMNS, F.lit(run).alias("run"))
        # Rebalancing gathers the rows of a day, and splits a day too large for one task.
        dated.hint("rebalance", F.col("landed_day")).write.mode("append").partitionBy("landed_day", "run").parquet(f"{path}/records")
        files.select("file_name", "landed_at", *content).write.parquet(f"{path}/files/run={run}")
    finally:
        files.unpersist()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records; no rows where nothing was archived."""
    finished = _read(spark, f"{path}/files", FILE_DDL).select("run").distinct()
    return _read(spark, f"{path}/records", RECORD_DDL).join(finished, "run", "left_semi").select(*RECORD_COLUMNS)
