"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from headline_analytics.__main__ import jobs, main


def test_runs_a_job(spark, data_root, scratch):
    out = os.path.join(scratch, "corpus_size")
    assert main(["run", "corpus_size", os.path.join(data_root, "sf0.001"), out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row.rows >= row.titled > 0
