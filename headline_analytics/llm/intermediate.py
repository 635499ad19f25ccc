"""Results kept between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headline_analytics.sources.workspace import run_folder


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs only its own tasks.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
