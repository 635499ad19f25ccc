"""Per-batch progress of streaming queries, and the rows a watermark dropped.

Spark's own ``numRowsDroppedByWatermark`` counts rows at the input of the
stateful operator, which for an aggregation are already partially aggregated.
To report dropped *sightings*, we record the watermark Spark used in every
batch (from the query's progress events) and count, per batch, the input rows
whose window had closed under the previous batch's watermark: exactly the rows
the stateful operator discards as late.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class BatchProgressLog(StreamingQueryListener):
    """Collects (query, batch, input rows, watermark) for every finished micro-batch."""

    def __init__(self):
        self._rows: list[tuple] = []
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        with self._lock:
            self._rows.append((str(p.id), p.batchId, p.numInputRows, p.eventTime.get("watermark")))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def rows(self, query: StreamingQuery) -> list[tuple]:
        with self._lock:
            return sorted(r[1:] for r in self._rows if r[0] == str(query.id))

    def wait_for(self, query: StreamingQuery, timeout: float = 60.0) -> None:
        """Wait until the events of the query's last batch have arrived."""
        last = (query.lastProgress or {}).get("batchId")
        deadline = time.time() + timeout
        while last is not None and time.time() < deadline:
            if any(r[0] >= last for r in self.rows(query)):
                return
            time.sleep(0.1)


def watermarks(spark: SparkSession, log: BatchProgressLog, query: StreamingQuery) -> DataFrame:
    """batch_id, input_rows, watermark (timestamp) of every batch of ``query``."""
    rows = [(b, n, w) for b, n, w in log.rows(query)]
    df = spark.createDataFrame(rows, "batch_id long, input_rows long, watermark string")
    return df.withColumn("watermark", F.to_timestamp("watermark"))


def dropped_rows(
    batches: DataFrame, marks: DataFrame, ts: str = "ts", window_hours: int = 1
) -> DataFrame:
    """Per batch: rows, and dropped = rows whose window ended at or before the late threshold.

    ``batches`` holds the input rows with their ``batch_id``; ``marks`` holds
    the watermark Spark used in each batch.  The late threshold of batch ``b``
    is the watermark of batch ``b - 1``, so batches 0 and 1 drop nothing; rows
    with a null time are never dropped.  -> batch_id, rows, dropped.
    """
    threshold = marks.select((F.col("batch_id") + 1).alias("batch_id"), F.col("watermark").alias("_late"))
    size = window_hours * 3600
    window_end = F.timestamp_seconds(F.floor(F.unix_seconds(ts) / size) * size + size)
    late = F.col(ts).isNotNull() & F.col("_late").isNotNull() & (window_end <= F.col("_late"))
    per_batch = batches.join(threshold, "batch_id", "left")
    return per_batch.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count(F.when(late, 1)).alias("dropped"),
    )
