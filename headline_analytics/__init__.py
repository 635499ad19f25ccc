"""Headline analytics on Spark.

Turns feed documents and landed headline records into counts, rankings, topic
clusters, keyword summaries and dashboard snapshots.  Every operator takes and
returns DataFrames (or Columns), so the same logic serves batch tables and
Structured Streaming sources.

Packages:

* ``functions`` -- Column expressions: keyword tokenisation, time formats,
  summary text.
* ``operators`` -- DataFrame -> DataFrame building blocks: counts, top-k,
  article tracking, sketches, topic model, summaries, snapshots.
* ``sources`` -- readers and writers: Parquet tables, landed JSON Lines files,
  RSS feed documents, result tables.
* ``streaming`` -- Structured Streaming jobs: live counts, watermarked windows,
  snapshots, article upserts, feed ingest.
* ``plans`` -- named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
