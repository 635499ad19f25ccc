"""Named jobs: each reads the tables of a folder and returns one result DataFrame.

Every job has the signature ``job(spark, tables) -> DataFrame`` where ``tables``
is a folder holding one Parquet file per table (``headlines.parquet`` ...).
Where a job's result can be stated in plain SQL, the SQL sits next to it as a
constant ending in ``_SQL``; it runs in DuckDB over the same tables, registered
as views under their names, and the tests compare the two.
"""
