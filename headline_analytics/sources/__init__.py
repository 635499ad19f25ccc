"""Readers and writers: Parquet tables, landed JSON Lines files, feed documents."""
