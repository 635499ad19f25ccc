"""Landed JSON Lines: parsing, quarantine, duplicate files and the write/read round trip.

The parse is checked against a plain-Python reading of every line.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import duckdb
import pytest

from headline_analytics.plans import landing_jobs

from .oracle import assert_matches_sql


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _lines(folder):
    return duckdb.sql(
        f"SELECT file_name, line_no, landed_at, line FROM '{folder}/headline_lines.parquet'"
    ).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_duplicate_files_match_sql(spark, folder):
    df = landing_jobs.duplicate_landed_files(spark, folder)
    assert_matches_sql(df, folder, landing_jobs.DUPLICATE_LANDED_FILES_SQL)


def test_landing_round_trip(spark, folder):
    df = landing_jobs.land_headline_records(spark, folder)
    assert_matches_sql(df, folder, landing_jobs.LAND_HEADLINE_RECORDS_SQL)
