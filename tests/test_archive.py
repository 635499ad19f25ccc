"""The archive of landed files, with hand-made lines."""

from __future__ import annotations

import datetime as dt

from headline_analytics.sources.archive import archive_lines, read_archive

DAY = dt.datetime(2025, 3, 1, 12)
FILES = [
    ("a", 0, ['{"title": "one", "ts": "2025-03-01T10:00:00"}', "{broken", "", '{"source": "s"}']),
    ("b", 1, ['{"title": "two"}', '{"title": "two"}']),
    ("copy of a", 1, ['{"title": "one", "ts": "2025-03-01T10:00:00"}', "{broken", "", '{"source": "s"}']),
    ("c", 2, ["{only broken"]),
    ("copy of b", 3, ['{"title": "two"}', '{"title": "two"}']),
]


def _lines(spark, files):
    rows = [(name, i, DAY + dt.timedelta(days=day), line) for name, day, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp, line string")


def _archived(spark, path):
    return sorted((str(r.landed_day), r.file_name, r.line_no, r.title, r.ts) for r in read_archive(spark, path).collect())


EXPECTED = [
    ("2025-03-01", "a", 1, "one", dt.datetime(2025, 3, 1, 10)),
    ("2025-03-01", "a", 4, None, None),
    ("2025-03-02", "b", 1, "two", None),
    ("2025-03-02", "b", 2, "two", None),
]


def test_archiving_again_changes_nothing(spark, scratch):
    path = f"{scratch}/archive"
    assert _archived(spark, path) == []
    for _ in range(2):
        archive_lines(_lines(spark, FILES), path)
        assert _archived(spark, path) == EXPECTED


def test_several_runs_equal_one(spark, scratch):
    path = f"{scratch}/archive"
    for upto in (1, 3, 5):  # a run may list files that are archived already
        archive_lines(_lines(spark, FILES[upto - 2 if upto > 1 else 0 : upto]), path)
    assert _archived(spark, path) == EXPECTED


def test_unfinished_run_does_not_count(spark, scratch):
    path = f"{scratch}/archive"
    archive_lines(_lines(spark, FILES[:1]), path)
    stray = "landed_day=2025-03-05/run=unfinished"
    read_archive(spark, path).drop("landed_day").write.parquet(f"{path}/records/{stray}")
    assert _archived(spark, path) == EXPECTED[:2]
