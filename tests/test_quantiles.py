"""Exact lower median per group against sorting each group in Python."""

from __future__ import annotations

import math
import random

from headline_analytics.operators.quantiles import lower_median


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in ["hot"] * 3000 + ["a"] * 7 + ["b"] * 1 + ["c"] * 2:
        rows.append((g, rng.choice([rng.randint(-200000, 200000), rng.randint(0, 5), 86400 * rng.randint(0, 900)])))
    rows += [("a", None), (None, 3), (None, -1), (None, 10)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v", bits=8).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == want
