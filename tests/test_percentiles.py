"""Exact percentiles: the sketch-bounded bands give the same values as ranking
whole groups, with ties, a null group key and groups of every size."""

from __future__ import annotations

import math
import random

from partlake.operators import apps as A


def _exact(vals, p):
    s = sorted(vals)
    return s[math.ceil(p * len(s)) - 1]


def test_banded_percentiles_equal_full_ranking(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    # Made-up durations: a large group with many ties, a null-keyed group, tiny groups.
    rows += [("big", "T", float(rng.randint(0, 300))) for _ in range(20000)]
    rows += [(None, "T", float(rng.random() * 1000)) for _ in range(3000)]
    rows += [("one", "T", 7.0), ("two", "T", 1.0), ("two", "T", 2.0)]
    df = spark.createDataFrame(rows, "queue string, app_type string, duration double")
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    monkeypatch.setattr(A, "EXACT_RANK_ROWS", 10)
    got = {(r.queue, r.app_type): (r.n, r.p50, r.p90, r.p99)
           for r in A._exact_percentiles(df, ["queue", "app_type"], "duration", probs).collect()}
    groups = {}
    for q, t, d in rows:
        groups.setdefault((q, t), []).append(d)
    want = {k: (len(v), *[_exact(v, p) for p in probs.values()]) for k, v in groups.items()}
    assert got == want
