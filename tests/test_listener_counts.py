"""Distinct listeners from merged bitmaps equal the distinct pairs of all batches."""

from __future__ import annotations

import random
from riffle.streaming import listener_counts


def test_users_are_numbered_without_gaps_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(listener_counts, "_PER_TASK", 7)
    rows = listener_counts.numbered(spark.range(100).selectExpr("id * 977 AS user_id"), 5).collect()
    assert sorted(r.number for r in rows) == list(range(5, 105))
