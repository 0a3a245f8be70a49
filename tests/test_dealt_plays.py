"""Plays are dealt to many tasks by listener, so that no task gets a whole hit track."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from riffle.operators import catalogue, kpis, listeners, payouts

TASKS = 37
QUERIES = {
    "artist_plays": lambda valid, clean: kpis.artist_plays(valid, clean, TASKS),
    "orphan_plays": lambda valid, clean: kpis.orphan_plays(valid, clean, clean, TASKS),
    "listening_sessions": lambda valid, clean: listeners.listening_sessions(valid, tasks=TASKS),
    "unique_listeners_per_genre": lambda valid, clean: kpis.unique_listeners_per_genre(valid, clean, TASKS),
    "enriched_plays": lambda valid, clean: kpis.enriched_plays(valid, clean, TASKS),
    "artist_payout_shares": lambda valid, clean: payouts.artist_payout_shares(valid, clean, TASKS),
}


@pytest.fixture()
def hit(spark):
    """One track played once by each of 400 listeners, and two catalogue rows of it."""
    at = datetime.datetime(2025, 3, 1, 8)
    valid = spark.createDataFrame([(u, 7, at, 8) for u in range(400)], "user_id long, track_id long, listen_ts timestamp_ntz, hour int")
    rows = [(7, "a", "pop", 1000, "50"), (7, "a", "rock", 1000, "50")]
    return valid, spark.createDataFrame(rows, "track_id long, artists string, track_genre string, duration_ms long, popularity string")


def test_a_hit_track_is_spread_and_joined_in_full(hit):
    valid, clean = hit
    dealt = catalogue.dealt_by_track(valid, TASKS)
    assert dealt.select(F.spark_partition_id()).distinct().count() > 8
    for how in ("inner", "left"):
        assert catalogue.join_tracks(dealt, clean, how).count() == 800
    assert catalogue.join_tracks(dealt, clean.limit(0), "left").count() == 400


@pytest.mark.parametrize("name", QUERIES)
def test_plays_are_dealt_to_the_tasks_asked_for(hit, name):
    found = QUERIES[name](*hit)
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = "user_id" if name == "listening_sessions" else "track_id"
    assert any(f"hashpartitioning({keys}" in line and f", {TASKS})" in line for line in plan.splitlines())
    found.collect()
