"""Gate, running streams, approximations, partition independence and plan shape."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from riffle.operators import approx, catalogue, kpis, plays
from riffle.plans import table_jobs
from riffle.sources import tables
from riffle.streaming import running


def test_strict_gate_makes_every_failure_fatal(spark, data_root):
    gate = table_jobs.quality_gate(spark, f"{data_root}/sf0.001", strict=True)
    rows = gate.collect()
    assert rows and all(r.fatal for r in rows)


def test_running_hourly_listeners_equal_batch_after_restarts(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    objs = tables.play_files(spark, tables_dir).orderBy("arrived_at").collect()
    source, state = f"{scratch}/src", f"{scratch}/state"
    result = None
    for i in range(0, len(objs), 5):
        for o in objs[i : i + 5]:
            target = os.path.join(source, o.path)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as fh:
                fh.write(o.content.encode("utf-8"))
        result = running.run_hourly_listeners(spark, source, state, max_files_per_trigger=3)
    batch = plays.valid_plays(table_jobs.play_log_of_objects(spark, tables_dir))
    expected = batch.groupBy("hour").agg(F.count(F.lit(1)).alias("p"), F.count_distinct("user_id").alias("u"))
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in expected.collect())


def _equal_files(source, play, n=30):
    """Write ``n`` files of one play each; the bytes of ten of them."""
    text = f"user_id,track_id,listen_time\n{play}\n"
    os.makedirs(source)
    for i in range(n):
        with open(f"{source}/{i}.csv", "w") as fh:
            fh.write(text)
    return 10 * len(text)


def test_approximations_stay_within_their_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    valid, clean = plays.valid_plays(tables.plays(spark, d)), catalogue.clean_tracks(tables.tracks(spark, d))
    exact_h = {r.hour: r for r in kpis.hourly_kpis(valid, clean).collect()}
    for r in approx.approx_unique_listeners_per_hour(valid, clean).collect():
        assert abs(r.unique_listeners_estimate - exact_h[r.hour].unique_listeners) <= 0.05 * exact_h[r.hour].unique_listeners
    for r in approx.approx_track_diversity_per_hour(valid, clean).collect():
        assert abs(r.track_diversity_estimate - exact_h[r.hour].track_diversity_index) <= 0.05 * exact_h[r.hour].track_diversity_index
    exact_g = {r.track_genre: r.unique_listeners for r in kpis.unique_listeners_per_genre(valid, clean).collect()}
    est_g = {r.track_genre: r.unique_listeners_estimate for r in approx.approx_unique_listeners_per_genre(valid, clean).collect()}
    assert est_g.keys() == exact_g.keys()
    assert all(abs(est_g[g] - exact_g[g]) <= 0.05 * exact_g[g] for g in exact_g)
    top = {r.hour: r for r in approx.approx_top_artist_per_hour(valid, clean).collect()}
    assert {h: r.top_artist for h, r in top.items()} == {h: r.top_artist_per_hour for h, r in exact_h.items()}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/odd"
    valid = plays.valid_plays(tables.plays(spark, d))
    clean = catalogue.clean_tracks(tables.tracks(spark, d))
    base = sorted(tuple(r) for r in kpis.genre_kpis(valid, clean).collect())
    shuffled = sorted(tuple(r) for r in kpis.genre_kpis(valid.repartition(13), clean.repartition(3)).collect())
    assert base == shuffled
    for r in kpis.genre_kpis(valid, clean).collect():
        assert r.listen_count >= r.plays
    for r in kpis.hourly_kpis(valid, clean).collect():
        assert 0 < r.track_diversity_index <= 1


def _subtrees(plan: str, marker: str) -> list[str]:
    """Text of every subtree of a plan tree string whose root line has ``marker``."""
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))

    out = []
    for i, line in enumerate(lines):
        if marker in line:
            d, body = depth(line), [line]
            for nxt in lines[i + 1 :]:
                if depth(nxt) <= d:
                    break
                body.append(nxt)
            out.append("\n".join(body))
    return out


def test_kpi_plans_use_no_python_and_no_play_sized_window(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (table_jobs.genre_kpis(spark, d), table_jobs.hourly_kpis(spark, d), table_jobs.quality_report(spark, d)):
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    genre = table_jobs.genre_kpis(spark, d)
    genre.write.format("noop").mode("overwrite").save()
    final = genre._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    windows = _subtrees(final, "Window ")
    # The only window counts catalogue rows per track; plays never reach it.
    assert windows and all("plays.parquet" not in w for w in windows)
    assert all("tracks.parquet" in w for w in windows)


def test_hourly_kpis_read_the_play_log_once(spark, data_root):
    df = table_jobs.hourly_kpis(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("plays.parquet") == 1


def test_user_rows_of_hourly_kpis_are_dealt_by_user(spark, data_root):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = table_jobs.hourly_kpis(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert re.search(r"hashpartitioning\(track_id#\w+, spread#", plan), plan
