"""Late and repeated play files: what they change, and what stays as it was."""

from __future__ import annotations

import datetime
import os

from riffle.plans import deliveries, reach

DAY = datetime.date(2025, 3, 5)


def _deliver(folder, path, hours_later, *plays):
    """Write a small play file, made up for the test, that arrives so many hours later."""
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as out:
        out.write("\n".join(["user_id,track_id,listen_time", *plays]))
    os.utime(target, (1_741_000_000 + 3600 * hours_later,) * 2)


def _log(rows):
    return sorted((r.user_id, r.track_id, str(r.listen_ts), r.n_records, r.n_files, r.first_path) for r in rows.collect())


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_file_delivered_again_changes_only_counts(spark, scratch):
    source, state = f"{scratch}/source", f"{scratch}/state"
    plays = ["1,7,2025-03-01 10:00:00", "01,7,2025-03-01T10:00:00.000", "2,7,2025-03-02 10:00:00", "x,7,2025-03-02 10:00:00"]
    _deliver(source, "a/second.csv", 2, *plays)
    _deliver(source, "b/first.csv", 1, plays[2])
    assert _log(deliveries.merge_deliveries(spark, source, state)) == [
        (1, 7, "2025-03-01 10:00:00", 2, 1, "a/second.csv"),
        (2, 7, "2025-03-02 10:00:00", 2, 2, "b/first.csv"),
    ]
    _deliver(source, "a/again.csv", 3, *plays)
    again = [(1, 7, "2025-03-01 10:00:00", 4, 2, "a/second.csv"), (2, 7, "2025-03-02 10:00:00", 3, 3, "b/first.csv")]
    assert _log(deliveries.merge_deliveries(spark, source, state)) == again
    assert _log(deliveries.merge_deliveries(spark, source, state)) == again  # nothing new


def test_only_touched_days_are_rewritten(spark, scratch):
    source, state = f"{scratch}/source", f"{scratch}/state"
    _deliver(source, "one.csv", 1, "1,7,2025-03-01 10:00:00", "1,7,2025-03-01 10:00:00", "2,7,2025-03-02 10:00:00")
    deliveries.restate_days(spark, source, state, DAY)
    before = _files(f"{state}/listeners")
    _deliver(source, "late.csv", 2, "3,7,2025-03-01 11:00:00")
    _deliver(source, "empty.csv", 2)
    found = deliveries.restate_days(spark, source, state, DAY + datetime.timedelta(1))
    _deliver(source, "same-day.csv", 3, "3,7,2025-03-01 12:00:00", "3,7,2025-03-03 12:00:00")
    found = deliveries.restate_days(spark, source, state, DAY + datetime.timedelta(1))
    rows = sorted((r.refresh_date.day, r.listen_date.day, r.new_plays, r.plays, r.unique_listeners, r.restated)
                  for r in found["restatements"].collect())
    assert rows == [(5, 1, 2, 2, 1, False), (5, 2, 1, 1, 1, False), (6, 1, 2, 4, 2, True), (6, 3, 1, 1, 1, False)]
    assert sorted((r.listen_date.day, r.plays, r.unique_listeners) for r in found["days"].collect()) == [(1, 4, 2), (2, 1, 1), (3, 1, 1)]
    added = _files(f"{state}/listeners") - before
    assert before and added and not any("2025-03-02" in f for f in added)


def test_a_batch_that_runs_again_counts_once(spark, scratch):
    source, state = f"{scratch}/source", f"{scratch}/state"
    _deliver(source, "one.csv", 1, "1,7,2025-03-01 10:00:00")
    want = _log(deliveries.merge_deliveries(spark, source, state))
    # As after a stop between the change of the tables and the stream's own record of it.
    for name in os.listdir(f"{state}/checkpoint/commits"):
        os.remove(f"{state}/checkpoint/commits/{name}")
    assert _log(deliveries.merge_deliveries(spark, source, state)) == want


def test_reach_counts_a_listener_once_in_each_period(spark, scratch):
    source, state = f"{scratch}/source", f"{scratch}/state"
    clean = spark.createDataFrame([(7, "rock"), (7, "pop"), (8, "pop"), (8, "pop")], "track_id long, track_genre string")

    def report():
        found = reach.refresh_reach(spark, source, state, clean).collect()
        return {(r.period, str(r.period_start), r.track_genre): r.unique_listeners for r in found}

    _deliver(source, "one.csv", 1, "1,7,2025-03-03 10:00:00", "1,8,2025-03-04 10:00:00", "2,9,2025-03-04 10:00:00")
    first = report()
    assert first["week", "2025-03-03", "pop"] == first["month", "2025-03-01", "rock"] == 1
    assert first["day", "2025-03-04", None] == first["week", "2025-03-03", None] == 2
    _deliver(source, "late.csv", 2, "2,7,2025-03-02 23:59:59", "1,7,2025-03-03 10:00:00", "3,8,2025-03-04 10:00:00")
    changed = {
        ("day", "2025-03-02", "rock"): 1, ("day", "2025-03-02", "pop"): 1, ("day", "2025-03-02", None): 1,
        ("week", "2025-02-24", "rock"): 1, ("week", "2025-02-24", "pop"): 1, ("week", "2025-02-24", None): 1,
        ("day", "2025-03-04", "pop"): 2, ("day", "2025-03-04", None): 3, ("week", "2025-03-03", "pop"): 2,
        ("week", "2025-03-03", None): 3, ("month", "2025-03-01", "rock"): 2, ("month", "2025-03-01", "pop"): 3,
        ("month", "2025-03-01", None): 3,
    }
    assert report() == first | changed == report()
