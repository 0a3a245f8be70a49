"""Event-time daily plays: closed days are final, late plays for them are dropped."""

from __future__ import annotations

import datetime
import os
import time

from riffle.streaming import running

HEADER = "user_id,track_id,listen_time\n"


def _write(root: str, name: str, rows: list[str]) -> None:
    path = os.path.join(root, "streaming-data", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(HEADER + "".join(r + "\n" for r in rows))


def test_days_close_after_the_lateness_limit(spark, scratch):
    source, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    _write(source, "a.csv", [
        "1,10,2025-03-01 08:00:00", "2,10,2025-03-01 09:00:00", "3,11,2025-03-01 23:59:59",
        "1,10,2025-03-02 10:00:00", "2,12,2025-03-02 11:00:00",
        "4,13,2025-03-05 12:00:00", "u5,13,2025-03-03 12:00:00",
    ])
    running.run_event_time_daily_plays(spark, source, state, lateness="1 day")
    # A play for 1 March arriving after that day closed, and one for a new day.
    _write(source, "b.csv", ["7,10,2025-03-01 10:00:00", "8,14,2025-03-06 10:00:00"])
    result = {r.listen_date.isoformat(): r.plays for r in running.run_event_time_daily_plays(
        spark, source, state, lateness="1 day").collect()}
    assert result["2025-03-01"] == 3
    assert result["2025-03-02"] == 2
    assert "2025-03-03" not in result
    assert "2025-03-06" not in result


def test_a_wrong_date_does_not_close_other_days(spark, scratch):
    source, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    today = datetime.date.today()
    old, new = today - datetime.timedelta(days=1), today + datetime.timedelta(days=1)
    _write(source, "a.csv", [f"1,10,{old} 08:00:00", "2,10,9999-12-30 09:00:00"])
    running.run_event_time_daily_plays(spark, source, state, lateness="4 days")
    _write(source, "b.csv", [f"3,10,{old} 10:00:00", f"4,10,{new} 10:00:00"])
    running.run_event_time_daily_plays(spark, source, state, lateness="4 days")
    # Six days later the days so far close, with the play of the second file.
    _write(source, "c.csv", ["5,10,9999-12-30 10:00:00"])
    later = time.time() + 6 * 86400
    os.utime(os.path.join(source, "streaming-data", "c.csv"), (later, later))
    result = {str(r.listen_date): r.plays for r in running.run_event_time_daily_plays(
        spark, source, state, lateness="4 days").collect()}
    assert result == {str(old): 2, str(new): 1, "9999-12-30": 1}
