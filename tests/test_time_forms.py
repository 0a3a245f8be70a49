"""Listen times in several written forms, and reading CSV without a schema."""

from __future__ import annotations

import pytest

from riffle.functions.text import listen_ts, time_written_as
from riffle.operators import plays

LOG = "user_id string, track_id string, listen_time string"


@pytest.mark.parametrize(
    ("form", "text", "expected"),
    [
        ("%d/%m/%Y %H:%M", "05/03/2025 14:22", "2025-03-05 14:22:00"),
        ("%d/%m/%Y %H:%M", "31/02/2025 14:22", None),
        ("%d/%m/%Y %H:%M", "05/03/2025 24:00", None),
        ("%d/%m/%Y %H:%M", "5/03/2025 14:22", None),
        ("%d/%m/%Y %H:%M", "05/03/2025 14:22\n", None),
        ("%Y%m%dT%H%M%S", "20250309T023000", "2025-03-09 02:30:00"),
        ("[%Y.%m.%d]", "[2025.03.05]", "2025-03-05 00:00:00"),
        ("[%Y.%m.%d]", "[2025x03x05]", None),
    ],
)
def test_written_forms(spark, form, text, expected):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 does not exist there that day
        found = spark.createDataFrame([(text,)], "t string").select(time_written_as(form)("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == expected


@pytest.mark.parametrize("form", ["%H:%M", "%d/%m/%Y %d", "%y-%m-%d", "none"])
def test_unusable_forms_are_refused(form):
    with pytest.raises(ValueError, match="not a form"):
        time_written_as(form)


def test_strict_reading_stops_before_any_row(spark):
    good = [("1", "2", "2025-03-01 10:00:00"), ("1", "2", "01/03/2025 10:00"), ("x", "2", "NA"), ("1", "2", None)]
    forms = (listen_ts, time_written_as("%d/%m/%Y %H:%M"))
    found = plays.plays_by_time_format(spark.createDataFrame(good, LOG), forms, strict=True)
    assert sorted(r.format_no for r in found.collect()) == [1, 2]
    bad = spark.createDataFrame([*good, ("x", "y", "yesterday")], LOG)
    assert plays.plays_by_time_format(bad, forms).count() == 2
    with pytest.raises(plays.UnreadableTimeError, match="yesterday"):
        plays.plays_by_time_format(bad, forms, strict=True)
