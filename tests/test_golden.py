"""Hand-worked cases: squared listen counts, ties, fan-out, degenerate groups."""

from __future__ import annotations

import datetime as dt

import pytest

from riffle.operators import catalogue, cleaning, kpis, plays

TRACK_HEADER = ["Track ID", "Artists", "Track Genre", "Duration ms", "Popularity"]
F3_TRACKS = [
    (1, "Ada", "rock", 200000, "50"),
    (2, "Bo", "rock", 100000, "100"),
    (3, "Cy", "jazz", 300000, "80"),
    (4, "Ada", "jazz", 180000, "unknown"),
    (5, "Di", "pop", 210000, "90"),
    (6, "", "rock", 150000, "99"),
]
F3_STREAMS = [
    ("1", "2", "2024-01-01 09:05:00"),
    ("1", "1", "2024-01-01 09:10:00"),
    ("2", "1", "2024-01-01 09:20:00"),
    ("3", "3", "2024-01-01 10:00:00"),
    ("3", "3", "2024-01-01 10:00:00"),
    ("1", "4", "2024-01-01 10:15:00"),
    ("2", "6", "2024-01-01 10:30:00"),
    ("9", "99", "2024-01-01 10:45:00"),
    ("", "1", "2024-01-01 11:00:00"),
    ("2", "1", "2024-01-02 09:30:00"),
]
TRACK_SCHEMA = "`Track ID` bigint, Artists string, `Track Genre` string, `Duration ms` bigint, Popularity string"
STREAM_SCHEMA = "user_id string, track_id string, listen_time string"


def _kpis(spark, track_rows, stream_rows):
    tracks = cleaning.normalise_columns(spark.createDataFrame(track_rows, TRACK_SCHEMA))
    clean = catalogue.clean_tracks(tracks)
    valid = plays.valid_plays(spark.createDataFrame(stream_rows, STREAM_SCHEMA))
    genre = sorted(tuple(r) for r in kpis.genre_kpis(valid, clean).collect())
    hourly = sorted(tuple(r) for r in kpis.hourly_kpis(valid, clean).collect())
    return genre, hourly


def test_f3_listen_count_is_sum_of_squares_and_ties_go_to_first_play(spark):
    genre, hourly = _kpis(spark, F3_TRACKS, F3_STREAMS)
    assert genre == [
        ("jazz", 5, 260000.0, 480000.0, 3, 3),
        ("rock", 10, 175000.0, 400000.0, 2, 4),
    ]
    assert hourly == [(9, 2, "Ada", 0.5), (10, 4, "Cy", 0.8)]


def test_f4_duplicate_catalogue_key_fans_out(spark):
    genre, hourly = _kpis(spark, F3_TRACKS + [(1, "Ada", "jazz", 200000, "50")], F3_STREAMS)
    assert genre == [
        ("jazz", 23, 230000.0, 780000.0, 3, 6),
        ("rock", 19, 175000.0, 400000.0, 2, 4),
    ]
    assert hourly[0][:3] == (9, 2, "Ada") and hourly[0][3] == pytest.approx(2 / 7)
    assert hourly[1] == (10, 4, "Cy", 0.8)


def test_f5_genre_without_score_and_hour_without_artist(spark):
    tracks = [(1, "Zed", "folk", 100000, "unknown"), (2, "Abe", "folk", 200000, "unknown")]
    streams = [("1", "1", "2024-01-01 00:00:00"), ("1", "2", "2024-01-01 00:59:59"), ("2", "99", "2024-01-01 23:00:00")]
    genre, hourly = _kpis(spark, tracks, streams)
    assert genre == [("folk", 2, 150000.0, 0.0, None, 2)]
    assert hourly == [(0, 1, "Abe", 1.0), (23, 1, None, 1.0)]


def test_empty_inputs_give_empty_outputs(spark):
    genre, hourly = _kpis(spark, [], [])
    assert genre == [] and hourly == []


def test_late_play_keeps_its_own_date(spark):
    tracks = [(1, "Ada", "rock", 200000, "50")]
    streams = [("1", "1", "2025-02-10 08:00:00"), ("2", "1", "2025-03-10T08:30:00.25")]
    clean = catalogue.clean_tracks(cleaning.normalise_columns(spark.createDataFrame(tracks, TRACK_SCHEMA)))
    valid = plays.valid_plays(spark.createDataFrame(streams, STREAM_SCHEMA))
    by_date = sorted(tuple(r) for r in kpis.hourly_kpis_by_date(valid, clean).collect())
    assert [r[:2] for r in by_date] == [(dt.date(2025, 2, 10), 8), (dt.date(2025, 3, 10), 8)]
