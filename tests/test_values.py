"""Value rules: tokens, ids, times, numbers, names, and cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riffle.functions import NULL_TOKENS, decimal_value, digit_id, listen_ts, normalised_names
from riffle.operators import cleaning


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_listen_time_is_strict_and_zone_free(spark):
    values = [
        "2025-03-01 10:00:00",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00.5",
        "2025-03-01 10:00:00.123456",
        "2025-03-01 10:00:00.1234567",
        "2025-02-30 10:00:00",
        "2025-03-01 25:00:00",
        "2025-13-01 00:00:00",
        "05/03/2025 14:22",
        " 2025-03-01 10:00:00",
        "2025-03-01 10:00:00\n",
        "",
        "NA",
        None,
    ]
    got = _one(spark, values, listen_ts)
    assert got[:4] == [
        dt.datetime(2025, 3, 1, 10),
        dt.datetime(2025, 3, 1, 10),
        dt.datetime(2025, 3, 1, 10, 0, 0, 500000),
        dt.datetime(2025, 3, 1, 10, 0, 0, 123456),
    ]
    assert got[4:] == [None] * 10


def test_digit_ids(spark):
    got = _one(spark, ["42", "007", "42.0", "-5", "u3", "", "NA", " 1", "99999999999999999999", None], digit_id)
    assert got == [42, 7, None, None, None, None, None, None, None, None]


def test_popularity_reads_leniently(spark):
    got = _one(spark, ["57.0", " 63", "63 ", "+4", "1e2", ".5", "unknown", "-", "NaN", "inf", "1d", "", None, "1e999"],
               decimal_value)
    assert got == [57.0, 63.0, 63.0, 4.0, 100.0, 0.5, None, None, None, None, None, None, None, None]


def test_null_tokens_exact_and_idempotent(spark):
    values = list(NULL_TOKENS) + [" NA", "na", "None ", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = cleaning.replace_null_tokens(df)
    twice = cleaning.replace_null_tokens(once)
    got = [r[0] for r in once.collect()]
    assert got == [None] * len(NULL_TOKENS) + [" NA", "na", "None ", "x", None]
    assert [r[0] for r in twice.collect()] == got


def test_name_normalisation_and_collision():
    assert normalised_names(["Track ID", " Genre", "user_id"]) == ["track_id", "_genre", "user_id"]
    with pytest.raises(ValueError):
        normalised_names(["Track ID", "track_id"])


def test_cleaning_twice_keeps_every_row(spark):
    df = spark.createDataFrame(
        [("a", "1"), ("NA", "2"), ("b", None), ("c", " "), ("c", " ")], "Name string, `Some Value` string"
    )
    once = cleaning.clean(df)
    assert once.columns == ["name", "some_value"]
    assert sorted(tuple(r) for r in once.collect()) == [("a", "1"), ("c", " "), ("c", " ")]
    assert once.count() == cleaning.clean(once).count()


def test_ddl_style_catalogue_names_map_to_kpi_names(spark):
    df = spark.createDataFrame([(1, "Ada", "rock", 1000)], "track_id bigint, artist string, genre string, duration bigint")
    assert cleaning.rename_columns(df).columns == ["track_id", "artists", "track_genre", "duration_ms"]
    clash = spark.createDataFrame([("a", "b")], "genre string, track_genre string")
    with pytest.raises(ValueError):
        cleaning.rename_columns(clash)
