"""The play log: time parsing, per-row checks and the typed log of valid plays.

A play is valid when its user and track ids are digits only (fitting a
64-bit integer) and its listen time is a real 'YYYY-MM-DD HH:MM:SS' wall
time ('T' allowed for the space, up to six fraction digits). Times carry no
zone and are never shifted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.functions.text import digit_id, is_digits, is_missing, listen_ts


def parse_listen_time(plays: DataFrame, time_col: str = "listen_time") -> DataFrame:
    """Every play row, unchanged, plus ``listen_ts`` (lenient parse) and ``hour``."""
    ts = listen_ts(time_col)
    return plays.select("*", ts.alias("listen_ts"), F.hour(ts).alias("hour"))


def valid_plays(
    plays: DataFrame,
    user_col: str = "user_id",
    track_col: str = "track_id",
    time_col: str = "listen_time",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The typed play log both KPI jobs read, with the ``keep`` columns of the raw log.

    One row per valid play, repeats kept: ``user_id`` and ``track_id`` as
    bigint, ``listen_ts`` as timestamp_ntz and ``hour`` (0-23).

    The three parses run once per row inside a one-row generator. Written as
    a plain select and filter, the optimizer would copy the parse
    expressions into the filter it pushes down, and every row would be
    parsed twice.
    """
    parsed = F.struct(
        digit_id(user_col).alias("user_id"),
        digit_id(track_col).alias("track_id"),
        listen_ts(time_col).alias("listen_ts"),
    )
    # NULL never parses; stating it lets the Parquet scan drop those rows.
    present = F.col(user_col).isNotNull() & F.col(track_col).isNotNull() & F.col(time_col).isNotNull()
    typed = plays.where(present).select(*keep, F.inline(F.array(parsed)))
    return typed.where(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("listen_ts").isNotNull()
    ).withColumn("hour", F.hour("listen_ts"))


class UnreadableTimeError(ValueError):
    """Raised when a play has a listen time that no accepted form fits."""


def plays_by_time_format(
    plays: DataFrame, forms: Sequence[Callable[[str], Column]] = (listen_ts,), strict: bool = False
) -> DataFrame:
    """The valid plays when listen times may be written in several forms.

    ``forms`` are parsers, such as :func:`riffle.functions.text.listen_ts` and those
    that :func:`riffle.functions.text.time_written_as` makes. The first that can read a
    time wins, and ``format_no`` tells which it was, from 1. Repeats are kept.

    With ``strict``, a listen time that is given (neither NULL nor a missing-value
    token) but fits no form raises :class:`UnreadableTimeError` before any row is returned.
    """
    time = F.col("listen_time")
    read = [F.struct(parse("listen_time").alias("listen_ts"), F.lit(i).alias("format_no")) for i, parse in enumerate(forms, 1)]
    first = F.coalesce(*[F.when(r["listen_ts"].isNotNull(), r) for r in read])
    if strict:
        unreadable = plays.where(~is_missing(time, text=True) & first.isNull()).select("listen_time").take(5)
        if unreadable:
            raise UnreadableTimeError(f"listen times in no accepted form, such as {[r[0] for r in unreadable]}")
    parsed = F.struct(digit_id("user_id").alias("user_id"), digit_id("track_id").alias("track_id"), first.alias("time"))
    # The one-row generator keeps the filter from parsing every row twice.
    typed = plays.select(F.inline(F.array(parsed))).where(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("time").isNotNull()
    )
    return typed.select(
        "user_id", "track_id", "time.listen_ts", F.hour("time.listen_ts").alias("hour"), "time.format_no"
    )


def play_row_flags(plays: DataFrame) -> DataFrame:
    """Every raw play row with the checks it fails; no flag set means valid."""
    missing = None
    for c in ("user_id", "track_id", "listen_time"):
        flag = is_missing(c, text=True)
        missing = flag if missing is None else missing | flag
    return plays.select(
        "user_id",
        "track_id",
        "listen_time",
        missing.alias("has_missing"),
        (~is_digits("user_id") | digit_id("user_id").isNull()).alias("bad_user_id"),
        (~is_digits("track_id") | digit_id("track_id").isNull()).alias("bad_track_id"),
        listen_ts("listen_time").isNull().alias("bad_time"),
    )
