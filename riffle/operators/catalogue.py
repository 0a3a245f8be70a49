"""The track catalogue: cleaning, numeric popularity and per-track shapes.

The catalogue declares no key; a track can be listed under several genres
and rows can repeat exactly. Every KPI keeps that fan-out: a play joins to
every clean catalogue row of its track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.text import decimal_value, engagement_score
from riffle.operators.cleaning import drop_incomplete, replace_null_tokens


_PARTS = 16  # a power of two


def dealt_by_track(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """The plays dealt out by track and ``part``, one of 16 parts of the listeners.

    A hit track can hold a tenth of all plays, too many for one task. Plays per track
    and listener can then be counted, and :func:`join_tracks` applied, without moving
    them again. ``tasks`` defaults to the session's number of shuffle partitions.
    """
    part = F.xxhash64("user_id").bitwiseAND(F.lit(_PARTS - 1)).cast("int")  # never NULL
    keys = ["track_id", "part"]
    return valid.withColumn("part", part).repartition(*([tasks] if tasks else []), *keys)


def join_tracks(dealt: DataFrame, per_track: DataFrame, how: str = "inner") -> DataFrame:
    """Rows from :func:`dealt_by_track` joined to catalogue rows by track.

    Every part meets its own copy of the catalogue rows. These are held in memory, a
    slice in each task, so the plays need no sorting.
    """
    copies = per_track.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    return dealt.join(copies.hint("shuffle_hash"), ["track_id", "part"], how).drop("part")


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Catalogue rows with no missing value in any column, tokens counting as
    missing; values unchanged, repeats kept."""
    return drop_incomplete(replace_null_tokens(tracks))


def with_popularity(tracks: DataFrame) -> DataFrame:
    """Add ``popularity_value`` (lenient number) and ``engagement_score``."""
    value = decimal_value("popularity")
    return tracks.withColumn("popularity_value", value).withColumn(
        "engagement_score", engagement_score("duration_ms", "popularity_value")
    )


def popularity_numeric(tracks: DataFrame) -> DataFrame:
    """Each catalogue row with its popularity read as a number."""
    return with_popularity(tracks).select(
        "track_id", "track_genre", "popularity", "popularity_value", "engagement_score"
    )


def catalogue_rows(clean: DataFrame) -> DataFrame:
    """Per track: ``m``, the number of clean catalogue rows carrying it."""
    return clean.groupBy("track_id").agg(F.count(F.lit(1)).alias("m"))


def track_plays(valid: DataFrame) -> DataFrame:
    """Per played track: ``n`` valid plays and ``first_play``, its earliest time.

    A hash aggregate with a map-side partial step, so a hit track holding a
    large share of all plays is combined inside each task before the shuffle.
    """
    return valid.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("listen_ts").alias("first_play")
    )


def track_play_counts(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per played track: plays ``n``, catalogue rows ``m`` and the joined-row
    count ``n * m`` (``n`` when the catalogue lacks the track)."""
    n = valid.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    m = catalogue_rows(clean)
    joined = n.join(m, "track_id", "left")
    m_or_0 = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
    return joined.select(
        "track_id",
        "plays",
        m_or_0.alias("catalogue_rows"),
        (F.col("plays") * F.greatest(m_or_0, F.lit(1))).cast("bigint").alias("play_count"),
    )


def genre_fanout(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Tracks listed two or more times in the clean catalogue, and the extra
    joined rows their repeats add to the KPIs."""
    listed = (
        clean.groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("catalogue_rows"), F.count_distinct("track_genre").alias("genres"))
        .where(F.col("catalogue_rows") >= 2)
    )
    n = valid.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    out = listed.join(n, "track_id", "left").withColumn("plays", F.coalesce("plays", F.lit(0)).cast("bigint"))
    return out.select(
        "track_id",
        "catalogue_rows",
        "genres",
        "plays",
        (F.col("plays") * (F.col("catalogue_rows") - 1)).alias("extra_rows"),
    )


def merged_catalogue(tracks: DataFrame) -> DataFrame:
    """One row per track: repeated and half-filled listings merged, all genres kept.

    Each column takes the value on most of the track's distinct rows; ties go to the
    lowest text or the highest number. Incomplete rows take part. ``conflicts`` counts the
    columns for which the rows disagree. Joining plays to the result never adds rows.
    """
    rows = with_popularity(replace_null_tokens(tracks).distinct())
    texts, numbers = ["title", "artists", "album_name"], ["duration_ms", "popularity_value"]
    chosen = [F.mode(c, deterministic=True).alias(c) for c in texts]
    # The deterministic mode prefers the lowest value, so numbers are turned around.
    chosen += [(-F.mode(-F.col(c), deterministic=True)).alias(c) for c in numbers]
    differs = [F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("int") for c in texts + numbers]
    return rows.groupBy("track_id").agg(
        *chosen, F.array_sort(F.collect_set("track_genre")).alias("genres"), sum(differs[1:], differs[0]).alias("conflicts")
    )
