"""Share a payout pool among artists, by plays and by listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.operators.catalogue import dealt_by_track, join_tracks


def artist_payout_shares(valid: DataFrame, clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per month and artists text: plays, listeners, and the share of a pool under two rules.

    ``play_share`` divides the pool by all plays. ``listener_share`` gives every listener
    an equal part, divided by what that listener played. A play counts once however often
    it is repeated, and only if the catalogue knows its track; of differing artists
    texts of a track the lowest holds. Each share adds up to 1 per month.
    """
    artists = clean.groupBy("track_id").agg(F.min("artists").alias("artists"))
    month = F.trunc(F.to_date("listen_ts"), "month")
    # Plays shrink to one row per listener, month and track before they meet the catalogue.
    once = dealt_by_track(valid, tasks).select("user_id", "track_id", "part", "listen_ts").distinct()
    played = once.groupBy(month.alias("month"), "user_id", "track_id", "part").agg(F.count(F.lit(1)).alias("n"))
    by_user = join_tracks(played, artists).repartition(*([tasks] if tasks else []), "month", "user_id")
    of_artist = by_user.groupBy("month", "user_id", "artists").agg(F.sum("n").alias("n"))
    of_user = Window.partitionBy("month", "user_id")
    first = F.row_number().over(of_user.orderBy("artists")) == 1  # counts each listener of the month once
    statement = (
        of_artist.withColumn("part", F.col("n") / F.sum("n").over(of_user))
        .withColumn("first", first)
        .groupBy("month", "artists")
        .agg(
            F.sum("n").alias("plays"),
            F.count(F.lit(1)).alias("unique_listeners"),
            F.sum("part").alias("parts"),
            F.count_if("first").alias("firsts"),
        )
    )
    of_month = Window.partitionBy("month")  # one row per artist
    return statement.select(
        "month",
        "artists",
        "plays",
        "unique_listeners",
        (F.col("plays") / F.sum("plays").over(of_month)).alias("play_share"),
        (F.col("parts") / F.sum("firsts").over(of_month)).alias("listener_share"),
    )
