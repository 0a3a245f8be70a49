"""Listening over time: active listeners, the weekly chart, sessions and sign-up cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.operators.kpis import with_listen_date


def active_listeners(valid: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Per listen date: distinct listeners of the day, of the ``trailing_days``
    ending with it, and those whose first play of the log is on it.

    Plays are reduced to distinct (listener, day) pairs first; each pair then
    counts for the days whose trailing week holds it.
    """
    days = with_listen_date(valid).select("user_id", "listen_date").distinct()
    first = F.min("listen_date").over(Window.partitionBy("user_id")) == F.col("listen_date")
    daily = (
        days.withColumn("first", first)
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).alias("daily_listeners"), F.count_if("first").alias("new_listeners"))
    )
    counted_on = F.explode(F.sequence(F.col("listen_date"), F.date_add("listen_date", trailing_days - 1)))
    weekly = (
        days.select("user_id", counted_on.alias("listen_date"))
        .distinct()
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).alias("weekly_listeners"))
    )
    return daily.join(weekly, "listen_date").select(
        "listen_date", "daily_listeners", "weekly_listeners", "new_listeners"
    )


def weekly_track_chart(valid: DataFrame, clean: DataFrame, places: int = 50) -> DataFrame:
    """The ``places`` most played catalogue tracks of each week (from Monday).

    Ties go to the track with more listeners, then the lower id. A track listed
    several times counts each play once and shows its lowest title and artists.
    """
    shown = clean.groupBy("track_id").agg(F.min(F.struct("title", "artists")).alias("shown"))
    week = F.trunc(F.to_date("listen_ts"), "week")
    per_user = valid.groupBy(week.alias("week_start"), "track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    plays = per_user.groupBy("week_start", "track_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("unique_listeners")
    )
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), F.desc("unique_listeners"), "track_id")
    chart = plays.join(shown, "track_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    before = chart.select(
        F.date_add("week_start", 7).alias("week_start"), "track_id", F.col("rank").alias("previous_rank")
    )
    return chart.join(before, ["week_start", "track_id"], "left").select(
        "week_start", "rank", "track_id", "shown.title", "shown.artists", "plays", "unique_listeners", "previous_rank"
    )


def listening_sessions(valid: DataFrame, gap_minutes: int = 30, tasks: int | None = None) -> DataFrame:
    """Per listener and session: its start, end, plays and distinct tracks.

    A play at most ``gap_minutes`` after the one before belongs to its session.
    Plays are cut into stretches within each day first, so that a heavy
    listener's plays are ordered by many tasks; the stretches, far fewer, are
    then joined across midnight. Both steps are dealt to ``tasks`` tasks (by default
    the session's number of shuffle partitions).
    """
    number = [tasks] if tasks else []
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    by_day = Window.partitionBy("user_id", "listen_date").orderBy("listen_ts")
    dealt = with_listen_date(valid.repartition(*number, "user_id", F.to_date("listen_ts")))
    played = dealt.groupBy("user_id", "listen_date", "listen_ts", "track_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    before = F.lag("listen_ts").over(by_day)
    opens = F.when(before.isNull() | (F.col("listen_ts") > before + gap), F.col("listen_ts"))
    stretches = (
        played.withColumn("opens", opens)
        .withColumn("stretch", F.max("opens").over(by_day))
        .groupBy("user_id", "listen_date", "stretch", "track_id")
        .agg(F.sum("n").alias("n"), F.max("listen_ts").alias("last"))
        .groupBy("user_id", "listen_date", "stretch")
        .agg(F.max("last").alias("last"), F.collect_list(F.struct("track_id", "n")).alias("tracks"))
        .repartition(*number, "user_id")
    )
    of_user = Window.partitionBy("user_id").orderBy("stretch")
    ended = F.lag("last").over(of_user)
    starts = F.when(ended.isNull() | (F.col("stretch") > ended + gap), F.col("stretch"))
    return (
        stretches.withColumn("starts", starts)
        .withColumn("session_start", F.max("starts").over(of_user))
        .select("user_id", "session_start", "last", F.inline("tracks"))
        .groupBy("user_id", "session_start", "track_id")
        .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n").alias("plays"),
            F.count(F.lit(1)).alias("distinct_tracks"),
        )
    )


def signup_cohort_listening(valid: DataFrame, complete_users: DataFrame) -> DataFrame:
    """Per sign-up month and week (from Monday): how many of the month's accounts listened."""
    month = F.trunc(F.to_date("created_at"), "month").alias("signup_month")
    accounts = complete_users.select("user_id", month).distinct()
    sizes = accounts.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = valid.select("user_id", F.trunc(F.to_date("listen_ts"), "week").alias("week_start")).distinct()
    active = (
        weeks.join(accounts, "user_id")
        .groupBy("signup_month", "week_start")
        .agg(F.count(F.lit(1)).alias("active_listeners"))
    )
    share = F.col("active_listeners") / F.col("cohort_size")
    return active.join(sizes, "signup_month").select(
        "signup_month", "week_start", "cohort_size", "active_listeners", share.alias("active_share")
    )
