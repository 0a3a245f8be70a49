"""Running KPIs kept current as play files stream in.

One query per KPI table takes each file once. What a batch adds to plays and to
distinct listeners shows in one step (:mod:`riffle.sources.kept_tables`), so both
always cover the same files, whenever the query stops and starts again. Plays are
a small table of counts, listeners bitmaps that merge
(:mod:`riffle.streaming.listener_counts`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.text import is_missing
from riffle.operators.plays import valid_plays
from riffle.sources.kept_tables import Change, KeptTables
from riffle.sources.play_objects import PLAY_LOG_COLUMNS
from riffle.streaming.ingest import play_file_stream, take_new_files
from riffle.streaming.listener_counts import add_listeners, count_listeners


def _plays_and_listeners(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    key: str,
    key_type: str,
    user_plays: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None,
    max_bytes_per_trigger: int | None,
) -> DataFrame:
    """Take in new play files; the current plays and distinct listeners per ``key``.

    ``user_plays`` turns valid plays into the plays ``n`` of each key and user.
    """
    kept = KeptTables(spark, state_root)
    schema = f"{key} {key_type}, plays bigint"

    def take(batch: DataFrame, change: Change) -> None:
        new = change.scratch(user_plays(valid_plays(batch)))
        both = kept.read("plays", schema).unionByName(new.select(key, F.col("n").alias("plays")))
        change.put("plays", both.groupBy(key).agg(F.sum("plays").alias("plays")))
        add_listeners(kept, change, new, key)

    take_new_files(
        spark,
        source_root,
        kept,
        take,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return kept.read("plays", schema).join(count_listeners(kept, key, key_type), key)


def run_hourly_listeners(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Take the new play files, update plays and exact distinct listeners
    per hour of day, and return the current table."""

    def user_plays(valid: DataFrame) -> DataFrame:
        return valid.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("n"))

    return _plays_and_listeners(
        spark, source_root, state_root, "hour", "int", user_plays, max_files_per_trigger, max_bytes_per_trigger
    )


def run_genre_plays(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    clean_tracks: DataFrame,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Valid streamed plays joined to every clean catalogue row (static
    side); running plays and exact distinct listeners per genre."""
    genres = clean_tracks.groupBy("track_id", "track_genre").agg(F.count(F.lit(1)).alias("k"))

    def user_plays(valid: DataFrame) -> DataFrame:
        of_track = valid.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        joined = of_track.join(genres, "track_id").withColumn("n", F.col("n") * F.col("k"))
        return joined.groupBy("track_genre", "user_id").agg(F.sum("n").alias("n"))

    return _plays_and_listeners(
        spark,
        source_root,
        state_root,
        "track_genre",
        "string",
        user_plays,
        max_files_per_trigger,
        max_bytes_per_trigger,
    )


def run_missing_values(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of missing values (NULL or token) per play-log column."""
    kept = KeptTables(spark, state_root)
    schema = "column_name string, n_missing bigint, n_rows bigint"

    def take(batch: DataFrame, change: Change) -> None:
        counted = batch.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(is_missing(c, text=True)).alias(c) for c in PLAY_LOG_COLUMNS],
        )
        of_column = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in PLAY_LOG_COLUMNS]
        new = counted.select(F.inline(F.array(*of_column)), "n_rows")
        both = kept.read("missing", schema).unionByName(new).groupBy("column_name")
        change.put("missing", both.agg(F.sum("n_missing").alias("n_missing"), F.sum("n_rows").alias("n_rows")))

    take_new_files(
        spark,
        source_root,
        kept,
        take,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return kept.read("missing", schema)


def run_event_time_daily_plays(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    lateness: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Valid plays per listen date in event time.

    A day's count is final and written once the watermark, the latest day
    seen minus ``lateness``, has passed it; plays arriving for a day that is
    already closed are dropped, and days still open are not in the table.

    A play cannot be heard after its file arrived. One dated later than the day
    after the arrival moves the watermark only to that day, so that a single
    wrong date does not close the days in between; it is still counted under
    its own date.
    """
    table = f"{state_root.rstrip('/')}/daily"
    log = play_file_stream(spark, source_root, max_files_per_trigger, keep=("path", "modified"))
    valid = valid_plays(log, keep=("modified",))
    # The watermark needs a zoned timestamp: the day's local midnight.
    day = F.date_trunc("DAY", F.col("listen_ts")).cast("timestamp")
    latest = F.date_trunc("DAY", F.col("modified") + F.make_dt_interval(F.lit(1)))
    counts = (
        valid.select(F.least(day, latest).alias("day_start"), F.to_date("listen_ts").alias("listen_date"))
        .withWatermark("day_start", lateness)
        .groupBy("day_start", "listen_date")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    query = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{state_root.rstrip('/')}/_checkpoints/daily")
        .option("path", table)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    daily = spark.read.parquet(table)
    return daily.groupBy("listen_date").agg(F.sum("plays").cast("bigint").alias("plays"))
