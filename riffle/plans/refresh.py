"""Daily refresh: add newly arrived play files to the log, rewrite the KPIs.

Each run takes only the play objects that arrived since the last run (the
ingest's checkpoint is the durable record of what was taken), appends their
records to the Parquet play log exactly once, and rewrites the genre and
hourly KPI tables from the whole log, ordered by their key (both are small:
one row per genre, one per hour). A run stopped at any point is simply
run again.

Plays are counted per track before they meet the catalogue, and both are then sorted:
a broadcast would send the catalogue through the driver again in every refresh.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import catalogue, kpis, plays
from riffle.sources import staging
from riffle.sources.kept_tables import Change, KeptTables
from riffle.streaming.ingest import ingest_available, read_play_log, take_new_files
from riffle.streaming.listener_counts import add_listeners, count_listeners

HOURLY_KPIS = (
    "refresh_date date, hour int, unique_listeners bigint, top_artist_per_hour string, track_diversity_index double"
)


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def refresh(
    spark: SparkSession,
    objects_root: str,
    state_root: str,
    tracks: DataFrame,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """One refresh run; returns the rewritten ``genre`` and ``hourly`` tables."""
    log_path = _path(state_root, "play_log")
    ingest_available(spark, objects_root, log_path, _path(state_root, "_checkpoints", "ingest"), max_files_per_trigger)
    valid = plays.valid_plays(read_play_log(spark, log_path))
    clean = catalogue.clean_tracks(tracks).hint("merge")
    return {
        "genre": staging.write_parquet(
            kpis.genre_kpis(valid, clean).orderBy("track_genre"), _path(state_root, "genre_kpis")
        ),
        "hourly": staging.write_parquet(kpis.hourly_kpis(valid, clean).orderBy("hour"), _path(state_root, "hourly_kpis")),
    }


def refresh_hourly(
    spark: SparkSession, objects_root: str, state_root: str, tracks: DataFrame, refresh_date: datetime.date
) -> DataFrame:
    """Refresh the hourly KPIs at the cost of the new play files; the KPIs of all refreshes.

    New files are parsed once and reduced to plays per hour and track and to the
    listeners of each hour. The KPIs come from these counts, which are kept for the
    next refresh; what a refresh costs does not grow with the number of past ones.
    Counts and KPIs change in one step. A second refresh on one date replaces its KPIs.
    """
    kept = KeptTables(spark, state_root)
    clean = catalogue.clean_tracks(tracks).hint("merge")

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour", "track_id").agg(F.sum("n").alias("n"))

    def take(batch: DataFrame, change: Change) -> None:
        counts = change.scratch(kpis.bucket_counts(plays.valid_plays(batch)))
        change.add("track_plays", counts.where("gid = 1").select("hour", "track_id", "n"), sums)
        add_listeners(kept, change, counts.where("gid = 2").select("hour", "user_id"), "hour")
        of_tracks = sums(change.read("track_plays", "hour int, track_id bigint, n bigint")).select(
            "*", F.lit(None).cast("bigint").alias("user_id"), F.lit(1).alias("gid")
        )
        current = kpis.hourly_kpis_of_counts(of_tracks, clean).drop("unique_listeners")
        current = current.join(count_listeners(change, "hour", "int"), "hour")
        change.put("hourly_kpis", current.withColumn("refresh_date", F.lit(refresh_date)), "refresh_date")

    take_new_files(spark, objects_root, kept, take)
    return kept.read("hourly_kpis", HOURLY_KPIS)
