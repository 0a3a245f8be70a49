"""Jobs over the Parquet tables of one data folder.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result DataFrame without
running it, so callers can write, show or test it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.text import is_missing, listen_ts, time_written_as
from riffle.operators import (
    approx,
    catalogue,
    cleaning,
    conform,
    files,
    kpis,
    listeners,
    payouts,
    playback,
    plays,
    quality,
)
from riffle.plans import csv_hop, daily
from riffle.session import fresh_dir
from riffle.sources import play_objects, staging, tables


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.valid_plays(tables.plays(spark, tables_dir))


def _tasks(spark: SparkSession, tables_dir: str) -> int:
    return tables.tasks_for(tables.plays(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.clean_tracks(tables.tracks(spark, tables_dir))


# Cleaning and parsing -------------------------------------------------------


def null_tokens_in_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.replace_null_tokens(tables.plays(spark, tables_dir))


def null_tokens_in_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.replace_null_tokens(tables.tracks(spark, tables_dir))


def complete_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keep_complete(tables.plays(spark, tables_dir))


def complete_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete catalogue rows, values as stored (tokens only decide dropping)."""
    return _keep_complete(tables.tracks(spark, tables_dir))


def complete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keep_complete(tables.users(spark, tables_dir))


def _keep_complete(df: DataFrame) -> DataFrame:
    """Rows with no NULL and no token in any column, values as stored."""
    texts = set(cleaning.text_columns(df))
    cond = None
    for c in df.columns:
        flag = is_missing(F.col(f"`{c}`"), c in texts)
        cond = flag if cond is None else cond | flag
    return df.where(~cond)


def popularity_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.popularity_numeric(tables.tracks(spark, tables_dir))


def parsed_listen_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.parse_listen_time(tables.plays(spark, tables_dir))


def valid_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log of valid plays, written once and read back."""
    return staging.write_parquet(_valid(spark, tables_dir), fresh_dir(spark, "valid-plays"))


def explicit_time_formats(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Valid plays, with those whose time is written day first, such as ``05/03/2025 14:22``."""
    forms = (listen_ts, time_written_as("%d/%m/%Y %H:%M"))
    return plays.plays_by_time_format(tables.plays(spark, tables_dir), forms, strict)


def play_row_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.play_row_flags(tables.plays(spark, tables_dir))


# KPIs -----------------------------------------------------------------------


def enriched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.enriched_plays(_valid(spark, tables_dir), _clean(spark, tables_dir), _tasks(spark, tables_dir))


def track_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.track_play_counts(_valid(spark, tables_dir), _clean(spark, tables_dir))


def genre_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.genre_fanout(_valid(spark, tables_dir), _clean(spark, tables_dir))


def genre_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_kpis(_valid(spark, tables_dir), _clean(spark, tables_dir))


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_kpis(_valid(spark, tables_dir), _clean(spark, tables_dir))


def hourly_kpis_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_kpis_by_date(_valid(spark, tables_dir), _clean(spark, tables_dir))


def genre_kpis_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_kpis_by_date(_valid(spark, tables_dir), _clean(spark, tables_dir))


def artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.artist_plays(_valid(spark, tables_dir), _clean(spark, tables_dir), _tasks(spark, tables_dir))


def top_artist_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_artist_per_genre(_valid(spark, tables_dir), _clean(spark, tables_dir))


def genre_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_hour_profile(_valid(spark, tables_dir), _clean(spark, tables_dir))


def unique_listeners_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.unique_listeners_per_genre(_valid(spark, tables_dir), _clean(spark, tables_dir), _tasks(spark, tables_dir))


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.user_listening_summary(_valid(spark, tables_dir), tables.users(spark, tables_dir))


def orphan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.tracks(spark, tables_dir)
    return kpis.orphan_plays(_valid(spark, tables_dir), _clean(spark, tables_dir), raw, _tasks(spark, tables_dir))


def approx_unique_listeners_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_listeners_per_hour(_valid(spark, tables_dir), _clean(spark, tables_dir))


def approx_track_diversity_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_track_diversity_per_hour(_valid(spark, tables_dir), _clean(spark, tables_dir))


def approx_unique_listeners_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_listeners_per_genre(_valid(spark, tables_dir), _clean(spark, tables_dir))


def approx_top_artist_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_artist_per_hour(_valid(spark, tables_dir), _clean(spark, tables_dir))


# Quality ------------------------------------------------------------------


def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "users": tables.users(spark, tables_dir),
        "plays": tables.plays(spark, tables_dir),
        "tracks": tables.tracks(spark, tables_dir),
    }


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_values(_raw_tables(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(_raw_tables(spark, tables_dir))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_types(_raw_tables(spark, tables_dir))


def invalid_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_ids(_raw_tables(spark, tables_dir))


def invalid_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_timestamps(tables.plays(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_uniqueness(
        {"users": (tables.users(spark, tables_dir), "user_id"), "tracks": (tables.tracks(spark, tables_dir), "track_id")}
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(_raw_tables(spark, tables_dir))


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns of the three tables and of every play file's header."""
    raw = _raw_tables(spark, tables_dir)
    of_tables = quality.required_columns_of_tables(spark, raw)
    objects = tables.play_files(spark, tables_dir)
    paths = files.object_selection(objects).where("included").select("path")
    of_files = quality.required_columns_of_files(paths, files.file_headers(objects))
    return of_tables.unionByName(of_files)


def source_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and tracks row counts and the play files' data-record count."""
    counts = quality.table_counts(
        {"users": tables.users(spark, tables_dir), "tracks": tables.tracks(spark, tables_dir)}
    ).unionByName(
        files.data_record_count(_objects(spark, tables_dir)).select(F.lit("plays").alias("dataset"), "n_rows")
    )
    return quality.source_present(counts)


def quality_gate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    raw = _raw_tables(spark, tables_dir)
    return quality.quality_gate(
        quality.quality_report(raw),
        quality.required_columns_of_tables(spark, raw),
        quality.source_present(quality.table_counts(raw)),
        strict=strict,
    )


# Listening over time --------------------------------------------------------


def genre_kpis_by_genre_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre KPIs with spellings that differ only in case or outer white space as one genre."""
    key = F.lower(F.btrim("track_genre", F.lit(" \t\r\n\x0b\x0c")))
    merged = _clean(spark, tables_dir).withColumn("track_genre", key)
    return kpis.genre_kpis(_valid(spark, tables_dir), merged).withColumnRenamed("track_genre", "genre_key")


def active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners per day and trailing week, and those who listened for the first time."""
    return listeners.active_listeners(_valid(spark, tables_dir))


def weekly_track_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played catalogue tracks of each week with their rank the week before."""
    return listeners.weekly_track_chart(_valid(spark, tables_dir), _clean(spark, tables_dir))


# Play files as a table of objects -------------------------------------------


def ingest_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.object_selection(tables.play_files(spark, tables_dir))


def play_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_headers(tables.play_files(spark, tables_dir))


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play_files table, spread for parsing (one whole file per row)."""
    return play_objects.spread_objects(tables.play_files(spark, tables_dir))


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_ingest_summary(_objects(spark, tables_dir))


def late_file_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.late_file_plays(_objects(spark, tables_dir))


def play_log_of_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged play log of the '.csv' objects held in the play_files table."""
    return play_objects.parse_play_objects(files.csv_objects(_objects(spark, tables_dir)))


# Warehouse shape ----------------------------------------------------------


def conform_genre_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_genre_kpis(genre_kpis(spark, tables_dir))


def conform_hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_hourly_kpis(hourly_kpis(spark, tables_dir))


# Jobs that write ------------------------------------------------------------


def staged_csv_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stage the play log as CSV (replacing the folder) and read it back as text."""
    target = folder or fresh_dir(spark, "staged-plays")
    return staging.csv_round_trip(spark, tables.plays(spark, tables_dir), target)


def csv_hop_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per column of users, tracks and plays: its type and missing values before and after a CSV hop."""
    return csv_hop.hop_changes(_raw_tables(spark, tables_dir), root or fresh_dir(spark, "csv-hop"))


def clean_inputs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write cleaned copies of users, tracks and plays; rows in and kept per dataset."""
    target = out_root or fresh_dir(spark, "clean")
    _, summary = daily.clean_inputs(spark, _raw_tables(spark, tables_dir), lambda name: f"{target}/{name}")
    return summary


def play_log_by_date(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write valid plays partitioned by listen date; per date, plays and listeners."""
    target = folder or fresh_dir(spark, "plays-by-date")
    staging.write_by_date(kpis.with_listen_date(_valid(spark, tables_dir)), target)
    return (
        spark.read.parquet(target)
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("plays"), F.count_distinct("user_id").cast("bigint").alias("listeners"))
    )


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.listening_sessions(_valid(spark, tables_dir), tasks=_tasks(spark, tables_dir))


def signup_cohort_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.signup_cohort_listening(_valid(spark, tables_dir), complete_users(spark, tables_dir))


def genre_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_label_variants(_valid(spark, tables_dir), _clean(spark, tables_dir))


def next_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tracks that listeners most often play after each track."""
    return playback.next_tracks(_valid(spark, tables_dir))


def track_listened_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each track is heard before listeners go on to another play."""
    return playback.track_listened_time(_valid(spark, tables_dir), _clean(spark, tables_dir))


def track_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten tracks for each listener that they have not played yet."""
    return playback.track_recommendations(_valid(spark, tables_dir), _clean(spark, tables_dir))


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's share of every month's payout pool, by plays and by listeners."""
    return payouts.artist_payout_shares(_valid(spark, tables_dir), _clean(spark, tables_dir), _tasks(spark, tables_dir))


def merged_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with one row per track."""
    return catalogue.merged_catalogue(tables.tracks(spark, tables_dir))
