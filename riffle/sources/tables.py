"""Parquet tables of the listening data: users, tracks, plays, play_files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USERS = "users"
TRACKS = "tracks"
PLAYS = "plays"
PLAY_FILES = "play_files"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tasks_for(rows: DataFrame, per_task: int = 500_000) -> int:
    """How many tasks to deal a stored table to, so that each gets about ``per_task`` rows.

    Counting a Parquet table only reads its footers. Never fewer than the session's
    own number of shuffle partitions.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // per_task))


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, USERS)


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TRACKS)


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PLAYS)


def play_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PLAY_FILES)

