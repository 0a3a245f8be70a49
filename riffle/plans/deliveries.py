"""Keep what is known of past plays right as play files are delivered late, or again.

Both jobs hold their tables in parts by listen date and rewrite only the dates
that new files touch. Dates in a batch are few (a calendar's days), so their list
may pass through the driver; plays never do.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.kpis import with_listen_date
from riffle.operators.plays import valid_plays
from riffle.sources.kept_tables import Change, KeptTables
from riffle.streaming.ingest import take_new_files

_PLAY = ["listen_date", "user_id", "track_id", "listen_ts"]
UNIQUE_PLAYS = (
    "user_id bigint, track_id bigint, listen_ts timestamp_ntz, n_records bigint, n_files bigint, "
    "first_arrival timestamp, first_path string, listen_date date"
)
DAY_LISTENERS = "user_id bigint, plays bigint, new_plays bigint, listen_date date"
DAY_FIGURES = "listen_date date, new_plays bigint, plays bigint, unique_listeners bigint, restated boolean, refresh_date date"


def _touched(rows: DataFrame) -> list[str]:
    """The date parts that rows belong to."""
    return [f"listen_date={r.listen_date.isoformat()}" for r in rows.select("listen_date").distinct().collect()]


def merge_deliveries(spark: SparkSession, objects_root: str, state_root: str) -> DataFrame:
    """Add newly arrived play files to the log that holds every play once; the whole log.

    Plays are the same when user, track and time are. ``n_records`` and ``n_files``
    count the records and files that hold a play, ``first_path`` names the file that
    arrived first (of equal arrivals the lowest path). So a file delivered again
    changes counts only. Grouping by user, track and time keeps a hit track in many tasks.
    """
    log = KeptTables(spark, state_root)

    def take(batch: DataFrame, change: Change) -> None:
        valid = with_listen_date(valid_plays(batch, keep=("path", "modified")))
        per_file = (
            valid.repartition(*_PLAY)  # serves both groupings
            .groupBy(*_PLAY, "path")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("modified").alias("first_arrival"))
        )
        new = change.scratch(per_file.select("*", F.lit(1).cast("bigint").alias("n_files")).withColumnRenamed("path", "first_path"))
        first = F.min(F.struct("first_arrival", "first_path"))
        merged = (
            log.read("plays", UNIQUE_PLAYS, _touched(new))
            .unionByName(new)
            .groupBy(*_PLAY)
            .agg(F.sum("n_records").alias("n_records"), F.sum("n_files").alias("n_files"), first.alias("first"))
        )
        change.put("plays", merged.select(*_PLAY, "n_records", "n_files", "first.*"), "listen_date")

    take_new_files(spark, objects_root, log, take, keep=("path", "modified"))
    return log.read("plays", UNIQUE_PLAYS)


def restate_days(
    spark: SparkSession, objects_root: str, state_root: str, refresh_date: datetime.date
) -> dict[str, DataFrame]:
    """Add newly arrived play files to the daily figures.

    ``days`` holds the current plays and distinct listeners of each listen date.
    ``restatements`` tells for every refresh date which listen dates it changed, and
    to what; ``restated`` marks those that an earlier refresh date had figures for.
    Several refreshes on one date count as one.
    """
    kept = KeptTables(spark, state_root)

    def take(batch: DataFrame, change: Change) -> None:
        valid = with_listen_date(valid_plays(batch))
        count = F.count(F.lit(1))
        new = change.scratch(valid.groupBy("listen_date", "user_id").agg(count.alias("plays"), count.alias("new_plays")))
        known = kept.read("listeners", DAY_LISTENERS, _touched(new)).withColumn("new_plays", F.lit(0).cast("bigint"))
        listeners = known.unionByName(new).groupBy("listen_date", "user_id").agg(
            F.sum("plays").alias("plays"), F.sum("new_plays").alias("new_plays")
        )
        figures = (
            change.put("listeners", listeners, "listen_date")
            .groupBy("listen_date")
            .agg(F.sum("new_plays").alias("new_plays"), F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("unique_listeners"))
            .withColumn("restated", F.col("plays") > F.col("new_plays"))
            .withColumn("refresh_date", F.lit(refresh_date))
        )
        # Figures only grow, so the largest are those after the date's last batch.
        of_date = (
            kept.read("restatements", DAY_FIGURES, [f"refresh_date={refresh_date.isoformat()}"])
            .unionByName(figures)
            .groupBy("refresh_date", "listen_date")
            .agg(
                F.sum("new_plays").alias("new_plays"),
                F.max("plays").alias("plays"),
                F.max("unique_listeners").alias("unique_listeners"),
                F.bool_and("restated").alias("restated"),
            )
        )
        restated = change.put("restatements", of_date, "refresh_date")
        change.put("days", restated.select("listen_date", "plays", "unique_listeners"), "listen_date")

    take_new_files(spark, objects_root, kept, take)
    return {
        "days": kept.read("days", "listen_date date, plays bigint, unique_listeners bigint"),
        "restatements": kept.read("restatements", DAY_FIGURES),
    }
