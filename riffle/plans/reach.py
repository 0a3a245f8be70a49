"""How many different people each genre reaches per day, week and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.kpis import with_listen_date
from riffle.operators.plays import valid_plays
from riffle.sources.kept_tables import Change, KeptTables
from riffle.streaming.ingest import take_new_files
from riffle.streaming.listener_counts import add_listeners, merged_listeners

_SLOT = "struct<listen_date:date,track_genre:string>"
REACH = "period string, period_start date, track_genre string, unique_listeners bigint"


def _slots(batch: DataFrame, clean: DataFrame) -> DataFrame:
    """The (date and genre, user) pairs of a batch, each once; the genre is NULL for all plays of a date."""
    played = with_listen_date(valid_plays(batch)).select("listen_date", "track_id", "user_id").distinct()
    genres = clean.select("track_id", "track_genre").distinct()
    of_genre = played.join(genres, "track_id").select("listen_date", "track_genre", "user_id")
    of_all = played.select("listen_date", F.lit(None).cast("string").alias("track_genre"), "user_id")
    return of_genre.union(of_all).distinct().select(F.struct("listen_date", "track_genre").alias("slot"), "user_id")


def _report(tables: Change) -> DataFrame:
    """Daily listener bitmaps merged into those of days, weeks from Monday and months, and counted."""
    day = F.col("slot.listen_date")
    periods = F.array(
        *[
            F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
            for name, start in (("day", day), ("week", F.trunc(day, "week")), ("month", F.trunc(day, "month")))
        ]
    )
    of_period = tables.read("listeners", f"slot {_SLOT}, bucket bigint, listeners binary").select(
        F.explode(periods).alias("at"), "slot.track_genre", "bucket", "listeners"
    )
    slot = F.struct("at.period", "at.period_start", "track_genre").alias("slot")
    return (
        merged_listeners(of_period.select(slot, "bucket", "listeners"), "slot")
        .groupBy("slot")
        .agg(F.sum(F.bitmap_count("listeners")).alias("unique_listeners"))
        .select("slot.*", "unique_listeners")
    )


def refresh_reach(spark: SparkSession, objects_root: str, state_root: str, clean: DataFrame) -> DataFrame:
    """Take in newly arrived play files and replace the report of distinct listeners; return it.

    One row per period (``day``, ``week`` from Monday, ``month``), its first date and genre
    of the ``clean`` catalogue, and one with no genre for all plays of the period. A user counts
    once in each, however many days, files or repeated plays there are. Past listeners are kept
    as bitmaps per date and genre, so late plays correct their periods and no old file is read again.
    """
    kept = KeptTables(spark, state_root)
    clean = clean.hint("merge")  # a broadcast would pass through the driver in every refresh

    def take(batch: DataFrame, change: Change) -> None:
        add_listeners(kept, change, change.scratch(_slots(batch, clean)), "slot")
        change.put("reach", _report(change))

    take_new_files(spark, objects_root, kept, take)
    return kept.read("reach", REACH)
