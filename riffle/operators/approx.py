"""Approximate KPIs for very large play logs.

Distinct listener counts use DataSketches HLL sketches instead of an exact
distinct, which needs a shuffle of every (bucket, user) pair. The sketches
are mergeable, so one built per track (or per hour and track, in the same
aggregate that counts the plays) is unioned per genre or per hour without
reading plays again. Group sets (hours, genres) and row counts stay exact,
and where the exact value comes for free from an aggregate the query needs
anyway (distinct tracks per hour, artist totals per hour) it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.operators.catalogue import catalogue_rows
from riffle.operators.kpis import _artist_rows, _bucket_rows, _hour_track_counts

# log2 of the HLL sketch's bucket count: 2**14 buckets, about 0.8% error.
HLL_LG_K = 14


def _hour_track_sketches(valid: DataFrame) -> DataFrame:
    """(hour, track_id, n, sk): plays per hour and track, with an HLL sketch
    of their listeners; one scan, one shuffle."""
    return valid.groupBy("hour", "track_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("user_id", HLL_LG_K).alias("sk")
    )


def approx_unique_listeners_per_hour(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per hour of day: exact joined-row count and estimated distinct listeners.

    Per (hour, track) the plays are counted and their listeners sketched in
    the same aggregate; the sketches of an hour are unioned, so the play log
    is read once and no (hour, user) pair is ever shuffled.
    """
    per_track = _hour_track_sketches(valid).join(catalogue_rows(clean), "track_id", "left")
    per_hour = per_track.groupBy("hour").agg(
        F.sum(F.col("n") * F.coalesce(F.col("m"), F.lit(1))).alias("rows"),
        F.hll_union_agg("sk").alias("sk"),
    )
    return per_hour.select(
        "hour",
        F.col("rows").cast("bigint").alias("plays"),
        F.hll_sketch_estimate("sk").cast("double").alias("unique_listeners_estimate"),
    )


def approx_track_diversity_per_hour(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per hour of day: distinct tracks over the exact joined-row count.

    The joined-row count already needs the (hour, track) aggregate, whose
    row count per hour is the exact number of distinct tracks; a sketch
    would add work rather than save it, so the estimate has no error.
    """
    rows = _bucket_rows(_hour_track_counts(valid, ["hour"]), clean, ["hour"])
    return rows.select("hour", (F.col("tracks") / F.col("rows")).cast("double").alias("track_diversity_estimate"))


def approx_unique_listeners_per_genre(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per genre: estimated distinct listeners.

    One HLL sketch of listeners per track (a partial aggregate over plays),
    joined to the catalogue's genres and unioned per genre.
    """
    per_track = valid.groupBy("track_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sk"))
    genres = clean.select("track_id", "track_genre").distinct()
    per_genre = per_track.join(genres, "track_id").groupBy("track_genre").agg(F.hll_union_agg("sk").alias("sk"))
    return per_genre.select(
        "track_genre", F.hll_sketch_estimate("sk").cast("double").alias("unique_listeners_estimate")
    )


def approx_top_artist_per_hour(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per hour of day: a most played artist and its row count.

    Plays are combined to (hour, track) before meeting the catalogue, so the
    artist totals come from at most 24 rows per track; at that size the exact
    count is cheaper than a frequent-items sketch over every joined row, and
    it meets the 99% / 1% bounds with no error at all. The left join keeps
    every hour, also one whose plays all miss the catalogue (no artist).
    """
    per_artist = (
        _hour_track_counts(valid, ["hour"])
        .join(_artist_rows(clean), "track_id", "left")
        .groupBy("hour", "artists")
        .agg(F.sum(F.col("n") * F.col("k")).alias("c"))
    )
    ranked = F.when(F.col("c").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("artists").alias("v")))
    return per_artist.groupBy("hour").agg(
        F.min_by("artists", ranked).alias("top_artist"),
        F.max("c").cast("double").alias("artist_plays_estimate"),
    )
