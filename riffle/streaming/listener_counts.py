"""Exact distinct listeners that add up: one bitmap of numbered users per key.

Every user gets a number when first seen. The listeners of a key, such as an hour
or a genre, are then bitmaps over these numbers, cut into buckets of 32,768 users.
Bitmaps of different batches merge by a bitwise or, so a new batch never reads old
pairs of key and user, and a listener seen in many batches counts once.

The table of numbered users is joined by sorting both sides. A broadcast would send
all known users through the driver again for every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.sources.kept_tables import Change, KeptTables

_USERS = "user_id bigint, number bigint"
_PER_TASK = 1_000_000


def numbered(ids: DataFrame, first: int) -> DataFrame:
    """Distinct ``user_id`` with ``number``, from ``first`` on without gaps.

    Users are numbered in groups of about a million, each after the counted ones
    before it, so no task has to order them all.
    """
    groups = max(1, -(-ids.count() // _PER_TASK))
    dealt = ids.select("user_id", F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each group
    starts = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("held"))
    starts = starts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("user_id"))
    return (
        dealt.withColumn("place", place)
        .join(starts, "part")
        .select("user_id", (F.col("before") + F.col("place") + (first - 1)).cast("bigint").alias("number"))
    )


def merged_listeners(bitmaps: DataFrame, key: str) -> DataFrame:
    """One bitmap per key and bucket, of the users in any of its ``bitmaps``."""
    return bitmaps.groupBy(key, "bucket").agg(F.bitmap_or_agg("listeners").alias("listeners"))


def add_listeners(tables: KeptTables, change: Change, pairs: DataFrame, key: str) -> None:
    """Take in pairs of ``key`` and ``user_id``, each once, in which a batch's users listened."""
    known = tables.read("users", _USERS)
    unknown = change.scratch(pairs.select("user_id").distinct().join(known.hint("merge"), "user_id", "left_anti"))
    change.add("users", numbered(unknown, known.count() + 1), lambda users: users)
    bit = pairs.join(change.read("users", _USERS).hint("merge"), "user_id").select(
        key, F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit")
    )
    # All bits of a bucket meet before they become a bitmap, else every task would make one for each.
    bitmaps = bit.repartition(key, "bucket").groupBy(key, "bucket").agg(F.bitmap_construct_agg("bit").alias("listeners"))
    change.add("listeners", bitmaps, lambda parts: merged_listeners(parts, key))


def count_listeners(tables: KeptTables | Change, key: str, key_type: str) -> DataFrame:
    """``unique_listeners`` per key over all batches taken in."""
    bitmaps = tables.read("listeners", f"{key} {key_type}, bucket bigint, listeners binary")
    return merged_listeners(bitmaps, key).groupBy(key).agg(F.sum(F.bitmap_count("listeners")).alias("unique_listeners"))
