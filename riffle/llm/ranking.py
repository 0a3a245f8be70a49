"""Positions of rows in a seeded order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that share a stretch of the order and so one task's sort.
_ROWS_PER_STRETCH = 20_000


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values alone."""
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return mixed.cast("double") / F.lit(float(1 << 53))


def stretches(n_rows: int) -> int:
    """Into how many stretches an order of ``n_rows`` rows is cut."""
    return max(1, -(-n_rows // _ROWS_PER_STRETCH))


def stretch_of(order: Column, count: int) -> Column:
    """The stretch of a row whose order value lies in [0, 1)."""
    return F.least(F.floor(order * count), F.lit(count - 1)).cast("int")


def with_rank(rows: DataFrame, group: list[str], order: str, ties: list[str], n_rows: int) -> DataFrame:
    """``rows`` with ``rank`` (0-based place within its group) and ``group_rows``.

    ``order`` names a column in [0, 1) over which rows are spread about evenly.
    Each stretch of the order is ranked on its own and starts where the counted
    stretches before it end, so a group with a third of all rows is shared out
    like the rest. Null group values form one group.
    """
    cut = rows.withColumn("stretch", stretch_of(F.col(order), stretches(n_rows)))
    counts = cut.groupBy(*group, "stretch").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy()
    earlier = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(g).alias(f"start_{g}") for g in group],
        F.col("stretch").alias("start_stretch"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
        F.sum("n").over(whole).alias("group_rows"),
    )
    same = F.col("stretch") == F.col("start_stretch")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"start_{g}"))
    within = Window.partitionBy(*group, "stretch").orderBy(order, *ties)
    return (
        cut.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, same)
        .withColumn("rank", F.col("start") + F.col("place"))
        .drop("stretch", "place", "start", "start_stretch", *[f"start_{g}" for g in group])
    )
