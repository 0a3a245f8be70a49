"""Cut a collection into shards that all hold the same mixture of sources.

Rows are shuffled by a seed and ranked within their source. A row's fractional
rank, its rank over its source's row count, spreads every source evenly over
[0, 1); sorting all rows by it interleaves the sources in proportion, and equal
consecutive cuts are the shards. Any cut holds each source's share to within a
row or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.ranking import uniform, with_rank


def assign_shards(rows: DataFrame, n_shards: int, seed: int = 17, source_col: str = "source") -> DataFrame:
    """Every row of ``rows`` as ``row`` with its ``shard`` (from 0) and ``slot`` in it.

    Shard sizes differ by at most one row, and slots run from 0 without gaps.
    The order depends only on the seed and the rows, so reruns agree; rows equal
    in every column are interchangeable. A null source counts as one source. With
    fewer rows than shards some shards stay empty. ``rows`` is read several
    times: pass stored rows with no more columns than needed.
    """
    n = rows.count()
    packed = rows.select(F.struct("*").alias("row"), F.col(source_col).alias("source"))
    keyed = packed.withColumn("shuffled", uniform(seed, "row"))
    ranked = with_rank(keyed, ["source"], "shuffled", ["row"], n)
    # Sources start at different offsets; otherwise the middle rows of many tiny
    # sources would all fall on the same fraction.
    fraction = (F.col("rank") + uniform(seed + 1, "source")) / F.col("group_rows")
    placed = with_rank(
        ranked.select("row", "shuffled", fraction.alias("fraction")), [], "fraction", ["shuffled", "row"], n
    )
    shard = F.floor(F.col("rank") * n_shards / max(n, 1)).cast("int")
    first = F.ceil(F.col("shard").cast("long") * n / n_shards)
    return placed.withColumn("shard", shard).select("row", "shard", (F.col("rank") - first).alias("slot"))
