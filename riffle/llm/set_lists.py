"""Inverted lists over sets of hashed elements: candidates for a similarity join.

Two sets as similar as the threshold share an element among each one's first few
in any common order of elements. The order puts rare elements first, so lists
stay short; which elements are frequent is counted over the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Elements known as frequent; the rarest of all others are ordered by hash.
_FREQUENT = 250_000
_LEAST_FREQUENT = 8
_COUNTED_AT_ONCE = 4_000_000


def repeated_elements(sets: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``(element, n)`` for elements met more than once within a few million."""
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(held) if held else np.empty(0, np.uint64), return_counts=True)
        twice = n > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(values[twice].view(np.int64)), pa.array(n[twice].astype(np.int64))], ["element", "n"]
        )

    for s in sets:
        held.append(s)
        size += len(s)
        if size >= _COUNTED_AT_ONCE:
            yield counted()
            held, size = [], 0
    yield counted()


def most_frequent(repeated: DataFrame) -> np.ndarray:
    """The most frequent elements, rarest first, from ``repeated_elements`` of the collection.

    At most ``_FREQUENT`` of them (2 MB) reach the driver. The choice only
    affects how long lists get, never which pairs are found.
    """
    counts = repeated.groupBy("element").agg(F.sum("n").alias("n")).where(F.col("n") >= _LEAST_FREQUENT)
    top = counts.orderBy(F.desc("n"), "element").limit(_FREQUENT).toPandas()
    return top["element"].to_numpy(np.int64)[::-1].view(np.uint64).copy()


class RareFirst:
    """Orders a set's elements: unlisted ones by hash, then the frequent ones, rarest first."""

    def __init__(self, frequent: np.ndarray) -> None:
        self._place = np.argsort(frequent, kind="stable")
        self._sorted = frequent[self._place]

    def places(self, elements: np.ndarray) -> np.ndarray:
        """0 for elements not listed as frequent, else their place among those."""
        if not len(self._sorted):
            return np.zeros(len(elements), np.int64)
        at = np.minimum(np.searchsorted(self._sorted, elements), len(self._sorted) - 1)
        return np.where(self._sorted[at] == elements, self._place[at] + 1, 0)

    def first(self, elements: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` of ``elements``, which are distinct and sorted."""
        if not len(self._sorted):
            return elements[:n]
        at = np.minimum(np.searchsorted(self._sorted, elements), len(self._sorted) - 1)
        frequent = self._sorted[at] == elements
        rare = elements[~frequent]
        if len(rare) >= n:
            return rare[:n]
        rest = elements[frequent][np.argsort(self._place[at[frequent]], kind="stable")]
        return np.concatenate([rare, rest[: n - len(rare)]])


def shared_lists(entries: DataFrame, key: str) -> DataFrame:
    """``entries`` of ``(key, set_id, n)`` whose key more than one set has, each once, with
    a ``centre``: one set of the list, picked by hash and so another for each list.

    A list is one window partition, which Spark spills to disk when it is long.
    """
    of_key = Window.partitionBy(key)
    return (
        entries.withColumn("low", F.min("set_id").over(of_key))
        .withColumn("high", F.max("set_id").over(of_key))
        .withColumn("centre", F.min_by("set_id", F.xxhash64(key, "set_id")).over(of_key))
        .where("low < high")
        .drop("low", "high")
        .distinct()
    )
