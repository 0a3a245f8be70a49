"""Find documents that share most of their word shingles: an exact Jaccard join.

A size-aware join treats small and large shingle sets differently.

* Small sets enumerate subsets. Sets of n and m shingles that reach the
  threshold share a subset of a known size, so each small set lists its subsets
  of that size; equal subsets prove a link and nothing is compared.
* Large sets are found through inverted lists of their rarest shingles and
  compared in full.

The border lies where a set's subsets start to cost more than scanning its lists.

Equal sets are one set from the start. Within a list, sets are first compared
with one of its members only, another in each list; what that links is one
component, and later comparisons only join different components. A group of copies of any size so
costs a few comparisons for each copy, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.components import components
from riffle.llm.set_lists import RareFirst, most_frequent, repeated_elements, shared_lists
from riffle.llm.store import stored
from riffle.llm.word_hashes import WordHasher

#: Threshold 4 / 5: sets link when 5 * shared >= 4 * united shingles.
_PART, _WHOLE = 4, 5
#: Cost of one list entry, its scan and comparisons, in enumerated subsets.
_LIST_COST = 10
_FILTER_BITS = 26
#: Members of each list that unlinked sets are compared with, round by round; None is all.
_MORE_CENTRES = (4, None)
#: All are compared at once if that gives no more pairs than this for each list entry.
_FEW_PAIRS = 8


def _least_shared(n: int, m: int) -> int:
    """Shingles that sets of n and m must share to link."""
    return -(-_PART * (n + m) // (_PART + _WHOLE))


def _partners(n: int) -> range:
    """Set sizes that can link with size n."""
    return range(-(-_PART * n // _WHOLE), _WHOLE * n // _PART + 1)


def _listed(n: int) -> int:
    """How many of a set's first shingles must be in lists."""
    return n - -(-_PART * n // _WHOLE) + 1


def _n_subsets(n: int) -> int:
    return sum(comb(n, _least_shared(n, m)) for m in _partners(n))


#: The largest set whose subsets cost no more than its lists.
LARGEST_SMALL = max(n for n in range(1, 40) if _n_subsets(n) <= _LIST_COST * _listed(n))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


class Shingler:
    """Sets of hashed shingles of ``width`` words, over lower-cased ASCII words."""

    def __init__(self, width: int) -> None:
        self.width = width
        self._words = WordHasher()
        self._factors = np.random.default_rng(width).integers(0, 1 << 63, width, np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's sorted distinct shingles; with fewer words the whole is one shingle, without words none."""
        for words in self._words(texts):
            h = words.hashes
            mixed = np.zeros(max(0, len(h) - self.width + 1), np.uint64)
            for k, factor in enumerate(self._factors):
                mixed += h[k : k + len(mixed)] * factor
                mixed ^= mixed >> np.uint64(29)
            first = words.first.tolist()
            for start, end in zip(first, first[1:]):
                if end - start >= self.width:
                    yield distinct(mixed[start : end - self.width + 1])
                else:
                    whole = h[start:end].tobytes()
                    yield np.array([xxhash.xxh3_64_intdigest(whole)] if whole else [], np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set; different sets share one with odds of about n^2 / 2^65 for n sets."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def parity_sketch(shingles: np.ndarray, buckets: int = 1024) -> np.ndarray:
    """For each bucket whether it holds an odd number of shingles, as an integer for every 64.

    The sketches of two sets differ in at most as many bits as the sets have
    shingles that are not shared, which rules out most pairs without their sets.
    """
    counts = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits(counts & 1).view(np.int64)


def wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch with at least two buckets for each shingle: 3 to 6 % of the set's size."""
    return parity_sketch(shingles, max(64, 1 << (2 * len(shingles) - 1).bit_length()))


def _wide_enough(a: Column, b: Column, total: Column) -> Column:
    """Whether two wide sketches allow their sets, of ``total`` shingles together, to link.

    The longer one is folded to the length of the other, which joins its buckets.
    """
    length = F.least(F.size(a), F.size(b))

    def folded(sketch: Column, i: Column) -> Column:
        places = F.sequence(i, F.size(sketch) - 1, length)
        return F.aggregate(places, F.lit(0).cast("long"), lambda x, k: x.bitwiseXOR(F.get(sketch, k)))

    unlike = F.aggregate(
        F.sequence(F.lit(0), length - 1),
        F.lit(0),
        lambda n, i: n + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i))),
    )
    return (_WHOLE + _PART) * unlike <= (_WHOLE - _PART) * total


def _subset_keys(shingles: np.ndarray) -> list[int]:
    """Keys of the subsets a small set must list for each partner size.

    The lowest bit tells whether the partner has the same size; equal sets need none.
    """
    n, keys = len(shingles), []
    for m in _partners(n):
        size = _least_shared(n, m)
        if size > min(n, m) or (m == n and size == n):
            continue
        tag = np.array([min(n, m), max(n, m)], np.uint64).tobytes()
        for subset in combinations(range(n), size):
            key = xxhash.xxh3_64_intdigest(tag + shingles[list(subset)].tobytes())
            keys.append(int(np.int64(np.uint64(key & ~1 | (m == n)))))
    return keys


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(width), set()

        def sets() -> Iterator[np.ndarray]:
            for batch in batches:
                for found in shingler(batch.column(0)):
                    if (own := set_id(found)) not in seen:
                        seen.add(own)
                        yield found

        yield from repeated_elements(sets())

    return most_frequent(texts.select("text").mapInArrow(repeated, "element long, n long"))


def _described(texts: DataFrame, width: int, frequent: np.ndarray) -> DataFrame:
    """Per document its set's id and size, and the set's list entries once per task."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, order, seen = Shingler(width), RareFirst(shared.value), set()
        for batch in batches:
            ids, sizes, sketches, subsets, listed = [], [], [], [], []
            for found in shingler(batch.column(1)):
                own, n = set_id(found), len(found)
                ids.append(own)
                sizes.append(n)
                new = n > 0 and own not in seen
                seen.add(own)
                subsets.append(_subset_keys(found) if new and n <= LARGEST_SMALL else [])
                reaches_large = new and _WHOLE * n // _PART > LARGEST_SMALL
                sketches.append(parity_sketch(found) if reaches_large else None)
                listed.append(order.first(found, _listed(n)).view(np.int64) if reaches_large else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(subsets, pa.list_(pa.int64())),
                    pa.array(listed, pa.list_(pa.int64())),
                ],
                ["doc_id", "set_id", "n", "sketch", "subsets", "listed"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = "set_id long, n long, sketch array<long>, subsets array<long>, listed array<long>"
    return texts.mapInArrow(described, f"doc_id {id_type}, {columns}")


def linked_pairs(
    texts: DataFrame,
    sets_of: Callable[[], Callable[[pa.Array], Iterator[np.ndarray]]],
    pairs: DataFrame,
    large: bool = False,
) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of set ids whose sets link.

    ``sets_of()`` makes, once per task, the function from a column of texts to their sets.

    The sets are made again from the texts, for the documents that a fixed-size
    bit filter of the wanted ids lets through; the joins below are exact. With
    ``large`` sets, wide sketches meet first, and only sets that these allow to link follow.
    """
    spark = texts.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    place = F.col("set_id").bitwiseAND((1 << _FILTER_BITS) - 1)
    words = wanted.groupBy(F.shiftright(place, 5).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(31).cast("int"))).alias("bits")
    )
    bits = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    set_words = words.toPandas()  # at most 2^21 rows, whatever the number of pairs
    bits[set_words["word"].to_numpy(np.int64)] = set_words["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = spark.sparkContext.broadcast(bits)

    def wanted_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, seen, bits = sets_of(), set(), shared.value
        for batch in batches:
            ids, sets, sketches = [], [], []
            for found in make(batch.column(0)):
                own = set_id(found)
                at = own & ((1 << _FILTER_BITS) - 1)
                if int(bits[at >> 5]) >> (at & 31) & 1 and own not in seen:
                    seen.add(own)
                    ids.append(own)
                    sets.append(found.view(np.int64))
                    sketches.append(wide_sketch(found) if large else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sets, longs), pa.array(sketches, longs)], ["set_id", "shingles", "wide"]
            )

    made = texts.select("text").mapInArrow(wanted_sets, "set_id long, shingles array<long>, wide array<long>")
    sets = stored(made.join(wanted.distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    if large:
        sketches = sets.select("set_id", "wide", F.size("shingles").alias("n"))
        both = pairs.join(sketches.toDF("a", "wide_a", "n_a"), "a").join(sketches.toDF("b", "wide_b", "n_b"), "b")
        alike = _wide_enough(F.col("wide_a"), F.col("wide_b"), F.col("n_a") + F.col("n_b"))
        pairs = stored(both.where(alike).select("a", "b"), "alike-pairs")
        sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id", "left_semi")
    sets = sets.select("set_id", "shingles")
    a, b = sets.toDF("a", "shingles_a"), sets.toDF("b", "shingles_b")
    shared_n = F.size(F.array_intersect("shingles_a", "shingles_b"))
    united = F.size("shingles_a") + F.size("shingles_b") - shared_n
    return pairs.join(a, "a").join(b, "b").where(_WHOLE * shared_n >= _PART * united).select("a", "b")


def _pair(x: Column | str, y: Column | str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _can_link(n: str, m: str) -> Column:
    small, large = F.least(n, m), F.greatest(n, m)
    return (_WHOLE * small >= _PART * large) & (large > LARGEST_SMALL)


def _near_enough() -> Column:
    """Whether sketches allow a link of the sets with ``n``, ``sketch`` and ``m``, ``other_sketch``."""
    unlike = sum(F.bit_count(F.get("sketch", i).bitwiseXOR(F.get("other_sketch", i))) for i in range(16))
    return (_WHOLE + _PART) * unlike <= (_WHOLE - _PART) * (F.col("n") + F.col("m"))


def _open_lists(listed: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The lists that hold several components: each entry with its sketch and component
    ``own``, the list's ``length`` and the component of most sets in it, ``main``."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("sets"))
    known = groups.join(sizes, "component").select(F.col("node").alias("set_id"), F.col("component").alias("own"), "sets")
    in_group = listed.join(known, "set_id", "left").select(
        "key", "set_id", "n", F.coalesce("own", "set_id").alias("own"), F.coalesce("sets", F.lit(1)).alias("sets")
    )
    lists = in_group.groupBy("key").agg(
        F.min("own").alias("least"),
        F.max("own").alias("most"),
        F.count("*").alias("length"),
        F.max(F.struct("sets", "own"))["own"].alias("main"),
    )
    mixed = lists.where("least < most").select("key", "length", "main")
    return stored(in_group.join(mixed, "key").join(sketches, "set_id"), "open-lists")


def _across(lists: DataFrame, members: int | None) -> DataFrame:
    """Pairs of sets of different components in one list: each set outside the list's main
    component with ``members`` sets of the list picked by hash, or with all of them."""
    others = lists
    if members is not None:
        order = Window.partitionBy("key").orderBy(F.xxhash64("set_id", "key", F.lit(members)))
        others = lists.withColumn("place", F.row_number().over(order)).where(F.col("place") <= members)
    others = others.select(
        "key",
        F.col("set_id").alias("other"),
        F.col("n").alias("m"),
        F.col("own").alias("other_own"),
        F.col("sketch").alias("other_sketch"),
    )
    return (
        lists.where("own <> main")
        .join(others, "key")
        .where((F.col("own") != F.col("other_own")) & _can_link("n", "m") & _near_enough())
        .select(*_pair("set_id", "other"))
        .distinct()
    )


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of similarity 0.8 or
    more, the row's own included. Texts are lower-cased (A-Z) and cut into words
    at ASCII white space. With fewer than ``width`` words the whole sequence is
    the one shingle; a null or empty text has none and links with nothing, and
    its component is its own id. Repeated rows and ids are reported each; rows
    without an id take part, and get their component's smallest known id.
    """
    texts = _texts(docs, id_col, text_col)

    described = stored(_described(texts, width, _frequent_shingles(texts, width)), "shingle-sets")

    def entries(column: str) -> DataFrame:
        return described.select(F.explode(column).alias("key"), "set_id", "n")

    # Small sets: all members of a subset's list link, if both sizes are there.
    small = shared_lists(entries("subsets"), "key")
    sizes = small.groupBy("key").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    proven = (
        small.join(sizes, "key")
        .where((F.col("key").bitwiseAND(1) == 1) | (F.col("least") < F.col("most")))
        .where("set_id <> centre")
        .select(*_pair("centre", "set_id"))
        .distinct()
    )

    # Large sets: compare each with the centres of its lists.
    listed = stored(shared_lists(entries("listed"), "key"), "shingle-lists")
    known = described.where("sketch is not null").select("set_id", "n", "sketch").dropDuplicates(["set_id"])
    near = (
        listed.select("set_id", "n", "centre")
        .where("set_id <> centre")
        .distinct()
        .join(known.toDF("centre", "m", "other_sketch"), "centre")
        .where(_can_link("n", "m"))
        .join(known.select("set_id", "sketch"), "set_id")
        .where(_near_enough())
    )
    tried = stored(near.select(*_pair("set_id", "centre")).distinct(), "pairs")
    links = stored(linked_pairs(texts, partial(Shingler, width), tried, large=True).union(proven), "links")
    groups = components(links)

    # Then compare members of different components, where lists still hold some:
    # with a few more members of each list, and with all of them once few sets are left.
    sketches = known.select("set_id", "sketch")
    for members in _MORE_CENTRES:
        mixed = _open_lists(listed, groups, sketches)
        total = mixed.agg(F.sum(F.when(F.col("own") != F.col("main"), F.col("length"))), F.count("*")).first()
        last = members is None or (total[0] or 0) <= _FEW_PAIRS * total[1]
        more = stored(_across(mixed, None if last else members).join(tried, ["a", "b"], "left_anti"), "pairs")
        if not more.isEmpty():
            links = stored(links.union(linked_pairs(texts, partial(Shingler, width), more, large=True)), "links")
            groups = components(links)
            tried = tried.union(more)
        if last:
            break

    labelled = described.select("doc_id", "set_id", "n").join(groups.toDF("set_id", "own"), "set_id", "left")
    labelled = labelled.withColumn("own", F.coalesce("own", "set_id"))
    smallest = labelled.where("n > 0").groupBy("own").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "own", "left").select(
        F.col("doc_id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, known ids first.

    Rows are told apart by id, text and, if both repeat, their place, so exactly one row
    stays whatever the ids. Rows without words link with nothing and all stay.
    """
    key = F.struct(
        F.col(id_col).isNull().alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = stored(docs.select(F.struct("*").alias("row"), key.alias("key")), "keyed-rows")
    linked = link_documents(rows.select("key", F.col("row")[text_col].alias("text")), "key")
    staying = linked.where(F.col("key.place") == F.col("component_id.place")).select(F.col("key.place").alias("place"))
    return rows.join(staying, F.col("key.place") == F.col("place"), "left_semi").select("row.*")
