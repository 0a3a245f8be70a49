"""Remove lines that nearly repeat an earlier line of the collection.

A line is its set of distinct words. Lines match at a Jaccard similarity of 0.8
or more, found by an exact set-similarity join: words are ordered from rare to
common, and only a line's first few are listed, since matching lines share one
of them. Length and position in that order rule out most pairs of a list, a
64-bit parity sketch nearly all of the rest, and the sets of what remains are
compared. Of two matching lines the later one goes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.set_lists import RareFirst, most_frequent, repeated_elements
from riffle.llm.shingle_join import linked_pairs
from riffle.llm.store import stored
from riffle.llm.word_hashes import WordHasher


class _Lines:
    """Cuts texts into lines and their sorted word sets."""

    def __init__(self) -> None:
        self._words = WordHasher()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the numbers of its lines with a word, where each one's set starts, and the sets end to end."""
        for words in self._words(texts):
            breaks = np.flatnonzero(words.data == ord("\n"))
            # A line's number over all texts: the breaks before it and the texts before its own.
            text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            line = np.searchsorted(breaks, words.starts) + text
            order = np.lexsort((words.hashes, line))
            h, line, text = words.hashes[order], line[order], text[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (line[1:] != line[:-1])
            h, line, text = h[new], line[new], text[new]
            opens = np.flatnonzero(np.diff(line, prepend=-1))
            n_texts = np.arange(len(words.first))
            set_bounds, line_bounds = np.searchsorted(text, n_texts), np.searchsorted(text[opens], n_texts)
            first_line = np.searchsorted(breaks, words.bounds) + n_texts
            for i in range(len(words.first) - 1):
                of_text = opens[line_bounds[i] : line_bounds[i + 1]]
                yield line[of_text] - first_line[i], of_text - set_bounds[i], h[set_bounds[i] : set_bounds[i + 1]]


class _LineSets(_Lines):
    """The word sets alone."""

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, starts, h in super().__call__(texts):
            ends = starts.tolist()[1:] + [len(h)]
            for start, end in zip(starts.tolist(), ends):
                yield h[start:end]


def _frequent_words(texts: DataFrame) -> np.ndarray:
    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = _Lines()
        yield from repeated_elements(h for batch in batches for _, _, h in lines(batch.column(0)))

    return most_frequent(texts.select("text").mapInArrow(repeated, "element long, n long"))


def _described(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """One row per line with a word: its set's id and size, and once per task the set's
    sketch and listed words.

    A list is named by 32 bits of its word's hash; words that share them only make it longer.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, order, seen = _Lines(), RareFirst(shared.value), set()
        for batch in batches:
            doc, number, ids, size, sketch, listed, ends = [], [], [], [], [], [], [0]
            for i, (numbers, starts, h) in enumerate(lines(batch.column(1))):
                if not len(numbers):
                    continue
                n = np.diff(np.append(starts, len(h)))
                line = np.repeat(np.arange(len(n)), n)
                by_rarity = h[np.lexsort((h, order.places(h), line))]
                place = np.arange(len(h)) - starts[line]
                doc += [i] * len(n)
                number.append(numbers)
                raw, bounds = h.tobytes(), np.append(starts, len(h)).tolist()
                own = [xxhash.xxh3_64_intdigest(raw[8 * a : 8 * b]) for a, b in zip(bounds, bounds[1:])]
                new = np.zeros(len(own), bool)
                for k, one in enumerate(own):
                    if one not in seen:
                        seen.add(one)
                        new[k] = True
                ids += own
                n_listed = np.where(new, n - (4 * n + 4) // 5 + 1, 0)
                size.append(n)
                sketch.append(np.bitwise_xor.reduceat(np.uint64(1) << (h & np.uint64(63)), starts))
                listed.append(by_rarity[place < n_listed[line]])
                ends.append(n_listed)
            flat = np.concatenate(listed).astype(np.uint32).view(np.int32) if listed else np.empty(0, np.int32)
            offsets = np.cumsum(np.concatenate([np.atleast_1d(e) for e in ends])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc, pa.int64())),
                    pa.array(np.concatenate(number).astype(np.int32) if number else [], pa.int32()),
                    pa.array(np.array(ids, np.uint64).view(np.int64)),
                    pa.array(np.concatenate(size) if size else [], pa.int32()),
                    pa.array(np.concatenate(sketch).view(np.int64) if sketch else [], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                ["doc_id", "line_no", "set_id", "n", "sketch", "listed"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = "line_no int, set_id long, n int, sketch long, listed array<int>"
    return texts.mapInArrow(described, f"doc_id {id_type}, {columns}")


def _may_match(x: str, y: str) -> Column:
    """Length, position and sketch filters for two list entries; none rejects a match."""

    def of(entry: str) -> tuple[Column, Column, Column]:
        return F.col(f"{entry}.n"), F.col(f"{entry}.place"), F.col(f"{entry}.sketch")

    (n, n_place, n_sketch), (m, m_place, m_sketch) = of(x), of(y)
    return (
        (5 * F.least(n, m) >= 4 * F.greatest(n, m))
        & (9 * F.least(n - n_place, m - m_place) >= 4 * (n + m))
        & (9 * F.bit_count(n_sketch.bitwiseXOR(m_sketch)) <= n + m)
    )


def _in_order(lines: DataFrame, at: Column) -> DataFrame:
    """The distinct sets of ``lines``, numbered by their first line's place in the collection."""
    distinct = lines.groupBy("set_id").agg(
        F.min(at).alias("at"),
        F.first("n").alias("n"),
        F.max(F.when(F.size("listed") > 0, F.col("sketch"))).alias("sketch"),
        F.max("listed").alias("listed"),
    )
    ordered = distinct.repartitionByRange("at", "set_id").sortWithinPartitions("at", "set_id")
    return ordered.withColumn("number", F.monotonically_increasing_id())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, line_no, n_words, repeated)`` for every line of ``docs`` that holds a word.

    ``repeated`` is true when an earlier line, by document id and then line
    number from 0, has the same or nearly the same words (A-Z lower-cased, split
    at ASCII white space). Lines without words are never removed and not listed;
    null texts have no lines. Documents without an id come first; of rows that
    repeat an id and a line, one counts as the first.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    lines = stored(_described(texts, _frequent_words(texts)), "lines")
    at = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "line_no")
    distinct = stored(_in_order(lines, at), "distinct-lines")

    def entries(sets: DataFrame) -> DataFrame:
        return sets.select("number", "n", "sketch", F.posexplode("listed").alias("place", "word"))

    def later_of(pairs: DataFrame) -> DataFrame:
        """Numbers ``b`` of the candidate pairs (``a`` earlier than ``b``) that do match."""
        numbers = distinct.select("number", "set_id")
        pairs = pairs.distinct().join(numbers.toDF("a", "id_a"), "a").join(numbers.toDF("b", "id_b"), "b")
        matching = linked_pairs(texts, _LineSets, stored(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "line-pairs"))
        return stored(matching.select(F.col("b").alias("set_id")).distinct(), "later")

    # Compare each line with the first line of its lists, which settles copies of any number.
    first = F.min(F.struct("number", "n", "place", "sketch")).over(Window.partitionBy("word"))
    to_first = entries(distinct).select("word", F.struct("number", "n", "place", "sketch").alias("x"), first.alias("y"))
    pair = [F.col("y.number").alias("a"), F.col("x.number").alias("b")]
    gone = later_of(to_first.where((F.col("y.number") < F.col("x.number")) & _may_match("x", "y")).select(*pair))

    # What does not match a list's first line may still match one in between.
    rest = entries(distinct.join(gone, "set_id", "left_anti"))
    between = rest.alias("x").join(
        entries(distinct).alias("y"),
        (F.col("x.word") == F.col("y.word")) & (F.col("y.number") < F.col("x.number")) & _may_match("x", "y"),
    )
    gone = gone.union(later_of(between.select(*pair)))

    verdict = distinct.select("set_id", F.col("at").alias("first_at")).join(
        gone.withColumn("matches", F.lit(True)), "set_id", "left"
    )
    return lines.join(verdict, "set_id").select(
        F.col("doc_id").alias(id_col),
        "line_no",
        F.col("n").alias("n_words"),
        (F.coalesce("matches", F.lit(False)) | (at != F.col("first_at"))).alias("repeated"),
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; the other lines stay as they are.

    Rows are told apart by their place, so those that share an id, or have none,
    each keep their own lines. A row stays even if none of its lines does.
    """
    key = F.struct(
        F.col(id_col).isNotNull().alias("known"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("place")
    )
    rows = stored(docs.select(F.struct("*").alias("row"), key.alias("key")), "keyed-rows")
    gone = (
        repeated_lines(rows.select("key", F.col("row")[text_col].alias("text")), "key")
        .where("repeated")
        .groupBy(F.col("key.place").alias("place"))
        .agg(F.collect_set("line_no").alias("lines"))
    )
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
    columns = [(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    return rows.join(gone, F.col("key.place") == F.col("place"), "left").select(*columns)
