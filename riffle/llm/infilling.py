"""Fill-in-the-middle examples: cut texts into prefix, middle and suffix and reorder them.

A text consists of units: runs of ASCII letters, and single other characters. The
two cuts of a document fall between units and follow from a hash of its id. To
place them, each Arrow batch of UTF-8 text is read as 64-bit words. Arithmetic on
whole words sets the top bit of every byte that ends a unit; counting these bits
per word gives running totals, in which the word of a wanted unit is found by
binary search and its byte by clearing lower bits. The texts themselves never
become Python strings; Spark cuts and joins them by byte position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: What stands before the prefix, the suffix and the middle in a reordered text.
MARKS = ("<P>", "<S>", "<M>")

_TOP_BITS = np.uint64(0x8080808080808080)
_ONE = np.uint64(1)
_BYTES_AT_ONCE = 16 << 20


def _in_every_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


def unit_ends(words: np.ndarray) -> np.ndarray:
    """UTF-8 text as little-endian 64-bit words, with only the top bit of each byte that ends a unit set.

    A byte ends a unit when the next one does not continue its character and the
    two are not both letters.
    """
    folded = (words & ~_TOP_BITS) | _in_every_byte(0x20)  # A-Z become a-z
    from_a = folded + _in_every_byte(0x80 - ord("a"))
    past_z = folded + _in_every_byte(0x80 - ord("z") - 1)
    letter = from_a & ~past_z & ~words & _TOP_BITS
    continued = words & ~(words << _ONE) & _TOP_BITS

    def following(marked: np.ndarray) -> np.ndarray:
        ahead = marked >> np.uint64(8)
        ahead[:-1] |= marked[1:] << np.uint64(56)
        return ahead

    return _TOP_BITS & ~following(continued) & ~(letter & following(letter))


class Units:
    """The units of several texts that lie one after another in ``data``.

    ``borders`` holds where each text starts, and at last where the last one ends.
    """

    def __init__(self, data: np.ndarray, borders: np.ndarray) -> None:
        padded = np.zeros(len(data) // 8 + 2, "<u8")
        padded.view(np.uint8)[: len(data)] = data
        self.ends = unit_ends(padded)
        last = borders[1:][np.diff(borders) > 0] - 1  # a text's last byte ends a unit, whatever follows
        np.bitwise_or.at(self.ends, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
        self.totals = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])
        self.borders = borders
        self.before = self._ends_before(borders)
        self.counts = np.diff(self.before)

    def _ends_before(self, at: np.ndarray) -> np.ndarray:
        lower = (_ONE << (8 * (at & 7)).astype(np.uint64)) - _ONE
        return self.totals[at >> 3] + np.bitwise_count(self.ends[at >> 3] & lower)

    def bytes_of(self, n_units: np.ndarray) -> np.ndarray:
        """How many bytes the first ``n_units`` units of each text take."""
        wanted = self.before[:-1] + n_units
        word = np.maximum(np.searchsorted(self.totals, wanted, side="left") - 1, 0)
        in_word = wanted - self.totals[word]
        bits = self.ends[word]
        for lower in range(1, 8):
            bits = np.where(in_word > lower, bits & (bits - _ONE), bits)
        byte = np.bitwise_count((bits & -bits) - _ONE).astype(np.int64) >> 3
        return np.where(n_units > 0, 8 * word + byte + 1 - self.borders[:-1], 0)


def _runs(borders: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold few bytes, or of one long text."""
    start = 0
    while start < len(borders) - 1:
        stop = int(np.searchsorted(borders, borders[start] + _BYTES_AT_ONCE, side="right")) - 1
        stop = min(max(stop, start + 1), len(borders) - 1)
        yield start, stop
        start = stop


def cut_texts(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> pa.StructArray:
    """Per text its number of units, and the bytes of its prefix and middle.

    The cuts stand after ``one`` and ``other`` units, each taken modulo the
    number of places that the text offers.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)
    parts = [np.zeros((3, 0), np.int64)]
    for start, stop in _runs(borders):
        at = borders[start : stop + 1]
        units = Units(raw[at[0] : at[-1]], at - at[0])
        cuts = np.sort([one[start:stop] % (units.counts + 1), other[start:stop] % (units.counts + 1)], axis=0)
        first, second = units.bytes_of(cuts[0]), units.bytes_of(cuts[1])
        parts.append(np.stack([units.counts, first, second - first]))
    n_units, prefix, middle = np.concatenate(parts, axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(n_units), pa.array(prefix), pa.array(middle)], ["n_units", "prefix_bytes", "middle_bytes"]
    )


_CUTS = StructType([StructField(name, LongType()) for name in ("n_units", "prefix_bytes", "middle_bytes")])


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    return cut_texts(texts, one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False))


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that follow from the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct, so names never
    clash), ``n_units``, ``form``, ``prefix``, ``middle``, ``suffix`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    for ``suffix_first_percent`` of the reordered texts, or ``plain``: the text
    unchanged, without parts. Plain are ``plain_percent`` of all texts, empty and
    null ones (null counts as empty), and those that already hold a mark, since
    they could not be told apart later. Rows with the same id and text get the
    same cuts, rows without an id those of an empty one. An empty table gives an
    empty result.
    """
    if any(first in mark[1:] for first in {m[:1] for m in marks} for mark in marks):
        raise ValueError(f"a mark's first character may stand nowhere else in the marks: {marks}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    one, other, plain_draw, order_draw = _draws(id_col, seed)
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    cut = docs.select(
        F.struct("*").alias("row"),
        text.alias("text"),
        F.when((text == "") | marked | (plain_draw % 100 >= 100 - plain_percent), "plain")
        .when(order_draw % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
        .alias("form"),
        _cuts(text, one, other).alias("cuts"),
    )
    raw, prefix_end = F.col("text").cast("binary"), F.col("cuts.prefix_bytes")
    middle_end = prefix_end + F.col("cuts.middle_bytes")

    def part(start: Column, length: Column) -> Column:
        piece = F.substring(raw, (start + 1).cast("int"), length.cast("int")).cast("string")
        return F.when(F.col("form") != "plain", piece)

    parts = cut.select(
        "row",
        F.col("cuts.n_units").alias("n_units"),
        "form",
        part(F.lit(0), prefix_end).alias("prefix"),
        part(prefix_end, F.col("cuts.middle_bytes")).alias("middle"),
        part(middle_end, F.octet_length("text") - middle_end).alias("suffix"),
        "text",
    )
    before_prefix, before_suffix, before_middle = map(F.lit, marks)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(before_prefix, "prefix", before_suffix, "suffix", before_middle, "middle"))
        .otherwise(F.concat(before_suffix, "suffix", before_prefix, "prefix", before_middle, "middle"))
    )
    return parts.withColumn("output", output).drop("text")


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
