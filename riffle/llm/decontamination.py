"""Find benchmark items in documents, also when they were slightly edited.

An item of n characters may differ by a few edits, its error budget. Cut into
one piece more than the budget, at least one piece of any such copy is
unchanged, so exact piece hits find every copy. Each hit is verified with
Myers's bit-parallel edit distance around the place where the item would lie.

Short items also occur by chance within words or after an edit, so they must
stand in a document as they are, between word borders.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Items shorter than this (after normalising) only match verbatim and as whole words.
SHORTEST_EDITED = 25
#: Thai to Khmer, kana and ideographs: scripts without spaces, where a word may end after any character.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Characters of items searched for in one pass; larger benchmarks take more passes.
_CHARS_A_PASS = 2_000_000


def normalised(text: str) -> str:
    """Lower case with single spaces: layout and case do not hide a copy."""
    return " ".join(text.lower().split())


def best_distance(pattern_bits: dict[str, int], size: int, text: str) -> int:
    """Fewest edits between a pattern of ``size`` characters and any stretch of ``text``.

    ``pattern_bits`` has a bit for each place where a character stands. One
    column of the distance table is kept as two bit vectors in Python integers.
    """
    every = (1 << size) - 1
    top = 1 << (size - 1)
    plus, minus, score, best = every, 0, size, size
    for c in text:
        equal = pattern_bits.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & every
        down = plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & every, down << 1 & every
        plus = (down | ~(vertical | up)) & every
        minus = up & vertical
    return best


def _is_border(text: str, at: int) -> bool:
    """Whether a word can end or start before the character at ``at``."""
    if not 0 < at < len(text):
        return True
    before, after = text[at - 1], text[at]
    if _UNSPACED.match(before) or _UNSPACED.match(after):
        return True
    return not all(unicodedata.category(c)[0] in "LMN" for c in (before, after))


class Matcher:
    """Finds a set of items in texts."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float = ERROR_RATE) -> None:
        import ahocorasick

        self.items: list[tuple[object, str, int, dict[str, int]]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, raw in items:
            text = normalised(raw or "")
            if not text:
                continue
            budget = int(len(text) * error_rate) if len(text) >= SHORTEST_EDITED else 0
            bits: dict[str, int] = {}
            for i, c in enumerate(text):
                bits[c] = bits.get(c, 0) | 1 << i
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), end))
            self.items.append((item_id, text, budget, bits))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        if pieces:
            self._pieces.make_automaton()

    def matches(self, raw: str | None) -> list[tuple[object, int]]:
        """``(item id, fewest edits)`` for the items found in a text."""
        if not raw or not self.items:
            return []
        text = normalised(raw)
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for last, places in self._pieces.iter(text):
            for k, end in places:
                start = last + 1 - end
                if found.get(k) == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                _, item, budget, bits = self.items[k]
                if len(item) < SHORTEST_EDITED:
                    if _is_border(text, start) and _is_border(text, last + 1):
                        found[k] = 0
                    continue
                around = text[max(0, start - budget) : start + len(item) + budget]
                edits = 0 if item in around else best_distance(bits, len(item), around)
                if edits <= budget:
                    found[k] = min(edits, found.get(k, edits))
        return [(self.items[k][0], edits) for k, edits in found.items()]


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in groups of bounded size."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // _CHARS_A_PASS)
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``(<id_col>, <item_col>, edits)`` for every benchmark item found in a document.

    Null and empty texts match nothing. Repeated documents and items are each
    reported; clean documents give no row, and neither does an empty benchmark.
    """
    d = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    id_type, item_type = d.schema["doc"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    item_arrow = to_arrow_type(benchmark.schema[item_col].dataType)
    found = docs.sparkSession.createDataFrame([], f"doc {id_type}, item {item_type}, edits int")
    for items in _passes(benchmark, item_col, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def searched(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value)
            for batch in batches:
                rows = [(i, m) for i, t in enumerate(batch.column(1)) for m in matcher.matches(t.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([i for i, _ in rows], pa.int64())),
                        pa.array([item for _, (item, _) in rows], item_arrow),
                        pa.array([edits for _, (_, edits) in rows], pa.int32()),
                    ],
                    ["doc", "item", "edits"],
                )

        found = found.union(d.mapInArrow(searched, f"doc {id_type}, item {item_type}, edits int"))
    return found.toDF(id_col, item_col, "edits")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged.

    Rows are judged where they are: nothing is shuffled, and rows without an id
    or with a repeated one are handled like all others.
    """
    for items in _passes(benchmark, item_col, "text"):
        docs = docs.mapInArrow(_without(docs.sparkSession.sparkContext.broadcast(items), docs.columns.index(text_col)), docs.schema)
    return docs


def _without(shared, text_at: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([not matcher.matches(t.as_py()) for t in batch.column(text_at)], pa.bool_()))

    return kept
