"""How far the sources of each language differ in their use of words.

Every source gets smoothed shares of a language's common terms, in whole
billionths; two sources differ by the sum of ``(p - q)^2 / (p + q)`` over all of
them. The counts form a sparse matrix of terms by sources. It is cut into blocks
of whole terms, and each block is compared row by row in one task: a source
spreads its terms through the block's term-major index into one dense array that
holds a sum for each other source, so pairs of entries are never written down.
Terms that only one side uses, or none, enter through the share of an unused
term, counted once for all terms with the same share. Sums of blocks add up to
exact totals.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.store import stored

SHARE_OF_ONE = 1_000_000_000
_COUNTS_KEPT = 500_000  # distinct (language, source, term) counts held by a task before it passes them on
_ENTRIES_PER_BLOCK = 50_000, 5_000_000  # at least, at most
# ASCII letters in lower case, all other ASCII characters as spaces; the bytes of other letters stay.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, A-Z in lower case, and characters from U+0080 on."""
    return text.encode().translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, partly added up.

    Each pair of language and source also gets a row without a term.
    """
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            terms = [None, *counts]
            held = documents[lang, source]
            columns = [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *counts.values()], pa.int64()),
                pa.array([0, *map(held.__getitem__, counts)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            key = lang.as_py(), source.as_py()
            counts = Counter(terms_of(text.as_py()))
            uses[key].update(counts)
            documents[key].update(counts.keys())
        if sum(map(len, uses.values())) > _COUNTS_KEPT:
            yield from passed_on()
    yield from passed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``n_docs``; a null language, source or text counts as empty.

    Every pair of language and source that occurs has one row with a null term.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*filled).mapInArrow(_count_terms, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in billionths; exact at any size."""
    parts = F.lit(SHARE_OF_ONE).cast("decimal(10,0)") * (n + 2)
    return 1 + F.coalesce(F.call_function("div", parts, F.nullif(total + 2 * n_terms, F.lit(0))), F.lit(0))


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``(p - q)^2 / (p + q)``, rounded down. Shares stay below 2^30, so squares fit 64 bits."""
    apart = p - q
    return apart * apart // (p + q)


def _compare_sources(entries: dict[str, np.ndarray], unused: np.ndarray, n_terms: int) -> np.ndarray:
    """Differences of all pairs of sources, summed over the terms of one block.

    ``entries`` are sorted by term: ``term``, ``source`` and ``share`` of each count
    above 0. ``unused`` is each source's share of a term it never uses.
    """
    term, source, share = entries["term"], entries["source"], entries["share"]
    starts = np.searchsorted(term, np.arange(n_terms + 1))
    lengths = np.diff(starts)
    one_sided = np.zeros((len(unused), len(unused)), np.int64)
    both = np.zeros_like(one_sided)
    n_used = np.bincount(source, minlength=len(unused))
    by_source = np.split(np.argsort(source, kind="stable"), np.cumsum(n_used)[:-1])
    for row, own in enumerate(by_source):
        shares, times = np.unique(share[own], return_counts=True)
        one_sided[row] = (times[:, None] * difference(shares[:, None], unused)).sum(axis=0)
        # All entries of this source's terms, its own entry's share beside each.
        length = lengths[term[own]]
        first = starts[term[own]] - np.cumsum(length) + length
        met = np.repeat(first, length) + np.arange(length.sum())
        mine, peer = np.repeat(share[own], length), source[met]
        # The one-sided sums took these terms for unused by the other side.
        change = (
            difference(mine, share[met])
            - difference(mine, unused[peer])
            - difference(unused[row], share[met])
            + difference(unused[row], unused[peer])
        )
        np.add.at(both[row], peer, change)
    neither = n_terms - n_used[:, None] - n_used[None, :]
    return both + one_sided + one_sided.T + neither * difference(unused[:, None], unused[None, :])


def _block_results(top_terms: int):
    def results(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        table = table.sort_by([("term", "ascending"), ("source", "ascending")])  # by UTF-8 bytes, null last
        n = len(table) - table["term"].null_count
        names = table["source"][n:].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        unused = table["share"][n:].to_numpy()
        terms = table["term"][:n].combine_chunks().dictionary_encode()
        entries = {
            "term": terms.indices.to_numpy().astype(np.int64),
            "source": np.array([place[s] for s in table["source"][:n].to_pylist()], np.int64),
            "share": table["share"][:n].to_numpy(),
        }
        sums = _compare_sources(entries, unused, len(terms.dictionary))
        rows = [
            (name, "pair", other, int(sums[i, j])) for i, name in enumerate(names) for j, other in enumerate(names) if i != j
        ]
        overall = table["lang_share"][:n].to_numpy()
        more = entries["share"] > overall
        gain = difference(entries["share"], overall)
        for i, name in enumerate(names):
            own = np.flatnonzero(more & (entries["source"] == i))
            best = own[np.lexsort((entries["term"][own], -gain[own]))[:top_terms]]
            rows += [(name, "term", terms.dictionary[int(entries["term"][k])].as_py(), int(gain[k])) for k in best]
        source, part, item, value = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.table(
            {
                "lang": pa.array([lang] * len(rows), pa.string()),
                "source": pa.array(source, pa.string()),
                "part": pa.array(part, pa.string()),
                "item": pa.array(item, pa.string()),
                "value": pa.array(value, pa.int64()),
            }
        )

    return results


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Per language and source: the difference from every other source of the
    language, and the ``top_terms`` terms that set it apart from the language.

    Columns: ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the
    other source, or the term), ``value``, and ``rank`` from 1 within the part, by
    falling value and then by item. Only terms in at least ``min_docs`` documents
    of a language count. ``docs`` needs ``lang``, ``source`` and ``text``; null values
    count as empty text, repeated rows count each time, further columns are ignored,
    and an empty table gives an empty result. A source without any term is compared
    like the others; without common terms all differences are 0.
    """
    # One row per term with its count in each source; the row of the null term lists the sources.
    index = stored(
        term_counts(docs)
        .groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where((F.col("n_docs") >= min_docs) | F.col("term").isNull()),
        "term-index",
    )
    counts = index.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.n")
    of_lang = Window.partitionBy("lang")
    totals = stored(
        counts.groupBy("lang", "source")
        .agg(F.sum("n").alias("total"), F.count("*").alias("n_entries"))
        .join(index.groupBy("lang").agg(F.count("term").alias("n_terms")), "lang")
        .withColumn("lang_total", F.sum("total").over(of_lang)),
        "source-totals",
    )
    size = totals.agg(F.sum("n_entries"), F.count("*")).first()
    # A block gives one sum for each pair of sources, so it should hold about as many entries.
    per_block = min(max(_ENTRIES_PER_BLOCK[0], size[1] ** 2), _ENTRIES_PER_BLOCK[1])
    n_blocks = max(1, -(-(size[0] or 0) // per_block))
    block = F.pmod(F.xxhash64("term"), F.lit(n_blocks))
    blocks = F.when(F.col("term").isNull(), F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<bigint>"))
    entries = index.select(
        "lang",
        "term",
        F.explode(F.coalesce(blocks, F.array(block))).alias("block"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"]).alias("lang_n"),
        "counts",
    ).select("lang", "block", "term", "lang_n", F.explode("counts").alias("c"))
    shares = entries.select("lang", "block", "term", "lang_n", "c.source", "c.n").join(totals, ["lang", "source"]).select(
        "lang",
        "block",
        "term",
        "source",
        _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"),
    )
    compared = shares.groupBy("lang", "block").applyInArrow(
        _block_results(top_terms), "lang string, source string, part string, item string, value long"
    )
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )
