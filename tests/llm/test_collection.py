"""Operators over the whole collection: mixing, sharding, similarity joins."""

from __future__ import annotations

import random
from collections import Counter

from riffle.llm import line_dedup, mixing, queries, sharding, shingle_join
from riffle.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _save(spark, scratch, rows):
    docs = spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    return docs


def _near_copies():
    """Made-up texts with copies of every degree, short ones, repeated ids and nulls."""
    draw = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    rows = [(None, "null id", "a"), (1, None, None), (2, "", "b"), (3, "one two", "a"), (4, "One  two", "b"), (4, "x", "b")]
    for k in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([4, 8, 12, 13, 40, 200]))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((10 + len(rows), " ".join(copy), draw.choice("abc")))
    return rows


def _shingles(text):
    ws = (text or "").lower().split()
    return frozenset(tuple(ws[i : i + 5]) for i in range(len(ws) - 4)) if len(ws) >= 5 else frozenset([tuple(ws)] if ws else [])


def test_similarity_join_matches_comparing_all(spark, scratch):
    rows = _near_copies()
    _save(spark, scratch, rows)
    sets = [_shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 5 * len(x & sets[j]) >= 4 * len(x | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (d, _, _), g in zip(rows, group):
        smallest[g] = min(x for x in (smallest.get(g), d) if x is not None) if (smallest.get(g), d) != (None, None) else None
    want = Counter((d, len(s), smallest[g]) for (d, _, _), s, g in zip(rows, sets, group))
    got = queries.near_duplicate_components(spark, scratch)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, "other", None)], "doc_id long, text string, n string")
    assert sorted(r.doc_id for r in shingle_join.keep_one_of_each(docs).collect()) == [1, 3]
    assert shingle_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    copy = "a b c d e f"
    rows = [(None, copy, "null id"), (2, copy, "x"), (2, copy, "x"), (3, copy, "y"), (3, "a text of its own here", "z")]
    rows += [(None, "only without an id here", "n")] * 2 + [(2, None, "empty")]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n string")).collect()
    assert Counter(r.n for r in kept) == Counter("xzn") + Counter(["empty"])


def test_components_of_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_later_lines_go(spark):
    line = "the same ten words stand here in this very line"
    docs = spark.createDataFrame(
        [(1, f"{line}\nfirst only"), (2, f"new\n\n{line.upper()} too\nnew"), (3, None)], "doc_id long, text string"
    )
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: f"{line}\nfirst only", 2: "new\n", 3: None}


def test_repeated_lines_equal_comparing_all(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(60)]
    known = [[draw.choice(words) for _ in range(draw.choice([1, 3, 9, 10, 30]))] for _ in range(25)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(draw.randint(0, 6)):
            line = list(draw.choice(known))
            for _ in range(draw.choice([0, 0, 1, 2])):
                line[draw.randrange(len(line))] = draw.choice(words)
            lines.append(draw.choice([" ".join(line), " ".join(line).upper(), ""]))
        docs.append((i, "\n".join(lines)))
    earlier, want = [], {}
    for i, text in docs:
        for k, line in enumerate(text.split("\n")):
            if one := set(line.lower().split()):
                want[i, k] = any(5 * len(one & other) >= 4 * len(one | other) for other in earlier)
                earlier.append(one)
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {(r.doc_id, r.line_no): r.repeated for r in found.collect()} == want


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    line = "the same ten words stand here in this very line"
    rows = [(1, line, 5), (2, f"{line}\nonly here", 6), (2, "a line of its own\nand another", 7), (None, "no id", 8), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_id int")
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.gone_id: r.text for r in kept.collect()} == {5: line, 6: "only here", 7: rows[2][1], 8: "no id", 9: None}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark, scratch):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = _save(spark, scratch, [*rows, (5000, None, "empty")])
    mixed = queries.source_mixture(spark, scratch).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in mixed)) < 1
    assert all(abs(taken[s] - t) <= 30 for s, t in target.items())
    assert Counter(r.doc_id for r in mixing.mix(docs).collect()) == +Counter({r.doc_id: r.copies for r in mixed if r.size})


def test_long_documents_are_drawn_more_readily(spark):
    docs = spark.createDataFrame([(i, "w " * (5 if i % 2 else 80), "a") for i in range(2000)], "doc_id long, text string, source string")
    copies = Counter(r.doc_id for r in mixing.mix(docs).select("doc_id").collect())
    again = Counter(i % 2 for i, n in copies.items() if n == 2)
    assert len(copies) == 2000 and again[0] > 1.5 * again[1] > 0


def test_shards_are_even_and_mixed(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 5 == 0], 1) for i in range(1003)] + [(None, None, 2)] * 2, "doc_id long, source string, shard int")
    placed = sharding.assign_shards(rows, 10).collect()
    slots = Counter(r.shard for r in placed)
    assert max(slots.values()) - min(slots.values()) <= 1 and len(placed) == 1005
    assert {(r.shard, r.slot) for r in placed} == {(s, k) for s, n in slots.items() for k in range(n)}
    of_b = Counter(r.shard for r in placed if r.row.source == "b")
    assert max(of_b.values()) - min(of_b.values()) <= 2
    assert sharding.assign_shards(rows.limit(0), 10).count() == 0
