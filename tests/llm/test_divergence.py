"""Differences between sources against sums over all terms in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from riffle.llm import divergence, queries


def _expected(rows):
    uses, documents, held = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
        held[lang].add(source)
    out = []
    for lang, sources in held.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            gains = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(gains)[:10])):
                out += [(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)]
    return out


def _rows(n):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdeé語" for b in ("", "x", "Y", "ß", "zz")]
    rows = [(None, "en", "empty"), ("", None, None), ("12 34 _", "en", "digits"), ("only here", "xx", "a"), (None, "xx", "b")]
    for _ in range(n):
        lang, source = draw.choice(["en", "en", None, "fr"]), draw.choice(["a", "b", "b", "b", "é", None])
        skewed = [draw.choice(words[: draw.choice([3, 15, 35])]) for _ in range(draw.randint(0, 25))]
        rows.append((draw.choice([" ", "-", "1"]).join(skewed), lang, source))
    return rows


def test_differences_equal_sums_over_all_terms(spark, scratch, monkeypatch):
    rows = _rows(400)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = sorted(_expected(rows))
    assert sorted(tuple(r) for r in queries.source_differences(spark, scratch).collect()) == want
    monkeypatch.setattr(divergence, "_ENTRIES_PER_BLOCK", (20, 20))  # many blocks
    assert sorted(tuple(r) for r in queries.source_differences(spark, scratch).collect()) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_passed_on_early_add_up(spark, monkeypatch):
    rows = _rows(50)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    whole = sorted(map(str, divergence.term_counts(docs).collect()))
    batches = docs.na.fill("").select("lang", "source", "text").toArrow().to_batches(max_chunksize=3)
    monkeypatch.setattr(divergence, "_COUNTS_KEPT", 5)
    parts = Counter()
    for batch in divergence._count_terms(iter(batches)):
        for r in batch.to_pylist():
            parts[r["lang"], r["source"], r["term"]] += r["n"]
    assert sorted(parts.values()) == sorted(r.n for r in divergence.term_counts(docs).collect())
    assert len(whole) == len(parts)
