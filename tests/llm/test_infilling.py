"""Fill-in-the-middle cuts against a plain regular-expression version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from riffle.llm import infilling, queries

PIECES = ["a", "Zebra", "z", "{", "`", "@", "[", "é", "語", "🎧", " ", "\n", "\x00", "0", "word", "\x7f", "ſ", "<P", "<S>"]


def _units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text)


def _texts(n, seed=3):
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES[:-1]) for _ in range(draw.choice([0, 1, 2, 7, 8, 9, 60]))) for _ in range(n)]


def test_cuts_fall_where_counting_units_puts_them(monkeypatch):
    texts = _texts(500)
    draws = np.random.default_rng(1).integers(0, 1 << 32, (2, len(texts)))
    for at_once in (1, 40, 1 << 20):  # the texts share 64-bit words in different ways
        monkeypatch.setattr(infilling, "_BYTES_AT_ONCE", at_once)
        sliced = pa.array(["before", *texts, "after"]).slice(1, len(texts))
        found = infilling.cut_texts(sliced, draws[0], draws[1]).to_pylist()
        for text, one, other, cut in zip(texts, *draws.tolist(), found, strict=True):
            units = _units(text)
            first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
            assert cut["n_units"] == len(units)
            assert cut["prefix_bytes"] == len("".join(units[:first]).encode())
            assert cut["middle_bytes"] == len("".join(units[first:second]).encode())
    assert len(infilling.cut_texts(pa.array([], pa.string()), draws[0][:0], draws[1][:0])) == 0


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    units = _units(text)
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        form, out, prefix_chars, middle_chars = "plain", text, None, None
    else:
        form = "spm" if h4 % 100 < 20 else "psm"
        out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        prefix_chars, middle_chars = len(prefix), len(middle)
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in (out, text)]
    return (doc_id, n, form, prefix_chars, middle_chars, *sha)


def test_examples_equal_a_plain_version_and_give_back_the_text(spark, scratch):
    rows = [(None, None), (None, "a b"), (1, ""), (1, None), (2, "has <S> inside"), (3, "x" * 300_000 + " y"), (4, "a b"), (4, "a b")]
    rows += [(10 + i, t) for i, t in enumerate(_texts(400, seed=8))]
    # Extra columns named like those that the operator makes.
    docs = spark.createDataFrame([(*r, "form", 1) for r in rows], "doc_id long, text string, form string, cuts int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.infilling_examples(spark, scratch).collect()
    def key(row):
        return tuple(str(v) for v in row)

    assert sorted((tuple(r) for r in found), key=key) == sorted((_expected(*r) for r in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
