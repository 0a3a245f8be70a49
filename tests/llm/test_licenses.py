"""Licence phrases against a plain search, and the expression parser."""

from __future__ import annotations

import random
import re
import time

import pytest

from riffle.llm import licenses, queries
from riffle.llm.license_terms import evaluate

WORDS = ["MIT", "mit", "license", "License,", "Apache", "General", "public", "lesser", "licensed under", "CC-BY", "NC 4.0",
         "é", "x", "\n", " - ", "_", "SPDX-License-Identifier: MIT\n", "licence", "２"]
BASE = queries.COUNTED_NAMES


def _texts(n):
    draw = random.Random(2)
    return ["".join(draw.choice(WORDS) + draw.choice([" ", " ", "", "\t"]) for _ in range(draw.randint(0, 60))) for _ in range(n)]


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(doc_id, text):
    words = _words(text or "")
    at = [(i, label) for phrase, label in BASE.items() for i in range(len(words))
          if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in at]
    return (doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))


def test_counted_names_equal_a_plain_search(spark, scratch):
    rows = [(None, None), (1, ""), (2, "MIT license"), (2, "MIT license"), *[(i + 3, t) for i, t in enumerate(_texts(300))]]
    docs = spark.createDataFrame([(*r, 1, "labels") for r in rows], "doc_id long, text string, n_words int, labels string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.license_notices(spark, scratch).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, (_expected(*r) for r in rows)))
    for r in found:
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) == (r.terms is not None)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_places_carry_how_sure_they_are():
    _, places = licenses.find_places("Licensed under CC BY-NC 4.0. See the Apache License, too.\n# SPDX-License-Identifier: (MIT or GPL-2.0) */")
    assert [(p.word, p.phrase, p.kind, p.labels, p.terms) for p in places] == [
        (2, "cc by nc", "granted name", ["cc-by-nc"], "restricted"),
        (9, "apache license", "granted name", ["apache"], "permissive"),
        (12, "(mit or gpl-2.0)", "tag", ["gpl", "mit"], "permissive"),
    ]
    assert licenses.find_places("SPDX-License-Identifier")[1] == []
    assert licenses.find_places("SPDX-License-Identifier: see file")[1] == []


def test_many_notices_in_one_text_take_linear_time():
    began = time.monotonic()
    n_words, places = licenses.find_places("SPDX-License-Identifier: MIT. MIT License " * 50_000)
    assert (n_words, len(places)) == (300_000, 100_000)
    assert time.monotonic() - began < 20


@pytest.mark.parametrize(
    ("text", "labels", "level"),
    [
        ("mit", "mit", 0),
        ("mit or gpl-3.0-only", "gpl mit", 0),
        ("mit and gpl-3.0-or-later", "gpl mit", 2),
        ("isc or mit and gpl-2.0", "gpl isc mit", 0),
        ("(isc or mit) and gpl-2.0", "gpl isc mit", 2),
        ("gpl-2.0+ with classpath-exception-2.0 and mit", "gpl mit", 1),
        ("mit and", "mit", 0),
        ("mit or (", "mit", 0),
        ("((gpl-2.0 and (mit or isc", "gpl isc mit", 2),
        ("mit) or gpl-2.0", "mit", 0),
        ("mit, see below", "mit", 0),
        ("licenseref-own and mit", "licenseref-own mit", 3),
    ],
)
def test_expressions(text, labels, level):
    terms, _ = evaluate(text)
    assert (" ".join(sorted(terms.labels)), terms.level) == (labels, level)


@pytest.mark.parametrize("text", ["", "(", ")", "or mit", "any word", "\nmit", "((((" * 10_000])
def test_no_expression(text):
    assert evaluate(text)[0] is None
