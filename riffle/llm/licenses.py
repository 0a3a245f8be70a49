"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton over the words of a text finds every place of every
phrase in a single pass, however many phrases there are. After an identifier tag
such as ``SPDX-License-Identifier:`` the rest of the line is read as a licence
expression (:mod:`riffle.llm.license_terms`).
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from riffle.llm.license_terms import FAMILIES, TERMS, Terms, evaluate

#: Phrases that name a licence, by label.
NAMES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
}

#: Phrases of whole licence texts, by label.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Phrases that put a work under the licence named next.
GRANTS = (
    "available under", "covered by", "distributed under", "governed by", "licensed under",
    "published under", "released under", "under the terms of", "used under",
)

#: Tags that a licence expression follows.
TAGS = ("license expression", "spdx license identifier")

#: How sure a place makes it that the text is under the licence, from 0 to 1.
WEIGHTS = {"tag": 1.0, "text": 1.0, "granted name": 0.9, "name": 0.5}

_NEAR = 8  # words between a grant and the name it belongs to
# A-Z in lower case, other ASCII characters than letters and digits as spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_AFTER_TAG = re.compile(r"[ \t:=\"']*")


class Place(NamedTuple):
    """A phrase found: its first word (counted from 0), what it is, and the labels and terms it stands for."""

    word: int
    phrase: str
    kind: str
    labels: list[str]
    terms: str


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    kinds = {**dict.fromkeys(NAMES, "name"), **dict.fromkeys(TEXTS, "text"), **dict.fromkeys(GRANTS, "grant")}
    for phrase, kind in {**kinds, **dict.fromkeys(TAGS, "tag")}.items():
        made.add_word(f" {phrase} ", (phrase, kind, phrase.count(" ") + 1))
    made.make_automaton()
    return made


class _Tagged:
    """Reads the licence expressions after identifier tags of one text."""

    def __init__(self, raw: bytes, spaced: bytes) -> None:
        self.text = raw.lower().decode("latin-1")
        gaps = np.frombuffer(b" " + spaced + b" ", np.uint8) == ord(" ")
        self.word_ends = np.flatnonzero(gaps[1:] & ~gaps[:-1])

    def after(self, word: int) -> tuple[str, Terms] | None:
        begin = _AFTER_TAG.match(self.text, self.word_ends[word]).end()
        terms, end = evaluate(self.text, begin)
        return terms and (self.text[begin:end], terms)


def find_places(text: str) -> tuple[int, list[Place]]:
    """The number of words of ``text`` and every licence phrase in it, by first word.

    Words are runs of ASCII letters and digits and of all characters from U+0080
    on; case of A-Z is ignored. Of phrases that start at the same word only the
    longest counts.
    """
    raw = text.encode()
    spaced = raw.translate(_PLAIN)
    words = spaced.split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")  # one character for each byte
    found: dict[int, Place] = {}
    tagged = None
    next_word = upto = 0
    granted = -1
    for end, (phrase, kind, length) in _automaton().iter(line):
        next_word += line.count(" ", upto, end)
        upto = end
        word = next_word - length
        if kind == "grant":
            granted = next_word + _NEAR
        elif kind == "tag":
            tagged = tagged or _Tagged(raw, spaced)
            if expression := tagged.after(next_word - 1):
                stated, terms = expression
                found[word] = Place(word, stated, kind, sorted(terms.labels), TERMS[terms.level])
        else:
            label = NAMES.get(phrase) or TEXTS[phrase]
            if kind == "name" and word <= granted:
                kind = "granted name"
            found[word] = Place(word, phrase, kind, [label], FAMILIES[label])
    return len(words), [found[word] for word in sorted(found)]


_PLACE = StructType(
    [
        StructField("word", LongType()),
        StructField("phrase", StringType()),
        StructField("kind", StringType()),
        StructField("labels", ArrayType(StringType())),
        StructField("terms", StringType()),
    ]
)
_FOUND = StructType([StructField("n_words", LongType()), StructField("places", ArrayType(_PLACE))])


@F.arrow_udf(_FOUND)
def _scan(texts: pa.Array) -> pa.Array:
    found = [find_places(text.as_py()) for text in texts]
    rows = [{"n_words": n, "places": [place._asdict() for place in places]} for n, places in found]
    return pa.array(rows, to_arrow_type(_FOUND))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct, so names never
    clash), ``n_words``, ``places``, ``labels``, ``terms`` and ``score``.

    ``places`` lists every licence phrase and tagged expression with its first
    word, ``labels`` all licences they name, each once, in order. ``terms`` are
    the strictest that any place asks for (null without a place), and ``score``
    is how sure the clearest place makes it that the text is under a licence. A null text
    counts as empty and has no places; an empty table gives an empty result.
    """
    scanned = docs.select(F.struct("*").alias("row"), _scan(F.coalesce(F.col(text_col), F.lit(""))).alias("found"))
    places = F.col("found.places")

    def number(of: str, values: list[tuple]) -> Column:
        named = F.create_map(*[F.lit(x) for pair in values for x in pair])
        return F.array_max(F.transform(places, lambda p: named[p[of]]))

    return scanned.select(
        "row",
        F.col("found.n_words").alias("n_words"),
        places.alias("places"),
        F.array_sort(F.array_distinct(F.flatten(places["labels"]))).alias("labels"),
        F.get(F.array(*map(F.lit, TERMS)), number("terms", [(t, i) for i, t in enumerate(TERMS)])).alias("terms"),
        F.coalesce(number("kind", list(WEIGHTS.items())), F.lit(0.0)).alias("score"),
    )
