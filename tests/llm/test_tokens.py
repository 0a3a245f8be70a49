"""Token counts, chunked encoding, addressable codes and token files."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riffle.llm import addressable_codes, token_files
from riffle.llm.encoding import default_vocabulary, encode_in_chunks, encoder
from riffle.llm.token_counts import count_tokens

ALPHABET = [" ", "  ", "\n", "\t", "a", "b", "'s", "é", "1", "!", "\x1c", "　", "<|endoftext|>", "<|end", "word"]


def _random_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choice(ALPHABET) for _ in range(draw.randint(0, 120))) for _ in range(n)]


def _whole(text):
    return np.array(encoder(default_vocabulary()).tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_met_with_and_without_marks_keep_their_ids():
    parts = ["word", "word,", "word.", "word's", "don't.", "Über!?", "naïve...", "a1.", "##", "x#y", "\nword,", "日本."]
    draw = random.Random(7)
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(300)]
    assert list(encoder(default_vocabulary()).encode(texts)) == [_whole(t) for t in texts]


def test_remembered_words_and_chunks_give_the_whole_encoding():
    enc = encoder(default_vocabulary())
    texts = [*_random_texts(400), "x" * 700 + " y"]
    assert list(enc.encode(texts)) == [_whole(t) for t in texts]
    for t in texts:
        assert b"".join(encode_in_chunks(enc, t, 64, 16)) == _whole(t)


@pytest.mark.parametrize("n", [0, 1, 8, 511, 512, 513, 3000])
def test_codes_give_back_every_id(n):
    ids = np.random.default_rng(n).choice([0, 255, 256, 50_256, 1 << 20, (1 << 32) - 1], n).astype("<u4")
    codes = addressable_codes.encode(ids)
    assert (addressable_codes.decode(codes) == ids).all()
    assert all(addressable_codes.token_at(codes, i) == ids[i] for i in range(n))


def test_token_files_round_trip(spark, scratch):
    texts = [None, "", *_random_texts(60)]
    rows = [(i % 50 if i else None, t, 1) for i, t in enumerate(texts)]  # a null id and repeated ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    token_files.write_token_table(docs, f"{scratch}/tokens")
    found = token_files.read_token_table(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    start = 0
    for r in found:
        assert r.start == start
        start += r.n_tokens
    assert sorted(addressable_codes.decode(bytes(r.codes)).tobytes() for r in found) == sorted(
        _whole(t or "") + bytes(4) for t in texts
    )
    counts = {(r.doc_id, r.n_tokens) for r in count_tokens(docs, huge=50).collect()}
    assert counts == {(d, len(_whole(t or "")) // 4) for d, t, _ in rows}
    token_files.write_token_table(docs.limit(0), f"{scratch}/none")
    assert token_files.read_token_table(spark, f"{scratch}/none").count() == 0
