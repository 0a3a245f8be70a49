"""Hashed words agree with words cut one by one."""

from __future__ import annotations

import pyarrow as pa

from riffle.llm.word_hashes import WordHasher

# Made-up texts: none, only white space, control bytes, other scripts, a word at each end.
TEXTS = ["", "  \n\t", "One one\x0bONE", "a\x00b a\tb", "end", "start", "Ünï ünï  x", "x" * 5000 + " y", "\n", "a ab b"]


def test_equal_words_share_a_hash_and_others_do_not():
    texts = [t.encode() for t in TEXTS * 3]
    by_word: dict[bytes, int] = {}
    at = 0
    for block in WordHasher()(pa.array(texts, pa.binary()).slice(0)):
        for start, end in zip(block.first, block.first[1:]):
            words = texts[at].lower().split()
            assert len(words) == end - start
            for word, value in zip(words, block.hashes[start:end].tolist()):
                assert by_word.setdefault(word, value) == value
            at += 1
    assert at == len(texts)
    assert len(set(by_word.values())) == len(by_word)
