"""Encode texts with a byte-level BPE vocabulary file, remembering repeated words.

The split pattern of such a vocabulary never lets a token span the border
between a character and white space that follows it, so a text is the
concatenation of its space-led words and each distinct word needs encoding only
once per task. Vocabularies built another way are encoded text by text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that Python and the vocabulary's pattern do not both treat as white space.
_UNSURE = re.compile("[\x01\x02\x1c-\x1f\x85\u180e\u200b]")
_OTHER_SPACE = re.compile("[\t\x0b\x0c\r\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WORD_WITH_SPACE = re.compile(r"\s*\S+|\s+")
_LINE_START, _LINE_BREAK = "\x01", "\x02"
_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED = 64
_CHARS_AT_ONCE = 4_000_000
#: A plain word with marks behind it that no contraction starts with.
_ENDING = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6]+)([.,;:!?#$%&*]+)")


def _spans_no_space(config: dict) -> bool:
    """Whether the vocabulary splits texts so that the words can be encoded alone."""
    pre = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and bool(pre.get("use_regex", True))
        and not pre.get("add_prefix_space", True)
        and all(
            not re.search(r"\s", t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"])
            for t in config.get("added_tokens", [])
        )
    )


def _as_bytes(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(vocabulary_file, encoding="utf-8") as f:
            config = json.load(f)
        self.by_word = _spans_no_space(config)
        self.longest_added = max([len(t["content"]) for t in config.get("added_tokens", [])], default=0)
        self._cuts_marks = not any(re.search("[.,;:!?#$%&*]", t["content"]) for t in config.get("added_tokens", []))
        self._known: dict[str, bytes] = {}

    def _pack(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_as_bytes(e.ids) for e in found]

    def _pack_words(self, keys: list[str]) -> list[bytes]:
        """Ids of the word that each key stands for.

        The split pattern cuts letters from the marks after them, so ``word,`` and
        ``word.`` are put together from ``word`` and their marks.
        """
        known, split = self._known, self._cuts_marks
        parts = [_ENDING.fullmatch(k) if split else None for k in keys]
        whole = {k for k, p in zip(keys, parts) if not p}
        whole.update(part for p in parts if p for part in (p[1], _LINE_START + p[2]))
        new = [k for k in whole if k not in known]
        found = dict(zip(new, self._pack([self._word(k) for k in new]), strict=True))
        found.update((k, known[k]) for k in whole if k in known)
        return [found[p[1]] + found[_LINE_START + p[2]] if p else found[k] for k, p in zip(keys, parts)]

    def _marked(self, text: str) -> tuple[str, str] | None:
        """The text rewritten so that cutting it at a separator gives its words' keys, and
        that separator; None when it has to be encoded whole.

        A plain key stands for the word with one space before it. ``\\x01``
        marks a key to take literally and ``\\x02`` is a line break.
        """
        if not self.by_word or _UNSURE.search(text):
            return None
        if (
            "  " in text or "\n\n" in text or " \n" in text or "\n " in text
            or text[:1].isspace() or text[-1:].isspace() or _OTHER_SPACE.search(text)
        ):
            return _LINE_BREAK, _LINE_BREAK.join([_LINE_START + word for word in _WORD_WITH_SPACE.findall(text)])
        return " ", _LINE_START + text.replace("\n", " \x02 \x01")

    @staticmethod
    def _word(key: str) -> str:
        if key == _LINE_BREAK:
            return "\n"
        return key[1:] if key[:1] == _LINE_START else " " + key

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, in order. Memory is bounded by a few million characters
        and the longest text."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= _CHARS_AT_ONCE:
                yield from self._encode_some(waiting)
                waiting, size = [], 0
        yield from self._encode_some(waiting)

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        out = [b""] * len(texts)
        marked: dict[str, list[tuple[int, str]]] = {}
        for i, text in enumerate(texts):
            if not text:
                continue
            found = self._marked(text)
            if found is None:
                out[i] = self._pack([text])[0]
            else:
                marked.setdefault(found[0], []).append((i, found[1]))
        for separator, group in marked.items():
            places, rewritten = zip(*group)
            for i, ids in zip(places, self._encode_words(rewritten, separator), strict=True):
                out[i] = ids
        return out

    def _encode_words(self, marked: Sequence[str], separator: str) -> Iterator[bytes]:
        """Ids of texts that ``separator`` cuts into keys. Each distinct key is looked up once."""
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), separator)
        words = cut.flatten().dictionary_encode()
        ids_of = self._remembered(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(ids_of), "<u4")
        n = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(n[word])])
        # Where each id of the texts stands among the ids of the distinct words.
        place = np.repeat((np.cumsum(n) - n)[word] - ends[:-1], n[word])
        place += np.arange(ends[-1])
        encoded = ids.take(place).tobytes()
        bounds = (4 * ends[np.concatenate([[0], np.cumsum(cut.value_lengths().to_numpy())])]).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield encoded[start:end]

    def _remembered(self, keys: list[str]) -> list[bytes]:
        """Ids for distinct keys, most of them known from earlier texts."""
        known = self._known
        if len(known) > _REMEMBERED_WORDS:  # keep what these texts need
            known = self._known = {k: known[k] for k in keys if k in known}
        new = [k for k in keys if k not in known]
        known.update(zip(new, self._pack_words(new), strict=True))
        found = [known[k] for k in keys]
        for k in new:
            if len(k) > _LONGEST_REMEMBERED:
                del known[k]
        return found


class _Chunk:
    """One encoded chunk: its ids and where its words start, in the text and in the ids."""

    def __init__(self, tokenizer, text: str, start: int, end: int) -> None:
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start, self.end, self.ids = start, end, found.ids
        self.borders: dict[int, int] = {}
        last = None
        for i, (word, (at, _)) in enumerate(zip(found.word_ids, found.offsets, strict=True)):
            if word != last:
                self.borders[start + at] = i
                last = word


def encode_in_chunks(encoder: TextEncoder, text: str, chunk: int = 65_536, overlap: int = 512) -> Iterator[bytes]:
    """Ids of a huge text, piece by piece, equal to encoding it whole.

    Neighbouring chunks overlap. The vocabulary's split pattern only looks ahead,
    so two encodings that both start a word at the same place agree from there
    on; the splice is made at such a place, away from both chunk ends by more
    than the longest added token, whose string a chunk end could cut. Without
    one, the overlap doubles, at most back to the last splice, where the next
    chunk needs no agreement. Memory is bounded by a few chunks unless a single
    word is longer. ``chunk`` and ``overlap`` are in characters.
    """
    if not encoder.by_word:
        yield from encoder.encode([text])
        return
    guard = encoder.longest_added + 2
    overlap = max(overlap, 2 * guard)
    now = _Chunk(encoder.tokenizer, text, 0, min(len(text), max(chunk, 2 * overlap)))
    cut = 0  # the text before it is done; a word starts here
    while now.end < len(text):
        back, size = overlap, max(chunk, 2 * overlap)
        while True:
            start = max(cut, now.end - back)
            if start == cut:  # a proven border: take this stretch anew, longer
                now = _Chunk(encoder.tokenizer, text, cut, min(len(text), now.end + size))
                break
            after = _Chunk(encoder.tokenizer, text, start, min(len(text), start + back + size))
            common = [p for p in now.borders.keys() & after.borders.keys() if start + guard <= p <= now.end - guard]
            if common:
                splice = max(common)
                yield _as_bytes(now.ids[now.borders.get(cut, 0) : now.borders[splice]])
                now, cut = after, splice
                break
            back *= 2
    yield _as_bytes(now.ids[now.borders.get(cut, 0) :])


@lru_cache(maxsize=2)
def encoder(vocabulary_file: str) -> TextEncoder:
    """The worker process's encoder for a file, loaded once."""
    return TextEncoder(vocabulary_file)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
