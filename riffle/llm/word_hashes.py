"""Hash all words of many texts at once, without an object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES_AT_ONCE = 1 << 19

#: Each byte as part of a word: A-Z lower-cased, white space 0. Byte 0 takes the tab's place.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[ord("A") : ord("Z") + 1] += 32
_LETTER[0] = ord("\t")
_LETTER[[ord(c) for c in " \t\n\v\f\r"]] = 0


class HashedWords(NamedTuple):
    """Words of some texts that follow one another in ``data``.

    ``hashes`` and ``starts`` have a value for each word. Text ``i`` has the words
    from ``first[i]`` to ``first[i + 1]`` and the bytes from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


class WordHasher:
    """64-bit hashes of words: the sum of each byte times a random factor of its place.

    Two different words share a hash with odds of at most 2^-56.
    """

    def __init__(self) -> None:
        self._factors = np.empty(0, np.uint64)

    def _factors_for(self, length: int) -> np.ndarray:
        if length > len(self._factors):
            most = np.iinfo(np.uint64).max
            self._factors = np.random.default_rng(5).integers(0, most, 2 * length, np.uint64, endpoint=True)
        return self._factors

    def _hashed(self, data: np.ndarray, bounds: np.ndarray) -> HashedWords:
        letters = _LETTER[data]
        in_word = letters != 0
        opens = in_word.copy()
        opens[1:] &= ~in_word[:-1]
        text_starts = bounds[:-1][bounds[:-1] < len(data)]
        opens[text_starts] = in_word[text_starts]
        starts = np.flatnonzero(opens)
        if not len(starts):
            return HashedWords(np.empty(0, np.uint64), starts, np.zeros(len(bounds), np.int64), bounds, data)
        lengths = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
        products = self._factors_for(int(lengths.max()))[place]
        products *= letters[starts[0] :]
        hashes = np.add.reduceat(products, starts - starts[0])
        return HashedWords(hashes, starts, np.searchsorted(starts, bounds), bounds, data)

    def __call__(self, texts: pa.Array) -> Iterator[HashedWords]:
        """The words of a binary column without nulls, some texts at a time and all in order."""
        texts = texts.cast(pa.large_binary())
        _, offsets, values = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + _BYTES_AT_ONCE, "right")) - 1)
            yield self._hashed(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to
