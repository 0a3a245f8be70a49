"""Directly addressable variable-length codes for token ids.

An id is cut into bytes, lowest first. Level 0 holds the first byte of every id,
level 1 the second byte of those ids that have one, and so on. A bitmap beside
each level tells which ids go on, and a directory of running counts turns a
position on one level into the position on the next. Any id is read with one
look-up per level; nothing around it is decoded. Frequent tokens have small ids
in common vocabularies and take one or two bytes.

Layout, little-endian: ``levels`` (uint8), then per level ``n`` (uint32), ``n``
bytes, the bitmap (ceil(n / 8) bytes, highest bit first) and the directory (a
uint32 for each started block of 512 bits: set bits before it).
"""

from __future__ import annotations

import numpy as np

_BLOCK = 512


def encode(ids: np.ndarray) -> bytes:
    """The codes of an array of unsigned 32-bit ids."""
    parts: list[bytes] = []
    rest = ids
    levels = 0
    while levels == 0 or len(rest):
        more = rest > 0xFF
        before = np.zeros((len(rest) + _BLOCK - 1) // _BLOCK, dtype="<u4")
        if len(before) > 1:
            before[1:] = np.cumsum(np.add.reduceat(more, np.arange(0, len(rest), _BLOCK), dtype=np.uint32))[:-1]
        parts += [
            len(rest).to_bytes(4, "little"),
            (rest & 0xFF).astype(np.uint8).tobytes(),
            np.packbits(more).tobytes(),
            before.tobytes(),
        ]
        rest = rest[more] >> 8
        levels += 1
    return bytes([levels]) + b"".join(parts)


def _levels(codes: bytes) -> list[tuple[int, int, int, int]]:
    """Per level: number of entries and the offsets of its bytes, bitmap and directory."""
    at, found = 1, []
    for _ in range(codes[0]):
        n = int.from_bytes(codes[at : at + 4], "little")
        chunks = at + 4
        bitmap = chunks + n
        directory = bitmap + (n + 7) // 8
        found.append((n, chunks, bitmap, directory))
        at = directory + 4 * ((n + _BLOCK - 1) // _BLOCK)
    return found


def decode(codes: bytes) -> np.ndarray:
    """All ids, as unsigned 32-bit integers."""
    levels = _levels(codes)
    ids = np.zeros(levels[0][0], dtype="<u4")
    where = np.arange(len(ids))
    for k, (n, chunks, bitmap, directory) in enumerate(levels):
        ids[where] |= np.frombuffer(codes, np.uint8, n, chunks).astype("<u4") << (8 * k)
        where = where[np.unpackbits(np.frombuffer(codes, np.uint8, directory - bitmap, bitmap), count=n).view(bool)]
    return ids


def token_at(codes: bytes, i: int) -> int:
    """The id at position ``i``, without decoding any other."""
    levels = _levels(codes)
    if not 0 <= i < levels[0][0]:
        raise IndexError(i)
    value = 0
    for k, (_, chunks, bitmap, directory) in enumerate(levels):
        value |= codes[chunks + i] << (8 * k)
        byte, bit = divmod(i, 8)
        if not codes[bitmap + byte] >> (7 - bit) & 1:
            break
        block = i // _BLOCK
        first = bitmap + block * _BLOCK // 8
        bits = int.from_bytes(codes[first : bitmap + byte + 1], "big") >> (8 - bit)
        i = int.from_bytes(codes[directory + 4 * block : directory + 4 * block + 4], "little") + bits.bit_count()
    return value
