"""CRC-32 checksums of all runs of consecutive words, computed over whole blocks of texts.

A checksum without its outer constants is linear: that of two joined strings is
the first one's, moved past the length of the second, combined with the
second's.  So each word's letters are read once, and longer runs come from the
checksums of their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np

from marketlens.llm.words import LOWER, SIGNS, letters_of

# Words up to this length go by the tables; zlib reads the runs that hold a longer one.
LONGEST = 64
POLYNOMIAL = 0xEDB88320


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The checksum of each byte followed by n zero bytes, and checksums (by their four bytes) moved past n bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(POLYNOMIAL), step >> 1).astype(np.uint32)
    placed = np.empty((LONGEST + 2, 256), np.uint32)
    moved = np.empty((LONGEST + 2, 4, 256), np.uint32)
    placed[0] = step
    moved[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for n in range(1, LONGEST + 2):
        placed[n] = step[placed[n - 1] & 255] ^ (placed[n - 1] >> 8)
        moved[n] = step[moved[n - 1] & 255] ^ (moved[n - 1] >> 8)
    return placed, moved


def _move(checksums: np.ndarray, past: np.ndarray) -> np.ndarray:
    _, moved = _tables()
    out = moved[past, 0, checksums & 255]
    for i in range(1, 4):
        out ^= moved[past, i, (checksums >> (8 * i)) & 255]
    return out


def run_checksums(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For run lengths 1 to ``width``: the checksums of all runs of so many words, and the texts' offsets in them.

    Words are runs of letters, digits and bytes beyond ASCII, with A-Z in lower
    case; in a run they are joined by one space.  Runs stay within a text.
    """
    placed, _ = _tables()
    starts, lengths = letters_of(data, offsets, SIGNS)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        for _ in range(width):
            yield np.empty(0, np.uint32), ends
        return
    text_end = np.repeat(ends[1:], np.diff(ends))
    long = lengths > LONGEST
    size = np.minimum(lengths, LONGEST)
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    letters = LOWER[data[np.repeat(starts, size) + place]]
    words = np.bitwise_xor.reduceat(placed[np.repeat(size, size) - 1 - place, letters], first)
    spaced = words ^ placed[size, 0x20]
    # Each run's checksum begins with all bits set: these, moved past the run's first word.
    begin = _move(np.full(len(words), 0xFFFFFFFF, np.uint32), size)
    runs, tainted = words ^ begin, long.copy()
    for count in range(1, width + 1):
        whole = np.flatnonzero(np.arange(len(words)) + count <= text_end)
        out = ~runs[whole]
        for i in np.flatnonzero(tainted[whole]).tolist():
            at = slice(whole[i], whole[i] + count)
            parts = [LOWER[data[a : a + n]].tobytes() for a, n in zip(starts[at].tolist(), lengths[at].tolist())]
            out[i] = zlib.crc32(b" ".join(parts))
        yield out, np.searchsorted(whole, ends)
        if count < width:
            runs = _move(runs[: max(0, len(words) - count)], size[count:] + 1) ^ spaced[count:]
            tainted = tainted[: len(runs)] | long[count:]
            runs, tainted = (np.concatenate([x, np.zeros(len(words) - len(x), x.dtype)]) for x in (runs, tainted))
