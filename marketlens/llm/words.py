"""Hashes of words and word shingles, computed over whole Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
SIGNS = np.arange(256) < 128
SIGNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 12)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, the rows' UTF-8 bytes, offsets of the rows in
    them).  Missing texts are empty.  A text longer than the limit is a run of
    its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def letters_of(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of every word, over all texts; ``apart`` marks the bytes between words."""
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] < len(data)) & (offsets[1:-1] > 0)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and the offsets of the texts in them.

    A word is a run of bytes not in ``apart`` (ASCII white space), with A-Z in
    lower case; words end where their text ends.
    """
    starts, lengths = letters_of(data, offsets, apart)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = place + np.repeat(starts, lengths)
    # Past 4,096 letters the weights repeat, offset by the turn, so that long words differ as well.
    turn, place = place >> 12, place & 4095
    values = (LOWER[data[letters]].astype(np.uint64) + np.uint64(1)) * _POWERS[place]
    if len(late := np.flatnonzero(turn)):
        values[late] = mix(values[late] + turn[late].astype(np.uint64))
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in each text, and the offsets of the texts in them.

    A text with fewer words gives one hash of all its words, one without words none.
    """
    counts = np.diff(offsets)
    out_counts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(out_counts)])
    if not len(words):
        return words, out_offsets
    padded = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + padded[i : i + len(words)]
        if i < width - 1:
            hashes ^= hashes >> np.uint64(32)
    keep = np.ones(len(words), bool)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        a, b = offsets[row], offsets[row + 1]
        value = int(b - a)
        for word in words[a:b].tolist():
            value = ((value ^ (value >> 29)) * 0xD6E8FEB86659FD93 + word) & (2**64 - 1)
        hashes[a] = value
        keep[a + 1 : b] = False
    for back in range(1, width):
        ends = offsets[1:][counts >= width]
        keep[ends - back] = False
    return mix(hashes[keep]), out_offsets


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, ends = shingle_hashes(*word_hashes(data, offsets), width)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        part = np.sort(hashes[a:b])
        yield part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) > 1 else part
