"""Finds and hashes the words of many texts at once, with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Its hash is a rolling polynomial over its bytes, so
the hashes of all words of a batch come from one cumulative sum, without a loop
over words or texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 2 << 20


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    steps = np.full((2, 1 << bits), base, U64)
    steps[1] = pow(base, -1, 1 << 64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x + U64((0x9E3779B97F4A7C15 * (2 * seed + 1)) % (1 << 64))
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def text_chunks(texts: pa.Array | pa.ChunkedArray,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in groups of about ``max_bytes``: first row, bytes, offsets (one more than rows).

    NULL counts as an empty text.  A text longer than ``max_bytes`` comes alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray,
          breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words also end with their text and at ``breaks`` (a mask over bytes)."""
    inside = ~is_space(data)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    if breaks is not None:
        fresh[:-1] |= breaks
    start = inside.copy()
    start[1:] &= ~inside[:-1] | fresh[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | fresh[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes wherever they stand.

    ``fold_case`` reads A-Z as a-z.
    """
    if fold_case:
        data = data + ((data - np.uint8(65)) < 26) * np.uint8(32)
    up, down = powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data + U64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def shingles(words: np.ndarray, row: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, with their rows.

    A text with fewer words, but at least one, gives its whole sequence as one.
    ``row`` holds each word's text in ascending order.
    """
    counts = np.bincount(row, minlength=n_rows)
    first = np.cumsum(counts) - counts
    padded = np.concatenate([words, np.zeros(size, U64)])
    total = np.zeros(len(words), U64)
    left = (first + counts)[row] - np.arange(len(words))
    for i in range(size):
        total += np.where(left > i, mix(padded[i:i + len(words)], i + 1), U64(i + 1))
    whole = (left >= size) | ((counts < size)[row] & (left == counts[row]))
    return mix(total[whole]), row[whole]
