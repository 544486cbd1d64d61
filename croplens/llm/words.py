"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy.

Splitting a text into Python strings costs far more than reading it.  Here a column's
UTF-8 bytes are taken as one array: separators mark where words begin and end, and
the hash of every word comes from one running sum of position-weighted byte values.
Memory follows a piece of about a megabyte, whatever the length of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes between words: blanks and control characters 9 to 13.
WHITE_SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words: every ASCII character that is neither a letter nor a digit.
PUNCTUATION = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: A fixed random number for each byte; A-Z share those of a-z.
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


class Hashes(NamedTuple):
    """``values[starts[i]:starts[i + 1]]`` are the hashes of text ``i``, in order."""

    values: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        length = max(n, PIECE + (PIECE >> 3))
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(length, base, np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors))
        _powers = tuple(made)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each text starts in them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _piece_end(data: np.ndarray, at: int, offsets: np.ndarray, separator: np.ndarray) -> int:
    """A place about a piece after ``at`` that cuts no word."""
    end = at + PIECE
    if end >= len(data):
        return len(data)
    text_end = int(offsets[np.searchsorted(offsets, end)])
    while end < text_end:
        found = separator[data[end:min(end + 65536, text_end)]]
        if found.any():
            return end + int(found.argmax())
        end = min(end + 65536, text_end)
    return text_end


def hashed_words(column: pa.Array, separator: np.ndarray = WHITE_SPACE,
                 most_bytes: int | None = None) -> Hashes:
    """Hashes of all words of each text, A-Z taken as a-z; with ``most_bytes``, of no
    more than so many leading bytes of each word."""
    data, offsets = text_bytes(column)
    values, places, at = [], [], 0
    while at < len(data):
        end = _piece_end(data, at, offsets, separator)
        piece = data[at:end]
        inside = ~separator[piece]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end)] - at
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        if most_bytes:
            last = np.minimum(last, first + most_bytes - 1)
        powers, inverses = _weights(len(piece))
        weighted = _VALUES[piece] * powers[:len(piece)]
        sums = np.cumsum(weighted)
        values.append(mix((sums[last] - sums[first] + weighted[first]) * inverses[first]))
        places.append(first + at)
        at = end
    if not values:
        return Hashes(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Hashes(np.concatenate(values), np.searchsorted(np.concatenate(places), offsets))


def shingles(words: Hashes, width: int) -> Hashes:
    """Hashes of every run of ``width`` words; a text with fewer words, but not none,
    has its whole sequence as one."""
    counts = np.diff(words.starts)
    sizes = np.where((counts > 0) & (counts < width), 1, np.maximum(counts - width + 1, 0))
    starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    first = words.starts[text] + np.arange(len(text)) - starts[text]
    length = np.minimum(counts[text], width)
    out = length.astype(np.uint64)
    for k in range(width):
        inside = length > k
        if inside.all():
            out = out * _STEP + words.values[first + k]
        else:
            out[inside] = out[inside] * _STEP + words.values[first[inside] + k]
    return Hashes(mix(out), starts)
