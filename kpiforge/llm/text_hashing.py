"""Vectorised 64-bit hashes of words and word shingles over Arrow text columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; letters A to Z hash like a to z. All of these separators are single
bytes in UTF-8, so the work happens on the raw bytes of a column, a slice at a
time, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes. Each byte takes some 60 bytes of memory meanwhile, and a worker keeps
#: much of what it once took.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_SEPARATORS = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps, out=steps))
    return out[0], out[1]


_slice_powers = lru_cache(maxsize=1)(_powers)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers like :func:`_powers`. Those for a slice are kept, those for a longer text are not."""
    return _slice_powers(SLICE_BYTES) if n <= SLICE_BYTES else _powers(n)


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[_SEPARATORS] = 0
    return values


_VALUES = _byte_values()
#: The same values with every ASCII character but letters and digits as a separator.
TERM_VALUES = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], _VALUES, np.uint64(0))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    A null text has no bytes. ``offsets`` has one entry more than the run has
    rows and starts at 0; a text longer than ``limit`` forms a run of its own.
    """
    for chunk_start, chunk in _chunks(column):
        if not len(chunk):
            continue
        chunk = chunk.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            end = min(end, len(chunk))
            yield chunk_start + row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def _chunks(column):
    if isinstance(column, pa.ChunkedArray):
        start = 0
        for chunk in column.chunks:
            yield start, chunk
            start += len(chunk)
    else:
        yield 0, column


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, byte_values: np.ndarray = _VALUES, longest: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that ``offsets`` cut from ``data``.

    ``byte_values`` has a number for each byte, 0 for separators. hashes in text order and, for each text, the index of its
    first word (with one entry more for the end).
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = byte_values[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = values != 0
    first = np.empty(len(data) + 1, bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    first[offsets] = True
    starts = np.flatnonzero(first & inside)
    # A word ends before the next separator, the next text or the end of the data.
    last = np.empty(len(data), bool)
    np.logical_not(inside[1:], out=last)
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(last & inside[:-1])
    if longest:
        ends = np.minimum(ends, starts + longest - 1)
    power, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words within one text.

    A text with at least one but fewer than ``size`` words gives one hash of
    its whole sequence. Returns the hashes in text order and each text's first
    index among them (with one entry more for the end).
    """
    counts = np.diff(first_word)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(first_word), np.int64)
    np.cumsum(made, out=first[1:])
    out = np.zeros(int(first[-1]), np.uint64)
    if not len(out):
        return out, first
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    at = np.arange(len(out)) + np.repeat(first_word[:-1] - first[:-1], made)
    for k in range(size):
        out *= np.uint64(0x2545F4914F6CDD1D)
        out += padded[at + k]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = counts[row : row + 1].astype(np.uint64)
        for at in range(first_word[row], first_word[row + 1]):
            value = value * np.uint64(0x2545F4914F6CDD1D) + words[at]
        out[first[row]] = value[0]
    return mix(out), first
