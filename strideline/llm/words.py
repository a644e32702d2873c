"""Word and shingle hashes of Arrow text columns, computed without a loop over words.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in groups of about this many bytes, which keeps the working arrays small.
GROUP_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64; the longest array so far is kept."""
    if n > len(_powers.get(base, ())):
        size = max(n, GROUP_BYTES + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if size > 4 * GROUP_BYTES:  # of a very long text: not kept
            return powers[:n]
        _powers[base] = powers
    return _powers[base][:n]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text in them; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together; a longer text stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of the first word of each text (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    after_space = np.concatenate(([True], space[:-1]))
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    before_space = np.concatenate((space[1:], [True]))
    before_space[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(after_space & ~space)
    ends = np.flatnonzero(before_space & ~space) + 1
    # A word's hash is a difference of prefix sums, moved back to position 0.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only shingle, and
    a text without words has none.
    """
    for first, last in groups(offsets):
        own = offsets[first : last + 1]
        words, begins = word_hashes(data[own[0] : own[-1]], own - own[0])
        padded = np.concatenate((words, np.zeros(size, np.uint64)))
        factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
        runs = np.zeros(len(words), np.uint64)
        for k in range(size):
            runs += padded[k : k + len(words)] * factors[k]
        runs = mix(runs)
        for begin, end in zip(begins[:-1], begins[1:]):
            if end - begin >= size:
                yield np.unique(runs[begin : end - size + 1])
            elif end > begin:
                short = (words[begin:end] * factors[: end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - begin)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
