"""Words and hashes of whole Arrow text columns, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20
#: Bytes whose words are hashed at once; the tables for it stay in memory.
HASHED_BYTES = (1 << 20) - 2
STEP = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = (_powers(STEP, size), _powers(_INVERSE, size))
    return _POWERS[size]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts come to ``most`` bytes or less; a longer text stands alone."""
    offsets = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all the texts in a row, and where each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (with a last entry).

    Words are the longest runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    inside = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    table = _LOWER_CODE if lower else _BYTE_CODE
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # in blocks of bytes, so that one long text needs little memory
        last = int(np.searchsorted(ends, starts[first] + HASHED_BYTES, side="right"))
        last = max(last, first + 1)
        base, top = starts[first], ends[last - 1]
        up, down = _power_tables(top - base + 1)
        total = np.zeros(top - base + 1, dtype=np.uint64)
        np.cumsum(table[data[base:top]] * up[:top - base], out=total[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (total[b] - total[a]) * down[a]
        first = last
    return mix(out)


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive codes, one for each start."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done, block, size = None, 0, codes, 1
    while True:  # windows of 1, 2, 4, ... codes, joined as the bits of the length say
        if length & size:
            part = block[done:done + count] * np.uint64(pow(int(STEP), done, 1 << 64))
            total = part if total is None else total + part
            done += size
        if done == length:
            return mix(total)
        block = block[:len(block) - size] + block[size:] * np.uint64(pow(int(STEP), size, 1 << 64))
        size *= 2


def expand(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All row numbers of the given stretches, one stretch after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(first - before, counts) + np.arange(counts.sum())


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each stretch of rows over which all the columns stay the same."""
    change = np.zeros(len(columns[0]), dtype=bool)
    change[:1] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(change)
    return first, np.diff(np.append(first, len(change)))
