"""Words of UTF-8 texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than the space and the control characters 0x09-0x0D.
Columns arrive as Arrow binary arrays (``text.cast("binary")``); nulls count as empty.
Equal words have equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 18
_OFFSETS = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    values = mix(codes * np.uint64(0x9E3779B97F4A7C15))
    values[IS_SPACE] = 0
    return values


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_POWERS = np.cumprod(np.full(_OFFSETS, 0xD6E8FEB86659FD93, np.uint64))


class Words(NamedTuple):
    """All words of some texts: byte ranges in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> Iterator[tuple[int, int]]:
        """First word and end of every text."""
        return zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of all texts and the offset at which each begins (one more for the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words and hash them; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    space = IS_SPACE[data]
    before = np.concatenate([[True], space])
    before[offsets] = True
    word = ~space
    starts = np.flatnonzero(word & before[:-1])
    ends = np.flatnonzero(word & _ends(space, offsets)) + 1
    return Words(data, starts, ends, hash_ranges(data, starts, ends, lower), np.searchsorted(starts, offsets))


def _ends(space: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a text ends, or a space follows, after each byte."""
    last = np.concatenate([space[1:], [True]])[: len(space)]
    last[offsets[offsets > 0] - 1] = True
    return last


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte ranges of ``data``, which are in order, not empty, and apart by spaces at most."""
    out = np.empty(len(starts), np.uint64)
    begin, values = 0, _VALUES[lower]
    while begin < len(starts):
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + _BLOCK)))
        low, high = starts[begin], ends[end - 1]
        own = starts[begin:end] - low
        offset = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        out[begin:end] = np.add.reduceat(values[data[low:high]] * _POWERS[offset & (_OFFSETS - 1)], own)
        begin = end
    return mix(out + (ends - starts).astype(np.uint64))


def runs_of(names: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for every run of ``length`` consecutive items, equal for equal runs.

    Names of doubled lengths are built from two halves, so the cost grows with log(length).
    """
    count = max(0, len(names) - length + 1)
    out, done, size = None, 0, 1
    while length >= size:
        if length & size:
            part = names[done : done + count]
            out = part if out is None else mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
            done += size
        if length >= 2 * size:
            names = mix(names[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + names[size:])
        size *= 2
    return out


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a piece holds about ``most`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most)) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column whose row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
