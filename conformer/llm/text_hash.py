"""Vectorised word and shingle hashes of whole texts, straight from Arrow buffers.

The functions run inside Spark tasks.  They look at the UTF-8 bytes of a text, so
no Python string is built, and they work through long texts in slices, so memory
stays near eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _SLICE), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def word_hashes(data: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and 64-bit hashes of the words in ``data``, A-Z read as a-z.

    ``separators`` marks the byte values that end a word.
    """
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data) and not separators[data[end]]:  # never cut inside a word
            step = separators[data[end:end + _SLICE]]
            end += int(step.argmax()) if step.any() else len(step)
        part = data[at:end]
        edges = np.flatnonzero(np.diff(~separators[part], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if len(first):
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            weighted = _LOWER[part].astype(np.uint64)
            weighted += np.uint64(1)
            weighted *= _power_table(_BASE, len(part))[:len(part)]
            np.cumsum(weighted, out=sums[1:])
            starts.append(first + at)
            hashes.append(mix((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, len(part))[first]))
        at = end
    if not starts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence when it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    return mix(total)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; a NULL reads as empty."""
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    missing = np.asarray(column.is_null())
    for k in range(len(column)):
        yield data[0:0] if missing[k] else data[offsets[k]:offsets[k + 1]]
