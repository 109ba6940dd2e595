"""MD4 message digest (RFC 1320) as a vectorised column function.

Spark has no MD4 built-in, and neither has Python's ``hashlib`` on current
OpenSSL builds, so the transaction key is computed here: a numpy kernel hashes
a whole Arrow batch at once, grouped by padded block count, inside an Arrow
UDF on the executors.  The kernel reads the UTF-8 bytes straight from the
Arrow string buffers and writes the hex digests into a new Arrow buffer, so no
Python object is created per row.  MD4 is kept for compatibility with keys
that already exist downstream; it is not a secure hash.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Initial chaining values A, B, C, D of RFC 1320, section 3.3.
_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
# Additive constants of rounds 2 and 3 (RFC 1320, section 3.4).
_ROUND2_CONST = 0x5A827999
_ROUND3_CONST = 0x6ED9EBA1
# Word order and shift amounts of the three rounds (RFC 1320, section 3.4).
_ROUND1_WORDS = list(range(16))
_ROUND2_WORDS = [0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15]
_ROUND3_WORDS = [0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15]
_ROUND1_SHIFTS = [3, 7, 11, 19]
_ROUND2_SHIFTS = [3, 5, 9, 13]
_ROUND3_SHIFTS = [3, 9, 11, 15]


def _rotl(x: np.ndarray, s: int) -> np.ndarray:
    return (x << np.uint32(s)) | (x >> np.uint32(32 - s))


def _f(x, y, z):
    return (x & y) | (~x & z)


def _g(x, y, z):
    return (x & y) | (x & z) | (y & z)


def _h(x, y, z):
    return x ^ y ^ z


_ROUNDS = (
    (_f, 0, _ROUND1_WORDS, _ROUND1_SHIFTS),
    (_g, _ROUND2_CONST, _ROUND2_WORDS, _ROUND2_SHIFTS),
    (_h, _ROUND3_CONST, _ROUND3_WORDS, _ROUND3_SHIFTS),
)


def _pad(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_blocks: int) -> np.ndarray:
    """Pad messages data[starts[i]:starts[i]+lengths[i]] into an (n, 16 * n_blocks) uint32 array."""
    n = len(lengths)
    width = 64 * n_blocks
    buf = np.zeros((n, width), dtype=np.uint8)
    total = int(lengths.sum())
    if total:
        rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
        first = np.cumsum(lengths) - lengths
        cols = np.arange(total, dtype=np.int64) - np.repeat(first, lengths)
        buf[rows, cols] = data[np.repeat(starts, lengths) + cols]
    buf[np.arange(n), lengths] = 0x80
    bit_lengths = (lengths.astype(np.uint64) * np.uint64(8))[:, None]
    shifts = (np.arange(8, dtype=np.uint64) * np.uint64(8))[None, :]
    buf[:, width - 8 :] = ((bit_lengths >> shifts) & np.uint64(0xFF)).astype(np.uint8)
    return buf.view("<u4").astype(np.uint32)


def _digest_group(words: np.ndarray, n_blocks: int) -> np.ndarray:
    n = words.shape[0]
    state = [np.full(n, v, dtype=np.uint32) for v in _INIT]
    for block in range(n_blocks):
        x = words[:, 16 * block : 16 * (block + 1)]
        v = list(state)
        for func, const, order, shifts in _ROUNDS:
            for step, k in enumerate(order):
                t = (-step) % 4
                a, b, c, d = v[t], v[(t + 1) % 4], v[(t + 2) % 4], v[(t + 3) % 4]
                v[t] = _rotl(a + func(b, c, d) + x[:, k] + np.uint32(const), shifts[step % 4])
        state = [s + w for s, w in zip(state, v)]
    return np.stack(state, axis=1).astype("<u4")


# Lower-case hex digits of every byte value, as two ASCII codes each.
_HEX = np.frombuffer(b"".join(f"{i:02x}".encode() for i in range(256)), dtype=np.uint8).reshape(256, 2)


def md4_digests(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(n, 16) uint8 MD4 digests of the byte ranges data[starts[i]:starts[i]+lengths[i]]."""
    n = len(lengths)
    out = np.zeros((n, 16), dtype=np.uint8)
    n_blocks = (lengths + 8) // 64 + 1
    with np.errstate(over="ignore"):
        for nb in np.unique(n_blocks):
            idx = np.flatnonzero(n_blocks == nb)
            words = _pad(data, starts[idx], lengths[idx], int(nb))
            out[idx] = _digest_group(words, int(nb)).view(np.uint8).reshape(len(idx), 16)
    return out


def md4_hex_bytes(messages: list[bytes]) -> list[str]:
    """Lower-case hex MD4 digests of byte strings."""
    lengths = np.fromiter((len(m) for m in messages), dtype=np.int64, count=len(messages))
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(messages), dtype=np.uint8)
    digests = md4_digests(data, starts, lengths)
    return [bytes(row).hex() for row in digests]


def md4_hex_arrow(values: pa.Array) -> pa.Array:
    """MD4 hex digests of the UTF-8 bytes of an Arrow string array; NULL stays NULL."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_string())
    n = len(values)
    validity, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64)[values.offset : values.offset + n + 1]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
    starts = offsets[:-1].astype(np.int64)
    lengths = (offsets[1:] - offsets[:-1]).astype(np.int64)
    digests = md4_digests(data, starts, lengths)
    text = _HEX[digests].reshape(n, 32)
    out_offsets = np.arange(0, 32 * n + 1, 32, dtype=np.int32)
    hexed = pa.StringArray.from_buffers(n, pa.py_buffer(out_offsets.tobytes()), pa.py_buffer(text.tobytes()))
    if values.null_count:
        hexed = pc.if_else(values.is_null(), pa.scalar(None, pa.string()), hexed)
    return hexed


def md4_hex_series(values: pd.Series) -> pd.Series:
    """MD4 of the UTF-8 bytes of each string; NULL stays NULL."""
    result = md4_hex_arrow(pa.array(values, type=pa.string(), from_pandas=True))
    return pd.Series(result.to_pandas(), index=values.index, dtype=object)


@F.arrow_udf(T.StringType())
def _md4_udf(values: pa.Array) -> pa.Array:
    return md4_hex_arrow(values)


def md4_hex(col: Column | str) -> Column:
    """Column of 32 lower-case hex digits: MD4 of the value's UTF-8 bytes."""
    return _md4_udf(F.col(col) if isinstance(col, str) else col)
