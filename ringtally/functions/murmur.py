"""Ring token of a key: MurmurHash3 x64-128 (seed 0), first 64 bits, signed.

Spark has no built-in for this hash (``hash`` is the 32-bit variant and
``xxhash64`` a different function), so it runs as one vectorized Arrow UDF:
whole Arrow batches of keys are hashed with NumPy ``uint64`` arithmetic, which
wraps modulo 2**64 as the algorithm requires. Keys of any length are hashed
whole, 16-byte blocks first, then the tail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ringtally.session import ship_package

# MurmurHash3 x64-128 mixing constants (public-domain algorithm).
C1 = np.uint64(0x87C37B91114253D5)
C2 = np.uint64(0x4CF5AD432745937F)
FMIX1 = np.uint64(0xFF51AFD7ED558CCD)
FMIX2 = np.uint64(0xC4CEB9FE1A85EC53)
ADD1 = np.uint64(0x52DCE729)
ADD2 = np.uint64(0x38495AB5)
FIVE = np.uint64(5)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _fmix(k: np.ndarray) -> np.ndarray:
    k = k ^ (k >> np.uint64(33))
    k = k * FMIX1
    k = k ^ (k >> np.uint64(33))
    k = k * FMIX2
    return k ^ (k >> np.uint64(33))


def _word(data: np.ndarray, starts: np.ndarray, nbytes: np.ndarray | int = 8) -> np.ndarray:
    """Little-endian uint64 from up to 8 bytes at each start position."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for j in range(8):
        byte = data[starts + j].astype(np.uint64)
        if not isinstance(nbytes, int):
            byte = np.where(nbytes > j, byte, np.uint64(0))
        out |= byte << np.uint64(8 * j)
    return out


def murmur3_token_bytes(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Tokens for keys stored as one byte buffer plus ``n + 1`` offsets."""
    offsets = offsets.astype(np.int64)
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    n = len(starts)
    padded = np.zeros(len(data) + 32, dtype=np.uint8)
    padded[: len(data)] = data
    h1 = np.zeros(n, dtype=np.uint64)
    h2 = np.zeros(n, dtype=np.uint64)
    nblocks = lengths // 16
    with np.errstate(over="ignore"):
        for b in range(int(nblocks.max()) if n else 0):
            rows = np.nonzero(nblocks > b)[0]
            pos = starts[rows] + 16 * b
            k1 = _word(padded, pos)
            k2 = _word(padded, pos + 8)
            a1, a2 = h1[rows], h2[rows]
            a1 ^= _rotl(k1 * C1, 31) * C2
            a1 = _rotl(a1, 27) + a2
            a1 = a1 * FIVE + ADD1
            a2 ^= _rotl(k2 * C2, 33) * C1
            a2 = _rotl(a2, 31) + a1
            a2 = a2 * FIVE + ADD2
            h1[rows], h2[rows] = a1, a2
        tail_start = starts + nblocks * 16
        tail_len = lengths - nblocks * 16
        k1 = _word(padded, tail_start, np.minimum(tail_len, 8))
        k2 = _word(padded, tail_start + 8, np.maximum(tail_len - 8, 0))
        # A zero tail word mixes to zero, so short tails need no masking.
        h2 ^= _rotl(k2 * C2, 33) * C1
        h1 ^= _rotl(k1 * C1, 31) * C2
        length = lengths.astype(np.uint64)
        h1 ^= length
        h2 ^= length
        h1 = h1 + h2
        h2 = h2 + h1
        h1 = _fmix(h1)
        h2 = _fmix(h2)
        h1 = h1 + h2
    return h1.view(np.int64)


def murmur3_tokens(keys: pa.Array) -> pa.Array:
    """Token of every value of a binary or string Arrow array (nulls stay null)."""
    if isinstance(keys, pa.ChunkedArray):
        keys = keys.combine_chunks()
    if pa.types.is_string(keys.type) or pa.types.is_large_string(keys.type):
        keys = keys.cast(pa.large_binary() if pa.types.is_large_string(keys.type) else pa.binary())
    if len(keys) == 0:
        return pa.array([], type=pa.int64())
    off_dtype = np.int64 if pa.types.is_large_binary(keys.type) else np.int32
    buffers = keys.buffers()
    offsets = np.frombuffer(buffers[1], dtype=off_dtype)[keys.offset: keys.offset + len(keys) + 1]
    data = (np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None
            else np.zeros(0, dtype=np.uint8))
    tokens = murmur3_token_bytes(offsets, data)
    return pa.array(tokens, type=pa.int64(), mask=keys.is_null().to_numpy(zero_copy_only=False))


def token_of_bytes(raw: bytes) -> int:
    """Token of one byte string (for checks and small tools)."""
    return int(murmur3_tokens(pa.array([raw], type=pa.binary()))[0].as_py())


@arrow_udf(T.LongType())
def _key_token_udf(keys: pa.Array) -> pa.Array:
    return murmur3_tokens(keys)


def key_token(key: Column | str) -> Column:
    """Column of ring tokens for a key column (string keys hash their UTF-8 bytes)."""
    ship_package()
    col = F.col(key) if isinstance(key, str) else key
    return _key_token_udf(col.cast("binary"))
