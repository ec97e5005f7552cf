"""Stable hash buckets of keys.

The bucket of a key is ``(murmur3_x86_32(utf8(key), seed=0) & 0x7fffffff) % n``,
the bucket transform of common open table formats, so a bucket number names
the same keys in any engine.  Spark's own ``hash()`` is MurmurHash3 with a
fixed seed of 42 and a non-standard tail, so it cannot be used here; the hash
runs as a vectorised pandas UDF over Arrow batches instead.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Worker-side code of this module travels with the task, so executors need
# only numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MurmurHash3 x86_32 constants (block multipliers, round constant, finalizer).
_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_ROUND_ADD = 0xE6546B64
_FMIX1 = 0x85EBCA6B
_FMIX2 = 0xC2B2AE35
_MASK = 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """MurmurHash3 x86_32 of ``data`` as a signed 32-bit integer."""
    h = seed & _MASK
    n = len(data)
    nblocks = n // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * _C1) & _MASK
        k = ((k << 15) | (k >> 17)) & _MASK
        k = (k * _C2) & _MASK
        h ^= k
        h = ((h << 13) | (h >> 19)) & _MASK
        h = (h * 5 + _ROUND_ADD) & _MASK
    tail = data[4 * nblocks:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * _C1) & _MASK
        k = ((k << 15) | (k >> 17)) & _MASK
        k = (k * _C2) & _MASK
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * _FMIX1) & _MASK
    h ^= h >> 13
    h = (h * _FMIX2) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket_of_value(key: str | None, n: int) -> int | None:
    """Bucket of one key, for building pruning predicates on the driver."""
    if key is None:
        return None
    return (murmur3_32(key.encode("utf-8")) & 0x7FFFFFFF) % n


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def murmur3_32_array(values: pa.Array) -> np.ndarray:
    """Vectorised MurmurHash3 x86_32 (seed 0) of a string or binary array.

    Rows are visited block by block, longest first, so the work is the total
    number of 4-byte blocks however unequal the lengths are.
    """
    arr = values.cast(pa.large_binary()) if not pa.types.is_large_binary(values.type) else values
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    buffers = arr.buffers()
    n = len(arr)
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[arr.offset:arr.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1]
    lengths = (offsets[1:] - starts).astype(np.int64)
    h = np.zeros(n, dtype=np.uint32)
    nblocks = lengths // 4
    order = np.argsort(-nblocks, kind="stable")
    sorted_blocks = nblocks[order]
    c1, c2 = np.uint32(_C1), np.uint32(_C2)
    max_blocks = int(sorted_blocks[0]) if n else 0
    with np.errstate(over="ignore"):
        for j in range(max_blocks):
            active = order[: int(np.searchsorted(-sorted_blocks, -j, side="left"))]
            base = starts[active] + 4 * j
            k = (data[base].astype(np.uint32)
                 | (data[base + 1].astype(np.uint32) << np.uint32(8))
                 | (data[base + 2].astype(np.uint32) << np.uint32(16))
                 | (data[base + 3].astype(np.uint32) << np.uint32(24)))
            k = _rotl(k * c1, 15) * c2
            hh = h[active] ^ k
            hh = _rotl(hh, 13) * np.uint32(5) + np.uint32(_ROUND_ADD)
            h[active] = hh
        rem = lengths % 4
        tail_start = starts + 4 * nblocks
        k = np.zeros(n, dtype=np.uint32)
        for j in (2, 1, 0):
            has = rem > j
            idx = np.nonzero(has)[0]
            k[idx] |= data[tail_start[idx] + j].astype(np.uint32) << np.uint32(8 * j)
        has_tail = rem > 0
        kt = _rotl(k[has_tail] * c1, 15) * c2
        h[has_tail] ^= kt
        h ^= lengths.astype(np.uint32)
        h ^= h >> np.uint32(16)
        h *= np.uint32(_FMIX1)
        h ^= h >> np.uint32(13)
        h *= np.uint32(_FMIX2)
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


@F.pandas_udf(IntegerType())
def _murmur3_udf(keys: pd.Series) -> pd.Series:
    arr = pa.array(keys, type=pa.string(), from_pandas=True)
    hashed = murmur3_32_array(arr)
    out = pd.Series(hashed, dtype="Int32")
    out[keys.isna().to_numpy()] = pd.NA
    return out


def murmur3_hash(key: Column | str) -> Column:
    """Signed 32-bit MurmurHash3 (seed 0) of a string column's UTF-8 bytes."""
    return _murmur3_udf(F.col(key) if isinstance(key, str) else key)


def bucket_of(key: Column | str, n: int) -> Column:
    """Bucket 0..n-1 of a string key; NULL for a NULL key."""
    return F.pmod(murmur3_hash(key).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(n)).cast("int")
