"""Shards of whole texts that exchange packed arrays with blocks of a hash space.

Finding repeated strings needs a look at every window of a corpus, but a row
for each window would multiply the shuffled data. Here each shard of texts
sends every block of the hash space one row with a packed array, and the block
answers with a few bits for each entry. Texts are shuffled once, by shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mean bytes of text in a shard; a task holds one shard at a time.
SHARD_BYTES = 4 << 20

_ESCAPE = 65535

_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<struct<first:bigint,end:bigint>>": pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()})),
}


def text_bytes(documents: DataFrame, text: str = "text") -> int:
    return int(documents.agg(F.sum(F.octet_length(text))).first()[0] or 0)


def shard_count(total_bytes: int, shard_bytes: int = SHARD_BYTES) -> int:
    return max(1, math.ceil(total_bytes / shard_bytes))


def shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def pack_ascending(numbers: np.ndarray) -> bytes:
    """Ascending integers below 2 ** 32: 4 bytes each if they lie far apart, else 16-bit steps.

    A step of 65535 adds up without ending a number. The first two bytes tell the form.
    """
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    skips = steps // _ESCAPE
    if int(skips.sum()) > len(steps):
        return b"\1\0" + numbers.astype(np.uint32).tobytes()
    packed = np.full(len(steps) + int(skips.sum()), _ESCAPE, np.uint16)
    packed[np.cumsum(skips + 1) - 1] = steps % _ESCAPE
    return b"\0\0" + packed.tobytes()


def unpack_ascending(packed: bytes) -> np.ndarray:
    if packed[0]:
        return np.frombuffer(packed, np.uint32, offset=2).astype(np.int64)
    steps = np.frombuffer(packed, np.uint16, offset=2)
    return np.cumsum(steps, dtype=np.int64)[steps != _ESCAPE]


def pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def unpack_bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def block_bounds(sorted_hashes: np.ndarray, block_bits: int) -> np.ndarray:
    """Where each of the 2 ** block_bits blocks starts in ascending hashes, and the end."""
    edges = np.arange(1, 1 << block_bits, dtype=np.uint64) << np.uint64(64 - block_bits if block_bits else 0)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, edges), [len(sorted_hashes)]])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows start that are equal in all columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(starts)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as a table with the columns of a schema such as "shard int, bits binary"."""
    fields = [field.split(" ", 1) for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(values, _TYPES[kind]) for (name, kind), values in zip(fields, columns)})
