"""Words, windows and their hashes for whole Arrow columns of text at a time.

Texts are handled as UTF-8 bytes in one buffer, so that a task works on
megabytes of text with a few array operations instead of word by word.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values; ranges include both ends."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that are split at ASCII white space only.
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


#: Powers enough for a piece; those for a longer text are computed anew and not kept.
KEPT_POWERS = PIECE_BYTES + 1
_kept_powers = lru_cache(maxsize=8)(_powers)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    return _kept_powers(base, KEPT_POWERS)[:n] if n <= KEPT_POWERS else _powers(base, n)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class RangeHash:
    """Hashes of any ranges of a sequence from one pass of prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])
        self.inverse = pow(base, -1, 1 << 64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scale = powers(self.inverse, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * scale[starts])


def byte_hash(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_VALUES[data], _BASE)


#: Words of more bytes are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each range of bytes, taken eight bytes at a time; lower: A-Z hash as a-z."""
    data = np.concatenate([_LOWER[data] if lower else data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    open_ = np.arange(len(starts))
    for at in range(0, LONG_WORD, 8):
        open_ = open_[lengths[open_] > at]
        if not len(open_):
            return hashes
        unused = np.maximum(8 - (lengths[open_] - at), 0).astype(np.uint64) * np.uint64(8)
        hashes[open_] = mix(hashes[open_] ^ (eight[starts[open_] + at] << unused))
    for i in open_[lengths[open_] > LONG_WORD]:
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes


class Texts(NamedTuple):
    """Texts ``first`` to ``last`` (excluded) of a column; text i is data[offsets[i - first] : offsets[i - first + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def pieces(column: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """The column in pieces of whole texts; a null is an empty text."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if chunk.null_count:
            chunk = chunk.fill_null("")
        wide = pa.types.is_large_string(chunk.type)
        _, offsets, data = chunk.buffers()
        n = len(chunk)
        if not n:
            continue
        size = np.int64 if wide else np.int32
        offsets = np.frombuffer(offsets, size, n + 1, chunk.offset * np.dtype(size).itemsize).astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece_bytes, "right")) - 1)
            yield Texts(first + at, first + to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
        first += n


def release_memory() -> None:
    """Return freed memory to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function, returning unused memory to the system after each batch.

    Workers wait for further tasks, and would keep what their largest batch took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield batch
            del batch
            release_memory()

    return run


class Words(NamedTuple):
    """Words in text order; those of text i are bounds[i] to bounds[i + 1] (excluded)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def word_places(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, never across texts, and each text's bounds in them."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    full = offsets[:-1] < offsets[1:]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][full]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[1:][full] - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """The words of the texts with a hash of each; lower: A-Z hash as a-z."""
    starts, ends, bounds = word_places(texts, word_bytes)
    return Words(starts, ends, bounds, word_hashes(texts.data, starts, ends, lower))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every run of ``width`` words within one text, and both halves of its 128-bit hash."""
    counts = np.diff(words.bounds) - (width - 1)
    starts = ranges(words.bounds[:-1][counts > 0], counts[counts > 0])
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    halves = (RangeHash(words.hashes, _WORD_BASE), RangeHash(mix(words.hashes), _BASE))
    return starts, *(half(starts, starts + width) for half in halves)


def run_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of each text, and each text's bounds in them.

    A text of fewer words, but not none, has its whole sequence as its one run.
    """
    lengths = np.diff(words.bounds)
    counts = np.where(lengths < width, np.minimum(lengths, 1), lengths - (width - 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    starts = ranges(words.bounds[:-1], counts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], counts))
    return RangeHash(words.hashes, _WORD_BASE)(starts, ends), bounds


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), starts[1], ..."""
    if not len(starts):
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in [start, start + width) of any start."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, n), -1)
    return np.cumsum(edges[:-1]) > 0
