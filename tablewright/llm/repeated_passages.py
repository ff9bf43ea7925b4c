"""Removal of passages that repeat across documents.

A window of consecutive words is dropped from every document but the one with
the smallest id that has it. Three passes over the texts, which are shuffled
once:

1. Every shard of texts counts its windows in a count-min sketch, sent as the
   cells it touches. Sketches are merged block by block. A cell's count is
   never below a window's own count, so a window in a cell counted once is
   known to be unique.
2. Only windows estimated as repeated are sent, by a hash of 128 bits, and
   grouped exactly to find the smallest document id of each.
3. Words covered by a window that an earlier document has are removed.

A shard sends each distinct window once, so a passage shared by a third of all
documents costs its block one entry per shard.
"""

from __future__ import annotations

import hashlib
import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shards import (
    SHARD_BYTES,
    arrow_table,
    block_bounds,
    pack_ascending,
    pack_bits,
    run_starts,
    shard_count,
    shard_of,
    text_bytes,
    unpack_ascending,
    unpack_bits,
)
from tablewright.llm.texts import covered, find_words, pieces, window_hashes

#: Bits of a sketch cell's number within its block, and the windows a block is sized for: 16 cells a window.
CELL_BITS = 26
BLOCK_WINDOWS = 1 << 22

_SKETCH = "block int, shard int, cells binary, twice binary"
_ENTRIES = "block int, shard int, hashes binary, seconds binary, owners binary, documents binary"
_REPLY = "shard int, block int, exact boolean, bits binary"
_RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    keep_text: bool = True,
) -> DataFrame:
    """One row per document: n_words, n_removed, kept_text and its kept_sha256.

    Words are separated by ASCII white space. kept_text has the words left,
    joined by one space; it is null when ``keep_text`` is off, which saves the
    transfer. A null text has no words. Rows without an id are judged as if
    they came after all others. Rows with equal ids count as one document.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = text_bytes(documents)
    shards = shard_count(total, shard_bytes)
    # A word takes two bytes at least, so blocks hold no more windows than they are sized for.
    block_bits = max(0, math.ceil(math.log2(max(1, total / 5 / BLOCK_WINDOWS))))
    dealt = documents.select(shard_of(F.coalesce("doc_id", F.hash("text").cast("long")), shards).alias("shard"), "doc_id", "text")

    def windows(table: pa.Table):
        """Ids by rank; for all windows, the rank of the document's id and its row, the first word, and both halves of the hash."""
        ids = table["doc_id"].to_numpy(zero_copy_only=False) if not table["doc_id"].null_count else table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        ranked, ranks = np.unique(ids, return_inverse=True)
        owners, starts, hashes, seconds = [], [], [], []
        for texts in pieces(table["text"]):
            words = find_words(texts)
            at, found, second = window_hashes(words, window)
            document = np.searchsorted(words.bounds, at, "right") - 1
            owners.append(ranks[texts.first + document].astype(np.int32))
            starts.append((at - words.bounds[document]).astype(np.int32))
            hashes.append(found)
            seconds.append(second)
            rows = np.full(len(at), texts.first, np.int32) + document.astype(np.int32)
            owners[-1] = np.stack([owners[-1], rows])
        if not hashes:
            return ranked, np.zeros((2, 0), np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        return ranked, np.concatenate(owners, axis=1), np.concatenate(starts), np.concatenate(hashes), np.concatenate(seconds)

    def cells_of(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - block_bits - CELL_BITS)

    def sketch(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        cells = np.sort(cells_of(windows(table)[3]))
        firsts = run_starts(cells)
        twice = np.diff(firsts, append=len(cells)) > 1
        cells = cells[firsts]
        bounds = block_bounds(cells << np.uint64(64 - block_bits - CELL_BITS), block_bits)
        local = (cells & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)
        rows = [(b, shard, pack_ascending(local[i:j]), pack_bits(twice[i:j])) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        return arrow_table(rows, _SKETCH)

    def merge_sketches(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << CELL_BITS, np.uint8)
        rows = table.to_pylist()
        for row in rows:
            cells = unpack_ascending(row["cells"])
            counts[cells] = np.minimum(counts[cells] + 1 + unpack_bits(row["twice"], len(cells)), 2)
        return arrow_table([(row["shard"], row["block"], False, pack_bits(counts[unpack_ascending(row["cells"])] > 1)) for row in rows], _REPLY)

    def repeated(table: pa.Table, replies: list[dict]):
        """Windows in cells counted more than once, by hash and then by document, and where each hash's run starts."""
        ids, owners, starts, hashes, seconds = windows(table)
        order = np.argsort(hashes)
        cells = cells_of(hashes[order])
        firsts = run_starts(cells)
        bounds = block_bounds(cells[firsts] << np.uint64(64 - block_bits - CELL_BITS), block_bits)
        marked = np.zeros(len(firsts), bool)
        for reply in replies:
            if not reply["exact"]:
                i, j = bounds[reply["block"]], bounds[reply["block"] + 1]
                marked[i:j] = unpack_bits(reply["bits"], j - i)
        order = order[np.repeat(marked, np.diff(firsts, append=len(cells)))]
        order = order[np.lexsort((owners[0][order], seconds[order], hashes[order]))]
        hashes, seconds = hashes[order], seconds[order]
        return ids, owners[:, order], starts[order], hashes, seconds, run_starts(hashes, seconds)

    def exact_entries(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow_table([], _ENTRIES)
        ids, owners, _, hashes, seconds, firsts = repeated(table, replies.to_pylist())
        hashes, seconds, first_owners = hashes[firsts], seconds[firsts], owners[0][firsts]
        bounds, rows = block_bounds(hashes, block_bits), []
        for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if j > i:
                present, index = np.unique(first_owners[i:j], return_inverse=True)
                rows.append((b, table["shard"][0].as_py(), hashes[i:j].tobytes(), seconds[i:j].tobytes(), index.astype(np.uint16 if len(present) <= 65536 else np.uint32).tobytes(), ids[present].tobytes()))
        return arrow_table(rows, _ENTRIES)

    def find_earlier(table: pa.Table) -> pa.Table:
        rows, hashes, documents_ = table.to_pylist(), [], []
        for row in rows:
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            width = len(row["owners"]) // len(hashes[-1])
            documents_.append(np.frombuffer(row["documents"], np.int64)[np.frombuffer(row["owners"], f"u{width}")])
        lengths = np.array([len(x) for x in hashes])
        every, owner = np.concatenate(hashes), np.concatenate(documents_)
        second = np.concatenate([np.frombuffer(row["seconds"], np.uint64) for row in rows])
        order = np.lexsort((second, every))
        firsts = run_starts(every[order], second[order])
        smallest = np.repeat(np.minimum.reduceat(owner[order], firsts), np.diff(firsts, append=len(every)))
        earlier = np.empty(len(every), bool)
        earlier[order] = smallest < owner[order]
        ends = np.cumsum(lengths)
        return arrow_table([(row["shard"], row["block"], True, pack_bits(earlier[j - n : j])) for row, n, j in zip(rows, lengths, ends)], _REPLY)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow_table([], _RESULT)
        replies = replies.to_pylist()
        _, owners, starts, hashes, _, firsts = repeated(table, replies)
        counts = np.diff(firsts, append=len(hashes))
        bounds = block_bounds(hashes[firsts], block_bits)
        earlier = np.zeros(len(firsts), bool)
        for reply in replies:
            if reply["exact"]:
                i, j = bounds[reply["block"]], bounds[reply["block"] + 1]
                earlier[i:j] = unpack_bits(reply["bits"], j - i)
        gone = np.repeat(earlier, counts) | (owners[0] > np.repeat(owners[0][firsts], counts))
        rows_of, starts = owners[1][gone], starts[gone]
        order = np.argsort(rows_of, kind="stable")
        rows_of, starts = rows_of[order], starts[order]
        edges = np.searchsorted(rows_of, np.arange(table.num_rows + 1))
        result = []
        for k, (document, content) in enumerate(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())):
            words = (content or "").encode().split()
            n = len(words)
            if edges[k] < edges[k + 1]:
                words = list(compress(words, ~covered(starts[edges[k] : edges[k + 1]], window, n)))
            kept = b" ".join(words)
            result.append((document, n, n - len(words), kept.decode() if keep_text else None, hashlib.sha256(kept).hexdigest()))
        return arrow_table(result, _RESULT)

    merged = dealt.groupBy("shard").applyInArrow(sketch, _SKETCH).groupBy("block").applyInArrow(merge_sketches, _REPLY)
    exact = dealt.groupBy("shard").cogroup(merged.groupBy("shard")).applyInArrow(exact_entries, _ENTRIES).groupBy("block").applyInArrow(find_earlier, _REPLY)
    return dealt.groupBy("shard").cogroup(merged.unionByName(exact).groupBy("shard")).applyInArrow(remove, _RESULT)

