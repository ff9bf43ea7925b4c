"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of the corpus would put equal strings side by side, but it needs
the whole corpus in one place. Prefix-free parsing gets the same order from
small parts. Rolling-hash triggers cut the texts into phrases; equal strings
have the same trigger at the same distance, so every string belongs to one
trigger: a suffix of the phrase before it (dictionary) and what follows it
(parse). Strings are equal if both parts are, and the order of each part is
found on its own.

1. Every trigger is sent to a block of the hash space with a hash of the bytes
   that any of its strings has after it, and one of all its strings together.
   In highly repetitive text nearly all triggers are settled here: either
   nothing like them exists, or all their strings are repeated.
2. The rest, near the ends of repeated text, is sent with its bytes. A block
   orders the distinct parts after the triggers as a suffix array with the
   lengths of common prefixes, refines the parts before them byte by byte, and
   so finds which strings occur again.
   A passage that many documents share in different surroundings has many such
   triggers with the same bytes after them. Their strings are sent as hashes to
   blocks of their own, where equal ones are counted, so they don't meet in one task.
3. Bytes covered by a repeated string are removed.

Texts are shuffled once. A shard sends equal triggers once, so text shared by a
third of all documents costs its block one entry per shard. Where its
surroundings differ, a shard sends at most SHARD_CONTEXTS entries for each key.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shards import SHARD_BYTES, arrow_table, block_bounds, pack_bits, run_starts, shard_count, shard_of, text_bytes, unpack_bits
from tablewright.llm.texts import byte_hash, pieces, ranges

#: Bytes that a trigger's hash covers, and triggers that a block is sized for.
TRIGGER_BYTES = 16
BLOCK_TRIGGERS = 1 << 20

#: Different triggers of one key that a shard sends one by one, and that a block compares; the strings of more are counted by hash.
SHARD_CONTEXTS = 64
KEY_CONTEXTS = 50_000

#: Bytes of text for each block of string hashes; at most one string starts at each.
BLOCK_STRINGS = 1 << 23

#: What a block knows of a trigger: no string is repeated; all are; its bytes decide; all are, and its bytes help others to decide; hashes of its strings decide.
NONE, ALL, OPEN, HELPS, STRINGS = range(5)

#: What a shard says of a trigger: it is there once; more often; it stands for many different ones of its key.
ONCE, TWICE, MANY = range(3)

_TRIGGERS = "block int, shard int, keys binary, wholes binary, times binary"
_CONTEXTS = "block int, shard int, keys binary, bytes binary, nearest binary, farthest binary, open binary"
_REPLY = "shard int, block int, exact boolean, answer binary"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<first:bigint,end:bigint>>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def find_triggers(data: np.ndarray, offsets: np.ndarray, length: int, reach: int):
    """Trigger, first and last start of its strings of ``length`` bytes, and the hashes of what follows it and of all its bytes.

    The trigger of a string is the smallest rolling hash in its first ``reach`` places.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = byte_hash(data)
    at = np.arange(len(data) - TRIGGER_BYTES + 1)
    rolling = hashes(at, at + TRIGGER_BYTES)
    nearest = sliding_min((rolling & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), reach)
    counts = np.maximum(np.diff(offsets) - (length - 1), 0)
    valid = np.zeros(len(data) + 1, np.int32)
    np.add.at(valid, offsets[:-1], counts > 0)
    np.add.at(valid, offsets[:-1] + counts, -1 * (counts > 0))
    starts = np.flatnonzero(np.cumsum(valid[:-1]))
    triggers = (nearest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = run_starts(triggers)
    lasts = np.append(firsts[1:], len(starts)) - 1 if len(firsts) else firsts
    triggers, first, last = triggers[firsts], starts[firsts], starts[lasts]
    key = hashes(triggers, triggers + length - reach + 1)
    shape = ((triggers - first) * reach + (last - first)).astype(np.uint64)
    return triggers, first, last, key, hashes(first, last + length) + shape * np.uint64(0x9E3779B97F4A7C15)


def repeated_strings(keys: np.ndarray, contexts: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, length: int, reach: int) -> np.ndarray:
    """For each context and distance before its trigger: does the string that starts there occur in another context?

    contexts[i] has ``reach`` - 1 bytes before trigger i and ``length`` bytes from it on.
    """
    n, before = len(keys), reach - 1
    after = np.ascontiguousarray(contexts[:, before:])
    order = np.argsort(after.view(f"V{length}").ravel(), kind="stable")
    differ = after[order[1:]] != after[order[:-1]]
    common = np.concatenate([[0], np.where(differ.any(1), differ.argmax(1), length)])
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    found = np.zeros((n, reach), bool)
    classes = np.zeros(n, np.int64)
    for distance in range(reach):
        if distance:
            _, classes = np.unique(classes * 256 + contexts[:, before - distance], return_inverse=True)
        some = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        if len(some) > 1:
            prefix = np.cumsum(common < length - distance)[rank[some]]
            _, string, times = np.unique(classes[some] * (n + 1) + prefix, return_inverse=True, return_counts=True)
            found[some, distance] = times[string] > 1
    return found


def remove_repeated_bytes(documents: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: n_bytes, n_removed, n_spans, kept_sha256 and the removed spans of bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place of any text, the same one included. Texts are UTF-8 bytes; a
    null is empty. Ids play no part, so null and repeated ids are allowed.
    """
    reach = length // 2
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = text_bytes(documents)
    block_bits = max(0, math.ceil(math.log2(max(1, 2 * total / reach / BLOCK_TRIGGERS))))
    string_bits = max(0, math.ceil(math.log2(max(1, total / BLOCK_STRINGS))))
    # Blocks of string hashes are numbered after those of triggers.
    trigger_blocks = 1 << block_bits
    dealt = documents.select(shard_of(F.struct("doc_id", F.octet_length("text")), shard_count(total, shard_bytes)).alias("shard"), "doc_id", "text")

    def triggers_of(table: pa.Table):
        """Per trigger: text, start of its text, trigger, first and last start, key, whole; and their order by key and whole."""
        # Rows of a group come in any order, which must not change what is sent.
        found = []
        for texts in pieces(table["text"]):
            trigger, first, last, key, whole = find_triggers(texts.data, texts.offsets, length, reach)
            row = np.searchsorted(texts.offsets, first, "right") - 1
            base = texts.offsets[row]
            found.append((row + texts.first, trigger - base, first - base, last - base, key, whole))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, t) for t in (int, int, int, int, np.uint64, np.uint64)]
        order = np.lexsort((columns[5], columns[4]))
        return [x[order] for x in columns]

    def runs(key: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Where runs of equal (key, whole) start."""
        return np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])])) if len(key) else np.zeros(0, np.int64)

    def entries(key: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the triggers of each entry that a shard sends start, and how many it stands for."""
        firsts = runs(key, whole)
        times = np.where(np.diff(firsts, append=len(key)) > 1, TWICE, ONCE).astype(np.uint8)
        groups = run_starts(key[firsts])
        sizes = np.diff(groups, append=len(firsts))
        times[np.repeat(sizes > SHARD_CONTEXTS, sizes)] = MANY
        sent = times != MANY
        sent[groups] = True
        return firsts[sent], times[sent]

    def strings_of(table: pa.Table, row: np.ndarray, first: np.ndarray, last: np.ndarray):
        """Hash, row and start of all strings of the given triggers, by hash; and where runs of equal hashes start."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for texts in pieces(table["text"]) if len(row) else ():
            own = np.flatnonzero((row >= texts.first) & (row < texts.last))
            if len(own):
                counts = last[own] - first[own] + 1
                rows, starts = np.repeat(row[own], counts), ranges(first[own], counts)
                at = starts + texts.offsets[rows - texts.first]
                found.append((byte_hash(texts.data)(at, at + length), rows, starts))
        hashes, rows, starts = map(np.concatenate, zip(*found))
        order = np.argsort(hashes)
        return hashes[order], rows[order], starts[order], run_starts(hashes[order])

    def send_triggers(table: pa.Table) -> pa.Table:
        *_, key, whole = triggers_of(table)
        firsts, times = entries(key, whole)
        key, whole, shard = key[firsts], whole[firsts], table["shard"][0].as_py()
        bounds = block_bounds(key, block_bits)
        rows = [(b, shard, key[i:j].tobytes(), whole[i:j].tobytes(), times[i:j].tobytes()) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        return arrow_table(rows, _TRIGGERS)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.select(["shard", "block", "keys", "wholes", "times"]).to_pylist()
        key, whole, times = (np.concatenate([np.frombuffer(r[name], kind) for r in rows]) for name, kind in (("keys", np.uint64), ("wholes", np.uint64), ("times", np.uint8)))
        order = np.lexsort((whole, key))
        key, whole, times = key[order], whole[order], times[order]
        firsts = runs(key, whole)
        sizes = np.diff(firsts, append=len(key))
        repeated = np.repeat(np.add.reduceat(1 + (times == TWICE).astype(np.int64), firsts) > 1, sizes)
        groups = run_starts(key)
        sizes = np.diff(groups, append=len(key))
        alone = np.maximum.reduceat(whole, groups) == np.minimum.reduceat(whole, groups)
        some_open = np.logical_or.reduceat(~repeated, groups)
        by_hash = np.logical_or.reduceat(times == MANY, groups) | (some_open & ~alone & (sizes > KEY_CONTEXTS))
        alone, some_open, by_hash = (np.repeat(x, sizes) for x in (alone, some_open, by_hash))
        answer = np.empty(len(key), np.uint8)
        answer[order] = np.where(by_hash, STRINGS, np.where(repeated, np.where(some_open, HELPS, ALL), np.where(alone, NONE, OPEN)))
        ends = np.cumsum([len(r["keys"]) // 8 for r in rows])
        return arrow_table([(r["shard"], r["block"], False, x.tobytes()) for r, x in zip(rows, np.split(answer, ends[:-1]))], _REPLY)

    def answers(key: np.ndarray, firsts: np.ndarray, replies: list[dict]) -> np.ndarray:
        bounds, answer = block_bounds(key[firsts], block_bits), np.zeros(len(firsts), np.uint8)
        for reply in replies:
            if not reply["exact"]:
                answer[bounds[reply["block"]] : bounds[reply["block"] + 1]] = np.frombuffer(reply["answer"], np.uint8)
        return answer

    def send_contexts(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow_table([], _CONTEXTS)
        row, trigger, first, last, key, whole = triggers_of(table)
        firsts, _ = entries(key, whole)
        answer = answers(key, firsts, replies.to_pylist())
        by_bytes = (answer == OPEN) | (answer == HELPS)
        chosen = firsts[by_bytes]
        contexts = np.zeros((len(chosen), reach - 1 + length), np.uint8)
        by_row = np.argsort(row[chosen], kind="stable")
        edges = np.searchsorted(row[chosen][by_row], np.arange(table.num_rows + 1))
        for texts in pieces(table["text"]):
            for k in range(texts.first, texts.last):
                own = by_row[edges[k] : edges[k + 1]]
                if len(own):
                    data = texts.data[texts.offsets[k - texts.first] : texts.offsets[k - texts.first + 1]]
                    at = trigger[chosen[own]][:, None] + np.arange(1 - reach, length)
                    inside = (at >= first[chosen[own]][:, None]) & (at < last[chosen[own]][:, None] + length)
                    contexts[own] = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
        near, far = (trigger - last)[chosen].astype(np.uint16), (trigger - first)[chosen].astype(np.uint16)
        bounds, undecided, shard = block_bounds(key[chosen], block_bits), answer[by_bytes] == OPEN, table["shard"][0].as_py()
        rows = [(b, shard, *(x[i:j].tobytes() for x in (key[chosen], contexts, near, far, undecided))) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        by_hash = np.repeat(answer == STRINGS, np.diff(firsts, append=len(key)))
        hashes, _, _, firsts = strings_of(table, row[by_hash], first[by_hash], last[by_hash])
        twice, hashes = np.diff(firsts, append=len(hashes)) > 1, hashes[firsts]
        bounds = block_bounds(hashes, string_bits)
        rows += [(trigger_blocks + b, shard, hashes[i:j].tobytes(), b"", b"", b"", twice[i:j].tobytes()) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        return arrow_table(rows, _CONTEXTS)

    def count_strings(rows: list[dict]) -> pa.Table:
        """Which strings occur more than once; ``open`` says so of those that one shard has more than once."""
        hashes, twice = (np.concatenate([np.frombuffer(r[name], kind) for r in rows]) for name, kind in (("keys", np.uint64), ("open", bool)))
        order = np.argsort(hashes)
        firsts = run_starts(hashes[order])
        repeated = np.empty(len(hashes), bool)
        repeated[order] = np.repeat(np.add.reduceat(1 + twice[order].astype(np.int64), firsts) > 1, np.diff(firsts, append=len(hashes)))
        ends = np.cumsum([len(r["keys"]) // 8 for r in rows])
        return arrow_table([(r["shard"], r["block"], True, pack_bits(x)) for r, x in zip(rows, np.split(repeated, ends[:-1]))], _REPLY)

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["block"] >= trigger_blocks:
            return count_strings(rows)
        kinds = (("keys", np.uint64), ("bytes", np.uint8), ("nearest", np.uint16), ("farthest", np.uint16), ("open", bool))
        keys, contexts, nearest, farthest, undecided = (np.concatenate([np.frombuffer(r[name], kind) for r in rows]) for name, kind in kinds)
        contexts = contexts.reshape(len(keys), -1)
        # Triggers that follow each other by key fill a batch; those of one key stay together.
        found, order = np.zeros((len(keys), reach), bool), np.argsort(keys, kind="stable")
        groups = np.append(run_starts(keys[order]), len(keys))
        at = 0
        while at < len(keys):
            to = max(int(groups[np.searchsorted(groups, at, "right")]), int(groups[np.searchsorted(groups, at + 50_000, "right") - 1]))
            own = order[at:to]
            found[own] = repeated_strings(keys[own], contexts[own], nearest[own], farthest[own], length, reach)
            at = to
        ends = np.cumsum([len(r["keys"]) // 8 for r in rows])
        parts = zip(rows, np.split(found, ends[:-1]), np.split(undecided, ends[:-1]))
        return arrow_table([(r["shard"], r["block"], True, np.packbits(x[o], axis=1).tobytes()) for r, x, o in parts], _REPLY)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow_table([], _RESULT)
        replies = replies.to_pylist()
        row, trigger, first, last, key, whole = triggers_of(table)
        firsts, _ = entries(key, whole)
        answer = answers(key, firsts, replies)
        sizes = np.diff(firsts, append=len(key))
        every = np.repeat((answer == ALL) | (answer == HELPS), sizes)
        # Starts of repeated strings: all of a trigger's, or those that its block found.
        rows_of, starts, ends = [row[every]], [first[every]], [last[every] + length]
        undecided = firsts[answer == OPEN]
        bounds = block_bounds(key[undecided], block_bits)
        by_hash = np.repeat(answer == STRINGS, sizes)
        hashes, string_rows, string_starts, runs_at = strings_of(table, row[by_hash], first[by_hash], last[by_hash])
        string_bounds, repeated = block_bounds(hashes[runs_at], string_bits), np.zeros(len(runs_at), bool)
        for reply in replies:
            if reply["exact"] and reply["block"] >= trigger_blocks:
                i, j = string_bounds[reply["block"] - trigger_blocks : reply["block"] - trigger_blocks + 2]
                repeated[i:j] = unpack_bits(reply["answer"], j - i)
            elif reply["exact"] and len(reply["answer"]):
                own = undecided[bounds[reply["block"]] : bounds[reply["block"] + 1]]
                found = np.unpackbits(np.frombuffer(reply["answer"], np.uint8).reshape(len(own), -1), axis=1, count=reach)
                which, distance = np.nonzero(found)
                rows_of.append(row[own[which]])
                starts.append(trigger[own[which]] - distance)
                ends.append(starts[-1] + length)
        repeated = np.repeat(repeated, np.diff(runs_at, append=len(hashes)))
        rows_of.append(string_rows[repeated])
        starts.append(string_starts[repeated])
        ends.append(starts[-1] + length)
        rows_of, starts, ends = map(np.concatenate, (rows_of, starts, ends))
        order = np.argsort(rows_of, kind="stable")
        starts, ends = starts[order], ends[order]
        edges = np.searchsorted(rows_of[order], np.arange(table.num_rows + 1))
        result, ids = [], table["doc_id"].to_pylist()
        for texts in pieces(table["text"]):
            for k in range(texts.first, texts.last):
                data = texts.data[texts.offsets[k - texts.first] : texts.offsets[k - texts.first + 1]]
                n, spans = len(data), []
                if edges[k] < edges[k + 1]:
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, starts[edges[k] : edges[k + 1]], 1)
                    np.add.at(change, ends[edges[k] : edges[k + 1]], -1)
                    gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                    turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                    spans = [{"first": i, "end": j} for i, j in zip(turns[::2], turns[1::2])]
                    data = data[~gone[1:-1]]
                result.append((ids[k], n, n - len(data), len(spans), hashlib.sha256(data.tobytes()).hexdigest(), spans))
        return arrow_table(result, _RESULT)

    settled = dealt.groupBy("shard").applyInArrow(send_triggers, _TRIGGERS).groupBy("block").applyInArrow(settle, _REPLY)
    exact = dealt.groupBy("shard").cogroup(settled.groupBy("shard")).applyInArrow(send_contexts, _CONTEXTS).groupBy("block").applyInArrow(compare, _REPLY)
    return dealt.groupBy("shard").cogroup(settled.unionByName(exact).groupBy("shard")).applyInArrow(remove, _RESULT)
