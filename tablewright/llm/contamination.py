"""Training documents that contain passages of benchmark items.

Each task builds a suffix array over its shard of documents: the word
positions in the order of the text that follows them. Every suffix of every
item is then found by binary search, which gives its longest verbatim match
and all places where its first words stand. Only positions followed by enough
words known to the benchmark can match, so only those enter the array.

The benchmark is sent to the tasks in blocks of bounded size, so it may be of
any length. For several blocks the documents are written with a number for each
row, by which the matches of all blocks are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import cut_lineage
from tablewright.llm.texts import byte_class, covered, find_words, pieces, releasing

#: Letters, digits and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: UTF-8 bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20

_MATCHES = "row long, doc_id long, n_words long, hit binary, item_ids array<string>, longest long, longest_item string, longest_at long"


class Benchmark(NamedTuple):
    """Suffixes of items as ranks of their words; a rank of 0 ends an item."""

    ids: list[str]
    vocabulary: np.ndarray
    ranks: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    needed: np.ndarray


def index_benchmark(rows: list[tuple[str, str]], window: int) -> Benchmark:
    """rows: (item id, text). An item of fewer words than the window must match as a whole."""
    texts = next(pieces(pa.array([text for _, text in rows], pa.large_string()), 1 << 62))
    words = find_words(texts, WORD_BYTES, lower=True)
    lengths = np.diff(words.bounds)
    vocabulary, ranks = np.unique(words.hashes, return_inverse=True)
    items = np.repeat(np.arange(len(rows)), lengths)
    needed = np.minimum(lengths, window)[items]
    padded = np.zeros(len(ranks) + len(rows) + 1, np.int32)
    starts = np.arange(len(ranks)) + items
    padded[starts] = ranks + 1
    whole = words.bounds[1:][items] - np.arange(len(ranks)) >= needed
    return Benchmark([i for i, _ in rows], vocabulary, padded, starts[whole], items[whole], needed[whole])


def suffix_array(ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the ranks that follow each, up to the next 0, by doubling the compared length."""
    order = ranks.astype(np.int64)
    classes, step = int(order.max(initial=0)) + 1, 1
    while step < len(ranks):
        ahead = np.zeros(len(order), np.int64)
        ahead[:-step] = order[step:]
        # Sorting puts the zeros, which end every run, into class 0.
        found, new = np.unique(np.where(ranks == 0, 0, order * classes + ahead), return_inverse=True)
        if len(found) == len(np.unique(order)):
            break
        order, classes, step = new, len(found), step * 2
    return starts[np.argsort(order[starts], kind="stable")]


def common_words(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many ranks agree from i[k] in left and j[k] in right on; both arrays end with 0."""
    length = np.zeros(len(i), np.int64)
    open_ = np.arange(len(i))
    while len(open_):
        a, b = left[i[open_] + length[open_]], right[j[open_] + length[open_]]
        open_ = open_[(a == b) & (a > 0)]
        length[open_] += 1
    return length


def search(benchmark: Benchmark, ranks: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each benchmark suffix: first and end place in the array that share its needed words, and its insertion place."""

    def place(needed: np.ndarray | None, after: bool) -> np.ndarray:
        low, high = np.zeros(len(benchmark.starts), np.int64), np.full(len(benchmark.starts), len(suffixes))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            at, own = suffixes[middle], benchmark.starts[active]
            same = common_words(benchmark.ranks, own, ranks, at)
            right = ranks[at + same] < benchmark.ranks[own + same]
            if needed is not None:
                right = np.where(same >= needed[active], after, right)
            low[active[right]] = middle[right] + 1
            high[active[~right]] = middle[~right]
        return low

    return place(benchmark.needed, False), place(benchmark.needed, True), place(None, False)


def _match_batch(texts, benchmark: Benchmark, ids: list) -> Iterator[tuple]:
    words = find_words(texts, WORD_BYTES, lower=True)
    n, counts = len(words.hashes), np.diff(words.bounds)
    at = np.minimum(np.searchsorted(benchmark.vocabulary, words.hashes), len(benchmark.vocabulary) - 1)
    known = benchmark.vocabulary[at] == words.hashes
    documents = np.repeat(np.arange(len(counts)), counts)
    # Known words followed by at least as many known words of their document as the shortest window has.
    stops = np.flatnonzero(~known)
    edge = np.append(stops, n)[np.searchsorted(stops, np.arange(n))]
    edge = np.minimum(edge, words.bounds[1:][documents])
    long_enough = known & (edge - np.arange(n) >= benchmark.needed.min())
    inside = covered(np.flatnonzero(long_enough), int(benchmark.needed.min()), n)
    # The reduced text: those runs, each ended by a 0.
    kept = np.flatnonzero(inside)
    gap = np.ones(len(kept), bool)
    gap[1:] = (np.diff(kept) > 1) | (np.diff(documents[kept]) > 0)
    position = np.arange(len(kept)) + np.cumsum(gap)
    ranks = np.zeros(int(position[-1]) + 2 if len(kept) else 2, np.int32)
    ranks[position] = at[kept] + 1
    origin = np.zeros(len(ranks), np.int64)
    origin[position] = kept
    suffixes = suffix_array(ranks, position[long_enough[kept]])

    hit = np.zeros(n, bool)
    found: dict[int, set[int]] = {}
    longest: dict[int, tuple[int, int, int]] = {}
    if len(suffixes):
        first, end, insertion = search(benchmark, ranks, suffixes)
        sizes = end - first
        own = np.repeat(np.arange(len(sizes)), sizes)
        places = origin[suffixes[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]]
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + benchmark.needed[own], -1)
        hit = np.cumsum(edges[:-1]) > 0
        for document, item in np.unique(np.stack([documents[places], benchmark.items[own]]), axis=1).T.tolist():
            found.setdefault(document, set()).add(item)
        # A suffix's longest match stands next to where it would be inserted.
        for beside in (insertion - 1, insertion):
            some = np.flatnonzero((beside >= 0) & (beside < len(suffixes)) & (sizes > 0))
            where = suffixes[beside[some]]
            lengths = common_words(benchmark.ranks, benchmark.starts[some], ranks, where)
            for document, length, item, word in zip(documents[origin[where]].tolist(), lengths.tolist(), benchmark.items[some].tolist(), origin[where].tolist()):
                if document in found and length > longest.get(document, (0,))[0]:
                    longest[document] = (length, item, word - int(words.bounds[document]))
    for k in range(len(counts)):
        length, item, word = longest.get(k, (None, None, None))
        bits = np.packbits(hit[words.bounds[k] : words.bounds[k + 1]]).tobytes() if k in found else None
        yield ids[texts.first + k], int(counts[k]), bits, sorted({benchmark.ids[i] for i in found.get(k, ())}), length, None if item is None else benchmark.ids[item], word


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    rows, size = [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), text).toLocalIterator():
        if rows and size + len(row[1]) > block_bytes:
            yield rows
            rows, size = [], 0
        rows.append((row[0] or "", row[1]))
        size += len(row[1])
    yield rows


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document with what it shares with benchmark items.

    n_words; n_hit, the words inside any occurrence of a run of ``window``
    words of an item (or of a whole shorter item); n_items and item_ids, the
    items with such runs; contaminated; and the longest match that the search
    met: longest (words), longest_item and longest_at (the document's word
    where it starts). A null text has no words; items without words match
    nothing; rows that repeat an item's id count as one item. Documents may
    lack an id or repeat one.
    """
    documents = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = _blocks(benchmark, item_id, item_text, block_bytes)
    first_blocks = list(islice(blocks, 2))
    if len(first_blocks) > 1:
        # Read again, rows could get other numbers.
        documents = cut_lineage(documents)
    parts = []
    for rows in chain(first_blocks, blocks):
        sent = documents.sparkSession.sparkContext.broadcast(rows)

        def match(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = index_benchmark(sent.value, window) if sent.value else None
            for batch in batches:
                ids, numbers = batch["doc_id"].to_pylist(), batch["row"]
                for texts in pieces(batch["text"]):
                    if index is None or not len(index.starts):
                        counts = np.diff(find_words(texts, WORD_BYTES, lower=True).bounds).tolist()
                        found = [(ids[texts.first + k], n, None, [], None, None, None) for k, n in enumerate(counts)]
                    else:
                        found = list(_match_batch(texts, index, ids))
                    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.int64(), pa.string(), pa.int64())
                    own = numbers.slice(texts.first, texts.last - texts.first)
                    yield pa.RecordBatch.from_arrays([own, *(pa.array(x, kind) for x, kind in zip(zip(*found), kinds))], ["row", "doc_id", "n_words", "hit", "item_ids", "longest", "longest_item", "longest_at"])

        parts.append(documents.mapInArrow(releasing(match), _MATCHES))
    matches = parts[0].withColumn("n_hit", F.coalesce(_count_bits("hit"), F.lit(0)).cast("long"))
    if len(parts) > 1:
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        best = F.expr("max_by(struct(longest, longest_item, longest_at), struct(longest, longest_item))")
        every = every.groupBy("row", "doc_id", "n_words").agg(F.collect_list("hit").alias("hits"), F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"), best.alias("best"))
        matches = every.select("doc_id", "n_words", "item_ids", "best.*", _union_size("hits").alias("n_hit"))
    ids = F.array_sort("item_ids")
    return matches.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids.alias("item_ids"), (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_item", "longest_at")


def _count_bits(column: str):
    @F.pandas_udf("long")
    def count(bits):
        return bits.map(lambda x: None if x is None else int.from_bytes(x, "big").bit_count())

    return count(column)


def _union_size(column: str):
    @F.pandas_udf("long")
    def count(lists):
        return lists.map(lambda parts: int(np.unpackbits(np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in parts])).sum()) if len(parts) else 0)

    return count(column)
