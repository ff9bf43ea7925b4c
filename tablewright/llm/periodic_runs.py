"""Runs of words that repeat with a period, such as looped phrases and tables of one line.

In a run of period q, the suffixes of the text that start q words apart share
all the rest of the run. So runs show where suffixes with a long common prefix
start close together:

1. The suffixes of each text are sorted, and neighbours linked by the length of
   their common prefix. Only those that share as many words as the shortest
   run asks for are kept, which in ordinary text are next to none.
2. Links are taken by decreasing length, as in Kruskal's spanning tree, and
   unite sets of places. Two places that become neighbours in a united set, at
   a distance of no more than the length, are the first two repetitions of a run.
3. Pairs that start further left belong to the same run and are dropped.

Words are compared themselves, never their hashes. Each text is worked on by
itself, so the work is spread by documents and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.ordered_places import OrderedPlaces
from tablewright.llm.texts import NOT_SPACE, Texts, pieces, word_places

#: Words that are compared in one step.
COMPARED_WORDS = 1 << 18

_RESULT = "doc_id long, n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


class Runs(NamedTuple):
    """Runs by start, then period; places count the words of all texts together."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def word_numbers(texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words of one text; words of different texts never have the same."""
    if not len(starts):
        return np.zeros(0, np.int64)
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = np.ascontiguousarray(texts.data[NOT_SPACE[texts.data]])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(joined)])
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    return numbers + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (int(numbers.max()) + 1)


def linked_suffixes(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose suffixes are next to each other in sorted order and share ``shared`` words, a power of two."""
    n = len(words)
    # A rank is the number of suffixes in the groups before; suffixes that are alike so far have the same.
    rank = np.full(n + 1, -1)
    order = np.argsort(words, kind="stable")
    firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
    sizes = np.diff(firsts, append=n)
    rank[order] = np.repeat(firsts, sizes)
    alike = order[np.repeat(sizes > 1, sizes)]
    width, some, group = 1, alike, rank[alike]
    while len(alike):
        key = rank[alike] * (n + 1) + rank[np.minimum(alike + width, n)] + 1
        order = np.argsort(key, kind="stable")
        alike, key = alike[order], key[order]
        firsts = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(firsts, append=len(key))
        old = rank[alike]
        starts = np.flatnonzero(np.diff(old, prepend=-1))
        before = firsts - np.repeat(starts, np.diff(starts, append=len(old)))[firsts]
        rank[alike] = np.repeat(old[firsts] + before, sizes)
        alike = alike[np.repeat(sizes > 1, sizes)]
        width *= 2
        if width <= shared:
            some, group = alike, rank[alike]
    order = np.argsort(rank[some])
    some, group = some[order], group[order]
    same = group[1:] == group[:-1]
    return some[:-1][same], some[1:][same]


def common_words(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at a and b (never the same) have in common."""
    ended, length = np.append(words, -1), np.zeros(len(a), np.int64)
    for first in range(0, len(a), COMPARED_WORDS // 16):
        left = np.arange(first, min(len(a), first + COMPARED_WORDS // 16))
        while len(left):
            steps = np.arange(COMPARED_WORDS // len(left))
            x, y = (ended[np.minimum((side[left] + length[left])[:, None] + steps, len(words))] for side in (a, b))
            differ = x != y
            found = differ.any(1)
            length[left] += np.where(found, differ.argmax(1), len(steps))
            left = left[~found]
    return length


def links_with_lengths(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked suffixes with the number of words that they share."""
    a, b = linked_suffixes(words, shared)
    order = np.argsort(b)
    a, b = a[order], b[order]
    if not len(b):
        return a, b, b
    # Where the words before a pair are equal too, the pair one place to the left is linked and shares one word more.
    follows = (a > 0) & (b > 0) & (words[a - 1] == words[b - 1])
    new = np.flatnonzero(~follows)
    length = np.zeros(len(b), np.int64)
    length[new] = common_words(words, a[new], b[new])
    last = new[np.cumsum(~follows) - 1]
    return a, b, length[last] + b[last] - b


def periodic_runs(words: np.ndarray, min_words: int, min_periods: int) -> Runs:
    """Every longest run of at least ``min_words`` words and ``min_periods`` times its smallest period."""
    # A run shares with itself, one period further, all words but those of one period.
    least = min(max(min_words, min_periods * q) - q for q in range(1, min_words + 1))
    a, b, length = links_with_lengths(words, 1 << (least.bit_length() - 1))
    order = np.argsort(-length, kind="stable")
    order = order[length[order] >= least]
    places, ends = np.unique(np.stack([a[order], b[order]]), return_inverse=True)
    parent, sets = list(range(len(places))), [None] * len(places)

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found, places = [], places.tolist()
    for i, j, shared in zip(*ends.reshape(2, -1).tolist(), length[order].tolist()):
        i, j = find(i), find(j)
        large, small = (sets[k] or OrderedPlaces(places[k]) for k in (i, j))
        if large.size < small.size:
            i, j, large, small = j, i, small, large
        found += [(x, y - x, shared) for x, y in large.unite(small) if y - x <= shared]
        parent[j], sets[i], sets[j] = i, large, None
    starts, periods, shared = np.array(found, np.int64).reshape(-1, 3).T
    lengths = shared + periods
    whole = (starts == 0) | (words[starts - 1] != words[starts + periods - 1]) if len(starts) else np.zeros(0, bool)
    kept = np.flatnonzero(whole & (lengths >= np.maximum(min_words, min_periods * periods)))
    kept = kept[np.lexsort((periods[kept], starts[kept]))]
    return Runs(starts[kept], lengths[kept], periods[kept])


def find_periodic_runs(documents: DataFrame, min_words: int = 24, min_periods: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row.

    Words are separated by ASCII white space. A run is a stretch of words in
    which words ``period`` apart are equal, and which neither neighbour
    continues; period is its smallest, and it counts with ``min_words`` words
    and ``min_periods`` periods. runs has (start, length, period) in words, by
    start and then period. collapsed is the text without what follows the first
    period of each run, its words joined by one space. A null text has no words.
    Ids play no part. A task holds one text at a time, with about 15 times its
    size in numbers.
    """
    if min_periods < 2:
        raise ValueError("a run has two periods at least")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch["text"]):
                starts, ends, bounds = word_places(texts)
                runs = periodic_runs(word_numbers(texts, starts, ends, bounds), min_words, min_periods)
                edges = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edges, runs.starts + runs.periods, 1)
                np.add.at(edges, runs.starts + runs.lengths, -1)
                kept = np.cumsum(edges[:-1]) == 0
                text_of_run = np.searchsorted(bounds, runs.starts, "right") - 1
                values = pa.StructArray.from_arrays([pa.array(x) for x in (runs.starts - bounds[text_of_run], runs.lengths, runs.periods)], fields=list(_RUN))
                offsets = pa.array(np.searchsorted(text_of_run, np.arange(len(bounds))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][texts.first : texts.last], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, values), join_words(texts, starts, ends, bounds, kept)],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(find, _RESULT)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, the first one of equals; null if there is none."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))


def join_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    before = np.concatenate([[0], np.cumsum(kept)])[bounds]
    turns = np.zeros(len(texts.data) + 1, np.int8)
    turns[starts[kept]] = 1
    turns[ends[kept]] -= 1
    inside = np.cumsum(turns[:-1], dtype=np.int8).astype(bool)
    # A space follows each word but the last one of a text.
    edges = np.concatenate([[0], np.cumsum((ends - starts + 1)[kept])])
    data = np.full(int(edges[-1]), ord(" "), np.uint8)
    letters = np.ones(len(data), bool)
    letters[edges[1:] - 1] = False
    data[letters] = texts.data[inside]
    full = before[1:] > before[:-1]
    data = np.delete(data, edges[before[1:]][full] - 1)
    offsets = edges[before] - np.concatenate([[0], np.cumsum(full)])
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())
