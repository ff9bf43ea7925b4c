"""Groups of near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct runs of five words. Two documents are
linked when their sets have a Jaccard similarity of at least the threshold.

Plain banding needs a fresh group of minhashes for every table. Here two small
collections of ``bands`` groups are computed, and every pair of a group from
each forms a table key, so bands * bands tables cost 2 * bands groups of
minhashes. With the defaults (2 * 12 groups of 3), a pair at similarity 0.75
is found with probability 0.995, one at 0.8 with 0.9995.

Candidates are confirmed on full sets. A table is led by its most central
document, the one that meets the most others over all tables. First each
document is compared with the leader that it meets most often; after that, only documents that
still lie in different components are compared with each other. A document's
runs that no other of these has bound its similarity to all of them, so the
many strongly altered copies of one text are known to be unlinked without
comparing them pair by pair. This leaves few pairs even in a group of thousands
and skips none that could join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components, cut_lineage
from tablewright.llm.texts import find_words, mix, pieces, releasing, run_hashes

#: Groups that two documents must share, of 2 * bands, before their full sets are compared.
SHARED_GROUPS = 4

_SIGNATURE = "doc_id long, n_shingles long, low long, high long, left array<long>, right array<long>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct hashes of the word runs of each text, one after the other, and their bounds, by piece.

    A text of fewer words, but not none, has its whole sequence as its one run.
    """
    for texts in pieces(column):
        words = find_words(texts, lower=True)
        hashes, bounds = run_hashes(words, width)
        sets = [np.unique(hashes[i:j]) for i, j in zip(bounds, bounds[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def signatures(documents: DataFrame, bands: int, rows: int, width: int) -> DataFrame:
    """Per document: set size, 128 bits that identify the set, and both collections of minhash groups."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lows, highs, groups = [], [], [], []
            for hashes, bounds in shingle_sets(batch["text"], width):
                size = np.diff(bounds)
                full = size > 0
                low, high, group = (np.zeros(shape, np.uint64) for shape in (len(size), len(size), (len(size), 2 * bands)))
                if full.any():
                    at = bounds[:-1][full]
                    low[full], high[full] = np.add.reduceat(mix(hashes), at), np.add.reduceat(mix(hashes ^ seeds[0]), at)
                    for k, seed in enumerate(seeds):
                        group[full, k // rows] = mix(group[full, k // rows] + np.minimum.reduceat(hashes * seed, at))
                sizes.append(size), lows.append(low), highs.append(high), groups.append(group)
            group = np.concatenate(groups).view(np.int64)
            lists = [pa.ListArray.from_arrays(np.arange(0, len(group) * bands + 1, bands, dtype=np.int32), group[:, half].ravel()) for half in (slice(None, bands), slice(bands, None))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], np.concatenate(sizes), np.concatenate(lows).view(np.int64), np.concatenate(highs).view(np.int64), *lists], ["doc_id", "n_shingles", "low", "high", "left", "right"])

    return documents.mapInArrow(releasing(sign), _SIGNATURE)


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the distinct hashes of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, bounds in shingle_sets(batch["text"], width):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, n), pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))], ["doc_id", "shingles"])
                at += n

    return documents.mapInArrow(releasing(sets), "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def _undecided(placed: DataFrame) -> DataFrame:
    """Rows of the tables whose documents lie in more than one component."""
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(split.select("key"), "key")


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 75,
    bands: int = 12,
    rows: int = 3,
    width: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    component_id is the smallest id that can be reached over links; the
    document with that id is kept. A document without words is linked with
    nothing. A row without an id is linked with nothing either: its
    component_id is null and it is kept. Rows that repeat an id share its
    component.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = cut_lineage(signatures(documents, bands, rows, width))
    filled = signed.where("n_shingles > 0 and doc_id is not null")

    # Equal sets collapse to their smallest id before any comparison.
    copies = filled.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first_id"))
    members = cut_lineage(filled.join(copies, ["n_shingles", "low", "high"]).select("doc_id", "n_shingles", "first_id", "left", "right"))
    firsts = members.where("doc_id = first_id").drop("first_id").dropDuplicates(["doc_id"])

    # A pair that shares a table key shares its left half, which most documents share with no other.
    halves = firsts.select("doc_id", F.posexplode("left").alias("band", "half"))
    met = halves.groupBy("band", "half").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = halves.join(met, ["band", "half"]).select("doc_id").distinct()
    keys = F.flatten(F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(i, j, x, y))))
    tables = firsts.join(met, "doc_id").select("doc_id", F.col("n_shingles").alias("size"), F.explode(keys).alias("key"))
    shared = tables.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    tables = cut_lineage(tables.join(shared, "key"))
    # Only the ids are held for this join, so that the texts pass by unsorted.
    sets = cut_lineage(full_sets(documents.join(tables.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"), width))
    central = tables.groupBy("doc_id").agg(F.sum("members").alias("met"))
    leaders = tables.join(central, "doc_id").groupBy("key").agg(F.expr("max_by(doc_id, struct(met, -doc_id))").alias("leader"))
    meetings = tables.join(leaders, "key").where("leader <> doc_id").groupBy("doc_id", "leader").agg(F.count("*").alias("n"))
    pairs = meetings.groupBy("doc_id").agg(F.expr("max_by(leader, struct(n, -leader))").alias("leader"))
    pairs = cut_lineage(pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct())
    links = cut_lineage(_confirmed(pairs, sets, percent))
    found = connected_components(links)

    placed = tables.join(found, tables["doc_id"] == found["node"], "left").select("key", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    undecided = cut_lineage(_undecided(placed).select("doc_id", "size", "component").distinct())
    detailed = undecided.join(sets, "doc_id")
    elements = detailed.select("doc_id", F.explode("shingles").alias("shingle"))
    own = elements.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    # Two sets are similar enough only if each has this much in common with the other.
    enough = lambda common, size, other: F.expr(f"(100 + {percent}) * {common} >= {percent} * ({size} + {other})")
    # Sets are compared many times, so they are cut to 16 bits an element; ``lost`` elements fall together.
    brief = F.array_distinct(F.transform("shingles", lambda x: (F.pmod(x, F.lit(65536)) - 32768).cast("short")))
    detailed = detailed.join(own, "doc_id", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).where(enough("common", "size", f"{percent} * size / 100"))
    detailed = detailed.withColumn("brief", brief).withColumn("lost", F.col("size") - F.size("brief"))
    columns = ("doc_id", "size", "common", "component", "left", "right", "brief", "lost")
    detailed = cut_lineage(detailed.join(firsts.select("doc_id", "left", "right"), "doc_id").select(*columns))
    # Of the tables, one half of the key is enough here: the other half is compared with the sets.
    # The tables are narrowed down by numbers alone; the sets join those that are left.
    placed = detailed.select("doc_id", "size", "common", "component", F.explode("left").alias("key"))
    least = placed.groupBy("key").agg(F.min("size").alias("least"))
    placed = cut_lineage(_undecided(placed.join(least, "key").where(enough("common", "size", f"greatest(least, {percent} * size / 100)"))).select("key", "doc_id"))
    compared = placed.join(detailed, "doc_id")
    one, other = (compared.select("key", *(F.col(x).alias(f"{side}_{x}") for x in columns)) for side in "ab")
    lefts, rights = F.array_intersect("a_left", "b_left"), F.array_intersect("a_right", "b_right")
    # At least as many as the full sets share.
    shared = F.size(F.array_intersect("a_brief", "b_brief")) + F.col("a_lost")
    near = one.join(
        other,
        (one["key"] == other["key"])
        & F.expr("a_doc_id < b_doc_id and a_component <> b_component")
        & enough("least(a_common, b_common)", "a_size", "b_size")
        & (F.get(lefts, F.lit(0)) == one["key"])
        & (F.size(rights) > 0)
        & (F.size(lefts) + F.size(rights) >= SHARED_GROUPS)
        & (100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)),
    )
    more = cut_lineage(_confirmed(near.select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")), sets, percent))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    grouped = members.join(found, members["first_id"] == found["node"], "left").select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    every = members.select("doc_id", "n_shingles").join(grouped.dropDuplicates(["doc_id"]), "doc_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))
