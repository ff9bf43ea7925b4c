"""A training mix of sources at target weights.

Every source is a stream of words: its documents in a hashed order. The stream
is cut into equal blocks, and a source's target sets how many of them the mix
takes. A splitting tree then deals these quotas out to the output shards: each
node splits its blocks in halves, and how many of a half come from each source
follows the multivariate hypergeometric distribution, as if all blocks had
been shuffled together. So every quota is met exactly and no global shuffle is
needed: a shard draws its own blocks by their places in a permutation of the
source's stream, and only they are shuffled within the shard.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"

#: Words in a block, and words that a shard of the mix holds about.
BLOCK_WORDS = 512
SHARD_WORDS = 1 << 22

#: Documents whose order is summed up in one task.
STRETCH_DOCUMENTS = 20_000

#: Blocks of the mix that one task lists.
LISTED_BLOCKS = 1 << 18

#: A prime; multiples of it run through the blocks of a source in a scattered order.
_STRIDE = 2_147_483_629


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source of ``sizes(source, source_size)``: its number and how many words the mix takes of it.

    Sources in code-point order, null last, have the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source;
    what is cut goes to the others by weight. That is the one level at which
    the capped targets, each level times weight, add up to the total.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("full_at", "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    numbered = sizes.withColumn("number", F.row_number().over(order)).withColumn("weight", weight.cast("double"))
    total = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        numbered.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("to_share", share * F.sum("source_size").over(total) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0)))
        .withColumn("weights_left", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("to_share") / F.col("weights_left"))
    )
    level = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")), F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number"))).over(total)
    target = F.least(most * F.col("source_size"), F.coalesce(level, F.lit(math.inf)) * F.col("weight"))
    return levels.select("source", "number", "source_size", target.alias("target"))


def _normal(*keys: Column | str) -> Column:
    """A standard normal number that depends on the keys alone."""
    uniform = lambda salt: (F.pmod(F.xxhash64(*keys, F.lit(salt)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.sqrt(-2 * F.log(uniform(1))) * F.cos(2 * math.pi * uniform(2))


def _half(counts: str, node: str, level: int) -> Column:
    """How many of each source's blocks go to the first of a node's two halves.

    The sources are drawn one after the other from what is left. Each count
    is a normal number with the hypergeometric mean and variance, rounded and
    kept within what is possible, so the halves are always full.
    """
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)
    start = F.struct(total.alias("left"), F.floor(total / 2).alias("free"), F.array().cast("array<bigint>").alias("taken"))

    def draw(state: Column, count: Column) -> Column:
        left, free = state["left"].cast("double"), state["free"].cast("double")
        part = F.when(left > 0, count / left).otherwise(0.0)
        spread = F.sqrt(F.greatest(F.lit(0.0), free * part * (1 - part) * F.when(left > 1, (left - free) / (left - 1)).otherwise(0.0)))
        number = F.round(free * part + spread * _normal(F.col(node), F.size(state["taken"]), F.lit(level))).cast("long")
        number = F.least(F.greatest(number, state["free"] - (state["left"] - count), F.lit(0)), count, state["free"])
        return F.struct((state["left"] - count).alias("left"), (state["free"] - number).alias("free"), F.concat(state["taken"], F.array(number)).alias("taken"))

    return F.aggregate(counts, start, draw, lambda state: state["taken"])


def deal_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """(shard, number, first, blocks): which places of each source's draw a shard has.

    ``quotas(number, quota)`` has one row per source; there are 2 ** levels shards.
    """
    tree = quotas.agg(F.sort_array(F.collect_list(F.struct("number", "quota"))).alias("sources"))
    tree = tree.select(F.lit(0).cast("long").alias("node"), F.col("sources.number").alias("numbers"), F.col("sources.quota").alias("counts"))
    for level in range(levels):
        halves = tree.withColumn("half", _half("counts", "node", level))
        rest = F.zip_with("counts", "half", lambda c, h: c - h)
        children = F.array(F.struct((2 * F.col("node")).alias("node"), F.col("half").alias("counts")), F.struct((2 * F.col("node") + 1).alias("node"), rest.alias("counts")))
        tree = halves.select("numbers", F.explode(children).alias("child")).select("child.node", "numbers", "child.counts")
    dealt = tree.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("numbers", "counts")).alias("x")).select("shard", "x.numbers", "x.counts")
    earlier = Window.partitionBy("numbers").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.select("shard", F.col("numbers").alias("number"), F.coalesce(F.sum("counts").over(earlier), F.lit(0)).alias("first"), F.col("counts").alias("blocks"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
) -> DataFrame:
    """What the mix takes of each document, one row per document.

    doc_id, source, size (words), source_size, target (of its source), taken
    (words, repeats counted) and pieces, an array of (shard, place, first,
    words): the runs of its words, from word ``first`` on counted from 0, that
    each shard holds, and where they stand in it. A document without words is
    in no shard. Reruns give the same mix. Rows that repeat an id or have
    none are mixed as documents of their own; ``row`` names a column with a
    unique number for each, which the result then has as well.
    """
    # Documents without an id are ordered by their text, so that they lie as scattered as others.
    order = F.when(F.col(doc_id).isNull(), F.xxhash64(F.col(text), F.lit("mix"))).otherwise(F.xxhash64(F.col(doc_id), F.lit("mix")))
    number = F.col(row) if row else F.monotonically_increasing_id()
    documents = documents.select(number.alias("row"), order.alias("order"), F.xxhash64(text).alias("content"), F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    documents = cut_lineage(documents)
    every, words = documents.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = cut_lineage(source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    block_words = max(block_words, -(-words // (1 << 30)))
    targets = targets.withColumn("in_stream", F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long"))
    # The last block of a draw is taken in part, so that the words meet the target.
    targets = targets.withColumn("draw", F.when(F.col("source_size") > 0, F.col("target") * F.col("in_stream") / F.col("source_size")).otherwise(0.0))
    levels = max(0, math.ceil(math.log2(max(1, share * words / shard_words))))
    quotas = deal_quotas(targets.select("number", F.ceil("draw").alias("quota")), levels)

    edge = lambda block: F.floor(F.col("source_size") * block / F.col("in_stream"))
    place = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    # Spark can't foresee how long the list of blocks gets: it is made in as many tasks as it needs, and joined by a shuffle.
    quotas = quotas.where("blocks > 0").repartition(1 + int(share * words / block_words) // LISTED_BLOCKS, "shard", "number")
    drawn = quotas.select("shard", "number", place.alias("at")).join(targets.drop("source", "target"), "number")
    drawn = drawn.withColumn("block", F.pmod(F.pmod("at", "in_stream") * _STRIDE + F.pmod(F.xxhash64("number"), F.lit(1 << 30)), F.col("in_stream")))
    length = edge(F.col("block") + 1) - edge(F.col("block"))
    drawn = drawn.select("number", "block", F.struct("shard", F.xxhash64("number", "at").alias("order"), F.round(length * F.least(F.lit(1.0), F.col("draw") - F.col("at"))).alias("words")).alias("draw"))
    drawn = drawn.groupBy("number", "block").agg(F.sort_array(F.collect_list("draw")).alias("draws"))

    # Where each document starts in its source's stream: sums over stretches, then within each.
    stretches = max(1, math.ceil(every / STRETCH_DOCUMENTS))
    placed = documents.withColumn("stretch", F.pmod("order", F.lit(stretches)))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "stretch").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(earlier("source").orderBy("stretch")), F.lit(0)))
    placed = placed.withColumn("within", F.coalesce(F.sum("size").over(earlier("source", "stretch").orderBy("order", "doc_id", "size", "content", "row")), F.lit(0)))
    same = lambda a, b, *names: [a[x].eqNullSafe(b[x]) for x in names]
    placed = placed.join(targets, same(placed, targets, "source")).drop(targets["source"])
    placed = placed.join(starts, same(placed, starts, "source", "stretch")).select(placed["*"], (F.col("within") + F.col("before")).alias("start"))

    # A document lies in the blocks from its first word's to its last word's.
    block_of = lambda word: F.floor(((word + 1) * F.col("in_stream") - 1) / F.col("source_size")).cast("long")
    blocks = F.when(F.col("size") > 0, F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1)))
    parts = placed.withColumn("block", F.explode_outer(blocks)).withColumn("from", F.greatest("start", edge(F.col("block"))))
    parts = parts.withColumn("to", F.least(F.col("start") + F.col("size"), edge(F.col("block") + 1))).withColumn("skip", F.col("from") - edge(F.col("block")))
    parts = parts.join(drawn.hint("merge"), ["number", "block"], "left")
    piece = lambda d: F.struct(
        d["shard"].alias("shard"), d["order"].alias("place"), (F.col("from") - F.col("start")).cast("long").alias("first"),
        F.greatest(F.lit(0), F.least(F.col("to") - F.col("from"), d["words"] - F.col("skip"))).cast("long").alias("words"),
    )
    pieces = F.coalesce(F.filter(F.transform("draws", piece), lambda p: p["words"] > 0), F.array().cast("array<struct<shard:bigint,place:bigint,first:bigint,words:bigint>>"))
    mixed = parts.withColumn("pieces", pieces).groupBy("row", "doc_id", "source", "size", "source_size", "target").agg(F.flatten(F.collect_list("pieces")).alias("pieces"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda s, p: s + p["words"])
    return mixed.select(*([F.col("row").alias(row)] if row else []), "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "pieces")


def write_out_mix(documents: DataFrame, mixed: DataFrame, text: str = "text", doc_id: str = "doc_id", row: str | None = None) -> DataFrame:
    """The mix itself: a row for each piece, with the document's other columns, its shard and its place there.

    A piece that is a whole document keeps its text as it is; in others, words
    are joined by one space. Where ids are missing or repeated, both tables need
    the column ``row`` that ``mix_sources`` was given.
    """
    chosen = mixed.where("taken > 0").select(F.col(row or "doc_id").alias("_id"), F.col("size").alias("_size"), F.explode("pieces").alias("_piece"))
    rows = documents.join(chosen, documents[row or doc_id] == chosen["_id"]).drop("_id")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, (F.col("_piece.first") + 1).cast("int"), F.col("_piece.words").cast("int")), " ")
    rows = rows.withColumn(text, F.when(F.col("_piece.words") == F.col("_size"), F.col(text)).otherwise(cut))
    return rows.withColumn("shard", F.col("_piece.shard")).withColumn("place", F.col("_piece.place")).drop("_piece", "_size")
