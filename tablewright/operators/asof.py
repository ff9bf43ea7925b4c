"""As-of join: for each probe row, the latest event of the same key ordered
strictly before it.

Spark has no native as-of join, so it is composed from windows and an
aggregation. A key that holds a large share of the rows would put all its rows
in one window task, so time is cut into buckets: each (key, bucket) is one
window partition, and the latest event from earlier buckets is carried in from
a per-bucket table (one row per key and bucket). The carry has two levels, first
among the buckets of a span and then among spans, so no task ever holds more
than one bucket's rows or one span's buckets of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Length of a time bucket, and buckets in a span (a day of minutes).
BUCKET_SECONDS = 60
SPAN_BUCKETS = 1440


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _event_struct(order: Sequence[str], payload: Sequence[str]):
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])


def bucket_maxima(
    events: DataFrame, key: str, order: Sequence[str], payload: Sequence[str], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """``(key, _bucket, _bmax)``: the latest event of each key and time bucket.
    Kept as a summary, it lets :func:`latest_before` skip all events outside
    the probed buckets. Summaries combine by union: readers take the maximum
    per (key, bucket), so appending a summary of new events is enough."""
    return (
        events.withColumn("_bucket", _bucket(order[0], bucket_seconds))
        .groupBy(key, "_bucket")
        .agg(F.max(_event_struct(order, payload)).alias("_bmax"))
    )


def latest_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    out: str = "latest",
    bucket_seconds: int = BUCKET_SECONDS,
    event_buckets: DataFrame | None = None,
    latest_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add to ``probes`` a struct column ``out`` holding the ``order`` and
    ``payload`` columns of the latest event with the same ``key`` whose
    ``order`` tuple is strictly smaller than the probe's, or null.

    ``order[0]`` must be a timestamp; it decides the bucket. ``events`` must
    have ``key``, ``order`` and ``payload`` columns; ``probes`` must have
    ``key`` and ``order`` columns. ``event_buckets``, when given, is the
    :func:`bucket_maxima` summary of ``events``; then only the events in
    probed buckets are read, and earlier buckets come from the summary.
    ``latest_by`` names other columns of ``events`` that say which of the earlier
    events is the latest; ``out`` then holds them in place of ``order``.

    Plan: (1) One aggregation per (key, bucket) gives the latest event of each
    bucket and whether the bucket has probes. (2) Over those small rows, a
    window per key carries the latest event of all earlier spans into each span,
    and one per (key, span) carries it on into each probed bucket. (3) A window per (key, bucket)
    over the probes, the events and the carried row (sorted first) gives each
    probe the running latest event.
    """
    order = list(order)
    latest_by = list(latest_by or order)
    bucket = _bucket(order[0], bucket_seconds)
    pr_rows = probes.withColumn("_kind", F.lit(0)).withColumn("_bucket", bucket)
    ev_rows = (
        events.select(key, *order, _event_struct(latest_by, payload).alias("_ev"))
        .withColumn("_kind", F.lit(1))
        .withColumn("_bucket", bucket)
    )
    if event_buckets is None:
        summary = ev_rows.select(key, "_bucket", F.col("_ev").alias("_bmax"), "_kind")
    else:
        # Small per batch of probes; adaptive execution broadcasts it when it is.
        probed = pr_rows.select(key, "_bucket").distinct()
        ev_rows = ev_rows.join(probed, [key, "_bucket"], "left_semi")
        summary = event_buckets.join(probed.select(key).distinct(), key, "left_semi").select(
            key, "_bucket", "_bmax", F.lit(1).alias("_kind")
        )
    # Events sort after a probe with the same order tuple, so only strictly earlier ones count.
    tagged = pr_rows.unionByName(ev_rows, allowMissingColumns=True).withColumn("_pre", F.lit(1))
    per_bucket = (
        summary.unionByName(pr_rows.select(key, "_bucket", "_kind"), allowMissingColumns=True)
        .groupBy(key, "_bucket")
        .agg(F.max("_bmax").alias("_bmax"), F.min("_kind").alias("_probed"))
        .withColumn("_span", F.floor(F.col("_bucket") / SPAN_BUCKETS))
    )
    earlier = lambda by, at: Window.partitionBy(*by).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    # Both uses of the rows per bucket read the same columns, so Spark shuffles them once.
    spans = per_bucket.groupBy(key, "_span").agg(F.max("_bmax").alias("_smax"), F.min("_probed").alias("_probed"))
    before_span = (
        spans.withColumn("_bmax", F.max("_smax").over(earlier([key], "_span")))
        .where((F.col("_probed") == 0) & F.col("_bmax").isNotNull())
        .select(key, (F.col("_span") * SPAN_BUCKETS - 1).alias("_bucket"), "_bmax", F.lit(1).alias("_probed"), "_span")
    )
    carry = (
        per_bucket.unionByName(before_span)
        .withColumn("_carry", F.max("_bmax").over(earlier([key, "_span"], "_bucket")))
        .where((F.col("_probed") == 0) & F.col("_carry").isNotNull())
        .select(key, "_bucket", F.col("_carry").alias("_ev"), F.lit(0).alias("_pre"), F.lit(1).alias("_kind"))
    )
    w = (
        Window.partitionBy(key, "_bucket")
        .orderBy(F.col("_pre"), *[F.col(c) for c in order], F.col("_kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        tagged.unionByName(carry, allowMissingColumns=True)
        .withColumn(out, F.max("_ev").over(w))
        .where((F.col("_kind") == 0) & (F.col("_pre") == 1))
        .drop("_bucket", "_kind", "_ev", "_pre")
    )


#: Bits by which blocks of known times grow from one level to the next.
LEVEL_BITS = 4


def latest_known_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    known: str,
    out: str = "latest",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """As :func:`latest_before`, but only among the events that were known by then.

    ``known`` is a timestamp of both sides, such as when a row was logged; an
    event counts for a probe if its time is no later than the probe's. Rows of
    ``probes`` must be distinct.

    Most answers come from one pass in the order of known times: the latest of
    all events known by then is right if it lies before the probe. The others
    are probes that became known only after a later event; for these few,
    :func:`_search_both_orders` looks through the events.
    """
    order = list(order)
    known_events = events.where(F.col(known).isNotNull() & F.col(key).isNotNull())
    # An event known at the very time of a probe counts, so the probe is placed a microsecond later.
    at = lambda df, later: df.withColumn("_at", F.timestamp_micros(F.unix_micros(known) + later))
    newest = latest_before(at(probes, 1), at(known_events, 0), key, ["_at"], payload, out, bucket_seconds, latest_by=order)
    newest = newest.drop("_at").checkpoint()
    is_before = F.struct(*(F.col(f"{out}.{c}") for c in order)) < F.struct(*order)
    right = F.col(known).isNotNull() & (F.col(out).isNull() | is_before)
    # Once counted, Spark knows how small they are and needn't shuffle the events to find those that matter.
    rest = newest.where(~right).drop(out).persist()
    try:
        if not rest.count():
            return newest
        searched = _search_both_orders(rest, known_events, key, order, payload, known, out, bucket_seconds).checkpoint()
    finally:
        rest.unpersist()
    return newest.where(right).unionByName(searched)


def _search_both_orders(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    known: str,
    out: str,
    bucket_seconds: int,
) -> DataFrame:
    """:func:`latest_known_before` for probes in any order of time and known time.

    Known times are cut into blocks on several levels, each 16 times as long as
    those of the level below. The time up to a probe's is made up of at most 15
    whole blocks of each level, so the answer is the latest of one as-of join per
    block. An event is in one block of each level, and is sent only where the
    block around it holds a probe.
    """
    micros = F.unix_micros(F.col(known))
    # Two numbers: the time that the levels must span.
    first, last = events.agg(F.min(micros), F.max(micros)).first()
    if first is None:
        return latest_before(probes, events, key, order, payload, out, bucket_seconds)
    size = last - first + 1
    shifts = range(0, size.bit_length(), LEVEL_BITS)
    above = lambda places, shift: F.shiftright(places, shift + LEVEL_BITS)
    limit = F.greatest(F.lit(0), F.least(F.lit(size), micros - first + 1)).cast("long")
    parts = F.array(*map(F.lit, range(1 << LEVEL_BITS)))
    whole = lambda shift: F.transform(
        F.filter(parts, lambda i: i < F.shiftright(F.col("_limit"), shift) % (1 << LEVEL_BITS)),
        lambda i: F.struct(F.lit(shift).alias("level"), (above(F.col("_limit"), shift) * (1 << LEVEL_BITS) + i).alias("block")),
    )
    placed = probes.withColumn("_limit", limit)
    pieces = placed.withColumn("_block", F.explode_outer(F.flatten(F.array(*map(whole, shifts))))).drop("_limit")
    around = lambda places: F.explode(F.array(*(F.struct(F.lit(s).alias("level"), above(places, s).alias("above")) for s in shifts)))
    needed = placed.select(F.col(key).alias("_key"), around(F.col("_limit")).alias("_around")).distinct()
    spread = events.withColumn("_at", micros - first).withColumn("_around", around(F.col("_at")))
    spread = spread.join(needed, (F.col(key) == F.col("_key")) & (spread["_around"] == needed["_around"]), "left_semi")
    block = F.struct(F.col("_around.level").alias("level"), F.expr("shiftright(_at, _around.level)").alias("block"))
    in_block = lambda df, of: df.withColumn("_in", F.struct(F.col(key).alias("key"), of.alias("block")))
    found = latest_before(in_block(pieces, F.col("_block")), in_block(spread, block), "_in", order, payload, out, bucket_seconds)
    return found.groupBy(*probes.columns).agg(F.max(out).alias(out))
