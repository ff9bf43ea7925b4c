"""The service call log: validation, replay of gen calls, answers to request
calls, and per-table usage.

Each logged call is classified once (repeated log rows count once); all later
steps are aggregations and an as-of join over the classified calls, so they
scale with the log and need no per-call driver work. A table name that holds
a large share of calls is handled by partial aggregation (replay, usage) and
by time buckets (request answers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import calls as rules
from tablewright.operators.asof import BUCKET_SECONDS, latest_before, latest_known_before

CLASSIFIED_COLUMNS = ["call_id", "called_at", "service", "status", "table_name", "n", "namenode"]


def classify_calls(calls: DataFrame, warehouses: DataFrame, dedupe: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per call with its service, status and resolved parameters.

    status is ``ok`` or the first failing check: ``unknown_path``,
    ``bad_name``, and for gen ``bad_n``, ``n_out_of_range``,
    ``unknown_namenode``. For ok calls ``table_name`` is the lower-case name,
    and gen calls carry the resolved ``n`` and ``namenode``; other values are
    null. Columns named in ``keep``, such as ``logged_at``, follow as they are.
    """
    if dedupe:
        calls = calls.dropDuplicates(["call_id"])
    known = warehouses.select(F.col("namenode").alias("_known")).distinct()
    c = calls.select(
        "call_id",
        "called_at",
        rules.service_of(F.col("path")).alias("service"),
        rules.resolved_name(F.col("name")).alias("_name"),
        rules.name_ok(F.col("name")).alias("_name_ok"),
        rules.n_ok(F.col("n")).alias("_n_ok"),
        rules.n_value(F.col("n")).alias("_n"),
        rules.resolved_namenode(F.col("namenode")).alias("_nn"),
        *keep,
    )
    c = c.join(known, c["_nn"] == known["_known"], "left")
    gen = F.col("service") == "gen"
    status = (
        F.when(F.col("service").isNull(), F.lit("unknown_path"))
        .when(~F.col("_name_ok"), F.lit("bad_name"))
        .when(gen & ~F.col("_n_ok"), F.lit("bad_n"))
        .when(gen & F.col("_n").isNull(), F.lit("n_out_of_range"))
        .when(gen & F.col("_known").isNull(), F.lit("unknown_namenode"))
        .otherwise(F.lit("ok"))
    )
    c = c.withColumn("status", status)
    ok = F.col("status") == "ok"
    return c.select(
        "call_id",
        "called_at",
        "service",
        "status",
        F.when(ok, F.lower("_name")).alias("table_name"),
        F.when(ok & gen, F.col("_n")).alias("n"),
        F.when(ok & gen, F.col("_nn")).alias("namenode"),
        *keep,
    )


def ok_gen_calls(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("service") == "gen") & (F.col("status") == "ok"))


def state_history(classified: DataFrame) -> DataFrame:
    """Every state that the ok gen calls gave each table, and when it was current.

    A state ends with the next call on its table. That is looked up within the
    day first and then among the days' first calls, so a table with a large
    share of all calls is spread over its days."""
    gens = ok_gen_calls(classified).withColumn("_day", F.to_date("called_at"))
    in_day = Window.partitionBy("table_name", "_day").orderBy("called_at", "call_id")
    days = gens.groupBy("table_name", "_day").agg(F.min("called_at").alias("_first"))
    days = days.withColumn("_next", F.lead("_first").over(Window.partitionBy("table_name").orderBy("_day"))).drop("_first")
    states = gens.withColumn("_to", F.lead("called_at").over(in_day)).join(days, ["table_name", "_day"])
    return states.select(
        "call_id",
        "table_name",
        F.col("n").alias("row_count"),
        "namenode",
        F.col("called_at").alias("valid_from"),
        F.coalesce("_to", "_next").alias("valid_to"),
    )


def replay_gens(classified: DataFrame) -> DataFrame:
    """Final state per table after applying the ok gen calls in (called_at,
    call_id) order: the last call wins. A single partial aggregation."""
    last = F.max(F.struct("called_at", "call_id", "n", "namenode"))
    return (
        ok_gen_calls(classified)
        .groupBy("table_name")
        .agg(last.alias("_w"), F.count(F.lit(1)).alias("gen_calls"))
        .select(
            "table_name",
            F.col("_w.n").alias("row_count"),
            F.col("_w.namenode").alias("namenode"),
            F.col("_w.call_id").alias("last_call_id"),
            F.col("_w.called_at").alias("last_called_at"),
            "gen_calls",
        )
    )


def answer_requests(classified: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Answer each request call against the table left by the ok gen calls
    ordered before it by (called_at, call_id).

    ``outcome`` is ``found`` (with the winning gen's ``n`` as ``row_count`` and
    its ``gen_call_id``), ``not_found``, or ``rejected`` for invalid calls."""
    requests = classified.where(F.col("service") == "request")
    ok_requests = requests.where(F.col("status") == "ok").select("call_id", "called_at", "table_name")
    gens = ok_gen_calls(classified).select("table_name", "called_at", "call_id", "n")
    answered = latest_before(
        ok_requests, gens, key="table_name", order=["called_at", "call_id"], payload=["n"],
        out="_gen", bucket_seconds=bucket_seconds,
    )
    found = F.col("_gen").isNotNull()
    ok_out = answered.select(
        "call_id",
        "table_name",
        F.when(found, F.lit("found")).otherwise(F.lit("not_found")).alias("outcome"),
        F.col("_gen.n").alias("row_count"),
        F.col("_gen.call_id").alias("gen_call_id"),
    )
    rejected = requests.where(F.col("status") != "ok").select(
        "call_id",
        F.lit(None).cast("string").alias("table_name"),
        F.lit("rejected").alias("outcome"),
        F.lit(None).cast("int").alias("row_count"),
        F.lit(None).cast("bigint").alias("gen_call_id"),
    )
    return ok_out.unionByName(rejected)


def misdirected_requests(classified: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Ok requests whose table lay on another file system than the service read.

    The service reads where the last gen call of any table wrote, so a request
    fails if the last gen call on its own table named another name node."""
    columns = ["table_name", "called_at", "call_id"]
    every = F.lit(0).alias("_every")
    requests = classified.where("service = 'request' and status = 'ok'").select(*columns, every)
    gens = ok_gen_calls(classified).select(*columns, "namenode", every)
    last = lambda probes, key, out: latest_before(probes, gens, key, ["called_at", "call_id"], ["namenode"], out, bucket_seconds)
    found = last(requests, "table_name", "_table").where("_table is not null")
    return last(found, "_every", "_service").where("_table.namenode <> _service.namenode").select(
        "call_id", "table_name", F.col("_table.namenode").alias("table_namenode"), F.col("_service.namenode").alias("service_namenode")
    )


def stale_answers(classified: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Ok requests answered with an outdated state, as a gen call made before them was logged only after them.

    ``classified`` must have ``logged_at``. The right answer is the last gen
    call before the request; if it had been logged by then, it was given. Only
    for the other requests is the given answer looked up, among the gen calls
    logged by then."""
    order, columns = ["called_at", "call_id"], ["table_name", "called_at", "call_id", "logged_at"]
    requests = classified.where("service = 'request' and status = 'ok'").select(columns)
    gens = ok_gen_calls(classified).select(*columns, "n")
    right = latest_before(requests, gens, "table_name", order, ["n", "logged_at"], "_right", bucket_seconds)
    # Few rows, used in several branches below.
    stale = right.where("_right.logged_at > logged_at").checkpoint()
    given = latest_known_before(stale, gens, "table_name", order, ["n"], "logged_at", "_given", bucket_seconds)
    return given.select(
        "call_id",
        "table_name",
        F.col("_given.call_id").alias("given_gen_call_id"),
        F.col("_given.n").alias("given_row_count"),
        F.col("_right.call_id").alias("right_gen_call_id"),
        F.col("_right.n").alias("right_row_count"),
        (F.unix_micros("_right.logged_at") - F.unix_micros("logged_at")).alias("delay_us"),
    )


def table_usage(classified: DataFrame, answers: DataFrame) -> DataFrame:
    """Per table name: ok gen calls, ok request calls, found requests, and rows
    served (n of each ok gen plus row_count of each found request)."""
    gens = ok_gen_calls(classified).select(
        "table_name",
        F.lit(1).alias("g"),
        F.lit(0).alias("r"),
        F.lit(0).alias("f"),
        F.col("n").cast("bigint").alias("rows"),
    )
    reqs = answers.where(F.col("outcome") != "rejected").select(
        "table_name",
        F.lit(0).alias("g"),
        F.lit(1).alias("r"),
        (F.col("outcome") == "found").cast("int").alias("f"),
        F.coalesce(F.col("row_count").cast("bigint"), F.lit(0).cast("bigint")).alias("rows"),
    )
    return (
        gens.unionByName(reqs)
        .groupBy("table_name")
        .agg(
            F.sum("g").cast("bigint").alias("gen_calls"),
            F.sum("r").cast("bigint").alias("request_calls"),
            F.sum("f").cast("bigint").alias("found_requests"),
            F.sum("rows").cast("bigint").alias("rows_served"),
        )
    )


def concurrent_gens(classified: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Ok gen calls that arrive together, and how each race on a table ends.

    Calls whose ``called_at`` fall in the same slot of ``slot_seconds`` are
    served together. Within a slot, the calls on one table name race; they
    are applied in (called_at, call_id) order, so the last one is ``kept``
    and the others are ``replaced``, and every call on that table reads back
    the kept call's rows (``rows_read_back``), never a mix. Only slots with
    two or more calls are reported. Windows are per (slot, table) and per
    slot, so a busy table is split by time."""
    gens = ok_gen_calls(classified).withColumn(
        "slot", F.floor(F.unix_seconds("called_at") / F.lit(slot_seconds)).cast("long")
    )
    per_table = Window.partitionBy("slot", "table_name")
    per_slot = Window.partitionBy("slot")
    last = F.max(F.struct("called_at", "call_id", "n")).over(per_table)
    return (
        gens.withColumn("calls_in_slot", F.count(F.lit(1)).over(per_slot))
        .where(F.col("calls_in_slot") >= 2)
        .withColumn("_last", last)
        .select(
            "call_id",
            "called_at",
            "table_name",
            "n",
            F.timestamp_seconds(F.col("slot") * slot_seconds).alias("slot_start"),
            "calls_in_slot",
            F.count(F.lit(1)).over(per_table).alias("calls_on_table"),
            F.when(F.col("_last.call_id") == F.col("call_id"), F.lit("kept")).otherwise(F.lit("replaced")).alias("outcome"),
            F.col("_last.n").alias("rows_read_back"),
        )
    )
