"""The service call log as a stream.

The log arrives as Parquet files in logging order, with some rows days late
(their call happened long before they were logged) and some rows twice.
A call counts however late it is logged, so no watermark is used. Counting gen
calls and listing rejected ones needs the ids of those seen so far, which lie
in Spark's state store (choose the RocksDB one for long logs); answers are
written by call id and need no such state.
Answers never depend on arrival order: gen state is the maximum by
(called_at, call_id), and request answers are revised when an earlier gen
call arrives late.

Progress is kept in checkpoints; every write to a result table is keyed, so a
micro-batch that is run again after a failure gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tablewright.operators.asof import bucket_maxima, latest_before
from tablewright.operators.catalog import quoted, replace_table, table_exists
from tablewright.operators.service_log import classify_calls
from tablewright.operators.upsert import upsert

CALL_SCHEMA = StructType(
    [
        StructField("call_id", LongType()),
        StructField("called_at", TimestampType()),
        StructField("logged_at", TimestampType()),
        StructField("path", StringType()),
        StructField("master", StringType()),
        StructField("namenode", StringType()),
        StructField("name", StringType()),
        StructField("n", StringType()),
    ]
)

# By default, the file source passes over files a week older than the newest.
ANY_AGE = "36500d"


def read_call_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The call log files under ``source`` as a stream."""
    reader = spark.readStream.schema(CALL_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


GEN_STATE_COLUMNS = ["table_name", "row_count", "namenode", "last_call_id", "last_called_at", "gen_calls"]
GEN_STATE_SCHEMA = (
    "table_name string, row_count int, namenode string, last_call_id bigint, last_called_at timestamp, gen_calls bigint"
)


def start_gen_state(
    spark: SparkSession,
    calls: DataFrame,
    warehouses: DataFrame,
    state_table: str,
    rejected_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep ``state_table`` (one row per table name, as replayed from the ok
    gen calls) current from a call stream, and append rejected calls to
    ``rejected_table``. The per-table maximum and count live in Spark's state
    store; each micro-batch upserts the tables it changed."""
    if not table_exists(spark, state_table):
        replace_table(spark.createDataFrame([], GEN_STATE_SCHEMA), state_table)
    classified = classify_calls(calls, warehouses, dedupe=False)
    state = (
        classified.where((F.col("service") == "gen") & (F.col("status") == "ok"))
        .dropDuplicates(["call_id"])
        .groupBy("table_name")
        .agg(F.max(F.struct("called_at", "call_id", "n", "namenode")).alias("_w"), F.count(F.lit(1)).alias("gen_calls"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "table_name",
            F.col("_w.n").alias("row_count"),
            F.col("_w.namenode").alias("namenode"),
            F.col("_w.call_id").alias("last_call_id"),
            F.col("_w.called_at").alias("last_called_at"),
            "gen_calls",
        )
        upsert(updates, state_table, ["table_name"])

    q_state = _start(
        state.writeStream.outputMode("update").foreachBatch(apply), f"{checkpoint}/state", available_now
    )
    rejected = classified.where(F.col("status") != "ok").dropDuplicates(["call_id"])
    w = rejected.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{checkpoint}/rejected")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q_rejected = w.toTable(quoted(rejected_table))
    return [q_state, q_rejected]


ANSWER_COLUMNS = ["call_id", "table_name", "outcome", "row_count", "gen_call_id"]
ANSWER_SCHEMA = (
    "call_id bigint, table_name string, outcome string, row_count int, gen_call_id bigint, "
    "gen_called_at timestamp, called_at timestamp, call_period string"
)
GENS_SCHEMA = "table_name string, called_at timestamp, call_id bigint, n int, batch_id bigint"
GEN_BUCKETS_SCHEMA = "table_name string, _bucket bigint, _bmax struct<called_at: timestamp, call_id: bigint, n: int>"


def _answer_rows(df: DataFrame, gen: str) -> DataFrame:
    found = F.col(gen).isNotNull()
    return df.select(
        "call_id",
        "table_name",
        F.when(found, F.lit("found")).otherwise(F.lit("not_found")).alias("outcome"),
        F.col(f"{gen}.n").alias("row_count"),
        F.col(f"{gen}.call_id").alias("gen_call_id"),
        F.col(f"{gen}.called_at").alias("gen_called_at"),
        "called_at",
    )


# Answers are partitioned by the day of the call: a late gen call revises answers
# of the few days after it, so a batch rewrites a few partitions, however long the
# log is. A coarser period ("yyyy-MM") keeps fewer partitions but rewrites more.
ANSWER_PERIOD = "yyyy-MM-dd"


def answer_batch(
    batch: DataFrame,
    batch_id: int,
    gens_table: str,
    buckets_table: str,
    answers_table: str,
    bucket_seconds: int = 3600,
    period: str = ANSWER_PERIOD,
) -> None:
    """Fold one micro-batch of classified calls into the gen log and the answers.

    New ok gen calls are appended to ``gens_table`` (tagged with the batch id,
    skipping call ids already there), and ``buckets_table`` gathers the latest
    gen call per table and hour of each batch. New requests, and earlier answers on a table
    that a gen call of this batch precedes, are answered in one as-of join
    that reads only the gen calls of their own hours plus that summary, so a
    batch's work does not grow with the history. Answers are upserted by call
    id into ``answers_table``, partitioned by the call's ``period``."""
    spark = batch.sparkSession
    for t in (gens_table, buckets_table, answers_table):
        spark.catalog.refreshTable(quoted(t))
    ok = F.col("status") == "ok"
    gens_new = batch.where((F.col("service") == "gen") & ok).select("table_name", "called_at", "call_id", "n")
    gens_new = gens_new.dropDuplicates(["call_id"])
    known = spark.table(quoted(gens_table))
    batch_first = gens_new.agg(F.min("called_at")).first()[0]
    if batch_first is not None:
        # A copy of a known call has the same called_at, so only stored calls from
        # the batch's earliest one on are compared; gen calls are appended in
        # roughly time order, so row-group statistics skip the older ones.
        seen = known.where(F.col("called_at") >= F.lit(batch_first)).select("call_id")
        gens_new = gens_new.join(seen, "call_id", "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        gens_new.select(*known.columns).write.insertInto(quoted(gens_table))
    all_gens = spark.table(quoted(gens_table))
    this_batch = all_gens.where(F.col("batch_id") == batch_id).persist()
    order = ["called_at", "call_id"]
    # One value: the earliest gen call of this batch (none when it has no gen calls).
    earliest = this_batch.agg(F.min("called_at")).first()[0]

    requests = batch.where(F.col("service") == "request")
    ok_requests = requests.where(ok).select("call_id", "called_at", "table_name")
    probes = ok_requests
    if earliest is not None:
        # Append this batch's latest gen call per table and hour; a re-run batch
        # appends the same maxima again, which readers taking the maximum ignore.
        hours = spark.table(quoted(buckets_table))
        bucket_maxima(this_batch, "table_name", order, ["n"], bucket_seconds).select(*hours.columns).write.insertInto(
            quoted(buckets_table)
        )
        # Earlier answers that a gen call of this batch precedes may change; only
        # the answer partitions from the earliest new gen call on are read.
        first_new = this_batch.groupBy("table_name").agg(F.min(F.struct("called_at", "call_id")).alias("_first"))
        revisit = (
            spark.table(quoted(answers_table))
            .where(F.col("call_period") >= F.date_format(F.lit(earliest), period))
            .where(F.col("outcome") != "rejected")
            .join(first_new, "table_name")
            .where(F.struct("called_at", "call_id") > F.col("_first"))
            .select("call_id", "called_at", "table_name")
        )
        probes = probes.unionByName(revisit)
    # The probes feed several branches of the as-of join; compute them once.
    probes = probes.dropDuplicates(["call_id"]).persist()
    # Gen calls before the earliest probed bucket reach the join only through the summary.
    first_probe = probes.agg(F.min("called_at")).first()[0]
    events, hours = all_gens, spark.table(quoted(buckets_table))
    if first_probe is not None:
        width = bucket_seconds * 1_000_000
        first_bucket = F.floor(F.unix_micros(F.lit(first_probe)) / F.lit(width))
        events = all_gens.where(F.col("called_at") >= F.timestamp_micros(first_bucket * F.lit(width)))
        # Of all buckets before that one, only each table's latest gen call matters; as one
        # bucket, they are summed up before they are shuffled, however long the history is.
        past = first_bucket - 1
        hours = hours.withColumn("_bucket", F.when(F.col("_bucket") < past, past).otherwise(F.col("_bucket")))
    answered = _answer_rows(
        latest_before(
            probes, events, key="table_name", order=order, payload=["n"], out="_gen",
            bucket_seconds=bucket_seconds, event_buckets=hours,
        ),
        "_gen",
    )
    rejected = requests.where(~ok).select(
        "call_id",
        F.lit(None).cast("string").alias("table_name"),
        F.lit("rejected").alias("outcome"),
        F.lit(None).cast("int").alias("row_count"),
        F.lit(None).cast("bigint").alias("gen_call_id"),
        F.lit(None).cast("timestamp").alias("gen_called_at"),
        "called_at",
    )
    updates = answered.unionByName(rejected)
    updates = updates.dropDuplicates(["call_id"]).withColumn("call_period", F.date_format("called_at", period))
    try:
        upsert(updates, answers_table, ["call_id"], partition_by=["call_period"])
    finally:
        probes.unpersist()
        this_batch.unpersist()


def start_request_answers(
    spark: SparkSession,
    calls: DataFrame,
    warehouses: DataFrame,
    gens_table: str,
    buckets_table: str,
    answers_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``answers_table`` (one row per request call) current from a call stream.

    The calls are spread over all task slots by call id, as a micro-batch may
    come in a single large file."""
    if not table_exists(spark, gens_table):
        replace_table(spark.createDataFrame([], GENS_SCHEMA), gens_table)
    if not table_exists(spark, buckets_table):
        replace_table(spark.createDataFrame([], GEN_BUCKETS_SCHEMA), buckets_table)
    if not table_exists(spark, answers_table):
        upsert(spark.createDataFrame([], ANSWER_SCHEMA), answers_table, ["call_id"], partition_by=["call_period"])
    calls = calls.repartition(2 * spark.sparkContext.defaultParallelism, "call_id")
    classified = classify_calls(calls, warehouses, dedupe=False)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            answer_batch(batch, batch_id, gens_table, buckets_table, answers_table)
        finally:
            batch.unpersist()

    return _start(classified.writeStream.foreachBatch(apply), checkpoint, available_now)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
