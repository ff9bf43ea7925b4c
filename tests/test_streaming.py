"""Streaming jobs over small made-up landings: late and repeated rows,
restarts from checkpoints, and files that land twice."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablewright.functions.text import parse_lines
from tablewright.operators.catalog import Workspace
from tablewright.operators.service_log import answer_requests, classify_calls, replay_gens
from tablewright.plans.streams import run_gen_stream, run_request_stream, run_text_file_stream
from tablewright.streaming.calls import CALL_SCHEMA
from tablewright.streaming.text_files import file_lines

T0 = dt.datetime(2026, 3, 1)
H = dt.timedelta(hours=1)


def _call(i, called_h, logged_h, path, name=None, n=None, namenode=None):
    return (i, T0 + called_h * H, T0 + logged_h * H, path, None, namenode, name, n)


# A made-up call log in logging order: call 3 is logged two days late and
# call 2 is logged twice.
WAVES = [
    [_call(1, 0, 0, "/gen", "t", "4"), _call(2, 1, 1, "/request", "T"), _call(2, 1, 1, "/request", "T"),
     _call(5, 2, 2, "/gen", "bad name", "3")],
    [_call(4, 50, 50, "/request", "t"), _call(3, 0.5, 51, "/gen", "t", "7"), _call(6, 52, 52, "/gen", "u", "x")],
    [_call(7, 53, 53, "/gen", "t", "2", "file:///"), _call(8, 54, 54, "/request", "u"), _call(2, 1, 1, "/request", "T")],
]


def _land_calls(spark, landing, wave):
    spark.createDataFrame(wave, CALL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _warehouses(spark):
    return spark.createDataFrame([(1, "default", "file:///", "/w")], "location_id long, database string, namenode string, warehouse_dir string")


def _batch_answers(spark, rows):
    return classify_calls(spark.createDataFrame(rows, CALL_SCHEMA), _warehouses(spark))


def test_gen_stream_equals_batch_replay_across_restarts(spark):
    ws = Workspace.fresh(spark, "sg")
    landing = f"{ws.root}/landing"
    seen = []
    for wave in WAVES:
        _land_calls(spark, landing, wave)
        seen += wave
        got = sorted(tuple(r) for r in run_gen_stream(spark, ws, landing, _warehouses(spark)).collect())
        want = sorted(tuple(r) for r in replay_gens(_batch_answers(spark, seen)).collect())
        assert got == want
    assert [r[:2] for r in got] == [("t", 2)]
    assert got[0][5] == 3  # calls 1, 3 and 7; the invalid ones count nowhere


def test_request_stream_revises_answers_when_late_gens_arrive(spark):
    ws = Workspace.fresh(spark, "sr")
    landing = f"{ws.root}/landing"
    seen = []
    for i, wave in enumerate(WAVES):
        _land_calls(spark, landing, wave)
        seen += wave
        got = sorted(tuple(r) for r in run_request_stream(spark, ws, landing, _warehouses(spark)).collect())
        want = sorted(tuple(r) for r in answer_requests(_batch_answers(spark, seen)).collect())
        assert got == want
        if i == 0:
            assert got == [(2, "t", "found", 4, 1)]
    # Call 3 (called at 0.5 h, logged at 51 h) now decides the answer to call 2.
    assert dict((r[0], r[1:]) for r in got)[2] == ("t", "found", 7, 3)


def test_calls_count_however_late_they_are_logged(spark):
    """The second file holds calls logged years before those of the first, one of them twice."""
    ws = Workspace.fresh(spark, "sl")
    landing = f"{ws.root}/landing"
    years = 3 * 365 * 24
    waves = [
        [_call(1, years, years, "/gen", "t", "4"), _call(2, years + 1, years + 1, "/request", "t")],
        [_call(3, 0, 0, "/gen", "old", "6"), _call(3, 0, 0, "/gen", "old", "6"), _call(4, 1, 1, "/request", "old")],
        [_call(3, 0, 0, "/gen", "old", "6")],
    ]
    for wave in waves:
        _land_calls(spark, landing, wave)
        states = run_gen_stream(spark, ws, landing, _warehouses(spark))
        answers = run_request_stream(spark, ws, landing, _warehouses(spark))
    assert sorted((r.table_name, r.row_count, r.gen_calls) for r in states.collect()) == [("old", 6, 1), ("t", 4, 1)]
    assert sorted((r.call_id, r.row_count) for r in answers.collect()) == [(2, 4), (4, 6)]


def test_text_file_stream_processes_each_file_once(spark, tmp_path):
    ws = Workspace.fresh(spark, "st")
    landing = f"{ws.root}/landing"
    local_landing = landing.removeprefix("file:")
    files = {
        ("t1", "000000_0"): ["a\x011", "b\x01\\N", "", "c\r\x012\r"],
        ("t1", "000001_0"): ["\\N\x013"],
        ("t2", "000000_0"): ["x\x0112a", "y\x01+4\x01extra"],
        ("t2", "000001_0"): [],
    }

    def land(keys):
        for table, name in keys:
            os.makedirs(f"{local_landing}/{table}", exist_ok=True)
            with open(f"{local_landing}/{table}/{name}", "wb") as fh:
                fh.write("".join(line + "\n" for line in files[(table, name)]).encode("utf-8"))

    land([("t1", "000000_0"), ("t2", "000000_0")])
    first = run_text_file_stream(spark, ws, landing).count()
    land([("t1", "000001_0"), ("t2", "000001_0"), ("t1", "000000_0")])  # the first file lands again
    got = sorted(tuple(r) for r in run_text_file_stream(spark, ws, landing).collect())
    lines = [(t, f, i + 1, line) for (t, f), ls in files.items() for i, line in enumerate(ls)]
    expected = parse_lines(
        spark.createDataFrame(lines, "table_name string, file_name string, line_no long, line string"),
        keep=("table_name", "file_name", "line_no"),
    )
    assert first == 6
    assert got == sorted(tuple(r) for r in expected.collect())
    assert ("t1", "000000_0", 4, "c\r", 2) not in got and ("t1", "000000_0", 4, "c\r", None) in got


def test_file_lines_splits_only_at_line_feeds(spark):
    df = spark.createDataFrame(
        [("a\r\nb\n\n", "file:/x/t/f1", "f1"), ("", "file:/x/t/f2", "f2"), ("no end", "file:/x/u/f3", "f3")],
        "value string, p string, n string",
    ).select("value", F.struct(F.col("p").alias("file_path"), F.col("n").alias("file_name")).alias("_metadata"))
    got = sorted(tuple(r) for r in file_lines(df).collect())
    assert got == [("t", "f1", 1, "a\r"), ("t", "f1", 2, "b"), ("t", "f1", 3, ""), ("u", "f3", 1, "no end")]


def test_request_stream_recovers_from_a_failed_batch(spark, monkeypatch):
    """A micro-batch that fails after appending its gen calls, but before
    writing its answers, is re-run on restart and gives the same tables."""
    import tablewright.streaming.calls as stream_calls

    ws = Workspace.fresh(spark, "sf")
    landing = f"{ws.root}/landing"
    for wave in WAVES:
        _land_calls(spark, landing, wave)
    real_upsert = stream_calls.upsert
    failures = []

    def failing_upsert(updates, table, keys, partition_by=None):
        in_batch = table.endswith("request_answers") and updates.limit(1).count() > 0
        if in_batch and not failures:
            failures.append(table)
            raise RuntimeError("made-up failure for the test")
        return real_upsert(updates, table, keys, partition_by)

    monkeypatch.setattr(stream_calls, "upsert", failing_upsert)
    try:
        run_request_stream(spark, ws, landing, _warehouses(spark))
        raised = False
    except Exception:
        raised = True
    assert raised and failures
    # The failed batch had already appended its gen calls (written through the stream's session).
    gens = f"{ws.database('default')}.request_gens"
    spark.catalog.refreshTable(gens)
    assert spark.table(gens).count() > 0
    monkeypatch.setattr(stream_calls, "upsert", real_upsert)
    got = sorted(tuple(r) for r in run_request_stream(spark, ws, landing, _warehouses(spark)).collect())
    want = sorted(tuple(r) for r in answer_requests(_batch_answers(spark, [c for w in WAVES for c in w])).collect())
    assert got == want


def test_calls_of_one_file_are_spread_over_many_tasks(spark, monkeypatch):
    """A made-up log of 400 requests in one file is answered in more than one task, each call once."""
    import tablewright.streaming.calls as stream_calls

    ws = Workspace.fresh(spark, "spread")
    landing, filled, answer = f"{ws.root}/landing", [], stream_calls.answer_batch

    def watched(batch, *args):
        tasks = batch.groupBy(F.spark_partition_id()).count().collect()
        filled.append(len(tasks))
        return answer(batch, *args)

    monkeypatch.setattr(stream_calls, "answer_batch", watched)
    _land_calls(spark, landing, [_call(0, 0, 0, "/gen", "t", "4")] + [_call(i, 1, 1, "/request", "t") for i in range(1, 401)])
    got = {tuple(r) for r in run_request_stream(spark, ws, landing, _warehouses(spark)).collect()}
    assert got == {(i, "t", "found", 4, 0) for i in range(1, 401)}
    assert len(filled) == 1 and filled[0] > 1
