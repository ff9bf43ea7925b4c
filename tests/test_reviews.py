"""Jobs that list what someone should look at: drifted copies, misdirected
requests and split records. The rows are made up for these tests."""

import datetime as dt
import random

import pytest

from tablewright.functions import text
from tablewright.operators.asof import latest_before, latest_known_before
from tablewright.operators.profiles import differing_records
from tablewright.operators.service_log import misdirected_requests
from tablewright.plans import catalog, service_calls, text_tables
from tests.oracle import assert_matches

JOBS = [
    (catalog.compare_table_copies, catalog.DIFFERING_RECORDS_SQL),
    (service_calls.find_misdirected_requests, service_calls.MISDIRECTED_REQUESTS_SQL),
    (service_calls.find_stale_request_answers, service_calls.STALE_ANSWERS_SQL),
    (text_tables.recover_split_records, text_tables.SPLIT_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_matches(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_copies_differ_by_number_of_rows_with_nulls_equal(spark):
    rows = [("a", "t", None, 1), ("b", "t", None, 1), ("a", "t", "x", None), ("a", "t", "x", None), ("b", "t", "x", None), ("b", "t", "X", 2), ("a", "only", "x", 1)]
    got = differing_records(spark.createDataFrame(rows, "database string, table_name string, name string, value int"))
    assert {tuple(r) for r in got.collect()} == {("t", "x", None, "a", 2), ("t", "x", None, "b", 1), ("t", "X", 2, "a", 0), ("t", "X", 2, "b", 1)}


def test_request_is_misdirected_after_a_gen_call_elsewhere(spark):
    at = lambda minute: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
    calls = [(1, at(0), "gen", "t", "hdfs://one"), (2, at(1), "request", "t", None), (3, at(3000), "gen", "u", "hdfs://two"),
             (4, at(3000), "request", "t", None), (5, at(3001), "request", "u", None), (6, at(3001), "request", "none", None)]
    calls = spark.createDataFrame(calls, "call_id long, called_at timestamp, service string, table_name string, namenode string").selectExpr("*", "'ok' as status")
    assert [tuple(r) for r in misdirected_requests(calls).collect()] == [(4, "t", "hdfs://one", "hdfs://two")]


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_split_records_are_joined_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(text, "LINES_PER_BLOCK", block)
    lines = ["a\u00011", "b\r", "", "c\u00012", "d\u00013", "e", "f\u0001x", "left over"]
    lines = spark.createDataFrame([("t", "f", 2 * i, line) for i, line in enumerate(lines)], "table_name string, file_name string, line_no int, line string")
    assert sorted(tuple(r) for r in text.split_records(lines).collect()) == [("t", "f", 2, 6, "b\r\n\nc", 2), ("t", "f", 10, 12, "e\nf", None)]


def test_one_busy_hour_of_one_key_is_spread_over_tasks(spark):
    at = "timestamp'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    events = spark.range(0, 3600, 2).selectExpr("id as call_id", "'hot' as key", f"{at} as called_at")
    probes = spark.range(1, 3600, 2).selectExpr("id as call_id", "'hot' as key", f"{at} as called_at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = latest_before(probes, events, "key", ["called_at", "call_id"], []).selectExpr("call_id - latest.call_id as step", "spark_partition_id() as task").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(found) == 1800 and {r.step for r in found} == {1} and len({r.task for r in found}) > 4


@pytest.mark.parametrize("spread", [1, 40, 10**9])
def test_latest_known_event_matches_all_pairs(spark, spread):
    """Made-up calls of two keys in a burst, known in quite another order; many share a time."""
    draw = random.Random(spread)
    at = lambda micros: dt.datetime(2026, 1, 1) + dt.timedelta(microseconds=micros)
    rows = [(i, draw.choice("ab"), at(draw.randrange(300) * 10**6), at(draw.randrange(-spread, spread))) for i in range(600)]
    table = spark.createDataFrame(rows, "call_id long, key string, called_at timestamp, logged_at timestamp")
    probes, events = table.where("call_id % 3 = 0"), table.where("call_id % 3 > 0")
    found = latest_known_before(probes, events, "key", ["called_at", "call_id"], [], "logged_at").collect()
    assert len(found) == 200
    for r in found:
        before = [(c, i) for i, k, c, known in rows if i % 3 and k == r.key and (c, i) < (r.called_at, r.call_id) and known <= r.logged_at]
        assert r.latest == (max(before) if before else None)
    none = latest_known_before(probes, events.limit(0), "key", ["called_at", "call_id"], [], "logged_at")
    assert {r.latest for r in none.collect()} == {None}
