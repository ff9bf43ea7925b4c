"""Service call rules, replay, request answers, usage, and the as-of join."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions import calls as rules
from tablewright.operators import asof
from tablewright.operators.asof import bucket_maxima, latest_before, latest_known_before
from tablewright.operators.service_log import answer_requests, classify_calls, replay_gens, table_usage
from tablewright.plans import catalog as catalog_plans
from tablewright.plans import service_calls as call_plans
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "path,service",
    [
        ("/gen", "gen"), ("/gen/", "gen"), ("/gen;jsessionid=1F3A", "gen"), ("/gen/;x", "gen"),
        ("/GEN", None), ("/gen//", None), ("/", None), ("/favicon.ico", None),
        ("/request", "request"), ("/request/", "request"), ("", None),
    ],
)
def test_service_of_path(spark, path, service):
    assert spark.createDataFrame([(path,)], "p string").select(rules.service_of(F.col("p"))).first()[0] == service


@pytest.mark.parametrize(
    "n,ok,value",
    [
        (None, True, 5), ("", True, 5), ("  ", False, None), ("+8", True, 8), ("010", True, 10),
        ("1e3", False, None), ("5.0", False, None), ("0x10", False, None), ("-1", True, None),
        ("-0", True, 0), ("2147483647", True, 2147483647), ("2147483648", True, None),
        ("99999999999", True, None), ("000000000000000000012", True, 12), ("٣", False, None),
        ("\t7\n", True, 7), ("12 ", True, 12), ("abc", False, None),
    ],
)
def test_n_rules(spark, n, ok, value):
    row = spark.createDataFrame([(n,)], "n string").select(rules.n_ok(F.col("n")), rules.n_value(F.col("n"))).first()
    assert (row[0], row[1]) == (ok, value)


@pytest.mark.parametrize(
    "name,ok",
    [(None, True), ("", True), ("MyTable", True), ("_t1", True), (" mytable", False), ("mytable\n", False),
     ("my table", False), ("`mytable`", False), ("mytable WHERE value = 1", False), ("données", False), ("1t", False)],
)
def test_name_rules(spark, name, ok):
    assert spark.createDataFrame([(name,)], "n string").select(rules.name_ok(F.col("n"))).first()[0] == ok


def _brute_latest(probes, events):
    out = {}
    for pid, key, t in probes:
        best = None
        for eid, ekey, et, n in events:
            if ekey == key and (et, eid) < (t, pid) and (best is None or (et, eid) > best[:2]):
                best = (et, eid, n)
        out[pid] = best
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 50), st.booleans()), max_size=40))
def test_latest_before_matches_brute_force(spark, rows):
    base = dt.datetime(2026, 1, 1)
    probes, events = [], []
    for i, (key, minute, is_event) in enumerate(rows):
        t = base + dt.timedelta(minutes=minute)
        if is_event:
            events.append((i, key, t, i * 10))
        else:
            probes.append((i, key, t))
    p = spark.createDataFrame(probes, "call_id long, table_name string, called_at timestamp")
    e = spark.createDataFrame(events, "call_id long, table_name string, called_at timestamp, n int")
    # Ten-minute buckets so that carries across buckets are exercised.
    got = {
        r.call_id: (None if r.latest is None else (r.latest.called_at, r.latest.call_id, r.latest.n))
        for r in latest_before(p, e, "table_name", ["called_at", "call_id"], ["n"], bucket_seconds=600).collect()
    }
    assert got == _brute_latest(probes, events)


def test_latest_before_hot_key_across_many_buckets(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = [(i, "hot" if rnd.random() < 0.8 else "cold", base + dt.timedelta(minutes=rnd.randrange(5000)), rnd.random() < 0.3) for i in range(600)]
    probes = [(i, k, t) for i, k, t, ev in rows if not ev]
    events = [(i, k, t, i) for i, k, t, ev in rows if ev]
    p = spark.createDataFrame(probes, "call_id long, table_name string, called_at timestamp")
    e = spark.createDataFrame(events, "call_id long, table_name string, called_at timestamp, n int")
    got = {
        r.call_id: (None if r.latest is None else (r.latest.called_at, r.latest.call_id, r.latest.n))
        for r in latest_before(p, e, "table_name", ["called_at", "call_id"], ["n"], bucket_seconds=3600).collect()
    }
    assert got == _brute_latest(probes, events)


def test_repeated_log_rows_count_once(spark):
    t = dt.datetime(2026, 1, 1)
    calls = spark.createDataFrame(
        [(1, t, t, "/gen", None, None, "T1", "3"), (1, t, t, "/gen", None, None, "T1", "3"),
         (2, t + dt.timedelta(hours=1), t, "/gen", None, None, "t1", "4")],
        "call_id long, called_at timestamp, logged_at timestamp, path string, master string, namenode string, name string, n string",
    )
    wh = spark.createDataFrame([(1, "default", "file:///", "/w")], "location_id long, database string, namenode string, warehouse_dir string")
    out = replay_gens(classify_calls(calls, wh)).collect()
    assert [(r.table_name, r.row_count, r.gen_calls, r.last_call_id) for r in out] == [("t1", 4, 2, 2)]


def test_late_logged_gen_decides_request(spark):
    t = dt.datetime(2026, 1, 1)
    h = dt.timedelta(hours=1)
    schema = "call_id long, called_at timestamp, logged_at timestamp, path string, master string, namenode string, name string, n string"
    calls = spark.createDataFrame(
        [(10, t + 2 * h, t + 2 * h, "/request", None, None, None, None),
         (11, t + h, t + 50 * h, "/gen", None, None, "mytable", "9"),   # called before, logged after
         (12, t + 3 * h, t + 3 * h, "/gen", None, None, None, None),
         (13, t, t, "/request", None, None, "nope", None),
         (14, t, t, "/request", None, None, "bad name", None)],
        schema,
    )
    wh = spark.createDataFrame([(1, "default", "file:///", "/w")], "location_id long, database string, namenode string, warehouse_dir string")
    classified = classify_calls(calls, wh)
    answers = {r.call_id: (r.table_name, r.outcome, r.row_count, r.gen_call_id) for r in answer_requests(classified).collect()}
    assert answers == {10: ("mytable", "found", 9, 11), 13: ("nope", "not_found", None, None), 14: (None, "rejected", None, None)}
    usage = {r.table_name: tuple(r)[1:] for r in table_usage(classified, answer_requests(classified)).collect()}
    assert usage == {"mytable": (2, 1, 1, 9 + 5 + 9), "nope": (0, 1, 0, 0)}


@pytest.mark.parametrize(
    "job,sql",
    [
        (call_plans.validate_service_calls, call_plans.CALL_CLASSIFICATION_SQL),
        (call_plans.replay_gen_calls, call_plans.FINAL_GEN_TABLES_SQL),
        (call_plans.replay_request_calls, call_plans.REQUEST_ANSWERS_SQL),
        (call_plans.table_usage_report, call_plans.TABLE_USAGE_SQL),
        (catalog_plans.reconcile_catalog, catalog_plans.CATALOG_RECONCILIATION_SQL),
    ],
)
def test_call_log_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_concurrent_gens_last_call_wins_per_table_and_slot(spark):
    t = dt.datetime(2026, 1, 1)
    m = dt.timedelta(minutes=1)
    schema = "call_id long, called_at timestamp, logged_at timestamp, path string, master string, namenode string, name string, n string"
    calls = spark.createDataFrame(
        [(1, t + m, t, "/gen", None, None, "a", "3"), (2, t + 2 * m, t, "/gen", None, None, "A", "8"),
         (3, t + 2 * m, t, "/gen", None, None, "b", "1"), (4, t + 90 * m, t, "/gen", None, None, "a", "4"),
         (5, t + 3 * m, t, "/request", None, None, "a", None)],
        schema,
    )
    wh = spark.createDataFrame([(1, "default", "file:///", "/w")], "location_id long, database string, namenode string, warehouse_dir string")
    from tablewright.operators.service_log import concurrent_gens

    got = {r.call_id: (r.table_name, r.calls_in_slot, r.calls_on_table, r.outcome, r.rows_read_back)
           for r in concurrent_gens(classify_calls(calls, wh), 3600).collect()}
    assert got == {1: ("a", 3, 2, "replaced", 8), 2: ("a", 3, 2, "kept", 8), 3: ("b", 3, 1, "kept", 1)}


def test_latest_before_with_bucket_summary_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = [(i, rnd.choice(["hot", "hot", "hot", "cold", "rare"]), base + dt.timedelta(minutes=rnd.randrange(3000)), rnd.random() < 0.4) for i in range(400)]
    probes = [(i, k, t) for i, k, t, ev in rows if not ev]
    events = [(i, k, t, i) for i, k, t, ev in rows if ev]
    p = spark.createDataFrame(probes, "call_id long, table_name string, called_at timestamp")
    e = spark.createDataFrame(events, "call_id long, table_name string, called_at timestamp, n int")
    order = ["called_at", "call_id"]
    # The summary is built in two appended parts, as a stream would keep it.
    cut = base + dt.timedelta(minutes=1500)
    first, second = e.where(F.col("called_at") < cut), e.where(F.col("called_at") >= cut)
    summary = bucket_maxima(first, "table_name", order, ["n"], 1800).unionByName(bucket_maxima(second, "table_name", order, ["n"], 1800))
    got = {
        r.call_id: (None if r.latest is None else (r.latest.called_at, r.latest.call_id, r.latest.n))
        for r in latest_before(p, e, "table_name", order, ["n"], bucket_seconds=1800, event_buckets=summary).collect()
    }
    assert got == _brute_latest(probes, events)


def test_as_of_join_shuffles_the_rows_per_bucket_once(spark):
    columns = ["id as call_id", "'a' as key", "timestamp_seconds(id * 50) as called_at"]
    probes, events = spark.range(1, 99, 2).selectExpr(columns), spark.range(0, 99, 2).selectExpr(columns)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = latest_before(probes, events, "key", ["called_at", "call_id"], [])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan and "Join" not in plan


def test_only_probes_known_after_a_later_event_need_a_search(spark, monkeypatch):
    """Made-up calls, each known a second after its time; event 10 is known very late, and so is probe 21."""
    searched = []
    search = asof._search_both_orders
    monkeypatch.setattr(asof, "_search_both_orders", lambda probes, *rest: searched.extend(r.call_id for r in probes.collect()) or search(probes, *rest))
    known = "timestamp_seconds(id + 1 + case id when 10 then 1000 when 21 then 5 else 0 end) as logged_at"
    rows = spark.range(40).selectExpr("id as call_id", "'a' as key", "timestamp_seconds(id) as called_at", known)
    found = latest_known_before(rows.where("id % 2 = 1"), rows.where("id % 2 = 0"), "key", ["called_at", "call_id"], [], "logged_at")
    assert {r.call_id: r.latest.call_id for r in found.collect()} == {i: 8 if i == 11 else i - 1 for i in range(1, 40, 2)}
    assert searched == [21]


def test_missing_keys_and_times_in_the_search_for_known_events(spark):
    day = lambda d: None if d is None else dt.datetime(2026, 1, d)
    rows = lambda *r: spark.createDataFrame([(i, k, day(c), day(known)) for i, k, c, known in r], "call_id long, key string, called_at timestamp, logged_at timestamp")
    events = rows((1, "a", 1, 1), (2, "a", 2, None), (3, None, 1, 1), (4, "a", 3, 9), (5, "b", None, 1))
    probes = rows((11, "a", 5, 5), (12, "a", 5, None), (13, None, 5, 5), (14, "b", 5, 5), (15, "b", None, 5), (16, "c", 5, 5))
    found = latest_known_before(probes, events, "key", ["called_at", "call_id"], [], "logged_at").collect()
    # An event without a known time is never known; a probe without one knows all others.
    assert {r.call_id: r.latest and r.latest.call_id for r in found} == {11: 1, 12: 4, 13: None, 14: 5, 15: 5, 16: None}
