"""Table life cycle: generate, store, replace, drop, scan, query, locations."""

import json
import threading

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.operators import catalog as cat
from tablewright.operators.export import export_json
from tablewright.operators.fanout import count_tables, keyed_counts, write_tables
from tablewright.operators.services import generate_table, request_document, request_table
from tablewright.operators.upsert import upsert
from tablewright.sources.generate import generate_sequence


@pytest.fixture
def ws(spark):
    return cat.Workspace.fresh(spark, "t")


def test_generate_default_table(spark):
    assert sorted(generate_sequence(spark).collect()) == [(f"data_{i}", i) for i in range(5)]


def test_generate_sum_property(spark):
    for n in (0, 1, 12, 1000):
        row = generate_sequence(spark, n).agg(F.count("*"), F.sum("value")).first()
        assert (row[0], row[1] or 0) == (n, n * (n - 1) // 2)


@pytest.mark.parametrize("n", [-1, 2**31, 2.0, "5", True])
def test_generate_rejects_bad_n(spark, n):
    with pytest.raises(ValueError):
        generate_sequence(spark, n)


def test_gen_service_replaces_and_reads_back(spark, ws):
    table = f"{ws.ensure('default')}.mytable"
    generate_table(spark, table, 5)
    out = generate_table(spark, table, 3).collect()
    assert sorted(json.loads(r.json)["value"] for r in out) == [0, 1, 2]


def test_gen_bad_n_leaves_table(spark, ws):
    table = f"{ws.ensure('default')}.mytable"
    generate_table(spark, table, 5)
    with pytest.raises(ValueError):
        generate_table(spark, table, -1)
    assert cat.scan_table(spark, table).count() == 5


def test_request_document_orders_and_empty(spark, ws):
    db = ws.ensure("default")
    generate_table(spark, f"{db}.t12", 12)
    doc = json.loads(request_document(spark, f"{db}.t12").first().json)
    assert [d["name"] for d in doc][:3] == ["data_0", "data_1", "data_2"] and doc[10]["name"] == "data_10"
    generate_table(spark, f"{db}.empty", 0)
    assert request_document(spark, f"{db}.empty").first().json == "[]"


def test_request_of_table_written_by_plain_spark(spark, ws):
    db = ws.ensure("default")
    spark.createDataFrame([('a"b', 1), ("é", 2)], "x string, y int").write.saveAsTable(f"{db}.plain")
    assert sorted(json.loads(r.json)["name"] for r in request_table(spark, f"{db}.plain").collect()) == ['a"b', "é"]


def test_names_are_never_sql(spark, ws):
    db = ws.ensure("default")
    generate_table(spark, f"{db}.mytable", 5)
    for bad in ("mytable WHERE value = 1", "`mytable`", "a.b.c", "my table", ""):
        with pytest.raises(ValueError):
            cat.scan_table(spark, bad)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        cat.scan_table(spark, f"{db}.missing").collect()


def test_query_parameters_are_bound(spark, ws):
    db = ws.ensure("default")
    generate_table(spark, f"{db}.mytable", 40)
    sql = "SELECT name, value FROM IDENTIFIER(:t) WHERE value >= :k"
    assert cat.query_tables(spark, sql, {"t": f"{db}.mytable", "k": 25}).count() == 15
    with pytest.raises(Exception):
        cat.query_tables(spark, sql, {"t": f"{db}.mytable WHERE value = 1", "k": 0}).collect()


def test_create_table_as_refuses_existing(spark, ws):
    table = f"{ws.ensure('default')}.c"
    cat.create_table_as(spark.range(3), table)
    with pytest.raises(AnalysisException):
        cat.create_table_as(spark.range(7), table)
    assert cat.scan_table(spark, table).count() == 3


def test_replace_keeps_old_table_when_write_fails(spark, ws):
    table = f"{ws.ensure('default')}.r"
    cat.replace_table(generate_sequence(spark, 5), table)
    failing = generate_sequence(spark, 10).select("name", F.coalesce(F.lit(None).cast("int"), F.raise_error(F.lit("boom"))).alias("value"))
    with pytest.raises(Exception, match="boom"):
        cat.replace_table(failing, table)
    assert sorted(cat.scan_table(spark, table).collect()) == sorted(generate_sequence(spark, 5).collect())
    assert [t.name for t in spark.catalog.listTables(ws.database("default")) if not t.isTemporary] == ["r"]


def test_failed_first_write_leaves_no_table_and_can_be_retried(spark, ws):
    table = f"{ws.ensure('default')}.fresh"
    failing = generate_sequence(spark, 10).select("name", F.coalesce(F.lit(None).cast("int"), F.raise_error(F.lit("boom"))).alias("value"))
    with pytest.raises(Exception, match="boom"):
        cat.replace_table(failing, table)
    assert not cat.table_exists(spark, table)
    assert cat.replace_table(generate_sequence(spark, 4), table).count() == 4


def test_replace_from_itself_and_schema_change(spark, ws):
    table = f"{ws.ensure('default')}.r"
    cat.replace_table(generate_sequence(spark, 10), table)
    cat.replace_table(cat.scan_table(spark, table).where("value < 2"), table)
    assert sorted(cat.scan_table(spark, table).collect()) == [("data_0", 0), ("data_1", 1)]
    cat.replace_table(spark.createDataFrame([(1.5,)], "x double"), table)
    assert cat.scan_table(spark, table).columns == ["x"]


def test_drop_missing_and_views_never_shield(spark, ws):
    db = ws.ensure("default")
    cat.drop_table(spark, f"{db}.no_such_table")
    cat.create_table_as(spark.range(2), f"{db}.kept")
    cat.create_table_as(spark.range(2), f"{db}.gone")
    cat.register_view(spark.range(9), "gone")
    cat.drop_table(spark, f"{db}.gone")
    cat.drop_table(spark, f"{db}.gone")
    assert sorted(r.table_name for r in cat.list_tables(spark, db).collect()) == ["kept"]
    assert spark.table("gone").count() == 9
    spark.catalog.dropTempView("gone")


def test_same_name_in_two_locations(spark, ws):
    a = cat.store_table_at(ws, generate_sequence(spark, 3), "t", "left", ws.location("hdfs://nn-a:8020", "/w"))
    b = cat.store_table_at(ws, generate_sequence(spark, 7), "t", "right", ws.location("file:///", "/w"))
    assert (a.count(), b.count()) == (3, 7)
    assert ws.location("hdfs://nn-a:8020", "/w") != ws.location("file:///", "/w")
    with pytest.raises(ValueError):
        ws.create_database("left", ws.location("file:///", "/other"))


def test_concurrent_gens_do_not_mix(spark, ws):
    db = ws.ensure("default")
    results = {}

    def gen(name, n):
        results[name] = generate_table(spark, f"{db}.{name}", n).count()

    threads = [threading.Thread(target=gen, args=(name, n)) for name, n in (("a", 3), ("b", 7))]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert results == {"a": 3, "b": 7}


def test_writers_of_one_table_and_its_readers(spark, ws):
    """Several writers replace one table while it is looked up: it never
    lacks, ends as one writer's rows, and no other table is left."""
    table = f"{ws.ensure('default')}.busy"
    errors, missing, done = [], [], threading.Event()

    def write(n):
        try:
            for _ in range(3):
                cat.replace_table(generate_sequence(spark, n), table)
        except Exception as error:
            errors.append(error)

    def look():
        while not done.is_set():
            if not cat.table_exists(spark, table):
                missing.append(table)

    cat.replace_table(generate_sequence(spark, 2), table)
    reader = threading.Thread(target=look)
    writers = [threading.Thread(target=write, args=(n,)) for n in (3, 5, 7, 9)]
    for t in [reader, *writers]:
        t.start()
    for t in writers:
        t.join()
    done.set()
    reader.join()
    assert not errors and not missing
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() in (3, 5, 7, 9)
    assert [r.table_name for r in cat.list_tables(spark, ws.database("default")).collect()] == ["busy"]


def test_export_json_round_trip_and_rerun(spark, ws):
    # Made-up awkward names: quotes, backslash, newline, CR, tab, long text, non-Latin scripts.
    rows = [('q"', 1), ("b\\s", None), ("n\nl\r\t", 3), ("x" * 20000, 4), ("日本語 é", -2147483648), (None, 2147483647), ("dup", 1), ("dup", 1)]
    df = spark.createDataFrame(rows, "name string, value int")
    table = f"{ws.ensure('default')}.export"
    back = export_json(df, table)
    assert sorted(back.collect(), key=str) == sorted(rows, key=str)
    back = export_json(df.limit(2), table)
    assert back.count() == 2


def test_write_tables_and_counts(spark, ws):
    db = ws.ensure("default")
    rows = [("d1", "t1", "a", 1)] * 50 + [("d1", "t2", None, None), ("d2", "t1", "b", 2)]
    df = spark.createDataFrame(rows, "database string, table_name string, name string, value int")
    written = write_tables(df, ["database", "table_name"], lambda k: f"{ws.ensure(k[0])}.{k[1]}", ["name", "value"])
    counts = {(r.database, r.table_name): r.rows for r in keyed_counts(spark, written, ["database", "table_name"]).collect()}
    assert counts == {("d1", "t1"): 50, ("d1", "t2"): 1, ("d2", "t1"): 1}
    assert spark.table(f"{ws.database('d1')}.t2").collect() == [(None, None)]
    # Nothing is left behind but the tables.
    assert sorted(t.name for t in spark.catalog.listTables(db) if not t.isTemporary) == []


def test_write_tables_rejects_names_that_are_not_identifiers(spark, ws):
    db = ws.ensure("default")
    df = spark.createDataFrame([("d1", "bad name", "a", 1)], "database string, table_name string, name string, value int")
    with pytest.raises(ValueError):
        write_tables(df, ["database", "table_name"], lambda k: f"{db}.{k[1]}", ["name", "value"])


def test_count_tables_lists_empty_tables(spark, ws):
    db = ws.ensure("default")
    cat.replace_table(spark.createDataFrame([], "name string, value int"), f"{db}.e")
    cat.replace_table(generate_sequence(spark, 4), f"{db}.f")
    got = {r.table: r.rows for r in count_tables(spark, [f"{db}.e", f"{db}.f"]).collect()}
    assert got == {f"{db}.e": 0, f"{db}.f": 4}


@pytest.mark.parametrize("partitioned", [False, True])
def test_upsert_inserts_and_replaces_by_key(spark, ws, partitioned):
    table = f"{ws.ensure('default')}.u"
    part = ["p"] if partitioned else None
    schema = "k long, v string, p string"
    upsert(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema), table, ["k"], part)
    upsert(spark.createDataFrame([(1, "A", "x"), (3, "c", "z")], schema), table, ["k"], part)
    assert sorted(tuple(r) for r in spark.table(table).select("k", "v", "p").collect()) == [(1, "A", "x"), (2, "b", "y"), (3, "c", "z")]


_names = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
_values = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
_bags = st.lists(st.tuples(_names, _values), max_size=12)


@settings(max_examples=6, deadline=None)
@given(_bags, _bags)
def test_store_then_read_keeps_the_bag_and_the_last_replace_wins(spark, first, second):
    ws = cat.Workspace.fresh(spark, "prop")
    table = f"{ws.ensure('default')}.bag"
    schema = "name string, value int"
    cat.replace_table(spark.createDataFrame(first, schema), table)
    assert sorted(cat.scan_table(spark, table).collect(), key=repr) == sorted(first, key=repr)
    cat.replace_table(spark.createDataFrame(second, schema), table)
    assert sorted(cat.scan_table(spark, table).collect(), key=repr) == sorted(second, key=repr)
