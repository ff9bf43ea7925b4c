"""Upserts keep every partition whole, whatever stops in between."""

import os
from urllib.parse import unquote, urlparse

import pytest

from tablewright.operators.catalog import Workspace
from tablewright.operators.fanout import table_location
from tablewright.operators.upsert import upsert

SCHEMA = "k long, v string, p string"
# Made-up partition values that need care in SQL and in folder names.
PLACES = ["x", "it's", "a/b=c %41", "back\\slash", "é ü", None]


@pytest.fixture
def table(spark):
    table = f"{Workspace.fresh(spark, 'ups').ensure('default')}.u"
    upsert(spark.createDataFrame([(i, "old", p) for i, p in enumerate(PLACES)], SCHEMA), table, ["k"], ["p"])
    return table


def rows_of(spark, table):
    spark.catalog.refreshTable(table)
    return {r.k: (r.v, r.p) for r in spark.table(table).collect()}


def test_partitions_with_odd_values_are_replaced_and_added(spark, table):
    upsert(spark.createDataFrame([(1, "new", PLACES[1]), (2, "new", PLACES[2]), (10, "new", "x"), (11, "new", "brand new")], SCHEMA), table, ["k"], ["p"])
    upsert(spark.createDataFrame([(3, "new", PLACES[3]), (4, "new", PLACES[4]), (12, "new", "brand new")], SCHEMA), table, ["k"], ["p"])
    expected = {i: ("new" if 0 < i < 5 else "old", p) for i, p in enumerate(PLACES)}
    assert rows_of(spark, table) == expected | {10: ("new", "x"), 11: ("new", "brand new"), 12: ("new", "brand new")}
    assert spark.table(table).where("p = 'brand new'").count() == 2


def test_only_changed_partitions_are_read(spark, table):
    """The file of another partition is damaged for this test."""
    path = unquote(urlparse(spark.table(table).where("p = 'x'").inputFiles()[0]).path)
    with open(path, "wb") as file:
        file.write(b"damaged")
    upsert(spark.createDataFrame([(1, "new", "it's"), (5, "new", None), (9, "new", None)], SCHEMA), table, ["k"], ["p"])
    upsert(spark.createDataFrame([], SCHEMA), table, ["k"], ["p"])
    spark.catalog.refreshTable(table)
    assert {tuple(r) for r in spark.table(table).where("p = 'it''s' or p is null").collect()} == {(1, "new", "it's"), (5, "new", None), (9, "new", None)}


@pytest.mark.parametrize("after", range(6))
def test_a_stop_between_any_two_steps_loses_no_row(spark, table, monkeypatch, after):
    """The process ends at the n-th catalog statement; the upsert is then run again, as a stream does."""

    class Stopped(BaseException):
        pass

    updates = spark.createDataFrame([(0, "new", "x"), (1, "new", "it's"), (9, "new", "y")], SCHEMA)
    sql, statements = type(spark).sql, []

    def run(self, text, *args, **kwargs):
        if text.startswith(("ALTER", "CREATE", "DROP")):
            if len(statements) == after:
                raise Stopped
            statements.append(text)
        return sql(self, text, *args, **kwargs)

    before = rows_of(spark, table)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", run)
        with pytest.raises(Stopped):
            upsert(updates, table, ["k"], ["p"])
    left = rows_of(spark, table)
    assert set(left) >= set(before) and all(v == before[k] or v[0] == "new" for k, v in left.items() if k in before)
    upsert(updates, table, ["k"], ["p"])
    assert rows_of(spark, table) == before | {0: ("new", "x"), 1: ("new", "it's"), 9: ("new", "y")}


def test_a_partition_without_a_value_keeps_its_other_rows(spark, table):
    for key in (20, 21):
        upsert(spark.createDataFrame([(key, "new", None)], SCHEMA), table, ["k"], ["p"])
    assert {k: v for k, v in rows_of(spark, table).items() if v[1] is None} == {5: ("old", None), 20: ("new", None), 21: ("new", None)}


def test_old_versions_of_partitions_are_removed(spark, table):
    for i in range(4):
        upsert(spark.createDataFrame([(0, f"v{i}", "x")], SCHEMA), table, ["k"], ["p"])
    folder = table_location(spark, table).removeprefix("file:")
    files = [f for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet") and root.endswith("p=x")]
    assert len(files) == 1
