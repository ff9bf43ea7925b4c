"""Temporary views never stand in for tables, and null checks hold for any read."""

import pytest
from tablewright.operators import catalog
from tablewright.operators.profiles import identical_contents
from tablewright.operators.service_log import state_history


def test_views_of_the_same_name_are_left_alone(spark):
    view = spark.range(3).selectExpr("'view' AS name", "1 AS value")
    view.createOrReplaceTempView("same_name")
    try:
        with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
            catalog.scan_table(spark, "same_name")
        rows = spark.createDataFrame([("stored", 7)], "name string, value int")
        assert catalog.create_table_as(rows, "same_name").collect() == rows.collect()
        assert catalog.scan_table(spark, "same_name").collect() == rows.collect()
        catalog.drop_table(spark, "same_name")
        assert not catalog.table_exists(spark, "same_name")
        assert spark.table("same_name").count() == 3
    finally:
        spark.catalog.dropTempView("same_name")


def test_identical_tables_compare_as_bags(spark):
    rows = [("a", "t", "x", 1), ("a", "t", None, 2), ("b", "u", None, 2), ("b", "u", "x", 1), ("b", "v", "x", 1), ("b", "v", "x", 1), ("b", "w", "x", 1)]
    found = identical_contents(spark.createDataFrame(rows, "database string, table_name string, name string, value int"))
    assert sorted(map(tuple, found.collect())) == [("a", "t", 2, "a", "t"), ("b", "u", 2, "a", "t")]


def test_states_end_with_the_next_call(spark):
    calls = spark.sql("""SELECT id AS call_id, timestamp(at) AS called_at, 'gen' AS service, 'ok' AS status, t AS table_name, 5 AS n, 'f' AS namenode
        FROM VALUES (1, '2026-01-01 10:00', 'a'), (2, '2026-01-01 10:00', 'a'), (3, '2026-01-04 09:00', 'a'), (4, '2026-01-02 09:00', 'b') AS v(id, at, t)""")
    ends = {r["call_id"]: r["valid_to"] and r["valid_to"].strftime("%d %H") for r in state_history(calls).collect()}
    assert ends == {1: "01 10", 2: "04 09", 3: None, 4: None}
