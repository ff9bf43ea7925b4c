"""Folders that no table uses are found and removed; live tables stay."""

import pytest

from tablewright.operators.catalog import Workspace, replace_table
from tablewright.operators.fanout import database_location, write_tables
from tablewright.operators.leftovers import find_leftover_folders, remove_leftover_folders
from tablewright.operators.published import publish_table


def test_only_folders_without_a_table_go(spark):
    ws = Workspace.fresh(spark, "left")
    a, b = ws.ensure("a"), ws.create_database("b", f"{ws.root}/other place/b+c")
    rows = spark.createDataFrame([("t1", "x", 1), ("t2", "y", 2)], "table_name string, name string, value int")
    tables = [t for _, t in write_tables(rows, ["table_name"], lambda k: f"{a}.{k[0]}")]
    for n in (3, 5):
        replace_table(spark.range(n), f"{a}.moved")
        publish_table(spark.range(n), f"{b}.shown")
    replace_table(spark.range(4).selectExpr("id", "id % 2 as p"), f"{b}.parted", partition_by=["p"])
    tables += [f"{a}.moved", f"{b}.shown", f"{b}.parted"]
    before = {t: sorted(map(tuple, spark.table(t).collect())) for t in tables}
    assert find_leftover_folders(spark, [a, b]).count() == 0
    # Made up: a table of the same name elsewhere, a partitioned one, one without rows, and one beside live ones.
    spark.range(7).write.parquet(f"{database_location(spark, b)}/t1")
    spark.range(6).selectExpr("id", "id % 3 as p").write.partitionBy("p").parquet(f"{database_location(spark, b)}/stopped load")
    spark.range(0).write.parquet(f"{database_location(spark, a)}/none")
    found = {(r.database, r.folder.rsplit("/", 1)[1], r.row_count) for r in remove_leftover_folders(ws).collect()}
    assert found == {(b, "t1", 7), (b, "stopped load", 6), (a, "none", 0)}
    assert remove_leftover_folders(ws).count() == 0
    for t in tables:
        spark.catalog.refreshTable(t)
        assert sorted(map(tuple, spark.table(t).collect())) == before[t]


def test_folders_of_others_are_never_removed(spark):
    with pytest.raises(ValueError, match="fresh workspace"):
        remove_leftover_folders(Workspace(spark, root="/some/where"))
