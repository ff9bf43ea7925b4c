"""Tables are read and counted where they lie, whatever surrounds them."""

import os
import uuid
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tablewright.operators.catalog import Workspace, replace_table, shared_folder
from tablewright.operators.fanout import count_tables, create_tables, read_tables, write_tables
from tablewright.plans.catalog import copy_database_tables, load_catalog
from tablewright.plans.service_calls import replay_gen_calls
from tablewright.plans.tables import drop_archive_tables
from tablewright.plans.text_tables import migrate_text_tables


def test_replaced_tables_beside_others_in_a_folder_with_a_blank(spark):
    ws = Workspace(spark, prefix=f"p{uuid.uuid4().hex[:8]}_")
    location = f"{shared_folder(spark)}/a b+c {uuid.uuid4().hex}"
    db = ws.create_database("d", location)
    assert Workspace(spark, prefix=ws.prefix).create_database("d", location) == db
    for rows in (5, 3):  # the second write moves the table to other files
        replace_table(spark.range(rows), f"{db}.one")
    replace_table(spark.range(0), f"{db}.none")
    replace_table(spark.createDataFrame([("x",)], "id string"), f"{db}.neighbour")
    tables = [f"{db}.one", f"{db}.none"]
    assert {tuple(r) for r in count_tables(spark, tables).collect()} == {(tables[0], 3), (tables[1], 0)}
    assert sorted(tuple(r) for r in read_tables(spark, tables, "id long").select("table", "id").collect()) == [(tables[0], i) for i in range(3)]


def test_tables_may_have_the_names_of_a_jobs_own(spark, tmp_path):
    """A made-up log and text table use names that the jobs use for their own tables."""
    calls = "select 1L call_id, timestamp'2026-01-01' called_at, timestamp'2026-01-01' logged_at, '/gen' path, null master, null namenode, 'gen_state' name, '3' n"
    spark.sql(calls).selectExpr("* except (master, namenode)", "cast(null as string) master", "cast(null as string) namenode").write.parquet(f"{tmp_path}/service_calls.parquet")
    spark.sql("select 1 location_id, 'default' database, 'file:///' namenode, '/w' warehouse_dir").write.parquet(f"{tmp_path}/warehouses.parquet")
    assert [(r.table_name, r.row_count) for r in replay_gen_calls(spark, str(tmp_path)).collect()] == [("gen_state", 3)]
    lines = spark.createDataFrame([("text_lines", "f", 1, "a\u00011"), ("text_lines", "f", 2, "bad")], "table_name string, file_name string, line_no long, line string")
    lines.write.parquet(f"{tmp_path}/warehouse_lines.parquet")
    assert [tuple(r) for r in migrate_text_tables(spark, str(tmp_path)).collect()] == [("text_lines", 1, 1)]


def table_rows(spark, tables):
    return {t: sorted(map(tuple, spark.table(t).collect()), key=str) for t in tables}


def test_one_write_for_all_tables_of_a_database(spark, tmp_path):
    """No job of its own for a table: the number of jobs is the same for few tables and for many."""
    jobs = []
    for n in (3, 40):
        ws = Workspace.fresh(spark, "many")
        rows = spark.range(200).selectExpr(f"concat('t', id % {n}) as table_name", "cast(id as string) as name", "cast(id as int) as value")
        rows.write.parquet(f"{tmp_path}/{n}")
        spark.sparkContext.setJobGroup(f"many-{n}", "")
        written = write_tables(spark.read.parquet(f"{tmp_path}/{n}"), ["table_name"], lambda k: f"{ws.ensure('d')}.{k[0]}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"many-{n}")))
        assert len(written) == n
        assert sum(map(len, table_rows(spark, [t for _, t in written]).values())) == 200
    spark.sparkContext.setJobGroup("", "")
    assert jobs[0] == jobs[1] > 0


def test_tables_written_again_keep_no_old_rows_or_files(spark):
    ws = Workspace.fresh(spark, "again")
    d, e = ws.ensure("d"), ws.ensure("e")
    schema = "database string, table_name string, name string, value int"
    target = lambda k: f"{ws.database(k[0])}.{k[1]}"
    first = write_tables(spark.createDataFrame([("d", "a", "x", 1), ("d", "b", "y", None), ("e", "a", "z", 3)], schema), ["database", "table_name"], target)
    replace_table(spark.createDataFrame([(1.5,)], "other double"), f"{e}.a")
    before = spark.sql(f"describe extended {d}.a").where("col_name = 'Location'").first()["data_type"]
    write_tables(spark.createDataFrame([("d", "a", None, 5), ("e", "a", "v", 6)], schema), ["database", "table_name"], target)
    assert table_rows(spark, [t for _, t in first]) == {f"{d}.a": [(None, 5)], f"{d}.b": [("y", None)], f"{e}.a": [("v", 6)]}
    assert not os.path.exists(urlsplit(before).path)
    with pytest.raises(ValueError, match="several databases"):
        write_tables(spark.createDataFrame([("d", "a", "x", 1), ("d", "b", "x", 1)], schema), ["database", "table_name"], lambda k: f"{d if k[1] == 'a' else e}.t")


def test_a_database_is_copied_with_tables_of_several_shapes(spark):
    ws = Workspace.fresh(spark, "shapes")
    a, b = ws.ensure("a"), ws.ensure("b")
    for name, sql in {"one": "select 'x' name, 1 value", "two": "select 'y' name, 2 value", "none": "select 'y' name, 2 value where false", "odd": "select 1 folder, 2 table_name"}.items():
        replace_table(spark.sql(sql), f"{a}.{name}")
    replace_table(spark.range(9), f"{b}.two")
    assert {tuple(r) for r in copy_database_tables(spark, a, b).collect()} == {("one", 1), ("two", 1), ("none", 0), ("odd", 1)}
    assert table_rows(spark, [f"{b}.two", f"{b}.odd"]) == {f"{b}.two": [("y", 2)], f"{b}.odd": [(1, 2)]}


@pytest.fixture
def statements(monkeypatch):
    """The SQL statements run so far."""
    seen, run = [], SparkSession.sql
    monkeypatch.setattr(SparkSession, "sql", lambda self, text, *a, **b: seen.append(text) or run(self, text, *a, **b))
    return seen


def store_made_up_records(spark, folder, databases, n):
    spark.createDataFrame([(i, d, "file:///", f"/{d}") for i, d in enumerate(databases)], "location_id int, database string, namenode string, warehouse_dir string").write.parquet(f"{folder}/warehouses.parquet")
    rows = [(d, f"t{i}", "x", i) for d in databases for i in range(n)]
    spark.createDataFrame(rows, "database string, table_name string, name string, value int").write.parquet(f"{folder}/stored_records.parquet")


def test_a_new_table_takes_one_statement(spark, tmp_path, statements):
    store_made_up_records(spark, tmp_path, ["default"], 60)
    assert {tuple(r) for r in load_catalog(spark, str(tmp_path)).collect()} == {("default", f"t{i}", 1) for i in range(60)}
    assert len(statements) < 60 + 20


def test_dropping_takes_no_more_statements_than_drops(spark, tmp_path, statements):
    store_made_up_records(spark, tmp_path, ["archive", "default"], 30)
    assert {tuple(r) for r in drop_archive_tables(spark, str(tmp_path)).collect()} == {("default", f"t{i}") for i in range(30)}
    assert len(statements) < 60 + 2 * 30 + 40


def test_text_tables_without_good_lines_take_no_write_of_their_own(spark, tmp_path, monkeypatch):
    """Made-up lines without a separator, which don't fit the layout."""
    lines = [(f"t{i}", "f", 1, "bad") for i in range(20)] + [("good", "f", 1, "a\u00011")]
    spark.createDataFrame(lines, "table_name string, file_name string, line_no long, line string").write.parquet(f"{tmp_path}/warehouse_lines.parquet")
    writes, write = [], DataFrameWriter.saveAsTable
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", lambda self, *a, **b: writes.append(a) or write(self, *a, **b))
    found = {tuple(r) for r in migrate_text_tables(spark, str(tmp_path)).collect()}
    assert found == {("good", 1, 0)} | {(f"t{i}", 0, 1) for i in range(20)}
    assert len(writes) < 5


def test_copied_tables_are_described_together(spark, statements):
    ws = Workspace.fresh(spark, "together")
    a, b = ws.ensure("a"), ws.ensure("b")
    create_tables(spark, [f"{a}.t{i}" for i in range(40)], spark.range(0).schema)
    statements.clear()
    assert {tuple(r) for r in copy_database_tables(spark, a, b).collect()} == {(f"t{i}", 0) for i in range(40)}
    assert len(statements) < 40 + 20


def test_many_folders_are_listed_in_few_tasks(spark):
    """A listing of 90 tables' folders takes fewer tasks than there are folders, and the session's setting stays."""
    ws, setting = Workspace.fresh(spark, "listing"), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    rows = spark.range(90).selectExpr("concat('t', id) table_name", "id value")
    tables = [t for _, t in write_tables(rows, ["table_name"], lambda k: f"{ws.ensure('many')}.{k[0]}")]
    before, jobs = spark.conf.get(setting), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing of many folders", "")
    try:
        counts = count_tables(spark, tables)
        stages = [s for j in jobs.getJobIdsForGroup("listing of many folders") for s in jobs.getJobInfo(j).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max(jobs.getStageInfo(s).numTasks for s in stages) < 90
    assert spark.conf.get(setting) == before
    assert {r["rows"] for r in counts.collect()} == {1} and counts.count() == 90
