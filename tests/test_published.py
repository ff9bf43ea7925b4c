"""Published tables change rows and schema in one step, whatever stops in between."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tablewright.operators import published
from tablewright.operators.catalog import Workspace, create_table_as, list_tables, table_exists
from tablewright.operators.published import current_version, drop_published, drop_unused_versions, publish_table

NOW = dt.timedelta(0)


@pytest.fixture
def table(spark):
    return f"{Workspace.fresh(spark, 'pub').ensure('default')}.t"


def tables_beside(spark, table):
    return [r.table_name for r in list_tables(spark, table.split(".")[0]).collect()]


def numbered(spark, n):
    """Made-up rows whose schema differs with each version."""
    return spark.range(n + 1).select(F.lit(n).alias(f"v{n}"), F.col("id").cast("string").alias("id") if n % 2 else F.col("id"))


def test_readers_always_find_a_whole_version_while_the_schema_changes(spark, table):
    publish_table(numbered(spark, 0), table)
    errors, seen, done = [], set(), threading.Event()

    def read():
        session = spark.newSession()
        while not done.is_set():
            try:
                rows = session.table(table).collect()
                version = int(rows[0].__fields__[0][1:])
                assert len(rows) == version + 1 and {r[0] for r in rows} == {version}
                seen.add(version)
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 9):
        publish_table(numbered(spark, n), table)
    done.set()
    reader.join()
    assert not errors and len(seen) > 1
    assert spark.table(table).columns == ["v8", "id"]
    assert len(tables_beside(spark, table)) == 3  # the table, its version and the one before


@pytest.mark.parametrize("step", ["saveAsTable", "_point", "ALTER VIEW", "drop_table"])
def test_a_stop_at_any_step_leaves_a_readable_version(spark, table, monkeypatch, step):
    for n in (1, 2):
        publish_table(numbered(spark, n), table)

    class Stopped(BaseException):
        """As when the process ends: nothing after it runs."""

    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as patch:
        if step == "saveAsTable":
            patch.setattr("pyspark.sql.readwriter.DataFrameWriter.saveAsTable", stop)
        elif step == "ALTER VIEW":
            sql = type(spark).sql
            patch.setattr(type(spark), "sql", lambda self, text, *a, **k: stop() if text.startswith(step) else sql(self, text, *a, **k))
        else:
            patch.setattr(published, step, stop)
        with pytest.raises(Stopped):
            publish_table(numbered(spark, 3), table)
    expected = 3 if step == "drop_table" else 2
    assert spark.table(table).count() == expected + 1
    assert publish_table(numbered(spark, 4), table).count() == 5
    assert all(current_version(spark, table) != t for t in drop_unused_versions(spark, table.split(".")[0], NOW))
    assert len(tables_beside(spark, table)) == 3 and spark.table(table).count() == 5


def test_failed_write_keeps_the_old_version(spark, table):
    publish_table(numbered(spark, 1), table)
    with pytest.raises(Exception, match="boom"):
        publish_table(spark.range(3).select(F.coalesce(F.lit(None).cast("int"), F.raise_error(F.lit("boom"))).alias("x")), table)
    assert spark.table(table).count() == 2 and len(tables_beside(spark, table)) == 2


def test_writers_at_once_leave_one_version_and_nothing_that_is_not_found(spark, table):
    writers = [threading.Thread(target=publish_table, args=(numbered(spark, n), table)) for n in (2, 4, 6, 8)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert drop_unused_versions(spark, table.split(".")[0]) == []  # too young to be sure
    drop_unused_versions(spark, table.split(".")[0], NOW)
    assert spark.table(table).count() in (3, 5, 7, 9) and len(tables_beside(spark, table)) <= 3


def test_published_from_itself_dropped_and_kept_apart_from_plain_tables(spark, table):
    publish_table(spark.range(10), table)
    assert publish_table(spark.table(table).where("id < 3"), table).count() == 3
    drop_published(spark, table)
    drop_published(spark, table)
    assert not table_exists(spark, table) and tables_beside(spark, table) == []
    create_table_as(spark.range(2), table)
    with pytest.raises(ValueError, match="not a published table"):
        publish_table(spark.range(3), table)
    drop_published(spark, table)
    assert spark.table(table).count() == 2
