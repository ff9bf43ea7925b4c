"""Jobs over single tables: schema application, storing, scanning, querying,
views, dropping, replacing, storing at a location, decoding, JSON and export.

Each job reads its inputs from ``data_dir``, works in a fresh
:class:`~tablewright.operators.catalog.Workspace` under the session's shared
folder (so runs never collide), and returns a DataFrame that reads the stored
result back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json import to_json_array, to_json_rows
from tablewright.functions.records import NULLABLE_RECORD, apply_schema, decode_errors, decode_rows
from tablewright.operators import catalog as cat
from tablewright.operators.export import export_json
from tablewright.operators.fanout import drop_tables, read_tables, write_tables
from tablewright.operators.published import publish_table
from tablewright.operators.services import generate_table, request_document, request_table
from tablewright.sources.generate import generate_sequence
from tablewright.sources.tables import read_input


def _records_of(spark: SparkSession, data_dir: str, database: str, table: str) -> DataFrame:
    sr = read_input(spark, data_dir, "stored_records")
    return sr.where((F.col("database") == database) & (F.col("table_name") == table)).select("name", "value")


def apply_schema_to_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (label, score) pairs of the imported records as ``name STRING,
    value INT`` records, by position, without conversion."""
    pairs = read_input(spark, data_dir, "imported_records").select("label", "score")
    return apply_schema(spark, pairs, NULLABLE_RECORD)


def _stored_records_table(spark: SparkSession, data_dir: str, label: str) -> str:
    ws = cat.Workspace.fresh(spark, label)
    table = f"{ws.ensure('default')}.stored_records"
    cat.create_table_as(read_input(spark, data_dir, "stored_records"), table)
    return table


def scan_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stored records as a table, then read it back by name."""
    return cat.scan_table(spark, _stored_records_table(spark, data_dir, "scan"))


QUERY_BY_TABLE_AND_VALUE = (
    "SELECT database, table_name, name, value FROM IDENTIFIER(:t) WHERE table_name = :w AND value >= :k"
)


def query_stored_records(spark: SparkSession, data_dir: str, w: str = "mytable", k: int = 25) -> DataFrame:
    """Rows of one stored table with value at least ``k``; the table name and
    both values are bound parameters."""
    table = _stored_records_table(spark, data_dir, "query")
    return cat.query_tables(spark, QUERY_BY_TABLE_AND_VALUE, {"t": table, "w": w, "k": k})


def view_imported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the imported records as a temporary view and read it with SQL;
    nothing is written."""
    view = cat.register_view(read_input(spark, data_dir, "imported_records"), f"imported_records_{uuid.uuid4().hex[:8]}")
    return cat.query_tables(spark, "SELECT * FROM IDENTIFIER(:v)", {"v": view})


def store_call_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store (call_id, called_at, path, name) of every logged call as a new
    managed table and read it back."""
    ws = cat.Workspace.fresh(spark, "ctas")
    calls = read_input(spark, data_dir, "service_calls").select("call_id", "called_at", "path", "name")
    return cat.create_table_as(calls, f"{ws.ensure('default')}.service_calls")


def load_stored_tables(ws: cat.Workspace, records: DataFrame) -> list[tuple[tuple, str]]:
    """One managed table per (database, table_name) with its (name, value) rows."""

    def target(key: tuple) -> str:
        return f"{ws.ensure(key[0])}.{cat.check_identifier(key[1], 'table name')}"

    return write_tables(records, ["database", "table_name"], target, ["name", "value"])


def drop_archive_tables(spark: SparkSession, data_dir: str, database: str = "archive") -> DataFrame:
    """Store every stored table, then drop each table of ``database`` twice and
    a missing table once; list what remains. A temporary view sharing a name
    with a dropped table is neither dropped nor a shield."""
    ws = cat.Workspace.fresh(spark, "drop")
    written = load_stored_tables(ws, read_input(spark, data_dir, "stored_records"))
    doomed = [table for key, table in written if key[0] == database]
    for _ in range(2):
        drop_tables(spark, doomed)
    cat.drop_table(spark, f"{ws.ensure(database)}.no_such_table")
    databases = sorted({cat.split_table_name(t)[0] for _, t in written} | {ws.database(database)})
    listed = None
    for db in databases:
        part = cat.list_tables(spark, db)
        listed = part if listed is None else listed.unionByName(part)
    return listed.select(F.regexp_replace("database", f"^{ws.prefix}", "").alias("database"), "table_name")


def replace_mytable_with_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish default.mytable, then replace its rows and schema with the
    imported records in one step; return what is read back."""
    ws = cat.Workspace.fresh(spark, "replace")
    table = f"{ws.ensure('default')}.mytable"
    publish_table(_records_of(spark, data_dir, "default", "mytable"), table)
    return publish_table(read_input(spark, data_dir, "imported_records"), table)


def replace_mytable_from_itself(spark: SparkSession, data_dir: str, k: int = 100000) -> DataFrame:
    """Replace default.mytable with its own rows whose value is below ``k``."""
    ws = cat.Workspace.fresh(spark, "selfreplace")
    table = f"{ws.ensure('default')}.mytable"
    cat.create_table_as(_records_of(spark, data_dir, "default", "mytable"), table)
    return cat.replace_table(cat.scan_table(spark, table).where(F.col("value") < k), table)


def create_warehouse_databases(ws: cat.Workspace, warehouses: DataFrame) -> dict[str, str]:
    """Create each database of the (small, fixed) warehouses table at its
    location; returns logical name -> physical name."""
    created = {}
    for row in warehouses.select("database", "namenode", "warehouse_dir").collect():
        created[row["database"]] = ws.create_database(row["database"], ws.location(row["namenode"], row["warehouse_dir"]))
    return created


def store_shared_names_at_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every table name found in two or more databases once per
    database, each under its database's location, and read all copies back."""
    ws = cat.Workspace.fresh(spark, "storeat")
    create_warehouse_databases(ws, read_input(spark, data_dir, "warehouses"))
    sr = read_input(spark, data_dir, "stored_records")
    shared = sr.groupBy("table_name").agg(F.countDistinct("database").alias("_dbs")).where("_dbs >= 2")
    rows = sr.join(shared.select("table_name"), "table_name", "left_semi")
    written = write_tables(rows, ["database", "table_name"], lambda k: ws.table(k[0], k[1]), ["name", "value"])
    keys = spark.createDataFrame([(k[0], k[1], t) for k, t in written], "database string, table_name string, table string")
    copies = read_tables(spark, [t for _, t in written], "name string, value int")
    return copies.join(keys, "table").select("database", "table_name", "name", "value")


def decode_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imported records decoded to the record type by position; a null
    score fails the job."""
    return decode_rows(read_input(spark, data_dir, "imported_records"))


def decode_import_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every imported record that cannot be decoded, with field, position,
    reason and contents."""
    return decode_errors(read_input(spark, data_dir, "imported_records"))


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the imported records into the managed table ``imported``,
    quarantining rows that do not decode; both tables are replaced."""
    ws = cat.Workspace.fresh(spark, "imports")
    db = ws.ensure("default")
    imports = read_input(spark, data_dir, "imported_records")
    cat.replace_table(decode_errors(imports), f"{db}.imported_quarantine")
    return cat.replace_table(decode_rows(imports.where(F.col("score").isNotNull())), f"{db}.imported")


def stored_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored record rendered as one JSON object."""
    return to_json_rows(read_input(spark, data_dir, "stored_records"))


def stored_tables_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered JSON array of (name, value) objects per stored table."""
    sr = read_input(spark, data_dir, "stored_records").select("database", "table_name", "name", "value")
    return to_json_array(sr, by=["database", "table_name"], order_by=["value", "name"])


def export_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored records as JSON Lines and read the folder back."""
    ws = cat.Workspace.fresh(spark, "export")
    return export_json(read_input(spark, data_dir, "stored_records"), f"{ws.ensure('default')}.stored_records_json")


def request_service(spark: SparkSession, data_dir: str, table: str = "mytable") -> DataFrame:
    """The /request service over ``default.<table>`` held as a stored table:
    one JSON array of the whole decoded table."""
    ws = cat.Workspace.fresh(spark, "reqdoc")
    stored = f"{ws.ensure('default')}.{cat.check_identifier(table, 'table name')}"
    cat.create_table_as(_records_of(spark, data_dir, "default", table), stored)
    return request_document(spark, stored)


def request_stored_table(
    spark: SparkSession, data_dir: str, database: str = "default", table: str = "mytable"
) -> DataFrame:
    """Scalable /request: one JSON object per decoded row of a stored table."""
    ws = cat.Workspace.fresh(spark, "request")
    stored = f"{ws.ensure(database)}.{cat.check_identifier(table, 'table name')}"
    cat.create_table_as(_records_of(spark, data_dir, database, table), stored)
    return request_table(spark, stored)


def regenerate_mytable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The /gen service at data scale: regenerate default.mytable with as many
    records as it holds in the stored records, returning what is read back."""
    n = _records_of(spark, data_dir, "default", "mytable").count()
    ws = cat.Workspace.fresh(spark, "gen")
    return generate_table(spark, f"{ws.ensure('default')}.mytable", int(n))


def generate_records_like_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many generated records as there are stored records."""
    return generate_sequence(spark, int(read_input(spark, data_dir, "stored_records").count()))


# Reference SQL (DuckDB, input tables registered as views) stating what the
# jobs above return; tests compare each job with its statement.

IMPORTED_PAIRS_AS_RECORDS_SQL = "SELECT label AS name, score AS value FROM imported_records"

ALL_STORED_RECORDS_SQL = "SELECT database, table_name, name, value FROM stored_records"

MYTABLE_ROWS_WITH_VALUE_AT_LEAST_25_SQL = (
    "SELECT database, table_name, name, value FROM stored_records WHERE table_name = 'mytable' AND value >= 25"
)

ALL_IMPORTED_RECORDS_SQL = "SELECT label, score, origin, loaded_at FROM imported_records"

CALL_PROJECTION_SQL = "SELECT call_id, called_at, path, name FROM service_calls"

TABLES_OUTSIDE_ARCHIVE_SQL = "SELECT DISTINCT database, table_name FROM stored_records WHERE database <> 'archive'"

SHARED_TABLE_NAME_ROWS_SQL = """
SELECT database, table_name, name, value FROM stored_records
WHERE table_name IN (
  SELECT table_name FROM stored_records GROUP BY table_name HAVING count(DISTINCT database) >= 2
)
"""

MYTABLE_ROWS_BELOW_100000_SQL = """
SELECT name, value FROM stored_records
WHERE database = 'default' AND table_name = 'mytable' AND value < 100000
"""

UNDECODABLE_IMPORTS_SQL = """
SELECT 'value' AS field, 1 AS position, 'null' AS reason,
       CAST(json_object('label', label, 'score', score) AS VARCHAR) AS row_json
FROM imported_records WHERE score IS NULL
"""

DECODABLE_IMPORTS_SQL = "SELECT label AS name, score AS value FROM imported_records WHERE score IS NOT NULL"

STORED_RECORDS_JSON_SQL = """
SELECT CAST(json_object('database', database, 'table_name', table_name, 'name', name, 'value', value) AS VARCHAR) AS json
FROM stored_records
"""

STORED_TABLES_JSON_ARRAYS_SQL = """
SELECT database, table_name,
       CAST(to_json(list(struct_pack(name := name, value := value) ORDER BY value NULLS FIRST, name NULLS FIRST)) AS VARCHAR) AS json
FROM stored_records GROUP BY database, table_name
"""

MYTABLE_JSON_ARRAY_SQL = """
SELECT COALESCE(CAST(to_json(list(struct_pack(name := name, value := value) ORDER BY value NULLS FIRST, name NULLS FIRST)) AS VARCHAR), '[]') AS json
FROM stored_records WHERE database = 'default' AND table_name = 'mytable'
"""

MYTABLE_JSON_ROWS_SQL = """
SELECT CAST(json_object('name', name, 'value', value) AS VARCHAR) AS json
FROM stored_records WHERE database = 'default' AND table_name = 'mytable'
"""

REGENERATED_MYTABLE_JSON_SQL = """
SELECT CAST(json_object('name', 'data_' || CAST(i AS VARCHAR), 'value', CAST(i AS INTEGER)) AS VARCHAR) AS json
FROM range((SELECT count(*) FROM stored_records WHERE database = 'default' AND table_name = 'mytable')) t(i)
"""

RECORDS_NUMBERED_LIKE_STORED_SQL = """
SELECT 'data_' || CAST(i AS VARCHAR) AS name, CAST(i AS INTEGER) AS value
FROM range((SELECT count(*) FROM stored_records)) t(i)
"""
