"""Jobs over the whole catalog of stored tables: audit, generated-table check,
per-table JSON export, loading at storage locations, copying between
locations, and reconciliation with the call log."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import catalog as cat
from tablewright.operators.export import export_json
from tablewright.operators.fanout import count_tables, default_workers, describe_tables, keyed_counts, read_tables, write_tables
from tablewright.operators.profiles import differing_records, identical_contents, is_generated, table_profiles
from tablewright.operators.service_log import classify_calls, replay_gens
from tablewright.plans.service_calls import CLASSIFIED_CALLS_CTE
from tablewright.plans.tables import create_warehouse_databases
from tablewright.sources.tables import read_input


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored table: rows, rows that fail decoding (null value), null
    names, and repeated rows (rows beyond the distinct (name, value) pairs)."""
    p = table_profiles(read_input(spark, data_dir, "stored_records"))
    return p.select(
        "database",
        "table_name",
        "row_count",
        "bad_rows",
        "null_names",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def identical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tables that hold exactly the same records as another, so that surplus copies can go."""
    return identical_contents(read_input(spark, data_dir, "stored_records"))


def compare_table_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the copies of a table in several databases have drifted apart, record by record."""
    return differing_records(read_input(spark, data_dir, "stored_records"))


DIFFERING_RECORDS_SQL = """
WITH copies AS (
  SELECT table_name, database FROM (SELECT DISTINCT table_name, database FROM stored_records)
  QUALIFY count(*) OVER (PARTITION BY table_name) > 1
),
counts AS (
  SELECT table_name, name, value, database, count(*) AS n FROM stored_records GROUP BY ALL
),
filled AS (
  SELECT r.table_name, r.name, r.value, c.database, COALESCE(n.n, 0) AS row_count
  FROM (SELECT DISTINCT table_name, name, value FROM stored_records) r JOIN copies c ON c.table_name = r.table_name
  LEFT JOIN counts n ON n.table_name = r.table_name AND n.database = c.database
    AND n.name IS NOT DISTINCT FROM r.name AND n.value IS NOT DISTINCT FROM r.value
)
SELECT table_name, name, value, database, row_count FROM filled
QUALIFY min(row_count) OVER (PARTITION BY table_name, name, value) < max(row_count) OVER (PARTITION BY table_name, name, value)
"""


IDENTICAL_TABLES_SQL = """
WITH contents AS (
  SELECT database, table_name, count(*) AS row_count,
         list({'n': name, 'v': value} ORDER BY name NULLS FIRST, value NULLS FIRST)::VARCHAR AS content
  FROM stored_records GROUP BY database, table_name
),
grouped AS (
  SELECT *, count(*) OVER (PARTITION BY content) AS tables,
         first_value({'d': database, 't': table_name}) OVER (PARTITION BY content ORDER BY database, table_name) AS f
  FROM contents
)
SELECT database, table_name, row_count, f.d AS first_database, f.t AS first_table_name FROM grouped WHERE tables > 1
"""


def check_generated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored table: whether its rows are exactly data_0..data_<n-1>, each once."""
    p = table_profiles(read_input(spark, data_dir, "stored_records"))
    return p.select("database", "table_name", "row_count", is_generated(F.col("row_count"), F.col("row_count")).alias("is_generated"))


def export_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored table into a folder of its own as JSON Lines of
    {"name","value"} objects (one job for all tables), then count the lines
    of each folder from storage."""
    ws = cat.Workspace.fresh(spark, "catjson")
    sr = read_input(spark, data_dir, "stored_records").select("database", "table_name", "name", "value")
    back = export_json(sr, f"{ws.ensure('default')}.catalog_json", partition_by=["database", "table_name"])
    return back.groupBy("database", "table_name").agg(F.count(F.lit(1)).alias("lines"))


def load_catalog_tables(
    ws: cat.Workspace, spark: SparkSession, data_dir: str, databases: list[str] | None = None
) -> list[tuple[tuple, str]]:
    """Create every warehouse database at its location and store the tables of
    the stored records there (only those of ``databases`` when given)."""
    create_warehouse_databases(ws, read_input(spark, data_dir, "warehouses"))
    sr = read_input(spark, data_dir, "stored_records")
    if databases is not None:
        sr = sr.where(F.col("database").isin(databases))
    return write_tables(sr, ["database", "table_name"], lambda k: ws.table(k[0], k[1]), ["name", "value"])


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each warehouse database at its location and store every
    (database, table_name) of the stored records as a managed table there;
    report the rows read back per table."""
    ws = cat.Workspace.fresh(spark, "load")
    written = load_catalog_tables(ws, spark, data_dir)
    return keyed_counts(spark, written, ["database", "table_name"]).withColumnRenamed("rows", "row_count")


def copy_database_tables(
    spark: SparkSession, source_db: str, target_db: str, workers: int | None = None
) -> DataFrame:
    """Copy every table of ``source_db`` into ``target_db`` (replacing tables of
    the same name, leaving others); returns (table_name, row_count) read back
    from the copies. Plain Parquet tables with the same columns are copied
    together, in one read and one write; others one by one."""
    described = describe_tables(spark, source_db)
    # One table of each kind stands for all that the catalog describes with the same format and columns.
    kinds: dict[str, list[str]] = {}
    for name, text in described.items():
        kinds.setdefault("\n".join(re.findall(r"^(?:Provider|Type|Partition Columns): .*$|^Schema: [\s\S]*", text, re.MULTILINE)), []).append(name)
    names, alone = list(described), []
    for group in kinds.values():
        found, schema = cat.describe_table(spark, f"{source_db}.{group[0]}"), spark.table(cat.quoted(f"{source_db}.{group[0]}")).schema
        plain = found.get("provider") == "parquet" and not found.get("partition_columns")
        if plain and not {"table", "folder", "table_name"} & {c.lower() for c in schema.names}:
            rows = read_tables(spark, [f"{source_db}.{name}" for name in group], schema)
            rows = rows.withColumn("table_name", F.substring_index("table", ".", -1))
            write_tables(rows, ["table_name"], lambda k: f"{target_db}.{k[0]}", schema.names, workers, [(name,) for name in group])
        else:
            alone += group

    def one(name: str) -> None:
        cat.replace_table(spark.table(cat.quoted(f"{source_db}.{name}")), f"{target_db}.{name}")

    with ThreadPoolExecutor(max_workers=workers or default_workers(spark)) as pool:
        list(pool.map(one, alone))
    counts = count_tables(spark, [f"{target_db}.{n}" for n in names])
    return counts.select(F.regexp_replace("table", "^.*[.]", "").alias("table_name"), F.col("rows").alias("row_count"))


def copy_tables_to_location(
    spark: SparkSession, data_dir: str, source: str = "nn_a", target: str = "archive"
) -> DataFrame:
    """Load the catalog, then copy every table of ``source`` into ``target``,
    stored under the target database's location."""
    ws = cat.Workspace.fresh(spark, "copy")
    # Only the two databases the copy reads and writes need loading.
    load_catalog_tables(ws, spark, data_dir, [source, target])
    return copy_database_tables(spark, ws.database(source), ws.database(target))


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored tables of database 'default' with the tables the
    call log's gen calls should have left: expected and stored row counts and
    whether the stored rows are exactly the generated ones."""
    calls = read_input(spark, data_dir, "service_calls")
    warehouses = read_input(spark, data_dir, "warehouses")
    expected = replay_gens(classify_calls(calls, warehouses)).select("table_name", F.col("row_count").alias("expected_rows"))
    stored = read_input(spark, data_dir, "stored_records").where(F.col("database") == "default")
    p = table_profiles(stored, keys=["table_name"]).withColumnRenamed("row_count", "stored_rows")
    joined = expected.join(p, "table_name", "left")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0).cast("bigint"))
    return joined.select(
        "table_name",
        "expected_rows",
        stored_rows.alias("stored_rows"),
        is_generated(stored_rows, F.col("expected_rows").cast("bigint")).alias("matches"),
    )


# Reference SQL (DuckDB, input tables registered as views).

TABLE_AUDIT_SQL = """
WITH d AS (
  SELECT database, table_name, name, value, count(*) AS c
  FROM stored_records GROUP BY database, table_name, name, value
)
SELECT database, table_name,
       CAST(sum(c) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN value IS NULL THEN c ELSE 0 END) AS BIGINT) AS bad_rows,
       CAST(sum(CASE WHEN name IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_names,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY database, table_name
"""

GENERATED_TABLE_CHECK_SQL = """
WITH p AS (
  SELECT database, table_name, count(*) AS row_count, count(DISTINCT value) AS values_seen,
         bool_and(COALESCE(name = 'data_' || CAST(value AS VARCHAR), false)) AS all_generated,
         min(value) AS lo, max(value) AS hi
  FROM stored_records GROUP BY database, table_name
)
SELECT database, table_name, CAST(row_count AS BIGINT) AS row_count,
       all_generated AND values_seen = row_count AND lo >= 0 AND hi < row_count AS is_generated
FROM p
"""

TABLE_LINE_COUNTS_SQL = """
SELECT database, table_name, CAST(count(*) AS BIGINT) AS lines FROM stored_records GROUP BY database, table_name
"""

TABLE_ROW_COUNTS_SQL = """
SELECT database, table_name, CAST(count(*) AS BIGINT) AS row_count FROM stored_records GROUP BY database, table_name
"""

NN_A_TABLE_ROW_COUNTS_SQL = """
SELECT table_name, CAST(count(*) AS BIGINT) AS row_count FROM stored_records
WHERE database = 'nn_a' GROUP BY table_name
"""

CATALOG_RECONCILIATION_SQL = CLASSIFIED_CALLS_CTE + """
, stored AS (
  SELECT table_name, count(*) AS stored_rows, count(DISTINCT value) AS values_seen,
         bool_and(COALESCE(name = 'data_' || CAST(value AS VARCHAR), false)) AS all_generated,
         min(value) AS lo, max(value) AS hi
  FROM stored_records WHERE database = 'default' GROUP BY table_name
)
SELECT e.table_name, e.row_count AS expected_rows, CAST(COALESCE(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       COALESCE(s.stored_rows, 0) = e.row_count
       AND (e.row_count = 0 OR COALESCE(s.all_generated AND s.values_seen = s.stored_rows AND s.lo >= 0 AND s.hi < e.row_count, false))
       AS matches
FROM final_tables e LEFT JOIN stored s ON s.table_name = e.table_name
"""
