"""Write many tables from one DataFrame, and count many tables in one job.

Each database gets one distributed write, which puts the rows of every table
straight into the table's own folder. One shuffle rebalances the rows by table
before, so that each task writes the files of a few tables (not a small file of
every table), and adaptive execution splits a hot table over several tasks. A
new table costs one catalog command and no Spark job of its own. What the
catalog knows of many tables is asked for at once, and row counts are read back
from the tables' folders in a single job.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.operators.catalog import check_identifier, describe_table, drop_table, list_tables, quoted, set_location, split_table_name


#: Up to so many tables of a database are described one by one, not with all others of it.
FEW_TABLES = 8

#: Partitions that one statement names.
PARTITIONS_AT_ONCE = 1000

#: Tasks for each task slot that list the folders of many tables.
LISTING_TASKS = 4

_listing = Lock()


def default_workers(spark: SparkSession) -> int:
    """Concurrent table jobs: one per task slot of the cluster, between 2 and 32."""
    return max(2, min(32, spark.sparkContext.defaultParallelism))


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """Readers made inside list their folders in a few tasks for each task slot, not in one task for each folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _listing:
        before = spark.conf.get(setting, None)
        spark.conf.set(setting, str(LISTING_TASKS * spark.sparkContext.defaultParallelism))
        try:
            yield
        finally:
            spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def database_location(spark: SparkSession, database: str) -> str:
    """Storage folder of a catalog database."""
    return unquote(spark.catalog.getDatabase(database).locationUri).rstrip("/")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table; empty for a view."""
    return describe_table(spark, table).get("location", "").rstrip("/")


def describe_tables(spark: SparkSession, database: str) -> dict[str, str]:
    """What the catalog knows of each table of a database, as text, by one command for all of them."""
    found = spark.sql("SHOW TABLE EXTENDED IN IDENTIFIER(:db) LIKE '*'", args={"db": database})
    return {r["tableName"]: r["information"] for r in found.collect() if not r["isTemporary"]}


def table_locations(spark: SparkSession, tables: Sequence[str]) -> list[str]:
    """The storage folder of each table."""
    texts: dict[str, dict[str, str]] = {}
    for database, n in Counter(split_table_name(t)[0] for t in tables).items():
        if database and n > FEW_TABLES:
            try:
                texts[database] = describe_tables(spark, database)
            except AnalysisException:
                pass  # Another job dropped a table meanwhile; those asked for are described one by one.

    def locate(table: str) -> str:
        database, name = split_table_name(table)
        text = texts.get(database, {}).get(name.lower(), "")
        if re.search("^Type: VIEW$", text, re.MULTILINE):
            return ""
        found = re.findall("^Location: (.*)$", text, re.MULTILINE)
        return found[0].rstrip("/") if len(found) == 1 else table_location(spark, table)

    with ThreadPoolExecutor(max_workers=default_workers(spark)) as pool:
        return list(pool.map(locate, tables))


def _table_folders(spark: SparkSession, tables: Sequence[str]) -> tuple[list[str], DataFrame]:
    """Where each table's files lie, and the same as (table, folder) rows."""
    locations = table_locations(spark, tables)
    folders = [(t, re.sub("^file:/+", "file:///", x)) for t, x in zip(tables, locations)]
    return locations, spark.createDataFrame(folders, "table string, folder string")


def folder_of_row(file: str = "_metadata.file_path") -> Column:
    """The folder of the file that a row was read from, spelled as in :func:`_table_folders`."""
    path = F.col(file)
    path = F.when(path.startswith("file:///"), path).otherwise(F.replace(path, F.lit("file:/"), F.lit("file:///")))
    folder = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
    # Never null, so that a join adds no check of it to every row that is read.
    return F.coalesce(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))), F.lit("")).alias("folder")


def count_by_folder(rows: DataFrame) -> DataFrame:
    """``(folder, rows)`` of rows read from files. Rows are counted by file, as
    working out the folder of every single row would take most of the time."""
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(folder_of_row("file")).agg(F.sum("n").alias("rows"))


def read_tables(spark: SparkSession, tables: Sequence[str], schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of many unpartitioned tables of one schema, with column ``table``,
    read from the tables' own folders in one scan instead of a union of one
    scan per table."""
    if not tables:
        return spark.createDataFrame([], schema).select(F.lit("").alias("table"), "*")
    locations, mapping = _table_folders(spark, tables)
    with listing_many_folders(spark):
        rows = spark.read.format(fmt).schema(schema).load(locations)
    return rows.select("*", folder_of_row()).join(mapping, "folder").drop("folder")


def count_tables(spark: SparkSession, tables: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """``(table, rows)`` for unpartitioned tables, read back from their own folders in
    one job: only file footers are read, and every table is listed even when it
    holds no rows."""
    if not tables:
        return spark.createDataFrame([], "table string, rows bigint")
    locations, mapping = _table_folders(spark, tables)
    # No column is read, so any schema will do and the tables may differ.
    with listing_many_folders(spark):
        counts = count_by_folder(spark.read.format(fmt).schema("anchor int").load(locations))
    return mapping.join(counts, "folder", "left").select("table", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))


def _by_database(groups: list[tuple], target: Callable[[tuple], str]) -> dict[str, dict[tuple, str]]:
    """The tables to write, by database and key."""
    databases: dict[str, dict[tuple, str]] = {}
    for group in groups:
        table = target(group)
        database, _ = split_table_name(table)
        if database is None:
            raise ValueError(f"table {table!r} has no database")
        databases.setdefault(database, {})[group] = table
    firsts = [{group[0] for group in tables} for tables in databases.values()]
    if len(firsts) > 1 and sum(map(len, firsts)) != len(set().union(*firsts)):
        raise ValueError("tables of one first key lie in several databases")
    return databases


def text_literal(value: object) -> str:
    """A SQL literal for a folder or the value of a partition column."""
    return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _add_partitions(spark: SparkSession, table: str, folders: Mapping[str, str]) -> None:
    """Give a table partitions (by their specification) in folders of their own."""
    parts = [f"{spec} LOCATION {text_literal(folder)}" for spec, folder in folders.items()]
    for i in range(0, len(parts), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {quoted(table)} ADD " + " ".join(parts[i : i + PARTITIONS_AT_ONCE]))


def discard_folders(spark: SparkSession, database: str, folders: Sequence[str]) -> None:
    """Remove folders that tables had before: as partitions of a table of their own, which are dropped together."""
    if not folders:
        return
    table = f"{database}.old_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {quoted(table)} (anchor INT, part INT) USING parquet PARTITIONED BY (part)")
    specs = {f"PARTITION (part = {i})": folder for i, folder in enumerate(folders)}
    _add_partitions(spark, table, specs)
    names = list(specs)
    for i in range(0, len(names), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {quoted(table)} DROP " + ", ".join(names[i : i + PARTITIONS_AT_ONCE]))
    drop_table(spark, table)


def create_tables(spark: SparkSession, tables: Sequence[str], schema: StructType, workers: int | None = None) -> None:
    """Create empty managed tables of one schema. If one of them can't be created, none stays."""
    if not tables:
        return
    # Copying an empty table, unlike creating one from a schema, leaves no listing of its files in the session.
    model, made = f"{split_table_name(tables[0])[0]}.model_{uuid.uuid4().hex[:12]}", []

    def create(table: str) -> None:
        spark.sql(f"CREATE TABLE {quoted(table)} LIKE {quoted(model)}")
        made.append(table)

    spark.catalog.createTable(quoted(model), source="parquet", schema=schema)
    try:
        with ThreadPoolExecutor(max_workers=workers or default_workers(spark)) as pool:
            list(pool.map(create, tables))
    except Exception:
        drop_tables(spark, made)
        raise
    finally:
        drop_table(spark, model)


def drop_tables(spark: SparkSession, tables: Sequence[str]) -> None:
    """Drop many tables, several at a time; one that doesn't exist is passed over."""
    with ThreadPoolExecutor(max_workers=default_workers(spark)) as pool:
        list(pool.map(lambda t: drop_table(spark, t), tables))


def write_folders(df: DataFrame, keys: Sequence[str], columns: Sequence[str], database: str, folders: Mapping[tuple, str]) -> None:
    """Write the ``columns`` of each ``keys`` value's rows into a folder of its own, all in one write.

    The folders lie in the file system of ``database``. They are the partitions
    of a table that exists only for the write; files appear in them when all
    rows are written."""
    spark, table = df.sparkSession, f"{database}.load_{uuid.uuid4().hex[:12]}"
    own = f"{database_location(spark, database)}/{split_table_name(table)[1]}"
    # Names that keys and columns may share are kept apart.
    names = [f"key_{i}_" for i in range(len(keys))]
    rows = df.select(*columns, *(F.col(k).alias(n) for k, n in zip(keys, names)))
    rows.limit(0).write.format("parquet").partitionBy(*names).option("path", own).saveAsTable(quoted(table))
    try:
        specs = {key: ", ".join(f"{n} = {text_literal(v)}" for n, v in zip(names, key)) for key in folders}
        _add_partitions(spark, table, {f"PARTITION ({specs[key]})": folder for key, folder in folders.items()})
        rows.hint("rebalance", *names).write.insertInto(quoted(table))
    finally:
        drop_table(spark, table)
        discard_folders(spark, database, [own])


def _turn_to_folder(spark: SparkSession, table: str, folder: str, schema: StructType) -> str:
    """Make the Parquet files in ``folder`` the rows of a table that exists, without reading
    them, and return a folder that is no longer used.

    A table of the same columns turns to the new files in one catalog change.
    One of other columns is dropped first and is empty until it has its folder."""
    found = describe_table(spark, table)
    plain = found.get("type") == "MANAGED" and found.get("provider") == "parquet" and not found.get("partition_columns")
    if plain and spark.table(quoted(table)).schema == schema:
        unused = found["location"]
    else:
        drop_table(spark, table)
        spark.catalog.createTable(quoted(table), source="parquet", schema=schema)
        # Left in place, the empty folder would stand in the way of a table renamed to this name.
        unused = table_location(spark, table)
    set_location(spark, table, folder)
    spark.catalog.refreshTable(quoted(table))
    return unused


def write_tables(
    df: DataFrame,
    keys: Sequence[str],
    target: Callable[[tuple], str],
    columns: Sequence[str] | None = None,
    workers: int | None = None,
    groups: Sequence[tuple] | None = None,
) -> list[tuple[tuple, str]]:
    """Replace one table per distinct ``keys`` value of ``df`` with its rows.

    ``target(key_tuple)`` names the table for a key, with its database; key
    values must be plain identifiers. If there are several databases, the first
    key decides which one. ``columns`` (default: all non-key columns) are
    stored. ``groups`` names the keys if they are known: all that ``df`` has,
    and any others, which get tables without rows. ``df`` is read once for the
    keys otherwise, and once for each database, so store it first if it is
    costly; it must not read the tables replaced. A table that exists stays as
    it is until all rows are written; a new one is empty until its database's
    are, and goes if the write fails. Returns ``(key_tuple, table)`` per table
    written."""
    spark = df.sparkSession
    keys = list(keys)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    if groups is None:
        # One row per table to write.
        groups = [tuple(r) for r in df.select(*keys).distinct().collect()]
    for group in groups:
        for key, value in zip(keys, group):
            check_identifier(value, key)
    # Stored columns are read back as nullable.
    schema = StructType([StructField(f.name, f.dataType, True) for f in df.select(*columns).schema])
    databases = _by_database(groups, target)
    made, old, version = [], [], f"version_{uuid.uuid4().hex[:12]}"
    try:
        for database, tables in databases.items():
            there = {r["table_name"] for r in list_tables(spark, database).collect()}
            kept = {group: table for group, table in tables.items() if split_table_name(table)[1].lower() in there}
            new = {group: table for group, table in tables.items() if group not in kept}
            create_tables(spark, list(new.values()), schema, workers)
            made += new.values()
            folders = dict(zip(new, table_locations(spark, list(new.values()))))
            location = f"{database_location(spark, database)}/{version}"
            folders |= {group: f"{location}/{split_table_name(table)[1]}" for group, table in kept.items()}
            old += [(database, table, folders[group]) for group, table in kept.items()]
            rows = df if len(databases) == 1 else df.where(F.col(keys[0]).isin(sorted({group[0] for group in tables})))
            write_folders(rows, keys, columns, database, folders)
    except Exception:
        drop_tables(spark, made)
        raise
    with ThreadPoolExecutor(max_workers=workers or default_workers(spark)) as pool:
        unused = list(pool.map(lambda x: (x[0], _turn_to_folder(spark, x[1], x[2], schema)), old))
    for database in databases:
        discard_folders(spark, database, [folder for of, folder in unused if of == database])
    return [(group, table) for tables in databases.values() for group, table in tables.items()]


def keyed_counts(spark: SparkSession, written: list[tuple[tuple, str]], key_names: Sequence[str]) -> DataFrame:
    """Row counts read back for the tables of :func:`write_tables`, with their keys."""
    keys = spark.createDataFrame(
        [(*k, t) for k, t in written], ", ".join(f"{n} string" for n in key_names) + ", table string"
    )
    counts = count_tables(spark, [t for _, t in written])
    return keys.join(counts, "table", "inner").drop("table")
