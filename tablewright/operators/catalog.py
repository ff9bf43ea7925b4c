"""Table life cycle on Spark's catalog: store, replace, drop, scan, query, views.

All names are checked to be plain identifiers (optionally qualified by a
database) before they reach SQL, and statements with caller values use bound
parameters, so a name or value can never change a statement.

Replacing a table writes the new rows to a staging table in the same
database first, so a failed write leaves the old table readable. A table that
keeps its schema is then pointed at the new files in one catalog change. With
another schema, or partitions, the two tables are renamed instead: readers may
briefly find no table, and on object stores a rename copies data. Tables whose
schema may change under their readers are kept by
:mod:`tablewright.operators.published`.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\Z")

TABLE_FORMAT = "parquet"


def check_identifier(name: str, what: str = "name") -> str:
    """Return ``name`` if it is a plain identifier, else raise ``ValueError``."""
    if not isinstance(name, str) or not _IDENT.match(name):
        raise ValueError(f"{what} {name!r} is not a plain identifier")
    return name


def split_table_name(table: str) -> tuple[str | None, str]:
    """Split ``db.table`` or ``table`` into checked parts."""
    if not isinstance(table, str):
        raise ValueError(f"table name {table!r} is not a string")
    parts = table.split(".")
    if len(parts) == 1:
        return None, check_identifier(parts[0], "table name")
    if len(parts) == 2:
        return check_identifier(parts[0], "database name"), check_identifier(parts[1], "table name")
    raise ValueError(f"table name {table!r} is not a plain identifier")


def quoted(table: str) -> str:
    """Back-quoted form of a checked, possibly qualified, table name."""
    db, name = split_table_name(table)
    return f"`{name}`" if db is None else f"`{db}`.`{name}`"


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share for job state and checkpoints.

    It is the session's ``spark.checkpoint.dir``, or else the context's
    checkpoint folder; the folder is registered with the context so that
    ``DataFrame.checkpoint`` writes there too. Only a ``local`` session with
    neither (one machine, whose executors share its disk) gets a fresh
    scratch folder; on a cluster the setting is required."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-")
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _norm_location(uri: str) -> str:
    """One spelling for ``file:/`` and ``file:///``, and for a blank and ``%20``."""
    parts = urlsplit(uri)
    scheme = parts.scheme or "file"
    path = re.sub("/+", "/", unquote(parts.path)).rstrip("/") or "/"
    return f"{scheme}://{parts.netloc}{path}"


@dataclass
class Workspace:
    """Where a job keeps its databases.

    ``prefix`` is put before every database name, so that runs sharing one
    catalog do not collide; an empty prefix uses the names as given.
    ``root``, when set, rebases every storage location under that folder
    (``<root>/<scheme>/<host>/<path>``), so that a catalog naming remote name
    nodes can be materialised in one shared folder; when ``None`` the
    locations are used as given.
    """

    spark: SparkSession
    root: str | None = None
    prefix: str = ""
    _known: dict = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """A new isolated workspace under the session's shared folder."""
        token = uuid.uuid4().hex[:10]
        check_identifier(label, "workspace label")
        return cls(spark, root=f"{shared_folder(spark)}/tablewright/{label}_{token}", prefix=f"{label}_{token}_")

    def database(self, logical: str) -> str:
        """Physical database name for a logical one."""
        return self.prefix + check_identifier(logical, "database name")

    def logical(self, physical: str) -> str:
        return physical[len(self.prefix):] if physical.startswith(self.prefix) else physical

    def table(self, logical_db: str, name: str) -> str:
        return f"{self.database(logical_db)}.{check_identifier(name, 'table name')}"

    def location(self, namenode: str, warehouse_dir: str) -> str:
        """Storage location of a database: ``namenode`` joined with ``warehouse_dir``,
        rebased under ``root`` when the workspace has one."""
        parts = urlsplit(namenode)
        scheme = parts.scheme or "file"
        path = "/" + warehouse_dir.strip("/")
        if self.root is None:
            return f"{scheme}://{parts.netloc}{path}"
        host = parts.netloc.replace(":", "_") or "local"
        return f"{self.root}/storage/{scheme}/{host}{path}"

    def create_database(self, logical: str, location: str | None = None) -> str:
        """Create a database at ``location`` (default: ``<root>/db/<name>``).

        Creating a database that exists at another location raises; an
        existing database at the same location is reused."""
        phys = self.database(logical)
        if location is None:
            if self.root is None:
                raise ValueError("a location is needed for a workspace without a root")
            location = f"{self.root}/db/{logical}"
        if self._known.get(phys) == _norm_location(location):
            return phys
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc", args={"db": phys, "loc": location}
        )
        found = self.spark.catalog.getDatabase(phys).locationUri
        if _norm_location(found) != _norm_location(location):
            raise ValueError(f"database {logical!r} already exists at {found}, not at {location}")
        self._known[phys] = _norm_location(location)
        return phys

    def databases(self) -> list[str]:
        """Physical names of the databases that this workspace has created or found."""
        return list(self._known)

    def ensure(self, logical: str) -> str:
        """The physical name of ``logical``; a database this workspace has not
        created yet is created at its default location."""
        phys = self.database(logical)
        if phys in self._known:
            return phys
        return self.create_database(logical)


def qualified(spark: SparkSession, table: str) -> str:
    """Back-quoted name with its database, the current one if none is given.
    A temporary view has no database, so it never stands in for a table."""
    db, name = split_table_name(table)
    return quoted(f"{db or spark.catalog.currentDatabase()}.{name}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(qualified(spark, table))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a stored table. A name that is not a plain
    (optionally qualified) identifier is rejected; a missing table raises
    ``TABLE_OR_VIEW_NOT_FOUND``, also if a temporary view has its name."""
    return spark.table(qualified(spark, name))


def query_tables(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text with bound parameters; use ``IDENTIFIER(:t)`` for names."""
    return spark.sql(sql, args=args or {})


def register_view(df: DataFrame, name: str) -> str:
    """Name a relation for SQL in this session without storing anything."""
    df.createOrReplaceTempView(check_identifier(name, "view name"))
    return name


def create_table_as(df: DataFrame, table: str, fmt: str = TABLE_FORMAT) -> DataFrame:
    """Store ``df`` as a new managed table and return a fresh scan of it.
    Fails, leaving the existing table unchanged, if the name is taken."""
    name = qualified(df.sparkSession, table)
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists; a managed table's data goes with it.
    A temporary view of the same name is never dropped in its place."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(spark, table)}")


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    spark.sql(f"ALTER TABLE {quoted(src)} RENAME TO {quoted(dst)}")


#: What two tables must have in common for one to take over the other's files.
_LAYOUT = ("type", "provider", "columns", "partition_columns", "storage_properties")


def describe_table(spark: SparkSession, table: str) -> dict:
    """What the catalog knows of a table or view: columns, location, properties and more."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)} AS JSON").first()[0])


def set_location(spark: SparkSession, table: str, folder: str) -> None:
    """Let a table read the files of another folder, in one catalog change."""
    spark.sql(f"ALTER TABLE {quoted(table)} SET LOCATION :folder", args={"folder": folder})


def _exchange_folders(spark: SparkSession, target: str, staging: str, old: str, new: str) -> None:
    """Point ``target`` at the new files in one catalog change, so that it exists
    at every moment, and let the old ones go with the staging table. That one
    never shares a folder with the target, so dropping it after a stop between
    two steps does no harm."""
    for table, folder in ((staging, f"{new}__none"), (target, new), (staging, old)):
        set_location(spark, table, folder)
    drop_table(spark, staging)


def replace_table(
    df: DataFrame,
    table: str,
    fmt: str = TABLE_FORMAT,
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Create ``table`` or replace its rows and schema with those of ``df``.

    Never appends. The new rows are written completely to a staging table in
    the same database before the old table is touched, so ``df`` may read the
    target itself, and a failed write leaves the old table as it was. If the
    schema stays the same and there are no partitions, a reader finds the old
    or the new table at any moment, and of several writers the last one wins;
    otherwise the tables are renamed, with a moment between in which there is
    none (``publish_table`` has no such moment). Returns a fresh scan of the table."""
    spark = df.sparkSession
    db, name = split_table_name(table)
    if db is None:
        db = spark.catalog.currentDatabase()
    token = uuid.uuid4().hex[:12]
    target = f"{db}.{name}"
    staging = f"{db}.{name}__new_{token}"
    backup = f"{db}.{name}__old_{token}"
    if partition_by:
        # Few files per partition folder; adaptive execution splits a hot partition over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Always write to a staging name: a failed write may leave files at the
    # location it wrote to, which must never block the target's own location.
    try:
        writer.saveAsTable(quoted(staging))
    except Exception:
        drop_table(spark, staging)
        raise
    if not table_exists(spark, target):
        try:
            _rename(spark, staging, target)
        except AnalysisException:
            # Another writer may have created the target since.
            if not table_exists(spark, target):
                drop_table(spark, staging)
                raise
    if table_exists(spark, staging):
        old, new = describe_table(spark, target), describe_table(spark, staging)
        if not partition_by and all(old.get(k) == new.get(k) for k in _LAYOUT):
            _exchange_folders(spark, target, staging, old["location"], new["location"])
        else:
            _rename(spark, target, backup)
            try:
                _rename(spark, staging, target)
            except Exception:
                _rename(spark, backup, target)
                drop_table(spark, staging)
                raise
            drop_table(spark, backup)
    if partition_by:
        # A rename moves the folders but leaves the partitions' recorded locations behind.
        spark.sql(f"ALTER TABLE {quoted(target)} RECOVER PARTITIONS")
    # The target's folder now holds other files; drop any cached listing of it.
    spark.catalog.refreshTable(quoted(target))
    return spark.table(quoted(target))


def store_table_at(ws: Workspace, df: DataFrame, name: str, database: str, location: str) -> DataFrame:
    """Store ``df`` as ``database.name`` with the database at ``location``
    (created if needed; an existing database elsewhere is an error)."""
    phys = ws.create_database(database, location)
    return replace_table(df, f"{phys}.{check_identifier(name, 'table name')}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The permanent tables of a database as ``(database, table_name)``;
    temporary views are left out."""
    return (
        spark.sql("SHOW TABLES IN IDENTIFIER(:db)", args={"db": check_identifier(database, "database name")})
        .where("NOT isTemporary")
        .selectExpr("namespace AS database", "tableName AS table_name")
    )
