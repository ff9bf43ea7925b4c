"""Tables whose rows and schema change together in one step.

Spark can't change a stored table's schema and files at once, so replacing one
by another of a different schema leaves a moment without any table. A published
table is a view instead, which points to the stored table with its current
version. A new version is written completely before the view turns to it in one
change of the catalog. Readers find the old or the new version at any moment,
and a stop between any two steps leaves a readable one.

The version before the current one is kept, so that readers who have started on
it can finish. What concurrent writers or a stopped one leave behind is found by
:func:`unused_versions`.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.catalog import TABLE_FORMAT, describe_table, drop_table, list_tables, qualified, quoted, split_table_name, table_exists

_VERSION = re.compile(r"(.+)__v[0-9a-f]{12}\Z")
_POINTER = re.compile(r"SELECT \* FROM `(\w+)`\.`(\w+)`\Z")
_BEFORE = "version.before"


def _full_name(spark: SparkSession, table: str) -> str:
    return qualified(spark, table).replace("`", "")


def current_version(spark: SparkSession, table: str) -> str | None:
    """The stored table that a published one points to; None if there is no published table of that name."""
    if not table_exists(spark, table):
        return None
    found = _POINTER.match(describe_table(spark, _full_name(spark, table)).get("view_text", ""))
    return f"{found[1]}.{found[2]}" if found and _VERSION.match(found[2]) else None


def _before(spark: SparkSession, version: str) -> str | None:
    return describe_table(spark, version).get("table_properties", {}).get(_BEFORE) if table_exists(spark, version) else None


def _point(spark: SparkSession, target: str, version: str) -> None:
    select = f"AS SELECT * FROM {quoted(version)}"
    if not table_exists(spark, target):
        try:
            spark.sql(f"CREATE VIEW {quoted(target)} {select}")
            return
        except AnalysisException:
            # Another writer may have published it since.
            if not table_exists(spark, target):
                raise
    spark.sql(f"ALTER VIEW {quoted(target)} {select}")


def publish_table(df: DataFrame, table: str, fmt: str = TABLE_FORMAT) -> DataFrame:
    """Publish ``df`` as ``table``, in place of the version that is there, if any.

    ``df`` may read the table itself, and may have any schema. A failed write
    leaves the current version as it was. Of several writers, the last one
    wins. A name that is taken by a plain table or view is an error. Returns a
    scan of the table."""
    spark, target = df.sparkSession, _full_name(df.sparkSession, table)
    database, name = split_table_name(target)
    before = current_version(spark, table)
    if before is None and table_exists(spark, table):
        raise ValueError(f"{table} exists and is not a published table")
    version = f"{database}.{name}__v{uuid.uuid4().hex[:12]}"
    try:
        df.write.format(fmt).saveAsTable(quoted(version))
        if before:
            spark.sql(f"ALTER TABLE {quoted(version)} SET TBLPROPERTIES ('{_BEFORE}' = '{before}')")
        _point(spark, target, version)
    except Exception:
        if current_version(spark, table) != version:
            drop_table(spark, version)
        raise
    outdated = before and _before(spark, before)
    if outdated:
        drop_table(spark, outdated)
    return spark.table(quoted(target))


def drop_published(spark: SparkSession, table: str) -> None:
    """Drop a published table with its stored versions; a missing one is no error."""
    version = current_version(spark, table)
    if version is None:
        return
    spark.sql(f"DROP VIEW IF EXISTS {qualified(spark, table)}")
    while version:
        before = _before(spark, version)
        drop_table(spark, version)
        version = before


def unused_versions(spark: SparkSession, database: str, older_than: dt.timedelta = dt.timedelta(days=1)) -> list[str]:
    """Stored versions in a database that no published table points to or has just replaced.

    Younger ones are left out, as a writer may be about to publish them."""
    names = [r["table_name"] for r in list_tables(spark, database).collect()]
    used = set()
    for name in {m[1] for m in map(_VERSION.match, names) if m}:
        version = current_version(spark, f"{database}.{name}")
        used |= {version, version and _before(spark, version)}
    stored = [f"{database}.{name}" for name in names if _VERSION.match(name)]
    latest = dt.datetime.now(dt.timezone.utc) - older_than
    created = lambda t: dt.datetime.fromisoformat(describe_table(spark, t)["created_time"])
    return sorted(t for t in stored if t not in used and created(t) <= latest)


def drop_unused_versions(spark: SparkSession, database: str, older_than: dt.timedelta = dt.timedelta(days=1)) -> list[str]:
    """Drop what :func:`unused_versions` finds, and return it."""
    unused = unused_versions(spark, database, older_than)
    for table in unused:
        drop_table(spark, table)
    return unused
