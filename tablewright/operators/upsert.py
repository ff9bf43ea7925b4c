"""Insert-or-replace of rows by key into a Parquet catalog table.

Without a transactional table format, an upsert rewrites what it touches.
An unpartitioned table is rewritten whole through :func:`replace_table` (fit
for small state tables). A table partitioned by a column that never changes
for a key (such as the day of a call) is rewritten only in the partitions the
updates touch. Their new versions are written completely to a folder of their
own; then the catalog points each partition to its new version in one change,
and only after that the old files go. A stop between any two steps leaves every
partition whole, old or new, and the same upsert can be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.catalog import TABLE_FORMAT, quoted, replace_table, split_table_name, table_exists
from tablewright.operators.fanout import default_workers, discard_folders, folder_of_row, table_location, text_literal


def _specs(names: Sequence[str], rows: list) -> list[str]:
    return ["PARTITION (" + ", ".join(f"`{n}` = {text_literal(r[n])}" for n in names) + ")" for r in rows]


def _in_partitions(names: Sequence[str], partitions: list) -> Column:
    """Whether a row lies in one of these partitions, with missing values equal. As
    their values are in the condition, Spark reads no other partition."""
    return F.struct(*names).isin(*(F.struct(*(F.lit(p[n]).alias(n) for n in names)) for p in partitions))


def _partition_folders(spark: SparkSession, table: str, names: Sequence[str], partitions: list) -> dict[tuple, str]:
    """Where the files of each of these partitions lie; one without rows isn't listed."""
    rows = spark.table(quoted(table)).where(_in_partitions(names, partitions)).select(*names, folder_of_row()).distinct().collect()
    return {tuple(r[n] for n in names): r["folder"] for r in rows}


def _replace_partitions(rows: DataFrame, table: str, names: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` belong to, each in one change of the catalog."""
    spark, folder = rows.sparkSession, f"{table_location(rows.sparkSession, table)}/version_{uuid.uuid4().hex[:12]}"
    # Few files for each partition; adaptive execution still splits a large one over several tasks.
    rows.hint("rebalance", *names).write.partitionBy(*names).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(*names, folder_of_row()).distinct().collect()
    before = _partition_folders(spark, table, names, written)
    added, moved = [], []
    for row, spec in zip(written, _specs(names, written)):
        old = before.get(tuple(row[n] for n in names))
        if old:
            moved.append((f"ALTER TABLE {quoted(table)} {spec} SET LOCATION {text_literal(row['folder'])}", old))
        else:
            added.append(f"{spec} LOCATION {text_literal(row['folder'])}")
    if added:
        # A partition without rows may be in the catalog already.
        spark.sql(f"ALTER TABLE {quoted(table)} DROP IF EXISTS " + ", ".join(a.split(" LOCATION ")[0] for a in added))
        spark.sql(f"ALTER TABLE {quoted(table)} ADD " + " ".join(added))
    with ThreadPoolExecutor(max_workers=default_workers(spark)) as pool:
        list(pool.map(lambda x: spark.sql(x[0]), moved))
        spark.catalog.refreshTable(quoted(table))
    discard_folders(spark, split_table_name(table)[0] or spark.catalog.currentDatabase(), [old for _, old in moved])


def upsert(
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_by: Sequence[str] | None = None,
) -> None:
    """Make ``table`` hold ``updates`` for their keys and keep its other rows.

    ``updates`` must hold at most one row per key, and a key's partition
    values must never change. The table is created on first use."""
    spark = updates.sparkSession
    keys = list(keys)
    partition_by = list(partition_by or [])
    if not table_exists(spark, table):
        replace_table(updates, table, fmt=TABLE_FORMAT, partition_by=partition_by)
        return
    # Another session (such as a stream's) may have rewritten the table since this one listed it.
    spark.catalog.refreshTable(quoted(table))
    current = spark.table(quoted(table))
    columns = current.columns
    # The updates are used several times below; compute them once.
    updates = updates.select(*columns).persist()
    try:
        if partition_by:
            touched = updates.select(*partition_by).distinct().collect()
            if not touched:
                return
            current = current.where(_in_partitions(partition_by, touched))
        merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates).select(*columns)
        if partition_by:
            _replace_partitions(merged, table, partition_by)
        else:
            replace_table(merged, table)
    finally:
        updates.unpersist()
