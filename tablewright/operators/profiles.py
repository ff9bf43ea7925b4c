"""Per-table profiles of stored records: counts, decode failures, repeats,
and whether a table is still exactly what the generator made.

Two aggregations: first per distinct row (so repeated rows, including a hot
table's, collapse map-side), then per table. No step holds a table's rows in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _generated_name(name: Column, value: Column) -> Column:
    return F.coalesce(name == F.concat(F.lit("data_"), value.cast("string")), F.lit(False))


def table_profiles(records: DataFrame, keys: Sequence[str] = ("database", "table_name")) -> DataFrame:
    """One row per table with ``row_count``, ``bad_rows`` (null value),
    ``null_names``, ``distinct_rows`` (nulls equal), ``max_copies``,
    ``min_value``, ``max_value`` and ``foreign_rows`` (distinct rows not of the
    form ``('data_<i>', i)``)."""
    keys = list(keys)
    distinct_rows = records.groupBy(*keys, "name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("bad_rows"),
        F.sum(F.when(F.col("name").isNull(), F.col("_n")).otherwise(0)).alias("null_names"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_n").alias("max_copies"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.when(_generated_name(F.col("name"), F.col("value")), 0).otherwise(1)).alias("foreign_rows"),
    )


def identical_contents(records: DataFrame) -> DataFrame:
    """Tables that hold the same bag of rows as another, with the first table of their group.

    A table's content is its row count and two independent 64-bit hashes of
    each row, summed up, so tables of any size are compared without sorting."""
    row = [F.col("name").isNull(), F.col("value").isNull(), F.col("name"), F.col("value")]
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), *row).cast("decimal(38,0)"))
    tables = records.groupBy("database", "table_name").agg(F.count("*").alias("row_count"), total(1).alias("_a"), total(2).alias("_b"))
    content = ["row_count", "_a", "_b"]
    groups = tables.groupBy(*content).agg(F.min(F.struct("database", "table_name")).alias("_first"), F.count("*").alias("_tables")).where("_tables > 1")
    return tables.join(groups, content).select(
        "database", "table_name", "row_count", F.col("_first.database").alias("first_database"), F.col("_first.table_name").alias("first_table_name")
    )


def differing_records(records: DataFrame) -> DataFrame:
    """Records whose number of rows differs among the databases that hold a table of one name.

    One row per such record and database, with the number of rows there (0
    where it is missing). Nulls are equal. Rows are counted before they are
    shuffled, so a record repeated many times costs no more than another."""
    copies = records.groupBy("table_name").agg(F.collect_set("database").alias("_databases")).where(F.size("_databases") > 1)
    counts = records.groupBy("table_name", "name", "value", "database").agg(F.count("*").alias("_n"))
    counts = counts.groupBy("table_name", "name", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("database", "_n"))).alias("_rows"), F.min("_n").alias("_least"), F.max("_n").alias("_most")
    )
    differ = (F.size("_rows") < F.size("_databases")) | (F.col("_least") < F.col("_most"))
    return counts.join(copies, "table_name").where(differ).withColumn("database", F.explode("_databases")).select(
        "table_name", "name", "value", "database", F.coalesce(F.try_element_at("_rows", F.col("database")), F.lit(0)).alias("row_count")
    )


def is_generated(row_count: Column, expected: Column, profile_prefix: str = "") -> Column:
    """True when a profiled table equals ``{('data_<i>', i) : 0 <= i < expected}``
    with each record once: as many rows as expected, all of generated form, no
    repeats, and every value in range (so the values are exactly 0..n-1)."""
    p = profile_prefix
    rows_ok = F.coalesce(row_count, F.lit(0)) == expected
    shape_ok = (
        (F.col(f"{p}foreign_rows") == 0)
        & (F.col(f"{p}max_copies") == 1)
        & (F.col(f"{p}min_value") >= 0)
        & (F.col(f"{p}max_value") < expected)
    )
    return rows_ok & ((expected == 0) | F.coalesce(shape_ok, F.lit(False)))
