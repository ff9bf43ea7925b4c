"""Table folders in storage that no catalog table uses.

A stopped write leaves files that were never registered, and of two writers that
replace a table at once, one leaves files that nothing points to. Both are found
by comparing the folders under the databases' locations with the locations of
the catalog's tables. Where a table is stored decides, not its name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.catalog import Workspace, list_tables
from tablewright.operators.fanout import (
    count_by_folder,
    database_location,
    discard_folders,
    folder_of_row,
    listing_many_folders,
    table_locations,
)


def _spelled(folder: Column) -> Column:
    return F.rtrim(F.regexp_replace(folder, "^file:/+", "file:///"), F.lit("/"))


def _with_parents(folder: str) -> Column:
    """The folder and every folder around it."""
    return F.expr(f"transform(sequence(1, size(split({folder}, '/'))), n -> substring_index({folder}, '/', n))")


def find_leftover_folders(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """(database, folder, row_count) of the Parquet table folders under the locations of
    ``databases`` that none of their tables uses.

    Name all databases that may keep tables there. A folder that holds only
    leftovers is listed once, with all that lies in it; one without data files
    isn't listed. Files are listed, not read; rows are counted from footers."""
    names = [f"{db}.{r['table_name']}" for db in databases for r in list_tables(spark, db).collect()]
    locations = [(folder,) for folder in table_locations(spark, names) if folder]
    used = spark.createDataFrame(locations, "folder string").select(_spelled(F.col("folder")).alias("folder"))
    around = used.select(F.explode(_with_parents("folder")).alias("part")).distinct()
    places = [(db, database_location(spark, db)) for db in databases]
    bases = spark.createDataFrame(places, "database string, base string").withColumn("base", _spelled(F.col("base")))
    listing = spark.read.option("recursiveFileLookup", "true")
    with listing_many_folders(spark):
        files = listing.format("binaryFile").load([place for _, place in places]).select(folder_of_row()).distinct()
    parts = files.select("folder", F.explode(_with_parents("folder")).alias("part"))
    live = parts.join(used.select(F.col("folder").alias("part")), "part", "left_semi").select("folder").distinct()
    # The outermost folder inside a database's location that has no table in it.
    loose = parts.join(live, "folder", "left_anti").join(around, "part", "left_anti")
    inside = loose.join(bases, F.startswith("part", F.concat("base", F.lit("/"))))
    rank = F.struct(-F.length("base"), F.length("part"))
    outermost = inside.groupBy("folder").agg(F.min_by(F.struct("database", "part"), rank).alias("of")).select("folder", "of.*")
    outermost = outermost.checkpoint()
    roots = [r["part"] for r in outermost.select("part").distinct().collect()]
    if not roots:
        return spark.createDataFrame([], "database string, folder string, row_count bigint")
    with listing_many_folders(spark):
        rows = count_by_folder(listing.schema("anchor int").parquet(*roots))
    counted = outermost.join(rows, "folder", "left").groupBy("database", "part").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))
    return counted.select("database", F.col("part").alias("folder"), "row_count")


def remove_leftover_folders(ws: Workspace) -> DataFrame:
    """Remove the leftover folders of a workspace and return what they were.

    Only a fresh workspace is swept, as all that lies under its root was written
    by this run. For others, :func:`find_leftover_folders` lists what to look at."""
    if not ws.root or not ws.prefix:
        raise ValueError("only the folders of a fresh workspace are removed")
    databases = sorted(ws.databases())
    found = find_leftover_folders(ws.spark, databases).checkpoint()
    folders: dict[str, list[str]] = {}
    for row in found.collect():
        folders.setdefault(row["database"], []).append(row["folder"])
    for database, unused in folders.items():
        discard_folders(ws.spark, database, unused)
    return found
