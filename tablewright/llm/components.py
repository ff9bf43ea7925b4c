"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.catalog import shared_folder


#: Links that one task handles. A small table of links would else be spread over as many files as there are tasks.
LINKS_PER_TASK = 500_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows, written to the session's shared checkpoint folder and read from there on."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until no link changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step is one grouping with a partial minimum and one join, and links end as
    one star around the smallest node of each component.
    """
    # Links point from the larger to the smaller node.
    star = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    tasks = 1 + star.count() // LINKS_PER_TASK
    star, before = star.coalesce(tasks), None
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("link"))
        star = small.select(F.col("link.v").alias("u"), F.col("link.m").alias("v")).where("u <> v")
        star = cut_lineage(star.coalesce(tasks).distinct().coalesce(tasks))
        now = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(star.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
