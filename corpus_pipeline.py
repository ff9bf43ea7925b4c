"""Preparation of a document corpus, from raw documents to a training mix.

``STAGES`` lists the steps. Each takes (spark, documents, data_dir) and returns
the documents that it leaves, with the columns of ``documents``; the last adds
the output shard and the place in it. ``documents`` are read from Parquet files,
whose rows are told apart by where they stand: ids may be missing or repeated. ``run`` writes every stage's result to
the session's shared folder and reads it again, so a lost executor never sends
the work back beyond the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import cut_lineage
from tablewright.llm.contamination import find_contamination
from tablewright.llm.language import keep_accepted, learn_dictionaries
from tablewright.llm.mixing import mix_sources, write_out_mix
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.operators.catalog import shared_folder
from tablewright.sources.tables import read_input


#: Rows of one file that can be numbered.
FILE_ROWS = 1 << 40


def _numbered(documents: DataFrame) -> DataFrame:
    """The documents with ``_row``, a number of each row that is the same whenever the files are read."""
    placed = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    names = sorted(r["_file"] for r in placed.select("_file").distinct().collect())
    files = documents.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    return placed.join(F.broadcast(files), "_file").select(*documents.columns, (F.col("_number") * FILE_ROWS + F.col("_at")).alias("_row"))


def _in_order(documents: DataFrame) -> DataFrame:
    """The documents, written with a ``_row`` that ascends with doc_id; those without one come last."""
    ordered = _numbered(documents).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "_row")
    folder = f"{shared_folder(documents.sparkSession)}/ordered-{uuid.uuid4().hex}"
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _keep(numbered: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``_row`` is a doc_id of ``kept``. Only these numbers are held; the texts pass by unsorted."""
    kept = kept.select(F.col("doc_id").alias("_row")).hint("shuffle_hash")
    return numbered.join(kept, "_row", "left_semi").select(numbered.columns).drop("_row")


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the corpus's languages."""
    return keep_accepted(documents, learn_dictionaries(documents))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; one without an id only if none has one."""
    numbered = _numbered(documents)
    groups = near_duplicate_groups(numbered, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    ids = numbered.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row").alias("rank"))
    firsts = groups.join(ids, "_row").groupBy("component_id").agg(F.min("rank").alias("first"))
    return _keep(numbered, cut_lineage(firsts.select(F.col("first._row").alias("doc_id"))))


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; one of which nothing is left goes."""
    ordered, cut = _in_order(documents), F.col("n_removed") > 0
    left = remove_repeated_passages(ordered, doc_id="_row").where("n_removed < n_words")
    left = left.select(F.col("doc_id").alias("_row"), "n_removed", F.when(cut, F.col("kept_text")).alias("kept_text"))
    documents_left = ordered.join(left, "_row")
    documents_left = documents_left.withColumn("text", F.when(cut, F.col("kept_text")).otherwise(F.col("text")))
    return documents_left.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(documents.columns)


def drop_contaminated_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    numbered = _numbered(documents)
    return _keep(numbered, find_contamination(numbered, read_input(spark, data_dir, "benchmark"), doc_id="_row").where("not contaminated"))


def mix_to_target_weights(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: pieces of documents with their shard and place."""
    numbered = _numbered(documents)
    return write_out_mix(numbered, mix_sources(numbered, row="_row"), row="_row").drop("_row")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_contaminated_documents),
    ("mix", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; a fresh folder holds what each leaves."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = read_input(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
