"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

The tables ``documents``, ``labels``, ``benchmark`` and ``pages`` are read as
``<data_dir>/<name>.parquet``. Where a job learns from labelled rows, a share
of the documents is held out by a checksum of the id, so that the result also
shows how well the model does on rows that it hasn't seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.contamination import find_contamination
from tablewright.llm.fill_in_middle import fill_in_middle, restore_text
from tablewright.llm.language import identify_language, learn_dictionaries
from tablewright.llm.mixing import mix_sources
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.quality import fit_quality, score_quality
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.repeated_bytes import remove_repeated_bytes
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.llm.secret_scan import OPAQUE, PATTERNS, find_secrets, spans_of
from tablewright.llm.toxicity import fit_toxicity, score_toxicity
from tablewright.llm.url_filter import filter_urls
from tablewright.sources.tables import read_input


#: Hosts (with their subdomains) and starts of paths that are allowed or blocked; the longest that fits decides.
LISTED_URLS = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def held_out(doc_id: str, parts: int, part: int) -> Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts)) == part


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labelled ones."""
    documents, away = read_input(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    model = fit_quality(documents, read_input(spark, data_dir, "labels").where(~away))
    return score_quality(documents, model).withColumn("held_out", away)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    documents, away = read_input(spark, data_dir, "documents"), held_out("doc_id", 5, 0)
    model = fit_toxicity(documents, read_input(spark, data_dir, "labels").where(~away))
    return score_toxicity(documents, model).withColumn("held_out", away)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the list allows or blocks the URL of every page."""
    return filter_urls(read_input(spark, data_dir, "pages"), spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with what these measure."""
    return apply_quality_rules(read_input(spark, data_dir, "documents"))


def find_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur twice or more."""
    return remove_repeated_bytes(read_input(spark, data_dir, "documents")).drop("removed")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    documents = read_input(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(documents.where(~held_out("doc_id", 4, 2)))
    return identify_language(documents, dictionaries).withColumn("held_out", held_out("doc_id", 4, 2))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, in runs of ten words."""
    found = find_contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "item_ids"), 256))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the runs of 13 words that an earlier one has."""
    return remove_repeated_passages(read_input(spark, data_dir, "documents"), keep_text=False).drop("kept_text")


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(read_input(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def transform_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document cut for fill-in-the-middle training, and of the text restored from it."""
    cut = fill_in_middle(read_input(spark, data_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has strings that may be credentials; those without a pattern only if few sources have them."""
    found = find_secrets(read_input(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda x: x["kind"] != OPAQUE)
    return found.select("doc_id", *map(of_kind, PATTERNS), F.sha2(spans_of(base), 256).alias("base_sha256"), spans_of(F.col("findings")).alias("spans"))
