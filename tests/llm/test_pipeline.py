"""The whole corpus pipeline on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def left_by_stages(spark, documents, data_dir, folder):
    """How many documents each stage before the mix leaves."""
    counts = []
    for number, (_, stage) in enumerate([(None, lambda *_: documents), *corpus_pipeline.STAGES[:-1]]):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
        counts.append(documents.count())
    return counts[1:]


def test_pipeline_leaves_a_mix_of_clean_documents(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, small_dir)
    assert after.columns == [*before.columns, "shard", "place"]
    kept = {r["doc_id"] for r in after.select("doc_id").distinct().collect()}
    assert 0.6 * before.count() < len(kept) < before.count()


def test_documents_without_an_id_are_judged_like_others(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = left_by_stages(spark, documents, small_dir, f"{tmp_path}/with")
    found = left_by_stages(spark, documents.withColumn("doc_id", F.lit(None).cast("long")), small_dir, f"{tmp_path}/without")
    # Which document of a group stays depends on the ids, and with it the passages that are left.
    assert found[:2] == expected[:2]
    assert all(abs(a - b) <= 0.05 * b for a, b in zip(found, expected))


def test_repeated_rows_are_reduced_to_one_and_mixed_once(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    documents.unionByName(documents).unionByName(documents).write.parquet(f"{tmp_path}/repeated")
    documents.write.parquet(f"{tmp_path}/once")
    once, repeated = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("once", "repeated"))
    one_of_each = [corpus_pipeline.keep_one_of_near_duplicates(spark, x, small_dir).select("doc_id").collect() for x in (once, repeated)]
    assert sorted(one_of_each[0]) == sorted(one_of_each[1])
    words = F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    mixed = corpus_pipeline.mix_to_target_weights(spark, repeated, small_dir).agg(words).first()[0]
    assert abs(mixed - 1.5 * repeated.agg(words).first()[0]) <= 10
