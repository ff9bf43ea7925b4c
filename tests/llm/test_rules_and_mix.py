"""URL lists, quality rules and source mixing."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import mix_sources, write_out_mix
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.url_filter import filter_urls
from tests.llm.corpus import documents


def test_quality_measures_match_plain_counts(spark):
    rows = documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    for r in apply_quality_rules(rows).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://Shop.Example.ORG/es/1?x=/en/", "example.org/es/", "block"),
    ("https://example.org/en/12", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "org/", "allow"),
    ("https://example.org", None, "allow"),
    ("example.org/es/", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
])
def test_longest_listed_url_decides(spark, url, rule, verdict):
    listed = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")
    assert [(r["rule"], r["verdict"]) for r in filter_urls(pages, listed).collect()] == [(rule, verdict)] * 2


def test_mix_meets_its_targets(spark):
    rows = documents(spark)
    mixed = mix_sources(rows, block_words=16, shard_words=1000)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(rows, block_words=16, shard_words=1000).collect()}
    taken, targets, total = defaultdict(int), {}, 0
    for r in mixed.collect():
        assert r["taken"] <= 2 * r["size"] and r["taken"] == again[r["doc_id"]]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["target"] <= 2 * r["source_size"]
        total += r["size"]
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total + 1e-6
    assert all(abs(taken[s] - t) <= 2 + 0.01 * t for s, t in targets.items())
    written = write_out_mix(rows.drop("shard"), mixed)
    assert written.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] == sum(taken.values())


def test_mix_has_a_row_for_each_document_without_words_or_id(spark):
    rows = spark.createDataFrame([(None, "", "a"), (None, None, "a"), (3, "", "a"), (3, "", "a"), (4, "b c d", "a")], "doc_id long, text string, source string")
    assert sorted(((r["doc_id"], r["size"]) for r in mix_sources(rows).collect()), key=str) == sorted([(None, 0), (None, 0), (3, 0), (3, 0), (4, 3)], key=str)


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert mix_sources(none).count() == apply_quality_rules(none).count() == 0
