"""Quality rules on what a text consists of.

A text that is too short or repeats itself fails at once. The others are
compared with their language: the shares of character classes and of common
words of a text are held against those of all documents in the same language,
by Jensen-Shannon distance. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import cut_lineage

#: Frequent short words of each language; documents in others are compared by character classes alone.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
}

#: Character classes that are counted one after the other; what is left is signs.
CHARACTER_CLASSES = (r"[a-z]+", r"[\x20\x09-\x0D]+", r"[^\x00-\x7F]+", r"[A-Z]+", r"[0-9]+")

SPACE = r"[\x20\x09-\x0D]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Largest distances, and the words a text needs before its common words are compared.
MAX_CHARACTER_DISTANCE = 0.28
MAX_COMMON_WORD_DISTANCE = 0.22
MIN_WORDS_FOR_COMMON_WORDS = 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three that occurs twice or more."""

    def count(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"]))
        # Runs may overlap: each adds the words up to the next one's start.
        return let(F.sort_array(F.transform(twice, lambda p: p["i"])), lambda at: F.aggregate(F.transform(at, lambda a, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - a, F.lit(3)))), F.lit(0), lambda s, x: s + x))

    windows = F.transform(F.slice(words, F.lit(1), F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    found = let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), count)))
    return F.when(F.size(words) > 3, found).otherwise(0).cast("long")


def _class_counts(text: Column) -> Column:
    """Characters in each class: every pattern takes its own out of what the ones before have left."""
    counts = []
    for pattern in CHARACTER_CLASSES:
        left = F.regexp_replace(text, F.lit(pattern), F.lit(""))
        counts.append(F.length(text) - F.length(left))
        text = left
    return F.array(*counts, F.length(text)).cast("array<bigint>")


def measure(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The counts that the rules need, one row per document."""
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    rest = F.regexp_replace("text", F.lit("[a-z]+"), F.lit(""))
    common = F.element_at(F.create_map(*(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v))))), F.col("lang"))
    # Each word with a blank on both sides, so that removing one leaves its neighbours whole.
    spaced = lambda w: F.concat(F.lit(" "), F.lower(F.array_join(w, "  ")), F.lit(" "))
    count = lambda content: F.transform(common, lambda c: ((F.length(content) - F.length(F.replace(content, F.concat(F.lit(" "), c, F.lit(" ")), F.lit("")))) / (F.length(c) + 2)).cast("long"))
    counted = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words"), let(spaced(w), count).alias("common")))
    measured = documents.select(
        "doc_id", "lang", counted.alias("words"), _class_counts(F.col("text")).alias("classes"),
        (F.length(rest) - F.length(F.translate(rest, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    word_chars = F.aggregate("classes", F.lit(0).cast("long"), lambda s, x: s + x) - F.get("classes", F.lit(1))
    return measured.select("doc_id", "lang", "words.*", word_chars.alias("word_chars"), "n_symbols", "n_dup_lines", "classes")


def distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    shares = lambda x: let(total(x), lambda t: F.transform(x, lambda v: v / F.greatest(t, F.lit(1e-9))))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    divergence = total(F.zip_with(shares(left), shares(right), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), divergence))


def apply_quality_rules(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The measures of every document, both distances, base_failed and kept.

    base_failed: fewer than MIN_WORDS words, or more than
    MAX_REPEATED_PERCENT of them in repeated runs of three. A document is kept
    if it passes this and is close enough to its language. A null text is
    empty. Documents without a language are compared with each other.
    """
    measured = cut_lineage(measure(documents, doc_id, text, lang))
    sums = lambda column, n: F.array(*(F.sum(F.get(column, F.lit(i))).cast("double") for i in range(n)))
    most = max(map(len, COMMON_WORDS.values()))
    languages = measured.groupBy("lang").agg(
        sums("classes", len(CHARACTER_CLASSES) + 1).alias("lang_classes"), sums("common", most).alias("lang_common"), F.sum("n_words").cast("double").alias("lang_words")
    ).withColumnRenamed("lang", "of_lang")
    joined = measured.join(languages, measured["lang"].eqNullSafe(languages["of_lang"]))
    doubles = lambda x: F.col(x).cast("array<double>")
    rest = lambda common, words: F.concat(common, F.array(F.greatest(F.lit(0.0), words - F.aggregate(common, F.lit(0.0), lambda s, v: s + v))))
    by_words = distance(rest(doubles("common"), F.col("n_words").cast("double")), rest(F.col("lang_common"), F.col("lang_words")))
    judged = joined.withColumn("character_distance", distance(doubles("classes"), F.col("lang_classes")))
    judged = judged.withColumn("common_word_distance", F.when(F.col("common").isNotNull() & (F.col("n_words") >= MIN_WORDS_FOR_COMMON_WORDS), by_words))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    close = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.coalesce("common_word_distance", F.lit(0.0)) <= MAX_COMMON_WORD_DISTANCE)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "common_word_distance",
        failed.alias("base_failed"), (~failed & close).alias("kept"),
    )
