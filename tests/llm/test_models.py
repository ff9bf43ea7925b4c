"""Language, quality and toxicity on made-up texts, judged on rows that the models haven't seen."""

import random

import numpy as np
import pyarrow as pa

from tablewright.llm.language import identify_language, keep_accepted, learn_dictionaries
from tablewright.llm.quality import fit_quality, score_quality
from tablewright.llm.toxicity import fit_toxicity, score_toxicity, terms
from tests.llm.corpus import documents, words

LABELS = "doc_id long, quality int, toxic int"


def labelled(spark, change, seed=0, n=300):
    """Every third text is changed and labelled 1 in both columns."""
    rows = [(i, change(words(seed + i, 60)) if i % 3 == 0 else " ".join(words(seed + i, 60))) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 == 0)) for i in range(n)], LABELS)


def right(scored):
    return np.mean([(r["doc_id"] % 3 == 0) == (r["predicted"] == 1) for r in scored.collect()])


def test_quality_tells_repetition(spark):
    model = fit_quality(*labelled(spark, lambda w: " ".join(x for x in w[:6] for _ in range(10))))
    assert right(score_quality(labelled(spark, lambda w: " ".join(x for x in w[:6] for _ in range(10)), 5000)[0], model)) > 0.95


def test_toxicity_finds_words_of_labelled_examples(spark):
    # Stand-ins for abusive words, made up for the test.
    change = lambda w: " ".join(w[:30] + ["zorkish", "zorkling"][: 1 + len(w[0]) % 2] + w[30:])
    scored = score_toxicity(labelled(spark, change, 5000)[0], fit_toxicity(*labelled(spark, change)))
    assert right(scored) == 1.0
    assert all(r["nearest_label"] == 1 for r in scored.where("predicted = 1").collect())


def test_nearest_examples_match_all_cosines(spark):
    change = lambda w: " ".join(w + ["zork" + "abcdef"[: 1 + len(x) % 5] for x in w[:4]])
    documents_, labels = labelled(spark, change)
    model = fit_toxicity(documents_, labels)
    texts = pa.array([r["text"] for r in documents_.orderBy("doc_id").collect()], pa.large_string())
    assert sum(len(found) for found, _ in terms(texts)) > 0
    rows = list(model.vectors(texts))
    dense = np.zeros((len(texts), len(model.vocabulary)))
    for i, term, weight in rows:
        dense[i, term] = weight
    for i, term, weight in rows[:40]:
        _, cosines = model.nearest(term, weight)
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][: len(cosines)])


def test_language_by_compression(spark):
    alphabets = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    draw, vocabulary = random.Random(5), words(1, 150)
    text = lambda letters: " ".join(draw.choices(vocabulary, k=50)).translate(str.maketrans("abcdefgh", letters))
    rows = [(i, text(list(alphabets.values())[i % 3]), list(alphabets)[i % 3]) for i in range(120)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = learn_dictionaries(known.where("doc_id < 60"))
    found = identify_language(known.where("doc_id >= 60"), dictionaries).collect()
    assert all(r["lang_pred"] == list(alphabets)[r["doc_id"] % 3] and r["accepted"] for r in found)


def test_odd_rows_and_missing_labels(spark):
    rows = documents(spark)
    nothing = spark.createDataFrame([], LABELS)
    assert {r["score"] for r in score_quality(rows, fit_quality(rows, nothing)).collect()} == {0.5}
    assert {r["score"] for r in score_toxicity(rows, fit_toxicity(rows, nothing)).collect()} == {0.0}
    model = fit_quality(*labelled(spark, lambda w: "w " * 60, n=60))
    assert all(0 <= r["score"] <= 1 for r in score_quality(rows, model).collect())
    found = {r["doc_id"]: r for r in identify_language(rows, learn_dictionaries(rows)).collect()}
    assert [found[i * 3]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert learn_dictionaries(rows.limit(0)) == {}


def test_language_of_copies_and_rows_kept_with_their_columns(spark):
    """All texts of one language are copies; columns are named like those used inside."""
    copies = [(i, "abc bcd cde " * 40, "aa", i) for i in range(3000)]
    others = [(i, " ".join("xyz" * (1 + (i + k) % 3) for k in range(60)), "bb", i) for i in range(300)]
    rows = spark.createDataFrame([*copies, *others, (1, None, "aa", 1), (2, "123", "aa", 2)], "doc_id long, text string, lang string, score long")
    dictionaries = learn_dictionaries(rows)
    assert set(dictionaries) == {"aa", "bb"} and all(dictionaries.values())
    kept = keep_accepted(rows, dictionaries)
    assert kept.schema == rows.schema
    assert kept.count() == identify_language(rows, dictionaries).where("accepted").count() == 3300
