"""Fill-in-the-middle cuts against a plain version over code points."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.characters import MultibyteIndex
from tablewright.llm.fill_in_middle import fill_in_middle, restore_text
from tests.llm.corpus import documents, texts

# Made up for the test: markers inside texts, signs of two to four bytes, and combining marks.
ODD = ["a<P>b", "<M>", "<S", "<", ">", "P>", "é", "日本語 text 日本", "\U0001f600\U0001f600 ab\U0001f600", "éé", "\x00\n\t", "ab" * 700 + "é" * 700]


def cut(doc_id, text, unit):
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]", text) if unit == "token" else list(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(parts), "plain", None, None, text
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h[3] % 100 < 20:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, stretch_bytes", [("token", 7), ("token", 1 << 20), ("character", 7), ("character", 1 << 20)])
def test_cuts_match_plain_version_and_are_undone(spark, unit, stretch_bytes):
    rows = documents(spark, [*texts(), *ODD, *ODD])
    found = fill_in_middle(rows, unit=unit, stretch_bytes=stretch_bytes).withColumn("restored", restore_text(F.col("output"), F.col("form")))
    expected = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    forms = Counter()
    for r in found.collect():
        assert tuple(r)[1:6] == cut(r["doc_id"], expected[r["doc_id"]], unit)
        assert r["restored"] == expected[r["doc_id"]]
        forms[r["form"]] += 1
    assert sum(forms.values()) == len(expected) and len(forms) == 3


def test_rows_without_an_id_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, None)], "doc_id long, text string")
    found = [tuple(r) for r in fill_in_middle(rows).collect()]
    assert sorted(found, key=str) == sorted([(i, *cut(i, t or "", "token")) for i, t in [(None, "a b"), (None, "a b"), (7, None)]], key=str)
    assert fill_in_middle(rows.limit(0)).count() == 0


def test_places_in_characters_and_bytes():
    text = "aé日\U0001f600b" * 3 + "plain"
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in characters])
    assert (index.to_bytes(characters) == places).all() and (index.to_characters(places) == characters).all()
    assert len(index.bytes) == 9 and index.n_characters == len(text)
