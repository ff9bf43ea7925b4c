"""Near duplicates, repeated passages and bytes, and benchmark passages against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import repeated_bytes
from tablewright.llm.components import connected_components
from tablewright.llm.contamination import find_contamination
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.repeated_bytes import remove_repeated_bytes
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.llm.shards import pack_ascending, unpack_ascending
from tablewright.llm.texts import find_words, pieces
from tests.llm.corpus import documents, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(spark):
    rows = documents(spark)
    sets = {}
    for r in rows.collect():
        w = (r["text"] or "").translate(LOWER).encode().split()
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = min(component[i], component[j])
    found = by_id(near_duplicate_groups(rows))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(set(component.values())) < len(component)


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_duplicate_groups(documents(spark, []).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted(near_duplicate_groups(rows).collect(), key=str) == sorted([(None, 1, None, True), (None, 1, None, True), (4, 1, 4, True)], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("shard_bytes", [500, 1 << 22])
def test_repeated_passages_match_brute_force(spark, shard_bytes):
    rows = documents(spark)
    first, expected = {}, {}
    texts = sorted((r["doc_id"], (r["text"] or "").encode().split()) for r in rows.collect())
    for i, w in texts:
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in texts:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), kept.decode(), hashlib.sha256(kept).hexdigest())
    found = by_id(remove_repeated_passages(rows, shard_bytes=shard_bytes))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected
    assert sum(x[1] for x in expected.values()) > 300


def test_passages_of_different_long_words_are_not_repeats(spark):
    # Thue-Morse words: polynomials of their letters are equal modulo 2 ** 64 for any odd base.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = [f"w{i}" for i in range(12)]
    rows = spark.createDataFrame([(i, " ".join([first, *rest])) for i, first in enumerate([one, other, one])], "doc_id long, text string")
    assert {i: r["n_removed"] for i, r in by_id(remove_repeated_passages(rows)).items()} == {0: 0, 1: 0, 2: 13}


@pytest.mark.parametrize("shard_bytes", [700, 1 << 22])
def test_repeated_bytes_match_brute_force(spark, shard_bytes):
    rows = documents(spark)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in rows.collect()}
    times = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    for r in remove_repeated_bytes(rows, shard_bytes=shard_bytes).collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - 199):
            if times[text[k : k + 200]] > 1:
                gone[k + 1 : k + 201] = True
        turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        assert [tuple(s) for s in r["removed"]] == list(zip(turns[::2], turns[1::2]))
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(text), int(gone.sum()), len(turns) // 2, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 22])
def test_a_passage_in_many_surroundings_is_not_compared_in_one_place(spark, monkeypatch, shard_bytes):
    compare = repeated_bytes.repeated_strings

    def compare_few(keys, *others):
        assert max(Counter(keys.tolist()).values()) <= 100
        return compare(keys, *others)

    monkeypatch.setattr(repeated_bytes, "repeated_strings", compare_few)
    monkeypatch.setattr(repeated_bytes, "KEY_CONTEXTS", 100)
    passage = " ".join(words(99, 90))[:330]
    around = [" ".join(words(s, 80)) for s in range(1000, 1600)]
    rows = spark.createDataFrame([(i, f"{a}{chr(0x100 + i)}{passage}{chr(0x500 + i)}{a[::-1]}") for i, a in enumerate(around)], "doc_id long, text string")
    texts = {r["doc_id"]: r["text"].encode() for r in rows.collect()}
    times = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    found = remove_repeated_bytes(rows, shard_bytes=shard_bytes).collect()
    assert len(found) == 600
    for r in found:
        text = texts[r["doc_id"]]
        starts = [k for k in range(len(text) - 199) if times[text[k : k + 200]] > 1]
        assert [tuple(s) for s in r["removed"]] == [(starts[0], starts[-1] + 200)]


@pytest.mark.parametrize("block_bytes", [200, 1 << 24])
def test_contamination_matches_brute_force(spark, block_bytes):
    rows = documents(spark)
    items = [(1, " ".join(words(99, 60)[5:30])), (2, "One!"), (3, None), (4, "?!"), (5, " ".join(words(7, 12))), (6, "never seen here at all")]
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for i, t in items:
        w = tokens(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(i))
    expected = {}
    for r in rows.collect():
        w, hit, found = tokens(r["text"]), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected[r["doc_id"]] = (len(w), len(hit), len(found), sorted(found), bool(hit))
    got = by_id(find_contamination(rows, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes))
    assert {i: tuple(r)[1:6] for i, r in got.items()} == expected
    assert max(r["longest"] or 0 for r in got.values()) == 25


@pytest.mark.parametrize("block_bytes", [20, 1 << 24])
def test_contamination_of_documents_without_an_id_of_their_own(spark, block_bytes):
    rows = spark.createDataFrame([(None, "a b c"), (None, "x y z"), (None, "k l m"), (5, "a b c"), (5, "k l m"), (5, "k l m")], "doc_id long, text string")
    items = spark.createDataFrame([("1", "a b c"), ("2", "x y z"), ("3", "never seen here"), ("4", "nor this one")], "item_id string, text string")
    found = find_contamination(rows, items, block_bytes=block_bytes).select("doc_id", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 3, ["1"]), (None, 3, ["2"]), (None, 0, []), (5, 3, ["1"]), (5, 0, []), (5, 0, [])], key=str)


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert remove_repeated_passages(none).count() == remove_repeated_bytes(none).count() == 0
    assert find_contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_words_hash_alike_only_if_they_are_equal():
    found = ["a", "a\0", "abcdefgh", "abcdefgh\0", "abcdefghi", "Abcdefghi", "x" * 64, "x" * 65, "x" * 200, "x" * 199 + "y", "é", "e"]
    hashes, lower = (find_words(next(pieces(pa.array([" ".join(found + found)]))), lower=folded).hashes for folded in (False, True))
    assert len(set(hashes)) == len(found) and (hashes[: len(found)] == hashes[len(found) :]).all()
    assert len(set(lower)) == len(found) - 1 and lower[4] == lower[5]


def test_ascending_numbers_survive_packing():
    for numbers in ([], [0], [0, 1, 65534, 65535, 65536, 400_000, 2**26 - 1], [65535], list(range(7, 2**26, 2**20))):
        assert unpack_ascending(pack_ascending(np.array(numbers, np.int64))).tolist() == numbers
