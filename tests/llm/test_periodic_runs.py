"""Periodic runs against a plain search of every period."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.ordered_places import BLOCK_PLACES, OrderedPlaces
from tablewright.llm.periodic_runs import find_periodic_runs, strongest_run
from tests.llm.corpus import documents, texts


def plain_runs(words, min_words, min_periods):
    """Every maximal stretch for each period, without those that have a smaller period too."""
    found = []
    for q in range(1, len(words) // min_periods + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + q
                part = words[start : start + length]
                if length >= max(min_words, min_periods * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    """Made up for the test: few different words, with ends and middles that repeat."""
    draw = random.Random(5)
    rows = []
    for _ in range(700):
        words = [draw.choice("ab" if draw.random() < 0.5 else ["a", "é", "日本", "ccc"]) for _ in range(draw.randint(1, 120))]
        a, p = draw.randrange(len(words)), draw.randint(1, 30)
        for i in range(a + p, min(len(words), a + p * draw.randint(2, 9))):
            words[i] = words[i - p]
        rows.append(draw.choice([" ", "\n", " \t "]).join(words))
    return rows


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (5, 2)])
def test_runs_match_a_search_of_every_period(spark, min_words, min_periods):
    rows = documents(spark, [*(t for t in texts() if len(t or "") < 9000), *looping_texts()]).withColumn("doc_id", F.col("shard").cast("long"))
    expected = {r["doc_id"]: (r["text"] or "").encode().split() for r in rows.collect()}
    found, total = find_periodic_runs(rows, min_words, min_periods).withColumn("best", strongest_run(F.col("runs"))).collect(), 0
    assert len(found) == len(expected)
    for r in found:
        words = expected[r["doc_id"]]
        runs = plain_runs(words, min_words, min_periods)
        assert (r["n_words"], [tuple(x) for x in r["runs"]]) == (len(words), runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert r["best"] == (min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else None)
        total += len(runs)
    assert total > 100


def test_long_text_and_rows_without_ids(spark):
    loop = " ".join(f"w{i}" for i in range(5000))
    rows = spark.createDataFrame([(None, " ".join([loop] * 20)), (None, None), (None, "be " * 200_000), (None, "be " * 200_000)], "doc_id long, text string")
    found = sorted((r["n_words"], [tuple(x) for x in r["runs"]], len(r["collapsed"])) for r in find_periodic_runs(rows).collect())
    assert found == [(0, [], 0), (100_000, [(0, 100_000, 5000)], len(loop)), *[(200_000, [(0, 200_000, 1)], 2)] * 2]
    assert find_periodic_runs(rows.limit(0)).count() == 0


def test_united_places_name_their_new_neighbours():
    draw = random.Random(3)
    places = draw.sample(range(100_000), 3 * BLOCK_PLACES)
    sets = [OrderedPlaces(p) for p in places]
    while len(sets) > 1:
        a, b = sets.pop(draw.randrange(len(sets))), sets.pop(draw.randrange(len(sets)))
        a, b = (a, b) if a.size >= b.size else (b, a)
        of, pairs = {**dict.fromkeys(a, 0), **dict.fromkeys(b, 1)}, None
        if len(sets) % 50 == 0:
            both = sorted(of)
            pairs = {(x, y) for x, y in zip(both, both[1:]) if of[x] != of[y]}
        found = a.unite(b)
        assert pairs is None or (set(found) == pairs and list(a) == both)
        sets.append(a)
    assert list(sets[0]) == sorted(places)
