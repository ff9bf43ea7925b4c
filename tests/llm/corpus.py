"""Small corpora made up for the tests, with nulls, empty texts, copies and shared passages."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, left string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(n)]


def texts() -> list[str | None]:
    shared, base = " ".join(words(99, 60)), words(1, 150)
    near = base.copy()
    near[70] = "changed"
    return [
        None, "", "   ", "one", "One", "a b c d", " ".join(base), " ".join(base), " ".join(near), " ".join(near[:120]),
        *(" ".join(words(s, 40)) + " " + shared + "\n" + " ".join(words(s + 50, 30)) for s in range(2, 8)),
        "be " * 400, "é ß " * 90, "x" * 900, " ".join(words(20, 4000)), shared.upper(),
    ]


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """Columns named like those the operators use inside must do no harm."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i * 3 % 101, t, ("en", "de", None)[i % 3], (None, "a", "b")[i % 3], len(t or ""), i, "x") for i, t in enumerate(rows)], SCHEMA)
