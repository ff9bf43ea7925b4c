"""Language identification by compression.

A text compresses best after text of its own language. Each language has a
raw-content zstandard dictionary of sample documents; a text is compressed
with each of them and gets the language of the smallest output. A narrow
margin to the second smallest means that no language stands out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import releasing

UNDETERMINED = "und"

#: Bytes of sample text in each language's dictionary, and sample documents drawn for it at least.
DICTIONARY_BYTES = 96 << 10
SAMPLE_DOCUMENTS = 200

#: Texts are compressed in pieces of so many bytes, each after the dictionary alone, so that a long text doesn't outweigh it.
PIECE_BYTES = 4096
LEVEL = 6

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words joined by one space: case, digits and signs say little about a language."""
    return _BETWEEN_WORDS.sub(" ", text).lower()


def learn_dictionaries(documents: DataFrame, lang: str = "lang", text: str = "text", dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary per language from a sample of about twice its size, or SAMPLE_DOCUMENTS if these are more.

    The sample is drawn by a hash of the text, so it is the same on every run.
    Copies of a text are drawn once, and a document gives a part from anywhere in it.
    All dictionaries are cut to one length, as a longer one would win by size.
    The most frequent language comes first and wins ties.
    """
    documents = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and length(text) > 0")
    counts = documents.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()
    if not counts:
        return {}
    share = {r["lang"]: min(1.0, max(2 * dictionary_bytes / r["size"], SAMPLE_DOCUMENTS / r["n"])) for r in counts}
    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    # As each document gives an equal part at most, one long document doesn't fill a dictionary; nor do copies of one text.
    size, at = dictionary_bytes // 64, F.xxhash64("text")
    part = F.col("text").substr((1 + F.pmod(at, F.greatest(F.lit(1), F.length("text") - size + 1))).cast("int"), F.lit(size))
    parts = documents.select("lang", part.alias("part"), at.alias("at"))
    drawn = parts.where(F.pmod("at", F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000).dropDuplicates(["lang", "at"]).collect()
    for name in share.keys() - {r["lang"] for r in drawn}:
        # All its documents may be copies of few texts, none of which was drawn.
        drawn += parts.where(F.col("lang") == name).dropDuplicates(["at"]).orderBy("at").limit(SAMPLE_DOCUMENTS).collect()
    samples: dict[str, list[str]] = {r["lang"]: [] for r in counts}
    for r in sorted(drawn, key=lambda r: (r["at"], r["part"])):
        samples[r["lang"]].append(letters_only(r["part"]))
    frequent = sorted(counts, key=lambda r: (-r["n"], r["lang"]))
    joined = {r["lang"]: " ".join(samples[r["lang"]]).encode()[:dictionary_bytes] for r in frequent if samples[r["lang"]]}
    length = max(dictionary_bytes // 8, min(map(len, joined.values())))
    return {k: v[:length] for k, v in joined.items()}


def _judge(dictionaries: dict[str, bytes], min_margin: float) -> Callable[[str | None], tuple[str, float, float, bool]]:
    """A function that gives a text's language, score and margin, and whether it is accepted."""
    names, compressors = list(dictionaries), []
    for name in names:
        content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(dict_data=content, level=LEVEL, write_content_size=False, write_dict_id=False).compress)

    def judge(text: str | None) -> tuple[str, float, float, bool]:
        if not text or not names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, False
        data = letters_only(text).encode()
        parts = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(compress(part)) for part in parts) for compress in compressors]
        ranked = sorted(zip(sizes, range(len(names))))
        best = ranked[0][0]
        margin = (ranked[1][0] - best) / best if len(names) > 1 else 1.0
        return names[ranked[0][1]], 1 / sum(math.exp((best - x) / 2) for x in sizes), margin, margin >= min_margin

    return judge


def identify_language(
    documents: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin: float = 0.005,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, lang_pred, score, margin, accepted) for each row.

    margin is how much larger the second smallest output is, relative to the
    smallest; a text is accepted if it is at least ``min_margin``. score is
    the language's share in a softmax over the output sizes. A text that is
    null or has no letter is ``und`` with score 0 and isn't accepted.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(dictionaries, min_margin)
        for batch in batches:
            rows = [judge(value.as_py()) for value in batch["text"]]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "margin", "accepted"])

    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return documents.mapInArrow(releasing(identify), "doc_id long, lang_pred string, score double, margin double, accepted boolean")


def keep_accepted(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``identify_language`` accepts. They are judged where they are read."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(dictionaries, min_margin)
        for batch in batches:
            yield batch.filter(pa.array([judge(value.as_py())[3] for value in batch[text]], pa.bool_()))

    return documents.mapInArrow(releasing(keep), documents.schema)
