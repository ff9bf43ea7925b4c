"""Credentials in documents, told from examples by who else has them.

A sample key from a manual looks like a real one, but stands in the documents
of many owners. So every string that could be a credential is counted over the
whole corpus by the repositories and owners that have it. Matches of the fixed
patterns are always reported, with these counts. Random-looking strings without
such a pattern are reported only if they belong to few owners and repositories.

Texts are read once. Only the strings found are grouped, by a hash, with
counts made on each side of the shuffle; the strings themselves are not kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.characters import MultibyteIndex
from tablewright.llm.components import cut_lineage

#: A name such as ``token`` with a value, an access key and a hexadecimal key, in this order at equal places.
PATTERNS = {
    "assign": re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
    "access": re.compile(rb"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(rb"[0-9a-f]{16,}"),
}
ASSIGNED_LENGTH = 12

#: Strings that may be credentials without a pattern of their own, and ids that look like them.
OPAQUE = "opaque"
_OPAQUE = re.compile(rb"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}")
_UNIQUE_ID = re.compile(rb"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_TURN = re.compile(rb"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]")

KINDS = [*PATTERNS, OPAQUE]

_MATCH = pa.struct({"start": pa.int64(), "rank": pa.int32(), "end": pa.int64(), "value": pa.binary()})
_MATCHES = "array<struct<start:bigint,rank:int,end:bigint,value:binary>>"


def looks_random(string: bytes) -> bool:
    """Whether digits, small and capital letters alternate as often as in a random key."""
    return 4 * len(_TURN.findall(string)) >= len(string) and not _UNIQUE_ID.fullmatch(string)


def candidates(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, rank of the kind, end, value) of the strings in a text that may be credentials; places are bytes."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            value = match[2] if kind == "assign" else match[0]
            # A short value still ends where it ends, so the search doesn't start again inside it.
            if kind != "assign" or len(value) >= ASSIGNED_LENGTH:
                found.append((match.start(), rank, match.end(), value))
    spans = sorted((start, end) for start, _, end, _ in found)
    at, reached = 0, 0
    for match in _OPAQUE.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reached, at = max(reached, spans[at][1]), at + 1
        if reached <= match.start() and looks_random(match[0]):
            found.append((match.start(), len(PATTERNS), match.end(), match[0]))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"].cast(pa.large_binary()):
            content = text.as_py() or b""
            found = candidates(content)
            if found and not content.isascii():
                index = MultibyteIndex(np.frombuffer(content, np.uint8))
                starts, ends = (index.to_characters(np.array([x[i] for x in found])).tolist() for i in (0, 2))
                found = [(start, x[1], end, x[3]) for start, end, x in zip(starts, ends, found)]
            rows.append([{"start": s, "rank": r, "end": e, "value": hashlib.sha256(v).digest()} for s, r, e, v in found])
        columns = [pa.array(rows, pa.list_(_MATCH)) if name == "matches" else batch[name] for name in ("doc_id", "owner", "repository", "matches")]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "owner", "repository", "matches"])


def find_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str | None = None,
    max_owners: int = 2,
    max_repositories: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, findings) for each row; findings are ordered by start, then kind.

    A finding has start and end in characters (end excluded), its kind, the
    sha256 of its value, the numbers of owners and repositories that have the
    value, and ``live``: whether these are at most ``max_owners`` and
    ``max_repositories``. Strings of kind ``opaque`` are listed only if they
    are live and outside the other findings. Without a ``repository`` column
    each row is a repository of its own. Rows without an owner or a repository
    share one unknown one. A null or empty text has no findings; repeated rows
    and ids are kept.
    """
    columns = [F.col(doc_id).cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner")]
    columns += [(F.col(repository) if repository else F.lit(None)).cast("string").alias("repository"), F.col(text).alias("text")]
    scanned = documents.select(*columns).mapInArrow(_scan, f"doc_id long, owner string, repository string, matches {_MATCHES}")
    # Read twice below, and numbered, so it is written once.
    scanned = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()))
    holders = scanned.select("owner", "repository", F.explode(F.array_distinct("matches.value")).alias("value"))
    if repository:
        holders = holders.distinct()
    by_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    # Written too: joined as a plain table, so that a value with very many findings is split over several tasks.
    counts = cut_lineage(by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("match.rank") + 1)
    found = scanned.select("row", "doc_id", F.explode("matches").alias("match")).withColumn("value", F.col("match.value")).join(counts, "value")
    finding = F.struct("match.start", "match.rank", "match.end", kind.alias("kind"), F.lower(F.hex("value")).alias("value_sha256"), "owners", "repositories", live.alias("live"))
    listed = F.when(live | (F.col("match.rank") < len(PATTERNS)), finding)
    by_row = found.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(listed)).alias("findings")).select("doc_id", "findings")
    none = scanned.where(F.size("matches") == 0).select("doc_id", F.array().cast(by_row.schema["findings"].dataType).alias("findings"))
    return by_row.unionByName(none).withColumn("findings", F.transform("findings", lambda x: x.dropFields("rank")))


def spans_of(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
