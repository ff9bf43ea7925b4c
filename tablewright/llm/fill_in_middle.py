"""Fill-in-the-middle transformation of training documents.

A text is cut in two places into prefix, middle and suffix. The middle is moved
to the end, after markers, so that a model learns to fill gaps from both sides.
Cuts fall between whole units, tokens or characters. They are found in the
UTF-8 bytes: a sparse index of the multibyte characters converts between places
in characters and in bytes, and ASCII text needs only arithmetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.characters import MultibyteIndex, next_character
from tablewright.llm.texts import byte_class, pieces

#: Marks before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Bytes that are indexed at a time, so that memory doesn't grow with the length of a text.
STRETCH_BYTES = 1 << 20

_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))


class _Stretch(NamedTuple):
    """A part of the data with the numbers of units and characters before it; ``starts`` of its units, if these aren't characters."""

    first: int
    units: int
    characters: int
    index: MultibyteIndex
    starts: np.ndarray | None

    def count(self) -> int:
        return self.index.n_characters if self.starts is None else len(self.starts)


def _stretches(data: np.ndarray, offsets: np.ndarray, unit: str, stretch_bytes: int) -> Iterator[_Stretch]:
    at = units = characters = 0
    while at < len(data):
        to = next_character(data, min(at + stretch_bytes, len(data)))
        part, starts = data[at:to], None
        if unit == "token":
            letter, opens = _LETTER[part], part & 0xC0 != 0x80
            opens[1:] &= ~(letter[1:] & letter[:-1])
            opens[0] &= not (at and letter[0] and _LETTER[data[at - 1]])
            opens[offsets[slice(*np.searchsorted(offsets, [at, to]))] - at] = True
            starts = np.flatnonzero(opens)
        stretch = _Stretch(at, units, characters, MultibyteIndex(part), starts)
        yield stretch
        at, units, characters = to, units + stretch.count(), characters + stretch.index.n_characters


def units_before(data: np.ndarray, offsets: np.ndarray, unit: str, stretch_bytes: int = STRETCH_BYTES) -> np.ndarray:
    """How many units lie before each offset; texts start at the offsets, and no unit crosses them."""
    before = np.zeros(len(offsets), np.int64)
    for stretch in _stretches(data, offsets, unit, stretch_bytes):
        later = slice(np.searchsorted(offsets, stretch.first, "right"), None)
        places = np.minimum(offsets[later] - stretch.first, stretch.index.n_bytes)
        inside = stretch.index.to_characters(places) if stretch.starts is None else np.searchsorted(stretch.starts, places)
        before[later] = stretch.units + inside
    return before


def places_of(units: np.ndarray, data: np.ndarray, offsets: np.ndarray, unit: str, stretch_bytes: int = STRETCH_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Where ascending numbers of units start, in bytes and in characters."""
    places, characters = np.full(len(units), len(data)), np.zeros(len(units), np.int64)
    end = 0
    for stretch in _stretches(data, offsets, unit, stretch_bytes):
        some = slice(*np.searchsorted(units, [stretch.units, stretch.units + stretch.count()]))
        numbers = units[some] - stretch.units
        found = stretch.index.to_bytes(numbers) if stretch.starts is None else stretch.starts[numbers]
        places[some] = stretch.first + found
        characters[some] = stretch.characters + stretch.index.to_characters(found)
        end = stretch.characters + stretch.index.n_characters
    characters[places == len(data)] = end
    return places, characters


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    markers: tuple[str, str, str] = MARKERS,
    unit: str = "token",
    doc_id: str = "doc_id",
    text: str = "text",
    stretch_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row; n counts the text's units.

    unit: ``token`` (a run of ASCII letters, or any other character) or
    ``character``. Both cuts are drawn by a hash of the seed and the id, so a
    rerun gives the same output. form is ``psm`` (prefix, suffix, middle), for
    ``suffix_first_percent`` of these ``spm`` (suffix, prefix, middle), or
    ``plain``: the text as it is, for ``plain_percent`` of all rows, for empty
    and null texts, and for those that contain a marker. Rows that repeat an id
    are cut by the same numbers, and so are all without one. A text is
    indexed in stretches; a task holds a few copies of its longest text.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"unit {unit!r} is neither token nor character")
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    content = F.coalesce(F.col(text), F.lit(""))
    plain = (content == "") | (drawn[2] % 100 >= 100 - plain_percent)
    for marker in markers:
        plain = plain | F.contains(content, F.lit(marker))
    form = F.when(plain, "plain").when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch["form"].to_pylist()
            first, second = batch["first"].to_numpy(), batch["second"].to_numpy()
            for texts in pieces(batch["text"]):
                rows = slice(texts.first, texts.last)
                before = units_before(texts.data, texts.offsets, unit, stretch_bytes)
                n = np.diff(before)
                cuts = np.sort([first[rows] % (n + 1), second[rows] % (n + 1)], axis=0)
                units = np.stack([before[:-1], before[:-1] + cuts[0], before[:-1] + cuts[1]], 1).ravel()
                places, characters = (x.reshape(-1, 3) for x in places_of(units, texts.data, texts.offsets, unit, stretch_bytes))
                content, outputs = memoryview(texts.data), []
                for kind, start, (_, a, b), end in zip(forms[rows], texts.offsets.tolist(), places.tolist(), texts.offsets[1:].tolist()):
                    if kind == "plain":
                        outputs.append(bytes(content[start:end]))
                    elif kind == "psm":
                        outputs.append(b"".join((prefix_mark, content[start:a], suffix_mark, content[b:end], middle_mark, content[a:b])))
                    else:
                        outputs.append(b"".join((suffix_mark, content[b:end], prefix_mark, content[start:a], middle_mark, content[a:b])))
                lengths = np.diff(characters, axis=1)
                whole = np.array([kind == "plain" for kind in forms[rows]], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][rows],
                        pa.array(n),
                        batch["form"][rows],
                        pa.array(lengths[:, 0], mask=whole),
                        pa.array(lengths[:, 1], mask=whole),
                        pa.array(outputs, pa.binary()).view(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), content.alias("text"), form.alias("form"), drawn[0].alias("first"), drawn[1].alias("second"))
    return rows.mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made the output from."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    moved = F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
    return F.when(form == "plain", output).otherwise(moved)
