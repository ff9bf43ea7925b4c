"""JSON rendering of records.

Every object is rendered by Spark's ``to_json`` with ``ignoreNullFields``
off, so a null field is written as ``null`` rather than left out, text is
escaped per JSON and other Unicode is kept as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_object(*cols: str | Column) -> Column:
    """Compact JSON object of the given columns, keys in the given order."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def to_json_rows(df: DataFrame) -> DataFrame:
    """One compact JSON object per row, as column ``json``; a narrow projection."""
    return df.select(json_object(*df.columns).alias("json"))


def to_json_array(
    df: DataFrame,
    by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Assemble the rows of ``df`` into JSON arrays, one document per ``by`` group.

    Elements are the columns not in ``by``, ordered by ``order_by`` and then by
    the whole element, ascending with nulls first; identical elements are
    adjacent. Without ``by`` the result is one row, ``[]`` for an empty input.

    The work is split in two aggregations so that a hot group is not rendered
    by one task: identical elements are first counted with a map-side partial
    aggregation and rendered once; the second step only sorts and joins the
    pre-rendered pieces of each group. The final document of a group is still
    one string in one row, so a group's JSON must fit in a single value; use
    :func:`to_json_rows` or a JSON export for tables of unbounded size.
    """
    by = list(by)
    elems = [c for c in df.columns if c not in by]
    if not elems:
        raise ValueError("to_json_array needs at least one element column")
    for f in df.schema.fields:
        if f.name in elems and isinstance(f.dataType, MapType):
            raise ValueError(f"column '{f.name}' is a map and cannot be ordered")
    keys = list(order_by) + [c for c in elems]
    counted = df.groupBy(*by, *elems).agg(F.count(F.lit(1)).alias("_n"))
    piece = F.array_join(F.array_repeat(json_object(*elems), F.col("_n").cast("int")), ",")
    sort_struct = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], piece.alias("_piece"))
    grouped = counted.groupBy(*by).agg(F.sort_array(F.collect_list(sort_struct)).alias("_items"))
    body = F.array_join(F.transform("_items", lambda s: s["_piece"]), ",")
    return grouped.select(*by, F.concat(F.lit("["), body, F.lit("]")).alias("json"))
