"""JSON Lines export written by the executors.

An export is a managed table in JSON format: its folder holds UTF-8 JSON
Lines files, one object per row with nulls written as ``null``. Going through
the catalog means a rerun replaces the folder safely (the old export stays
readable until the new one is complete) and nothing outside the export's own
folder is ever removed. With ``partition_by`` every key value gets a folder of
its own, all written by one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.json import JSON_OPTIONS
from tablewright.operators.catalog import qualified, replace_table


def export_json(df: DataFrame, table: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as JSON Lines under the managed table ``table`` (replacing a
    previous export) and return the export read back with ``df``'s schema."""
    replace_table(df, table, fmt="json", partition_by=list(partition_by or []), options=JSON_OPTIONS)
    back = df.sparkSession.table(qualified(df.sparkSession, table))
    return back.select(*df.columns)
