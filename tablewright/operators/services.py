"""The two services of the table-lifecycle web service, as Spark jobs.

``/gen`` generates ``n`` records, replaces the named table with them and
returns what it reads back from storage; ``/request`` returns a named table.
Both decode every row against the record type before rendering JSON. The
scalable forms return one JSON object per row; the array form returns the
whole table as one JSON document, as the web service did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.json import to_json_array, to_json_rows
from tablewright.functions.records import decode_rows
from tablewright.operators.catalog import replace_table, scan_table
from tablewright.sources.generate import generate_sequence


def request_table(spark: SparkSession, table: str = "mytable") -> DataFrame:
    """Scan, decode and render a stored table: one ``{"name","value"}`` object
    per row. A null value fails the job naming field ``value`` at position 1;
    a missing table raises ``TABLE_OR_VIEW_NOT_FOUND``."""
    return to_json_rows(decode_rows(scan_table(spark, table)))


def request_document(spark: SparkSession, table: str = "mytable") -> DataFrame:
    """The ``/request`` answer: the whole decoded table as one JSON array
    (one row; ``[]`` for an empty table)."""
    return to_json_array(decode_rows(scan_table(spark, table)), order_by=["value", "name"])


def generate_table(spark: SparkSession, table: str = "mytable", n: int = 5) -> DataFrame:
    """The ``/gen`` service: replace ``table`` with ``n`` generated records and
    return the rows read back from storage as JSON objects."""
    replace_table(generate_sequence(spark, n), table)
    return request_table(spark, table)
