"""tablewright: the life cycle of record tables on Spark.

Generate numbered records, store and safely replace named tables at chosen
storage locations, read and query them, check rows against a record type,
render and export JSON, replay a service call log (in batch and as a stream),
and migrate tables kept as delimited text files.

Every operator is a plain function over ``SparkSession`` / ``DataFrame`` built
from the public DataFrame, SQL and catalog APIs, so the work runs on the
executors and Catalyst plans it.
"""
from tablewright.functions.json import to_json_array, to_json_rows
from tablewright.sources.generate import generate_sequence

__all__ = [
    "generate_sequence",
    "to_json_array",
    "to_json_rows",
]
