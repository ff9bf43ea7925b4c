"""Delimited text table files parsed as they land.

Files land under ``<landing>/<table_name>/<file_name>``. Each file is read
whole (one row per file, so line numbers are exact), split into lines at
``\\n`` only (a CR stays in the line, as the old warehouse kept it), and
parsed into records. Spark's file source remembers which files it has taken
in its checkpoint, so each file is processed once even if it lands again or
the stream restarts; the Parquet file sink commits each micro-batch exactly
once. A single file must fit in one row (2 GB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.text import parse_lines
from tablewright.streaming.calls import ANY_AGE


def file_lines(files: DataFrame) -> DataFrame:
    """Lines of whole-file rows (``value``, ``_metadata``) with their table,
    file and 1-based line number. A final line break ends the last line; it
    does not start an empty one."""
    text = F.col("value")
    parts = F.split(text, "\n", -1)
    lines = (
        F.when(text == "", F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, "([^/]+)/[^/]+$", 1).alias("table_name"),
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(lines).alias("_pos", "line"),
    ).select("table_name", "file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_text_files(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The files under ``landing/<table>/<file>`` as a stream of whole-file rows."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(f"{landing.rstrip('/')}/*/*").select("value", "_metadata")


def start_text_files(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the parsed records of newly landed files to the Parquet folder ``output``."""
    records = parse_lines(
        file_lines(read_text_files(spark, landing, files_per_trigger)), keep=("table_name", "file_name", "line_no")
    )
    w = records.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
