"""Runnable streaming jobs: start a stream over landed files, run it until
all available input is processed, and return the result table.

Each call works in the given workspace; running the same call again with the
same workspace and landing folder resumes from the checkpoints, processing
only what landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import catalog as cat
from tablewright.streaming.calls import (
    ANSWER_COLUMNS,
    GEN_STATE_COLUMNS,
    read_call_stream,
    run_to_end,
    start_gen_state,
    start_request_answers,
)
from tablewright.streaming.text_files import start_text_files


def run_gen_stream(
    spark: SparkSession, ws: cat.Workspace, landing: str, warehouses: DataFrame, files_per_trigger: int | None = 1
) -> DataFrame:
    """Apply the gen calls of the call log files in ``landing``; returns the
    per-table state, upserted per table name."""
    db = ws.ensure("default")
    queries = start_gen_state(
        spark,
        read_call_stream(spark, landing, files_per_trigger),
        warehouses,
        f"{db}.gen_state",
        f"{db}.rejected_calls",
        f"{ws.root}/checkpoints/gen_state",
    )
    run_to_end(queries)
    # The stream wrote through its own session; drop this session's cached listing.
    spark.catalog.refreshTable(f"{db}.gen_state")
    return spark.table(f"{db}.gen_state").select(*GEN_STATE_COLUMNS)


def run_request_stream(
    spark: SparkSession, ws: cat.Workspace, landing: str, warehouses: DataFrame, files_per_trigger: int | None = 1
) -> DataFrame:
    """Answer the request calls of the call log files in ``landing``; returns
    the answers, upserted per call id."""
    db = ws.ensure("default")
    query = start_request_answers(
        spark,
        read_call_stream(spark, landing, files_per_trigger),
        warehouses,
        f"{db}.request_gens",
        f"{db}.request_gen_hours",
        f"{db}.request_answers",
        f"{ws.root}/checkpoints/request_answers",
    )
    run_to_end([query])
    spark.catalog.refreshTable(f"{db}.request_answers")
    return spark.table(f"{db}.request_answers").select(*ANSWER_COLUMNS)


def run_text_file_stream(
    spark: SparkSession, ws: cat.Workspace, landing: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Parse the text table files landed under ``landing``; returns every
    record parsed so far."""
    output = f"{ws.root}/text_records"
    query = start_text_files(
        spark, landing, output, f"{ws.root}/checkpoints/text_files", files_per_trigger=files_per_trigger
    )
    run_to_end([query])
    return spark.read.parquet(output)
