"""The record generator: ``("data_<i>", i)`` for ``0 <= i < n``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROWS = 2**31 - 1


def check_n(n) -> int:
    """``n`` must be an int in ``0..2^31-1`` (the service's INT parameter)."""
    if isinstance(n, bool) or not isinstance(n, int) or not 0 <= n <= MAX_ROWS:
        raise ValueError(f"n must be an integer in 0..{MAX_ROWS}, got {n!r}")
    return n


def generate_sequence(spark: SparkSession, n: int = 5, num_partitions: int | None = None) -> DataFrame:
    """``n`` records ``("data_<i>", i)``, names without zero padding.

    Built on ``spark.range``, so the rows are produced on the executors in
    parallel slices and never pass through the driver."""
    check_n(n)
    return spark.range(0, n, 1, num_partitions).select(
        F.concat(F.lit("data_"), F.col("id").cast("string")).alias("name"),
        F.col("id").cast("int").alias("value"),
    )


def generated_rows_sql(n: int) -> str:
    """SQL text of the same rows, for a view that defines a generated table
    without storing it. ``n`` is checked, so the text is safe to embed."""
    return (
        "SELECT concat('data_', CAST(id AS STRING)) AS name, CAST(id AS INT) AS value "
        f"FROM range({check_n(n)})"
    )
