"""Jobs over tables kept as delimited text lines: parse, list rejects, and
migrate each text table into a managed columnar table with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import line_rejects, parse_lines, reject_reason, split_records
from tablewright.operators import catalog as cat
from tablewright.operators.fanout import keyed_counts, write_tables
from tablewright.sources.tables import read_input

LINE_KEYS = ("table_name", "file_name", "line_no")


def parse_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line read as a record, as the old warehouse reads it."""
    return parse_lines(read_input(spark, data_dir, "warehouse_lines"), keep=LINE_KEYS)


def text_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that do not fit the record layout, with the reason."""
    return line_rejects(read_input(spark, data_dir, "warehouse_lines"), keep=LINE_KEYS)


def recover_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose names held newlines, put together from the lines that they were split over."""
    return split_records(read_input(spark, data_dir, "warehouse_lines"))


def migrate_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one managed (name, value) table per text table with its lines
    that fit, quarantine the others in a database of their own, and report both
    counts read back."""
    ws = cat.Workspace.fresh(spark, "migrate")
    db = ws.ensure("default")
    lines = read_input(spark, data_dir, "warehouse_lines")
    good = parse_lines(lines.where(reject_reason(F.col("line")).isNull()), keep=("table_name",))
    quarantine = cat.replace_table(line_rejects(lines, keep=LINE_KEYS), f"{ws.ensure('quarantine')}.text_lines")
    # Text tables whose every line was rejected still get their (empty) table.
    names = [tuple(r) for r in lines.select("table_name").distinct().collect()]
    written = write_tables(good, ["table_name"], lambda k: f"{db}.{k[0]}", ["name", "value"], groups=names)
    loaded = keyed_counts(spark, written, ["table_name"]).withColumnRenamed("rows", "rows_loaded")
    rejected = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return loaded.join(rejected, "table_name", "full").select(
        "table_name",
        F.coalesce("rows_loaded", F.lit(0).cast("bigint")).alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0).cast("bigint")).alias("rows_rejected"),
    )


# Reference SQL (DuckDB, input tables registered as views).

_FIELDS_CTE = r"""
WITH f AS (
  SELECT table_name, file_name, line_no, line, string_split(line, chr(1)) AS parts FROM warehouse_lines
),
v AS (
  SELECT *, len(parts) AS nparts, parts[1] AS f1, CASE WHEN len(parts) >= 2 THEN parts[2] END AS f2,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS ival
  FROM f
),
r AS (
  SELECT *, CASE WHEN nparts <> 2 THEN 'field_count'
                 WHEN f2 <> '\N' AND ival IS NULL THEN 'bad_value' END AS reason
  FROM v
)
"""

PARSED_TEXT_LINES_SQL = _FIELDS_CTE + r"""
SELECT table_name, file_name, line_no,
       CASE WHEN f1 = '\N' THEN NULL ELSE f1 END AS name,
       CASE WHEN f2 IS NULL OR f2 = '\N' THEN NULL ELSE ival END AS value
FROM r
"""

REJECTED_TEXT_LINES_SQL = _FIELDS_CTE + """
SELECT table_name, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

TEXT_TABLE_MIGRATION_COUNTS_SQL = _FIELDS_CTE + """
SELECT table_name, CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows_loaded,
       CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS rows_rejected
FROM r GROUP BY table_name
"""

SPLIT_RECORDS_SQL = r"""
WITH ended AS (
  SELECT *, min(CASE WHEN contains(line, chr(1)) THEN line_no END) OVER (
    PARTITION BY table_name, file_name ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_line_no
  FROM warehouse_lines
),
joined AS (
  SELECT table_name, file_name, min(line_no) AS first_line_no, last_line_no,
         string_split(string_agg(line, chr(10) ORDER BY line_no), chr(1)) AS parts
  FROM ended WHERE last_line_no IS NOT NULL GROUP BY table_name, file_name, last_line_no HAVING count(*) > 1
)
SELECT table_name, file_name, first_line_no, last_line_no, NULLIF(parts[1], '\N') AS name,
       CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS value
FROM joined
"""
