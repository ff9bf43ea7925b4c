"""Delimited text lines of the old warehouse format.

A line holds ``name``, U+0001, ``value`` in decimal; ``\\N`` stands for null.
There is no quoting, escaping or trimming: a trailing CR stays in the last
field. An integer is an optional sign and ASCII digits within the INT range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Field separator and null marker of delimited text tables.
FIELD_SEP = "\u0001"
NULL_MARK = "\\N"

# \A and \z anchor the whole text: Java's $ would also match before a final line break.
INT_TEXT = r"\A[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """INT value of ``text`` when it is an optional sign followed by ASCII
    digits and lies in the INT range, else null. Never raises."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def _fields(line: Column) -> Column:
    return F.split(line, FIELD_SEP, -1)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line into ``name`` and ``value`` as the old warehouse reads
    them: field 1 (or null for ``\\N``), and field 2 read as INT (null when
    missing, ``\\N`` or not an integer). Columns in ``keep`` are carried over."""
    fields = _fields(F.col(line_col))
    f1 = F.get(fields, 0)
    f2 = F.get(fields, 1)
    name = F.when(f1 == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(f1)
    value = F.when(f2.isNull() | (f2 == F.lit(NULL_MARK)), F.lit(None).cast("int")).otherwise(strict_int(f2))
    return lines.select(*keep, name.alias("name"), value.alias("value"))


def reject_reason(line: Column) -> Column:
    """Why a line does not fit the record layout, or null when it fits:
    ``field_count`` unless it holds exactly one separator, else ``bad_value``
    when field 2 is neither ``\\N`` nor an integer."""
    fields = _fields(line)
    f2 = F.get(fields, 1)
    return F.when(F.size(fields) != 2, F.lit("field_count")).when(
        (f2 != F.lit(NULL_MARK)) & strict_int(f2).isNull(), F.lit("bad_value")
    )


def line_rejects(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that do not fit, unchanged, with ``reason``."""
    return (
        lines.select(*keep, F.col(line_col).alias("line"), reject_reason(F.col(line_col)).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


#: Line numbers that one task looks through for the end of a record.
LINES_PER_BLOCK = 100_000


def split_records(lines: DataFrame) -> DataFrame:
    """Records that lie on several lines because their name holds newlines.

    A record ends at each line with a separator; lines without one before it
    are the earlier part of its name. A file is cut into blocks of line
    numbers, and a block takes the end of its last record from the blocks after
    it, so a file of any length is spread over many tasks. Lines after a
    file's last separator belong to no record.
    """
    file = ["table_name", "file_name"]
    ends = F.contains("line", F.lit(FIELD_SEP))
    lines = lines.select(*file, F.col("line_no").cast("long").alias("line_no"), "line", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("_block"))
    blocks = lines.groupBy(*file, "_block").agg(F.min(F.when(ends, F.col("line_no"))).alias("_first"))
    after = Window.partitionBy(*file).orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.withColumn("_next", F.min("_first").over(after)).drop("_first")
    # Read backwards, so that the next end is a running value.
    back = Window.partitionBy(*file, "_block").orderBy(F.desc("line_no"))
    placed = lines.withColumn("_end", F.min(F.when(ends, F.col("line_no"))).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    # A line with a separator right after another is a whole record; at the start of a block that isn't known yet.
    placed = placed.withColumn("_whole", ends & F.coalesce(F.lead(ends).over(back), F.lit(False))).where("not _whole")
    placed = placed.join(blocks, [*file, "_block"]).withColumn("last_line_no", F.coalesce("_end", "_next")).where("last_line_no is not null")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    records = placed.groupBy(*file, "last_line_no").agg(F.min("line_no").alias("first_line_no"), parts.alias("_parts")).where(F.size("_parts") > 1)
    joined = records.withColumn("line", F.array_join(F.col("_parts.line"), "\n"))
    return parse_lines(joined, keep=(*file, "first_line_no", "last_line_no"))
