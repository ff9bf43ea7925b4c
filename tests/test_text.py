"""Delimited text lines: parsing and reject reasons."""

import pytest

from tablewright.functions.text import line_rejects, parse_lines
from tablewright.plans.text_tables import PARSED_TEXT_LINES_SQL, REJECTED_TEXT_LINES_SQL, parse_text_tables, text_line_rejects
from tests.oracle import assert_matches

S = "\u0001"

CASES = [
    # line, name, value, reject reason
    (f"a{S}1", "a", 1, None),
    (f"\\N{S}5", None, 5, None),
    (f"a{S}\\N", "a", None, None),
    (f"a{S}+7", "a", 7, None),
    (f"a{S}007", "a", 7, None),
    (f"a{S}-2147483648", "a", -2147483648, None),
    (f"a{S}2147483648", "a", None, "bad_value"),
    (f"a{S}3000000000", "a", None, "bad_value"),
    (f"a{S}12a", "a", None, "bad_value"),
    (f"a{S} 42", "a", None, "bad_value"),
    (f"a{S}4.0", "a", None, "bad_value"),
    (f"a{S}NULL", "a", None, "bad_value"),
    (f"a{S}", "a", None, "bad_value"),
    (f"a{S}12\r", "a", None, "bad_value"),
    (f"a\r{S}12", "a\r", 12, None),
    ("", "", None, "field_count"),
    ("only a name", "only a name", None, "field_count"),
    (f"a{S}1{S}extra", "a", 1, "field_count"),
    (f" a {S}1", " a ", 1, None),
]


@pytest.mark.parametrize("line,name,value,reason", CASES)
def test_parse_and_reject(spark, line, name, value, reason):
    df = spark.createDataFrame([("t", line)], "table_name string, line string")
    parsed = parse_lines(df, keep=("table_name",)).first()
    assert (parsed.name, parsed.value) == (name, value)
    rejects = line_rejects(df).collect()
    assert [r.reason for r in rejects] == ([reason] if reason else [])


def test_parse_matches_reference_sql_on_odd_rows(spark, odd_dir):
    assert_matches(parse_text_tables(spark, odd_dir), odd_dir, PARSED_TEXT_LINES_SQL)


def test_rejects_match_reference_sql_on_odd_rows(spark, odd_dir):
    assert_matches(text_line_rejects(spark, odd_dir), odd_dir, REJECTED_TEXT_LINES_SQL)
