"""JSON rendering: escaping, explicit nulls, array order and hot groups."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions.json import to_json_array, to_json_rows

F4 = [
    ('a"b', 1, '{"name":"a\\"b","value":1}'),
    ("c\\d", 2, '{"name":"c\\\\d","value":2}'),
    ("e\nf", 3, '{"name":"e\\nf","value":3}'),
    ("é日", 4, '{"name":"é日","value":4}'),
    (None, 5, '{"name":null,"value":5}'),
    ("", -2147483648, '{"name":"","value":-2147483648}'),
]


@pytest.mark.parametrize("name,value,expected", F4)
def test_json_rows_escape_and_keep_nulls(spark, name, value, expected):
    df = spark.createDataFrame([(name, value)], "name string, value int")
    got = to_json_rows(df).first().json
    assert json.loads(got) == json.loads(expected)
    assert list(json.loads(got)) == ["name", "value"]


def test_json_rows_control_characters_round_trip(spark):
    # Made-up text with tab, CR, a zero-width space and a combining mark.
    text = "a\tb\rc​d́\u0001"
    df = spark.createDataFrame([(text, None)], "name string, value int")
    assert json.loads(to_json_rows(df).first().json) == {"name": text, "value": None}


def _expected_array(rows):
    def key(r):
        n, v = r
        return (v is not None, v if v is not None else 0, n is not None, n if n is not None else "")

    return [{"name": n, "value": v} for n, v in sorted(rows, key=key)]


def test_array_order_nulls_first_code_points(spark):
    rows = [("b", 1), ("B", 1), (None, 1), ("a", None), (None, None), ("é", 1), ("z", -5), ("b", 1)]
    df = spark.createDataFrame(rows, "name string, value int")
    got = json.loads(to_json_array(df, order_by=["value", "name"]).first().json)
    assert got == _expected_array(rows)


def test_array_of_empty_table(spark):
    df = spark.createDataFrame([], "name string, value int")
    out = to_json_array(df).collect()
    assert len(out) == 1 and out[0].json == "[]"


def test_array_per_group_with_hot_group(spark):
    # One group holds most rows, many of them identical.
    rows = [("t1", "data_1", 1)] * 500 + [("t1", f"n{i}", i % 7) for i in range(300)] + [("t2", "x", 2)]
    df = spark.createDataFrame(rows, "table_name string, name string, value int")
    out = {r.table_name: json.loads(r.json) for r in to_json_array(df, by=["table_name"], order_by=["value", "name"]).collect()}
    assert out["t2"] == [{"name": "x", "value": 2}]
    assert out["t1"] == _expected_array([(n, v) for _, n, v in rows[:-1]])


def test_array_rejects_map_columns(spark):
    df = spark.createDataFrame([({"a": 1},)], "m map<string,int>")
    with pytest.raises(ValueError):
        to_json_array(df)


names = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6))
values = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(names, values), max_size=25))
def test_array_parses_back_to_sorted_rows(spark, rows):
    df = spark.createDataFrame(rows, "name string, value int")
    got = json.loads(to_json_array(df, order_by=["value", "name"]).first().json)
    def py_key(r):
        n, v = r
        return (v is not None, v if v is not None else 0, n is not None, (n or "").encode("utf-8"))
    expected = [{"name": n, "value": v} for n, v in sorted(rows, key=py_key)]
    assert got == expected
