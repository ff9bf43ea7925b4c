"""Compare a job's rows with a DuckDB statement over the same input tables.

Rows are compared as bags. Timestamps are compared as UTC instants, and JSON
text columns are compared after parsing (element order inside arrays counts).
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

INPUT_TABLES = ["stored_records", "service_calls", "imported_records", "warehouse_lines", "warehouses"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, is_json: bool):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if is_json and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=False, ensure_ascii=False)
    return v


def normalise(cols: list[str], rows, json_cols=()) -> Counter:
    flags = [c in json_cols for c in cols]
    return Counter(tuple(_norm(v, f) for v, f in zip(row, flags)) for row in rows)


def assert_matches(df, data_dir: str, sql: str, json_cols=("json", "row_json")) -> None:
    """The DataFrame ``df`` holds the same columns and the same bag of rows as ``sql``."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(df.columns, [tuple(r) for r in df.collect()], json_cols)
    want = normalise(cols, expected, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
