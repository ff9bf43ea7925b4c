"""Jobs over the service call log: validation with a quarantine of rejected
calls, replay of gen calls (publishing each final table), answers to request
calls as of their call time, and per-table usage."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import catalog as cat
from tablewright.operators.fanout import default_workers
from tablewright.operators.service_log import (
    CLASSIFIED_COLUMNS,
    answer_requests,
    classify_calls,
    misdirected_requests,
    concurrent_gens,
    replay_gens,
    stale_answers,
    state_history,
    table_usage,
)
from tablewright.sources.generate import generated_rows_sql
from tablewright.sources.tables import read_input


def _classified(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The distinct calls, classified once and checkpointed: the jobs below read
    them in several branches, which would otherwise each scan and shuffle the log."""
    cat.shared_folder(spark)
    calls = classify_calls(read_input(spark, data_dir, "service_calls"), read_input(spark, data_dir, "warehouses"), keep=keep)
    return calls.checkpoint()


def validate_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct logged call as ok or rejected with a reason.
    The classification is stored once; rejected calls are also written to a
    quarantine table. Returns the stored classification."""
    ws = cat.Workspace.fresh(spark, "calls")
    db = ws.ensure("default")
    calls = classify_calls(read_input(spark, data_dir, "service_calls"), read_input(spark, data_dir, "warehouses"))
    checked = cat.replace_table(calls, f"{db}.call_checks")
    cat.replace_table(checked.where(F.col("status") != "ok"), f"{db}.rejected_calls")
    return checked.select(*CLASSIFIED_COLUMNS)


def table_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the logged gen calls gave each table, with the interval in which it was current."""
    return state_history(classify_calls(read_input(spark, data_dir, "service_calls"), read_input(spark, data_dir, "warehouses")))


def publish_generated_tables(
    spark: SparkSession, state: DataFrame, database: str, workers: int | None = None
) -> int:
    """Make each table of a replay state hold its generated rows.

    A generated table is fully defined by its row count, so each is published
    as a catalog view over ``range(n)``: reading it yields exactly
    ``('data_<i>', i)`` for ``0 <= i < n``, computed in parallel slices, and
    replacing it costs nothing however large ``n`` is. Returns the number of
    tables published."""
    tables = [(r["table_name"], int(r["row_count"])) for r in state.select("table_name", "row_count").collect()]

    def one(item: tuple[str, int]) -> None:
        name, n = item
        spark.sql(f"CREATE OR REPLACE VIEW {cat.quoted(f'{database}.{name}')} AS {generated_rows_sql(n)}")

    with ThreadPoolExecutor(max_workers=workers or default_workers(spark)) as pool:
        list(pool.map(one, tables))
    return len(tables)


def replay_gen_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ok gen calls in call order: the final state per table is
    stored, and each table is replaced by its generated rows. The state has a
    database of its own, since a call may name its table anything."""
    ws = cat.Workspace.fresh(spark, "replay")
    state = cat.replace_table(replay_gens(_classified(spark, data_dir)), f"{ws.ensure('replay_state')}.gen_state")
    publish_generated_tables(spark, state, ws.ensure("default"))
    return state


def replay_request_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request call against the tables left by the gen calls made before it."""
    return answer_requests(_classified(spark, data_dir))


def find_misdirected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that failed although their table existed: another gen call had moved the service to another name node."""
    return misdirected_requests(_classified(spark, data_dir))


def find_stale_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered with an outdated table state, since a gen call made before them was logged too late."""
    return stale_answers(_classified(spark, data_dir, keep=["logged_at"]))


def concurrent_gen_calls(spark: SparkSession, data_dir: str, slot_seconds: int = 3600) -> DataFrame:
    """Gen calls served together (same slot of ``slot_seconds``), with the
    outcome of each race on a table and the rows each call reads back."""
    return concurrent_gens(_classified(spark, data_dir), slot_seconds)


def table_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table name: ok gen and request calls, found requests and rows served."""
    classified = _classified(spark, data_dir)
    return table_usage(classified, answer_requests(classified))


# Reference SQL (DuckDB, input tables registered as views). The service rules
# are restated here independently of the column expressions above.

CLASSIFIED_CALLS_CTE = r"""
WITH calls AS (
  SELECT DISTINCT ON (call_id) call_id, called_at, path, name, n, namenode FROM service_calls
),
parsed AS (
  SELECT call_id, called_at,
    CASE regexp_replace(split_part(path, ';', 1), '/$', '')
      WHEN '/gen' THEN 'gen' WHEN '/request' THEN 'request' END AS service,
    CASE WHEN name IS NULL OR name = '' THEN 'mytable' ELSE name END AS rname,
    regexp_replace(CASE WHEN n IS NULL OR n = '' THEN '5' ELSE n END,
                   '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS tn,
    CASE WHEN namenode IS NULL OR namenode = '' THEN 'file:///' ELSE namenode END AS rnn
  FROM calls
),
checked AS (
  SELECT *,
    regexp_full_match(rname, '[A-Za-z_][A-Za-z0-9_]*') AS name_ok,
    regexp_full_match(tn, '[+-]?[0-9]+') AS n_ok,
    ltrim(regexp_replace(tn, '^[+-]', ''), '0') AS mag,
    rnn IN (SELECT namenode FROM warehouses) AS nn_known
  FROM parsed
),
valued AS (
  SELECT *,
    CASE WHEN n_ok AND length(mag) <= 10 AND (NOT starts_with(tn, '-') OR mag = '')
              AND COALESCE(TRY_CAST(NULLIF(mag, '') AS BIGINT), 0) <= 2147483647
         THEN CAST(COALESCE(TRY_CAST(NULLIF(mag, '') AS BIGINT), 0) AS INTEGER) END AS nval
  FROM checked
),
classified AS (
  SELECT call_id, called_at, service,
    CASE WHEN service IS NULL THEN 'unknown_path'
         WHEN NOT name_ok THEN 'bad_name'
         WHEN service = 'gen' AND NOT n_ok THEN 'bad_n'
         WHEN service = 'gen' AND nval IS NULL THEN 'n_out_of_range'
         WHEN service = 'gen' AND NOT nn_known THEN 'unknown_namenode'
         ELSE 'ok' END AS status,
    lower(rname) AS lname, nval, rnn
  FROM valued
),
gens AS (
  SELECT lname AS table_name, called_at, call_id, nval AS n, rnn AS namenode
  FROM classified WHERE service = 'gen' AND status = 'ok'
),
requests AS (
  SELECT call_id, called_at, status, lname AS table_name FROM classified WHERE service = 'request'
),
matched AS (
  SELECT q.call_id, g.call_id AS gen_call_id, g.n,
         row_number() OVER (PARTITION BY q.call_id ORDER BY g.called_at DESC, g.call_id DESC) AS rn
  FROM requests q JOIN gens g
    ON q.status = 'ok' AND g.table_name = q.table_name
   AND (g.called_at < q.called_at OR (g.called_at = q.called_at AND g.call_id < q.call_id))
),
answers AS (
  SELECT q.call_id, CASE WHEN q.status = 'ok' THEN q.table_name END AS table_name,
         CASE WHEN q.status <> 'ok' THEN 'rejected' WHEN m.gen_call_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
         m.n AS row_count, m.gen_call_id
  FROM requests q LEFT JOIN matched m ON m.call_id = q.call_id AND m.rn = 1
),
final_tables AS (
  SELECT table_name, n AS row_count, namenode, call_id AS last_call_id, called_at AS last_called_at, gen_calls
  FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY called_at DESC, call_id DESC) AS rn,
           count(*) OVER (PARTITION BY table_name) AS gen_calls
    FROM gens
  ) WHERE rn = 1
)
"""

CALL_CLASSIFICATION_SQL = CLASSIFIED_CALLS_CTE + """
SELECT call_id, called_at, service, status,
       CASE WHEN status = 'ok' THEN lname END AS table_name,
       CASE WHEN status = 'ok' AND service = 'gen' THEN nval END AS n,
       CASE WHEN status = 'ok' AND service = 'gen' THEN rnn END AS namenode
FROM classified
"""

FINAL_GEN_TABLES_SQL = CLASSIFIED_CALLS_CTE + """
SELECT table_name, row_count, namenode, last_call_id, last_called_at, CAST(gen_calls AS BIGINT) AS gen_calls
FROM final_tables
"""

TABLE_STATES_SQL = CLASSIFIED_CALLS_CTE + """
SELECT call_id, table_name, n AS row_count, namenode, called_at AS valid_from,
       lead(called_at) OVER (PARTITION BY table_name ORDER BY called_at, call_id) AS valid_to
FROM gens
"""

REQUEST_ANSWERS_SQL = CLASSIFIED_CALLS_CTE + """
SELECT call_id, table_name, outcome, row_count, gen_call_id FROM answers
"""

MISDIRECTED_REQUESTS_SQL = CLASSIFIED_CALLS_CTE + """
, ordered AS (
  SELECT *, last_value(CASE WHEN service = 'gen' THEN rnn END IGNORE NULLS) OVER (ORDER BY called_at, call_id) AS service_namenode,
         last_value(CASE WHEN service = 'gen' THEN rnn END IGNORE NULLS) OVER (PARTITION BY lname ORDER BY called_at, call_id) AS table_namenode
  FROM classified WHERE status = 'ok'
)
SELECT call_id, lname AS table_name, table_namenode, service_namenode
FROM ordered WHERE service = 'request' AND table_namenode <> service_namenode
"""

STALE_ANSWERS_SQL = CLASSIFIED_CALLS_CTE + """
, logged AS (SELECT call_id, any_value(logged_at) AS logged_at FROM service_calls GROUP BY call_id),
pairs AS (
  SELECT q.call_id, q.table_name, ql.logged_at AS asked, g.called_at, g.call_id AS gen_call_id, g.n, gl.logged_at
  FROM requests q JOIN logged ql ON ql.call_id = q.call_id
  JOIN gens g ON q.status = 'ok' AND g.table_name = q.table_name AND (g.called_at, g.call_id) < (q.called_at, q.call_id)
  JOIN logged gl ON gl.call_id = g.call_id
),
answered AS (
  SELECT call_id, table_name, any_value(asked) AS asked,
         arg_max({'id': gen_call_id, 'n': n, 'logged_at': logged_at}, (called_at, gen_call_id)) AS r,
         arg_max({'id': gen_call_id, 'n': n}, (called_at, gen_call_id)) FILTER (logged_at <= asked) AS g
  FROM pairs GROUP BY call_id, table_name
)
SELECT call_id, table_name, g.id AS given_gen_call_id, g.n AS given_row_count, r.id AS right_gen_call_id, r.n AS right_row_count,
       epoch_us(r.logged_at) - epoch_us(asked) AS delay_us
FROM answered WHERE g.id IS DISTINCT FROM r.id
"""

TABLE_USAGE_SQL = CLASSIFIED_CALLS_CTE + """
, usage AS (
  SELECT table_name, 1 AS g, 0 AS r, 0 AS f, CAST(n AS BIGINT) AS rows FROM gens
  UNION ALL
  SELECT table_name, 0, 1, CASE WHEN outcome = 'found' THEN 1 ELSE 0 END, CAST(COALESCE(row_count, 0) AS BIGINT)
  FROM answers WHERE outcome <> 'rejected'
)
SELECT table_name, CAST(sum(g) AS BIGINT) AS gen_calls, CAST(sum(r) AS BIGINT) AS request_calls,
       CAST(sum(f) AS BIGINT) AS found_requests, CAST(sum(rows) AS BIGINT) AS rows_served
FROM usage GROUP BY table_name
"""

CONCURRENT_GEN_CALLS_SQL = CLASSIFIED_CALLS_CTE + """
, slotted AS (
  SELECT *, CAST(floor(epoch(called_at) / 3600) AS BIGINT) AS slot FROM gens
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY slot) AS calls_in_slot,
         count(*) OVER (PARTITION BY slot, table_name) AS calls_on_table,
         row_number() OVER (PARTITION BY slot, table_name ORDER BY called_at DESC, call_id DESC) AS rn,
         first_value(n) OVER (PARTITION BY slot, table_name ORDER BY called_at DESC, call_id DESC) AS rows_read_back
  FROM slotted
)
SELECT call_id, called_at, table_name, n, to_timestamp(slot * 3600) AS slot_start,
       CAST(calls_in_slot AS BIGINT) AS calls_in_slot, CAST(calls_on_table AS BIGINT) AS calls_on_table,
       CASE WHEN rn = 1 THEN 'kept' ELSE 'replaced' END AS outcome, rows_read_back
FROM counted WHERE calls_in_slot >= 2
"""
