"""Jobs compared with their reference SQL on the odd-rows tables (nulls,
repeated rows, repeated keys)."""

import pytest

from tablewright.plans import catalog as C
from tablewright.plans import tables as T
from tablewright.plans import text_tables as X
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (T.apply_schema_to_imports, T.IMPORTED_PAIRS_AS_RECORDS_SQL),
    (T.scan_stored_records, T.ALL_STORED_RECORDS_SQL),
    (T.query_stored_records, T.MYTABLE_ROWS_WITH_VALUE_AT_LEAST_25_SQL),
    (T.view_imported_records, T.ALL_IMPORTED_RECORDS_SQL),
    (T.store_call_projection, T.CALL_PROJECTION_SQL),
    (T.drop_archive_tables, T.TABLES_OUTSIDE_ARCHIVE_SQL),
    (T.replace_mytable_with_imports, T.ALL_IMPORTED_RECORDS_SQL),
    (T.store_shared_names_at_locations, T.SHARED_TABLE_NAME_ROWS_SQL),
    (T.replace_mytable_from_itself, T.MYTABLE_ROWS_BELOW_100000_SQL),
    (T.decode_import_errors, T.UNDECODABLE_IMPORTS_SQL),
    (T.import_records, T.DECODABLE_IMPORTS_SQL),
    (T.stored_records_json, T.STORED_RECORDS_JSON_SQL),
    (T.stored_tables_json_arrays, T.STORED_TABLES_JSON_ARRAYS_SQL),
    (T.export_stored_records, T.ALL_STORED_RECORDS_SQL),
    (T.regenerate_mytable, T.REGENERATED_MYTABLE_JSON_SQL),
    (C.audit_catalog, C.TABLE_AUDIT_SQL),
    (C.check_generated_tables, C.GENERATED_TABLE_CHECK_SQL),
    (C.export_catalog_json, C.TABLE_LINE_COUNTS_SQL),
    (C.load_catalog, C.TABLE_ROW_COUNTS_SQL),
    (C.copy_tables_to_location, C.NN_A_TABLE_ROW_COUNTS_SQL),
    (X.migrate_text_tables, X.TEXT_TABLE_MIGRATION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_decode_stops_on_null_score(spark, odd_dir):
    with pytest.raises(Exception, match="field 'value' at position 1"):
        T.decode_imports(spark, odd_dir).collect()


@pytest.mark.parametrize(
    "job,sql", [(T.request_service, T.MYTABLE_JSON_ARRAY_SQL), (T.request_stored_table, T.MYTABLE_JSON_ROWS_SQL)]
)
def test_request_services_decode_before_rendering(spark, odd_dir, job, sql):
    _, nulls = duckdb_rows(
        odd_dir, "SELECT count(*) FROM stored_records WHERE database = 'default' AND table_name = 'mytable' AND value IS NULL"
    )
    if nulls[0][0]:
        with pytest.raises(Exception, match="field 'value' at position 1"):
            job(spark, odd_dir).collect()
    else:
        assert_matches(job(spark, odd_dir), odd_dir, sql)
