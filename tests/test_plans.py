"""Plan shapes: decoding and rendering stay in one stage without Python, and
filters and column pruning reach the Parquet scan."""
from tablewright.sources.generate import generate_sequence
from tablewright.sources.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generator_has_no_shuffle(spark):
    plan = _plan(generate_sequence(spark, 100))
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    sr = read_input(spark, small_dir, "stored_records")
    df = sr.where("table_name = 'mytable' AND value >= 25").select("name")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(table_name), IsNotNull(value), EqualTo(table_name,mytable), GreaterThanOrEqual(value,25)]" in plan
    assert "ReadSchema: struct<table_name:string,name:string,value:int>" in plan
