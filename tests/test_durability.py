"""Tables written in one process are read back in another through a
persistent catalog (Hive support with an embedded metastore in a scratch
folder), including a replaced table and a partitioned upsert."""

import json
import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SESSION = """
import sys, json
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
scratch = {scratch!r}
spark = (SparkSession.builder.master("local[2]")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", scratch + "/warehouse")
         .config("spark.checkpoint.dir", scratch + "/checkpoints")
         .config("spark.hadoop.javax.jdo.option.ConnectionURL", "jdbc:derby:;databaseName=" + scratch + "/metastore;create=true")
         .config("spark.driver.extraJavaOptions", "-Dderby.system.home=" + scratch)
         .enableHiveSupport().getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
from tablewright.operators import catalog as cat
from tablewright.operators.services import generate_table
from tablewright.operators.upsert import upsert
ws = cat.Workspace(spark, root=scratch + "/ws", prefix="durable_")
"""

WRITE = """
db = ws.ensure("default")
generate_table(spark, db + ".mytable", 5)
generate_table(spark, db + ".mytable", 3)
schema = "k long, v string, p string"
upsert(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema), db + ".u", ["k"], ["p"])
upsert(spark.createDataFrame([(1, "A", "x")], schema), db + ".u", ["k"], ["p"])
print("WROTE")
"""

READ = """
db = ws.database("default")
rows = sorted(tuple(r) for r in spark.table(db + ".mytable").collect())
u = sorted(tuple(r) for r in spark.table(db + ".u").select("k", "v", "p").collect())
print("RESULT " + json.dumps({"mytable": rows, "u": u}))
"""


def _run(script: str) -> str:
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    return out.stdout


def test_tables_survive_the_writing_process(data_root):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    head = textwrap.dedent(SESSION.format(repo=REPO, scratch=scratch))
    assert "WROTE" in _run(head + WRITE)
    line = [l for l in _run(head + READ).splitlines() if l.startswith("RESULT ")][0]
    got = json.loads(line[len("RESULT "):])
    assert got["mytable"] == [["data_0", 0], ["data_1", 1], ["data_2", 2]]
    assert got["u"] == [[1, "A", "x"], [2, "b", "y"]]
