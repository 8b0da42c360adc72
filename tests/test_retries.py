"""A warehouse write whose task fails half-way and is run again."""

import subprocess
import sys

SCRIPT = """
from pyspark import TaskContext
from betlake.session import build_session
from betlake.sources import jdbc

spark = build_session("local[2,3]", shuffle_partitions=2)

def fail_once(batches):
    for batch in batches:
        yield batch.slice(0, 35)
        if TaskContext.get().partitionId() == 1 and TaskContext.get().attemptNumber() < 2:
            raise RuntimeError("made to fail")
        yield batch.slice(35)

rows = spark.range(0, 145, 1, 3).selectExpr("id", "concat('row ', id) text", "timestamp_ntz'2026-05-01 10:00:00' at")
url = jdbc.in_process_url("retried")
jdbc.warehouse_overwrite(rows.limit(0), url, "rows", 10)
jdbc.warehouse_overwrite(rows.mapInArrow(fail_once, rows.schema), url, "rows", 10)
got = sorted(map(tuple, jdbc.jdbc_query(spark, url, 'SELECT * FROM "rows"').collect()))
assert got == sorted(map(tuple, rows.collect())), len(got)
print("each row once")
"""


def test_retried_task_leaves_each_row_once():
    run = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=300)
    assert run.stdout.strip().endswith("each row once"), run.stderr[-2000:]
    assert "made to fail" in run.stderr
