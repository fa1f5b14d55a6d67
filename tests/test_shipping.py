"""Python code that runs inside tasks travels with the task: executors need no installed copy."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2").getOrCreate())
    spark.sparkContext.setCheckpointDir({ckpt!r})
    from vecclass.operators import neighbors as N
    from vecclass.operators.approx import knn_predict_approx
    rows = [(i, str(i % 3), [float(i % 5), float(i % 7)]) for i in range(60)]
    train = spark.createDataFrame(rows, "id long, label string, features array<double>")
    queries = spark.createDataFrame(
        [(100 + i, None, [float(i), 1.0]) for i in range(5)], "id long, label string, features array<double>"
    )
    a = N.knn_join(queries.select("id", "features"), train, 3, 2, broadcast_queries=True).count()
    b = N.knn_join(queries.select("id", "features"), train, 3, 2, broadcast_queries=False).count()
    c = knn_predict_approx(queries, train, 3, 2, probes=2).count()
    print("RESULT", a, b, c)
    """
)


def test_worker_functions_need_no_installed_package():
    scratch = tempfile.mkdtemp(prefix="vecclass-ship-")
    script = os.path.join(scratch, "run.py")
    with open(script, "w") as f:
        f.write(SCRIPT.format(root=ROOT, ckpt=os.path.join(scratch, "ckpt")))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600
    )
    assert "RESULT 15 15 5" in out.stdout, out.stderr[-3000:]
