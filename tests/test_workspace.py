"""Intermediate tables go when the application that wrote them ends."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

JOB = """
import sys
from pyspark.sql import SparkSession
from loanrisk.operators.order_stats import exact_medians
from loanrisk.workspace import materialize, work_dir

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
values = spark.range(9).selectExpr("'x' AS FEATURE", "double(id) AS VALUE")
medians = materialize(exact_medians(values), work_dir(spark) + "/kept")
print("median", medians.first().MEDIAN)
"""


def test_only_results_stay_after_the_application(tmp_path):
    done = subprocess.run([sys.executable, "-c", JOB, str(tmp_path)], cwd=ROOT, capture_output=True, text=True, timeout=180)
    assert "median 4.0" in done.stdout, done.stderr
    assert {p.relative_to(tmp_path).parts[0] for p in tmp_path.rglob("*.parquet")} == {"kept"}
