"""Physical-plan properties: shuffle count, map-side aggregation, where Python runs, window partitioning."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk.operators import order_stats
from loanrisk.plans import modeling
from loanrisk.plans import queries as q


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue().split("\n\n")[0]


def test_feature_store_shuffles_once_by_applicant_after_partial_aggregation(spark):
    text = plan_text(q.feature_store(spark, data_dir("sf0.01")))
    exchanges = [line for line in text.splitlines() if re.search(r"\bExchange \(", line)]
    assert len(exchanges) == 2
    lines = text.splitlines()
    top = next(i for i, line in enumerate(lines) if "Exchange (" in line and "Broadcast" not in line)
    assert "HashAggregate" in lines[top - 1] and "HashAggregate" in lines[top + 1]


@pytest.mark.parametrize("name", ["feature_store", "validate_requests", "drift_check", "prepare_applications"])
def test_no_python_outside_scoring(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_window_runs_within_value_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 101).cast("double").alias("v"),
                                  F.lit(1).cast("bigint").alias("n"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        order_stats.running_totals(df, ["g"], "v", ["n"]).explain("formatted")
    details = out.getvalue().split("\n\n")
    windows = [d for d in details if re.match(r"\(\d+\) Window", d.strip())]
    running = [d for d in windows if "unboundedpreceding$(), currentrow$()" in d.lower()]
    assert running, "no running-sum window in the plan"
    for d in running:
        partition_spec = [line for line in d.splitlines() if line.startswith("Arguments:")][0]
        assert "_range" in partition_spec


def test_scoring_has_one_vectorised_python_step(spark):
    tables_dir = data_dir("sf0.01")
    bundle, path = modeling.ensure_bundle(spark, tables_dir, params={"maxIter": 15})
    scored = modeling.score_frame(spark, modeling._valid_inputs(spark, tables_dir), bundle, path, ["request_id"])
    text = plan_text(scored)
    assert text.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in text


def test_published_model_is_loaded_once(spark):
    found = [modeling.ensure_bundle(spark, data_dir("sf0.01"), params={"maxIter": 15}) for _ in range(2)]
    assert found[0][0] is found[1][0]
    tables = [modeling.leaf_table(spark, path, bundle) for bundle, path in found]
    assert tables[0] is tables[1]
