"""Training, evaluation, bundle round trip and scoring, with a small ensemble to keep the tests quick."""

from __future__ import annotations

import math
import shutil
import tempfile
from pathlib import Path

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk.operators import explain, model, order_stats
from loanrisk.plans import modeling
from loanrisk.plans import queries as q

SMALL = {"maxIter": 15}


@pytest.fixture(scope="module")
def trained(spark):
    tables_dir = data_dir("sf0.01")
    bundle, path = modeling.ensure_bundle(spark, tables_dir, params=SMALL)
    return tables_dir, bundle, path


def test_metrics_row_and_quality(trained):
    _, bundle, _ = trained
    m = bundle.metrics
    assert m["N_TRAIN"] + m["N_VAL"] == 723
    assert m["N_VAL"] == math.ceil(0.2 * 723)
    assert 0.6 < m["AUC"] <= 1.0 and 0.0 <= m["KS_STATISTIC"] <= 1.0
    assert m["FEATURE_NAMES"][:12][-1] == "DAYS_EMPLOYED_ANOM"
    assert len(m["FEATURE_NAMES"]) == 12 + len(bundle.entries)


def test_validation_scores_reproduce_recorded_metrics(spark, trained):
    tables_dir, bundle, _ = trained
    prepared = q.prepare_applications(spark, tables_dir)
    rows = modeling._validation_rows(spark, tables_dir, bundle)
    scored = model.positive_probability(bundle.model, rows).withColumn("_g", F.lit("v"))
    r = order_stats.auc_ks(scored, "_g", "P", "TARGET").collect()[0]
    assert round(r["AUC"], 4) == bundle.metrics["AUC"]
    assert round(r["KS"], 4) == bundle.metrics["KS_STATISTIC"]
    assert rows.count() == bundle.metrics["N_VAL"] and prepared.count() == 723


def test_bundle_round_trip_is_bitwise(spark, trained):
    tables_dir, bundle, _ = trained
    copy = tempfile.mkdtemp(prefix="bundle-copy-")
    model.save_bundle(bundle, copy)
    again = model.load_bundle(spark.newSession(), copy)
    rows = modeling._validation_rows(spark, tables_dir, bundle)
    a = model.positive_probability(bundle.model, rows).select("SK_ID_CURR", F.col("P").alias("a"))
    b = model.positive_probability(again.model, rows).select("SK_ID_CURR", F.col("P").alias("b"))
    assert a.join(b, "SK_ID_CURR").where(F.col("a") != F.col("b")).count() == 0
    assert again.feature_names == bundle.feature_names and again.medians == bundle.medians


def test_contributions_add_up_on_requests(spark, trained):
    tables_dir, bundle, path = trained
    table = modeling.leaf_table(spark, path, bundle)
    rows = bundle.with_features(modeling._valid_inputs(spark, tables_dir)).select("request_id", "FEATURES")
    out = explain.explain(model.positive_probability(bundle.model, rows), table).limit(200).collect()
    for r in out:
        assert table.base_value + sum(r["CONTRIBUTIONS"]) == pytest.approx(math.log(r["P"] / (1 - r["P"])), abs=1e-6)


def test_feature_importance_adds_up(spark, trained, monkeypatch):
    tables_dir, bundle, path = trained
    monkeypatch.setattr(modeling, "ensure_bundle", lambda *a, **k: (bundle, path))
    rows = modeling.shap_feature_importance(spark, tables_dir).collect()
    assert len(rows) == len(bundle.feature_names)
    assert all(r["MEAN_ABS_CONTRIBUTION"] >= abs(r["MEAN_CONTRIBUTION"]) - 1e-12 for r in rows)
    scored = model.positive_probability(bundle.model, modeling._validation_rows(spark, tables_dir, bundle)).collect()
    mean_logit = sum(math.log(r["P"] / (1 - r["P"])) for r in scored) / len(scored)
    assert rows[0]["BASE_VALUE"] + sum(r["MEAN_CONTRIBUTION"] for r in rows) == pytest.approx(mean_logit, abs=1e-6)


def test_median_imputation_changes_only_sentinel_requests(spark, trained, monkeypatch):
    tables_dir, bundle, path = trained
    monkeypatch.setattr(modeling, "ensure_bundle", lambda *a, **k: (bundle, path))
    zero = {r["request_id"]: r["probability_of_default"] for r in modeling.score_frame(
        spark, modeling._valid_inputs(spark, tables_dir), bundle, path, ["request_id"]).collect()}
    median = {r["request_id"]: r["probability_of_default"]
              for r in modeling.score_requests_median_impute(spark, tables_dir).collect()}
    sentinel = {r["request_id"] for r in q.validate_requests(spark, tables_dir)
                .where(F.col("DAYS_EMPLOYED") == 365243).select("request_id").collect()}
    assert set(zero) == set(median) and sentinel
    assert all(zero[k] == median[k] for k in zero if k not in sentinel)
