"""Jobs over whole tables folders with a small ensemble, each against its definition."""

from __future__ import annotations

import json
import math
import shutil
from pathlib import Path

import pandas as pd
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions import ks_exact
from loanrisk.plans import modeling as m
from loanrisk.plans import queries as q


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """A writable copy of the smallest tables, and five trees instead of hundreds."""
    target = tmp_path_factory.mktemp("tables") / "sf"
    target.mkdir()
    for table in Path(data_dir("sf0.001")).iterdir():
        # Contents only, as the given tables may be read-only.
        shutil.copyfile(table, target / table.name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(config.GBT_PARAMS, "maxIter", 5)
        yield str(target)


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_validation_reports(spark, folder):
    scores = m.validation_scores(spark, folder).join(q.prepared_table(spark, folder).drop("TARGET"), "SK_ID_CURR").toPandas()
    scores["d"] = pd.cut(scores["P"], [-1, 0.1, 0.25, 2], right=False, labels=["APPROVE", "REVIEW", "REJECT"]).astype(str)
    for name, rows in scores.groupby("d"):
        r = _by(m.decision_outcomes(spark, folder), "DECISION")[name]
        assert (r["N"], r["N_DEFAULTS"]) == (len(rows), rows["TARGET"].sum())
    deciles = m.calibration_by_decile(spark, folder).toPandas().sort_values("DECILE")
    assert deciles["N"].sum() == len(scores) and deciles["N"].max() - deciles["N"].min() <= 1
    assert deciles["MEAN_P"].is_monotonic_increasing
    for t, r in _by(m.decision_threshold_tradeoff(spark, folder), "THRESHOLD_PCT").items():
        yes, no = scores[scores["P"] < t / 100], scores[scores["P"] >= t / 100]
        assert (r["N_APPROVED"], r["N_BAD_APPROVED"], r["N_GOOD_REFUSED"]) == (
            len(yes), (yes["TARGET"] == 1).sum(), (no["TARGET"] == 0).sum())
        assert r["CREDIT_BAD_APPROVED"] == pytest.approx(yes.loc[yes["TARGET"] == 1, "AMT_CREDIT"].sum())
        assert r["CREDIT_GOOD_REFUSED"] == pytest.approx(no.loc[no["TARGET"] == 0, "AMT_CREDIT"].sum())
    parity = _by(m.approval_parity(spark, folder), "COLUMN", "VALUE")
    for column in config.CATEGORICAL_FEATURES:
        for value, rows in scores.groupby(column):
            r = parity.pop((column, value))
            assert (r["N"], r["APPROVAL_RATE"]) == (len(rows), pytest.approx((rows["d"] == "APPROVE").mean()))
            good = rows[rows["TARGET"] == 0]
            assert r["GOOD_REJECT_RATE"] == (pytest.approx((good["d"] == "REJECT").mean()) if len(good) else None)
    assert not parity


def test_batch_scoring_and_its_log(spark, folder):
    valid = _by(q.validate_requests(spark, folder), "request_id")
    p = _by(m.probability_of_default(spark, folder), "request_id")
    scores = _by(m.score_requests_batch(spark, folder), "request_id")
    log = _by(m.append_prediction_log(spark, folder), "request_id")
    assert valid.keys() == p.keys() == scores.keys() == log.keys()
    for i, r in scores.items():
        assert r["probability_of_default"] == round(p[i]["P"], 4) and log[i]["probability_of_default"] == p[i]["P"]
        assert r["SK_ID_CURR"] == valid[i]["SK_ID_CURR"] and len(r["top_reasons"]) == 5
        assert r["risk_score"] == math.floor(300 + (1 - p[i]["P"]) * 550)
        assert json.loads(log[i]["features_json"]) == {f: valid[i][f] for f in config.REQUEST_FIELDS}
    base = m.score_applicant_base(spark, folder)
    assert base.select("SK_ID_CURR").distinct().count() == base.count() == q.prepared_table(spark, folder).count()


def test_encoded_inputs(spark, folder):
    prepared = _by(q.prepared_table(spark, folder), "SK_ID_CURR")
    names = [r["ENCODED_NAME"] for r in q.category_vocabulary(spark, folder).collect()]
    vectors = q.feature_vectors(spark, folder).collect()
    assert len(vectors) == len(prepared)
    for r in vectors:
        values = next(v for v in r if isinstance(v, list))
        row = prepared[r["SK_ID_CURR"]]
        assert values[:11] == [row[f] for f in config.NUMERIC_FEATURES] and sum(values[12:]) == 4
        assert len(values) == 12 + len(names)
    known = {(r["COLUMN"], r["VALUE"]): r["ENCODED_NAME"] for r in q.category_vocabulary(spark, folder).collect()}
    valid = q.validate_requests(spark, folder).collect()
    found = {(r["request_id"], r["COLUMN"]): r["ENCODED_NAME"] for r in q.one_hot_requests(spark, folder).collect()}
    assert found == {(r["request_id"], c): known.get((c, r[c])) for r in valid for c in config.CATEGORICAL_FEATURES}


def test_history_scoring(spark, folder):
    store = _by(q.stored_feature_store(spark, folder), "SK_ID_CURR")
    looked_up = m.feature_store_for_requests(spark, folder).collect()
    valid = _by(q.validate_requests(spark, folder), "request_id")
    assert {r["request_id"] for r in looked_up} == valid.keys()
    for r in looked_up:
        known = store.get(valid[r["request_id"]]["SK_ID_CURR"])
        for c in config.HISTORY_FEATURES:
            assert r[c] == (known[c] if known else None)
    metrics = m.train_with_history(spark, folder).first()
    assert set(config.HISTORY_FEATURES) <= set(metrics["FEATURE_NAMES"])
    assert {r["request_id"] for r in m.score_requests_with_history(spark, folder).collect()} == valid.keys()


def test_drift_reports(spark, folder, monkeypatch):
    drifted = _by(q.drift_check_requests(spark, folder), "FEATURE")
    live, train = q.validate_requests(spark, folder).toPandas(), q.prepared_table(spark, folder).toPandas()
    for name, r in drifted.items():
        values = sorted(set(live[name]) | set(train[name]))
        gap = max(abs((live[name] <= v).mean() - (train[name] <= v).mean()) for v in values)
        assert r["KS_STATISTIC"] == pytest.approx(gap)
    checked = q.drift_check(spark, folder).collect()
    exact = _by(q.exact_ks_pvalues_small_samples(spark, folder), "FEATURE")
    for r in checked:
        assert exact[r["FEATURE"]]["P_VALUE"] == pytest.approx(
            ks_exact.exact_pvalue(r["KS_STATISTIC"], r["N_TRAIN"], r["N_LIVE"]))
    # With no sample small enough the Python function must never run.
    monkeypatch.setattr(q, "exact_ks_pvalue", lambda *a: F.raise_error(F.lit("called")).cast("double"))
    large = q.exact_ks_pvalues_small_samples(spark, folder, max_n=1).collect()
    assert {r["METHOD"] for r in large} == {"asymptotic"} and len(large) == len(checked)
    days = q.prediction_drift_by_day(spark, folder).toPandas()
    log = spark.read.parquet(f"{folder}/prediction_log.parquet").toPandas()
    known = spark.read.parquet(f"{folder}/model_validation_scores.parquet").toPandas()
    for r in days.itertuples():
        a = log[(log["logged_at"].dt.date == r.DAY) & (log["model_version"] == r.model_version)]["probability_of_default"]
        b = known[known["model_version"] == r.model_version]["probability_of_default"]
        assert (r.N_LIVE, r.N_VALIDATION) == (len(a), len(b))
        assert (r.STATUS == "insufficient_data") == (len(a) < 30) == math.isnan(r.KS_STATISTIC)
        if len(a) >= 30:
            assert r.KS_STATISTIC == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in [*a, *b]))


def test_category_drift_of_the_log(spark, folder):
    train, live = q.prepared_table(spark, folder).toPandas(), q.expand_prediction_log(spark, folder).toPandas()
    found = _by(q.category_drift_check(spark, folder), "FEATURE")
    assert set(found) == set(config.CATEGORICAL_FEATURES)
    for feature, r in found.items():
        values = live[feature].fillna("Unknown")
        assert (r["N_TRAIN"], r["N_LIVE"], r["N_UNSEEN"]) == (len(train), len(live), (~values.isin(train[feature])).sum())


def test_replaced_inputs_give_new_results(spark, folder):
    """Comes last: it replaces the applications."""
    before = q.prepare_applications(spark, folder).count()
    runs = spark.read.parquet(m._runs_path(spark)).count()
    trained = m.train_default_model(spark, folder).first()["N_TRAIN"]
    m.train_default_model(spark, folder)
    assert spark.read.parquet(m._runs_path(spark)).count() == runs + 2
    shutil.copyfile(Path(data_dir("sf0.01")) / "application_train.parquet", f"{folder}/application_train.parquet")
    assert q.prepare_applications(spark, folder).count() > before
    assert m.model_info(spark, folder).first()["N_TRAIN"] > trained
    saved = m.model_bundle_roundtrip(spark, folder)
    assert saved.count() > 0 and saved.where("not SAME").count() == 0
