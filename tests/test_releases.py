"""Choosing, calibrating and replacing models, on small tables and with few trees."""

from __future__ import annotations

import json

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.operators import requests
from loanrisk.plans import modeling as m
from loanrisk.plans import queries as q
from loanrisk.sources import tables


@pytest.fixture(scope="module")
def folder():
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(config.GBT_PARAMS, "maxIter", 6)
        yield data_dir("sf0.001")


def never_falling(pairs):
    """Least-squares fit of outcomes by a function of p that never falls: neighbours that fall are averaged."""
    blocks = []
    for p in sorted({p for p, _ in pairs}):
        ys = [y for q_, y in pairs if q_ == p]
        blocks.append([sum(ys), len(ys), [p]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    return [(p, total / n) for total, n, ps in blocks for p in ps]


def test_calibrated_decisions(spark, folder):
    held_out = [(r.P, r.TARGET) for r in m.validation_scores(spark, folder).collect()]
    x, y = zip(*never_falling(held_out))
    assert np.mean([np.interp(p, x, y) for p, _ in held_out]) == pytest.approx(np.mean([t for _, t in held_out]))
    found = m.score_requests_calibrated(spark, folder).collect()
    assert len(found) == q.validate_requests(spark, folder).count()
    for r in found:
        assert r.CALIBRATED_P == pytest.approx(np.interp(r.P, x, y), abs=1e-12)
        for p, decision in ((r.P, r.UNCALIBRATED_DECISION), (r.CALIBRATED_P, r.DECISION)):
            assert decision == ("APPROVE" if p < 0.1 else "REVIEW" if p < 0.25 else "REJECT")


def test_better_model_goes_into_service(spark, folder):
    found = {(r.MODEL, r.SEGMENT): r for r in m.release_better_model(spark, folder).collect()}
    assert len(found) == 6
    for name in ("application", "history"):
        rows = [found[name, s] for s in ("all", "new", "known")]
        assert rows[0].N == rows[1].N + rows[2].N and rows[0].N_DEFAULTS == rows[1].N_DEFAULTS + rows[2].N_DEFAULTS
        assert [(r.N, r.N_DEFAULTS) for r in rows] == [(found["application", r.SEGMENT].N, found["application", r.SEGMENT].N_DEFAULTS)
                                                        for r in rows]
        assert rows[0].AUC == pytest.approx(m.ensure_bundle(spark, folder, name == "history")[0].metrics["AUC"], abs=1e-4)
    best = max(("application", "history"), key=lambda name: found[name, "all"].AUC)
    assert {k[0] for k, r in found.items() if r.IN_SERVICE} == {best}
    service = m.service_versions(spark, folder)
    number, record = service.current()
    assert record["model"] == best
    # A retrained model doesn't touch the one in service, and an earlier record brings its model back.
    before = {r.request_id: r.probability_of_default for r in m.score_in_service(spark, folder).collect()}
    m.train_bundle(spark, folder, with_history=best == "history")
    assert m.ensure_bundle(spark, folder, with_history=best == "history")[1] != record["bundle"]
    other = "application" if best == "history" else "history"
    service.publish({"model": other, "bundle": m.ensure_bundle(spark, folder, other == "history")[1]}, after=number)
    changed = {r.request_id: r.probability_of_default for r in m.score_in_service(spark, folder).collect()}
    assert changed.keys() == before.keys() and changed != before
    service.publish(service.read(number), after=number + 1)
    assert {r.request_id: r.probability_of_default for r in m.score_in_service(spark, folder).collect()} == before


def test_replay_counts_every_row(spark, folder):
    found = m.replay_logged_requests(spark, folder).collect()
    log = q.log_decisions(spark, folder).groupBy("model_version", "DECISION").agg(F.count("*").alias("n"), F.sum("P").alias("p"))
    for r in log.collect():
        rows = [x for x in found if (x.model_version, x.OLD_DECISION) == (r.model_version, r.DECISION)]
        assert sum(x.N for x in rows) == r.n and sum(x.N * x.MEAN_OLD_P for x in rows) == pytest.approx(r.p)
    for r in found:
        low, high = {"APPROVE": (0, 0.1), "REVIEW": (0.1, 0.25), "REJECT": (0.25, 1)}[r.NEW_DECISION]
        assert low <= r.MEAN_NEW_P <= high


def test_history_within_requests(spark, folder, tmp_path):
    """The histories are made up for the test and put into one valid payload of the request table."""
    first = q.validate_requests(spark, folder).orderBy("request_id").first().request_id
    given = tables.read_table(spark, folder, "score_requests").where(F.col("request_id") == first).orderBy("received_at").first()
    plain = json.loads(given.payload)
    good = [None, {}, {"BUREAU_COUNT": 3, "PREV_APP_REFUSED_RATE": 0.5, "other": "x"}, {"PREV_APP_COUNT": 2.0, "BUREAU_COUNT": None}]
    bad = [7, "x", [], {"BUREAU_COUNT": "3"}, {"CC_DPD_MEAN": float("inf")}, {"CC_DPD_MEAN": [1]}]
    payloads = [json.dumps(plain)] + [json.dumps(plain | {"credit_history": h}) for h in good + bad]
    rows = [(i, given.received_at, given.request_ts, given.SK_ID_CURR, "web", p) for i, p in enumerate(payloads)]
    deliveries = spark.createDataFrame(rows, tables.spark_schema("score_requests"))
    deliveries.write.parquet(f"{tmp_path}/score_requests.parquet")
    errors = {r.request_id: r.ERRORS for r in requests.request_quarantine(deliveries, history=True).collect()}
    assert errors == {i: ["credit_history:type"] for i in range(5, 11)}
    assert requests.request_quarantine(deliveries).count() == 0
    valid = {r.request_id: r for r in requests.validate_requests(deliveries, history=True).collect()}
    assert (valid[3].BUREAU_COUNT, valid[3].PREV_APP_REFUSED_RATE, valid[3].CC_DPD_MEAN) == (3, 0.5, None)
    scores = {r.request_id: r for r in m.score_requests_sent_history(spark, str(tmp_path), folder).collect()}
    assert {i: r.used_credit_history for i, r in scores.items()} == {0: False, 1: False, 2: True, 3: True, 4: True}
    assert scores[0].probability_of_default == scores[1].probability_of_default == scores[2].probability_of_default
