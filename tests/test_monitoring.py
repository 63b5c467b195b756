"""Drift from daily summaries against the exact test over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.operators import drift
from loanrisk.plans import monitoring
from loanrisk.plans import queries as q
from loanrisk.sources import tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trailing_week_is_near_the_exact_test(spark, name):
    folder = data_dir(name)
    log = tables.read_table(spark, folder, "prediction_log").withColumn("d", F.to_date("logged_at")).cache()
    found = monitoring.drift_trailing_week(spark, folder).collect()
    days = sorted(r[0] for r in log.select("d").distinct().collect())
    assert sorted({r.DAY for r in found}) == days
    for day in (days[0], days[len(days) // 2], days[-1]):
        week = log.where(F.col("d").between(day - dt.timedelta(6), day)).drop("d")
        exact = {r.FEATURE: r for r in drift.drift_test(q.prepared_table(spark, folder), drift.expand_prediction_log(week),
                                                        drift.logged_keys(week), minimum=1).collect()}
        rows = {r.FEATURE: r for r in found if r.DAY == day}
        assert rows.keys() == exact.keys()
        for feature, r in rows.items():
            assert (r.N_TRAIN, r.N_LIVE) == (exact[feature].N_TRAIN, exact[feature].N_LIVE)
            if week.count() < 30:
                assert (r.STATUS, r.KS_STATISTIC, r.P_VALUE) == ("insufficient_data", None, None)
            else:
                assert r.KS_STATISTIC == pytest.approx(exact[feature].KS_STATISTIC, abs=0.01)
                assert r.STATUS == ("DRIFT DETECTED" if r.P_VALUE < 0.05 else "ok")


def test_only_changed_days_are_summarised(spark, tmp_path):
    log = tables.read_table(spark, data_dir("sf0.001"), "prediction_log")
    path = f"{tmp_path}/summaries"
    first = log.where("logged_at < '2026-07-01'")
    june = monitoring.update_day_summaries(first, path)
    assert {d.month for d in june} == {6} and monitoring.update_day_summaries(first, path) == []
    assert {d.month for d in monitoring.update_day_summaries(log, path)} == {7, 8}
    again = log.union(log.where("logged_at < '2026-06-02'"))
    assert monitoring.update_day_summaries(again, path) == june[:1]
    counts = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("FEATURE").sum("N_ROWS").collect()}
    assert counts == dict.fromkeys(config.NUMERIC_FEATURES, again.count())


def test_scoring_log_is_watched(spark, monkeypatch):
    monkeypatch.setitem(config.GBT_PARAMS, "maxIter", 5)
    folder = data_dir("sf0.001")
    found = {r.FEATURE: r for r in monitoring.monitor_scoring_log(spark, folder).collect()}
    assert found.keys() == {*config.NUMERIC_FEATURES, "probability_of_default"}
    for r in q.drift_check_requests(spark, folder).collect():
        assert (r.N_TRAIN, r.N_LIVE, r.KS_STATISTIC, r.STATUS) == (
            found[r.FEATURE].N_REFERENCE, found[r.FEATURE].N_LIVE, pytest.approx(found[r.FEATURE].KS_STATISTIC), found[r.FEATURE].STATUS)
