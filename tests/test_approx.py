"""Approximate statistics stay within their stated error bounds of the exact ones."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk.operators import prepare
from loanrisk.plans import queries as q
from loanrisk.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_sketch_drift_within_one_hundredth(spark, folder):
    exact = {r["FEATURE"]: r for r in q.drift_check(spark, folder).collect()}
    approx = {r["FEATURE"]: r for r in q.approx_drift_check(spark, folder).collect()}
    assert set(exact) == set(approx)
    for f, r in approx.items():
        assert (r["N_TRAIN"], r["N_LIVE"]) == (exact[f]["N_TRAIN"], exact[f]["N_LIVE"])
        assert abs(r["KS_STATISTIC"] - exact[f]["KS_STATISTIC"]) <= 0.01


def test_binned_separation_within_bounds(spark, folder):
    exact = {r["FEATURE"]: r for r in q.score_separation(spark, folder).collect()}
    for r in q.approx_score_separation(spark, folder).collect():
        e = exact[r["FEATURE"]]
        assert (r["N_POS"], r["N_NEG"]) == (e["N_POS"], e["N_NEG"])
        assert abs(r["AUC"] - e["AUC"]) <= 0.005 and abs(r["KS"] - e["KS"]) <= 0.01


def test_distinct_requesters_within_five_percent(spark, folder):
    deliveries = tables.read_table(spark, folder, "score_requests")
    exact = {r["channel"]: r["n"] for r in deliveries.groupBy("channel").agg(F.countDistinct("SK_ID_CURR").alias("n")).collect()}
    exact["ALL"] = deliveries.select(F.countDistinct("SK_ID_CURR")).collect()[0][0]
    got = {r["channel"]: r["APPROX_APPLICANTS"] for r in q.approx_distinct_requesters(spark, folder).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_sketch_median_rank_bound(spark, folder):
    repaired = prepare.sentinel_repair(tables.read_table(spark, folder, "application_train"))
    values = prepare.feature_values(repaired).where(F.col("VALUE").isNotNull())
    for r in q.approx_application_medians(spark, folder).collect():
        col = values.where(F.col("FEATURE") == r["FEATURE"])
        n = col.count()
        assert r["N_VALUES"] == n
        below = col.where(F.col("VALUE") < r["APPROX_MEDIAN"]).count()
        above = col.where(F.col("VALUE") > r["APPROX_MEDIAN"]).count()
        assert below <= 0.51 * n and above <= 0.51 * n
