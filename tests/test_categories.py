"""Drift of categories against hand-counted tables, and chi-square tails against known quantiles."""

from __future__ import annotations

import json

import pytest

from loanrisk.functions.chi_square import chi_square_tail
from loanrisk.operators import drift


@pytest.mark.parametrize("statistic, freedom, tail", [
    (3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05),
    (18.307038053275146, 10, 0.05), (0.0, 3, 1.0), (5.0, 0, 1.0), (1e6, 4, 0.0),
])
def test_known_tails(statistic, freedom, tail):
    assert chi_square_tail(statistic, freedom) == pytest.approx(tail, abs=1e-12)


def test_many_degrees_of_freedom():
    assert 0.49 < chi_square_tail(20_000, 20_001) < 0.51


FEATURES = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
SCHEMA = "CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string"


def _test(spark, train, live):
    log = spark.createDataFrame([(json.dumps(r),) for r in live], "features_json string")
    rows = spark.createDataFrame([tuple(r.get(f) for f in FEATURES) for r in live], SCHEMA)
    counts = drift.category_counts(spark.createDataFrame(train, SCHEMA), rows, FEATURES)
    return {r["FEATURE"]: r for r in drift.category_drift_test(counts, drift.logged_keys(log, features=FEATURES)).collect()}


def test_counts_gaps_and_unseen_values(spark):
    """Made-up rows: 40 of training, 30 logged; no logged row has FLAG_OWN_REALTY."""
    train = [("F", "Y", "Y")] * 20 + [("M", "Y", None)] * 20
    live = [{"CODE_GENDER": "F", "FLAG_OWN_CAR": "Y"}] * 15 + [{"CODE_GENDER": "m", "FLAG_OWN_CAR": "Y"}] * 10 + [{"FLAG_OWN_CAR": "Y"}] * 5
    found = _test(spark, train, live)
    assert set(found) == {"CODE_GENDER", "FLAG_OWN_CAR"}
    same, moved = found["FLAG_OWN_CAR"], found["CODE_GENDER"]
    assert (same["CHI_SQUARE"], same["P_VALUE"], same["N_UNSEEN"], same["STATUS"]) == (0.0, 1.0, 0, "ok")
    observed = {"F": (20, 15), "M": (20, 0), "m": (0, 10), "Unknown": (0, 5)}
    chi = sum((n - sum(v) * side / 70) ** 2 / (sum(v) * side / 70) for v in observed.values() for n, side in zip(v, (40, 30)))
    assert moved["CHI_SQUARE"] == pytest.approx(chi)
    assert (moved["N_TRAIN"], moved["N_LIVE"], moved["N_UNSEEN"], moved["STATUS"]) == (40, 30, 15, "DRIFT DETECTED")


def test_too_few_rows_or_no_training(spark):
    live = [{"CODE_GENDER": "F"}] * 30
    assert _test(spark, [("F", "Y", "Y")], live[:29]) == {}
    assert _test(spark, [], live)["CODE_GENDER"]["CHI_SQUARE"] is None
