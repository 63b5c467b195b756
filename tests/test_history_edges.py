"""Credit-history roll-ups on small hand-built tables, worked out by hand."""

from __future__ import annotations

import pytest

from loanrisk.operators import history
from loanrisk.sources.tables import empty_table


def _df(spark, rows, name):
    from loanrisk.sources.tables import spark_schema

    return spark.createDataFrame(rows, spark_schema(name))


def test_delinquency_rates_and_unweighted_mean(spark):
    # credit 1: 0, 1, C, X and a null status; credit 2: 5; credit 3: no months
    balance = _df(spark, [(1, "0"), (1, "1"), (1, "C"), (1, "X"), (1, None), (2, "5")], "bureau_balance")
    rates = {r[0]: r[1] for r in history.bureau_balance_rate(balance).collect()}
    assert rates == {1: pytest.approx(0.2), 2: 1.0}
    bureau = _df(
        spark,
        [(10, 1, "Active", -1.0, 0.0, 1.0, None, 0.0),
         (10, 2, "active ", -2.0, 5.0, 2.0, -4.0, 0.0),
         (10, 3, None, -3.0, 3.0, None, 1.0, None),
         (None, 4, "Active", -1.0, 0.0, 1.0, 1.0, 0.0)],
        "bureau",
    )
    row = history.bureau_features(bureau, balance).collect()
    assert len(row) == 1
    r = row[0]
    assert r["BUREAU_COUNT"] == 3
    assert r["BUREAU_ACTIVE_COUNT"] == 1
    assert r["BUREAU_DAYS_CREDIT_MEAN"] == pytest.approx(-2.0)
    assert r["BUREAU_CREDIT_SUM_DEBT_MEAN"] == pytest.approx(-1.5)
    assert r["BUREAU_CREDIT_DAY_OVERDUE_MAX"] == 5.0
    # mean of the per-credit rates 0.2 and 1.0, not the pooled 2 / 6
    assert r["BUREAU_BALANCE_DPD_RATE_MEAN"] == pytest.approx(0.6)


def test_installments_late_rate_and_difference(spark):
    rows = [(7, 1, -10.0, -5.0, 100.0, 80.0), (7, 1, -10.0, -10.0, 100.0, 100.0), (7, 1, -10.0, None, 100.0, None)]
    r = history.installment_features(_df(spark, rows, "installments_payments")).collect()[0]
    assert r["INSTALLMENTS_COUNT"] == 3
    assert r["INSTALLMENTS_LATE_RATE"] == pytest.approx(1 / 3)
    assert r["INSTALLMENTS_PAYMENT_DIFF_MEAN"] == pytest.approx(-10.0)


def test_card_utilisation_is_mean_of_ratios_and_skips_zero_limits(spark):
    rows = [(5, 1, 50.0, 100.0, 0.0), (5, 1, 30.0, 0.0, 0.0), (5, 1, 150.0, 100.0, 2.0)]
    r = history.credit_card_features(_df(spark, rows, "credit_card_balance")).collect()[0]
    assert r["CC_COUNT"] == 3
    assert r["CC_UTILIZATION_MEAN"] == pytest.approx(1.0)
    assert r["CC_DPD_MEAN"] == pytest.approx(2 / 3)


def test_previous_rates_null_key_and_null_prev(spark):
    rows = [(1, None, "Approved", 10.0, None, -5.0), (None, 2, "Approved", 1.0, 1.0, -1.0),
            (3, 4, "approved", 2.0, 2.0, -2.0), (3, 5, "Refused", 4.0, None, -4.0)]
    out = {r["SK_ID_CURR"]: r for r in history.previous_application_features(_df(spark, rows, "previous_application")).collect()}
    assert set(out) == {1, 3}
    assert out[1]["PREV_APP_COUNT"] == 0
    assert out[3]["PREV_APP_APPROVED_RATE"] == 0.0
    assert out[3]["PREV_APP_REFUSED_RATE"] == 0.5
    assert out[3]["PREV_APP_AMT_ANNUITY_MEAN"] == 2.0


def test_store_keeps_all_columns_cold_starts_and_null_counts(spark):
    prev = _df(spark, [(1, None, "Approved", 10.0, None, -5.0)], "previous_application")
    cards = _df(spark, [(9, 1, 50.0, 100.0, 0.0)], "credit_card_balance")
    store = history.feature_store(
        empty_table(spark, "bureau"), empty_table(spark, "bureau_balance"), prev,
        empty_table(spark, "pos_cash_balance"), empty_table(spark, "installments_payments"), cards,
    )
    from loanrisk import config

    assert store.columns == config.STORE_COLUMNS
    rows = {r["SK_ID_CURR"]: r for r in store.collect()}
    assert rows[1]["HAS_PREVIOUS_APPLICATION"] == 1 and rows[1]["PREV_APP_COUNT"] == 0
    assert rows[9]["HAS_BUREAU_HISTORY"] == 0 and rows[9]["HAS_PREVIOUS_APPLICATION"] == 0
    assert rows[9]["BUREAU_COUNT"] is None and rows[9]["PREV_APP_COUNT"] is None and rows[9]["CC_COUNT"] == 1


def test_every_table_absent_gives_empty_store(spark):
    names = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance", "installments_payments",
             "credit_card_balance"]
    store = history.feature_store(*[empty_table(spark, n) for n in names])
    assert store.count() == 0
