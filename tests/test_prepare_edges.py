"""Application preparation, encoding, split and separation on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions import columns
from loanrisk.operators import encode, order_stats, prepare, split


def _apps(spark, employed):
    rows = []
    for i, e in enumerate(employed):
        rows.append((i + 1, i % 2, 1.0, 2.0, 3.0, -100.0, e, -1.0, -1.0, 0.0, 0.5, 0.5, 0.5, "F", "N", "Y", None))
    schema = ("SK_ID_CURR bigint, TARGET int, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
              "DAYS_BIRTH double, DAYS_EMPLOYED double, DAYS_ID_PUBLISH double, DAYS_LAST_PHONE_CHANGE double, "
              "CNT_CHILDREN double, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
              "CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, NAME_EDUCATION_TYPE string")
    return spark.createDataFrame(rows, schema)


def test_sentinel_median_and_fill(spark):
    apps = _apps(spark, [-100.0, -200.0, -300.0, -400.0, 365243.0, None, float("nan")])
    prepared, medians = prepare.prepare_applications(apps)
    assert medians["DAYS_EMPLOYED"] == -250.0
    rows = sorted(prepared.select(config.KEY, "DAYS_EMPLOYED", config.SENTINEL_FLAG, "NAME_EDUCATION_TYPE").collect())
    assert [r[2] for r in rows] == [0, 0, 0, 0, 1, 0, 0]
    assert [r[1] for r in rows] == [-100.0, -200.0, -300.0, -400.0, -250.0, -250.0, -250.0]
    assert {r[3] for r in rows} == {"Unknown"}


def test_exact_median_and_running_totals(spark):
    values = [1.0, 2.0, 3.0, 4.0, 4.0, 10.0, None]
    long = spark.createDataFrame([("x", v) for v in values], "FEATURE string, VALUE double")
    plain = order_stats.exact_medians(long).collect()[0]
    assert plain["MEDIAN"] == 3.5 and plain["N_VALUES"] == 6
    counts = long.where(F.col("VALUE").isNotNull()).groupBy("FEATURE", "VALUE").agg(F.count(F.lit(1)).alias("n"))
    found = order_stats.running_totals(counts, ["FEATURE"], "VALUE", ["n"]).select("VALUE", "n", "cum_n", "total_n")
    assert sorted(map(tuple, found.collect())) == [(1.0, 1, 1, 6), (2.0, 1, 2, 6), (3.0, 1, 3, 6), (4.0, 2, 5, 6), (10.0, 1, 6, 6)]


def test_unknown_gender_encodes_as_zeros(spark):
    prepared = spark.createDataFrame(
        [("F", "N", "Y", "x"), ("M", "N", "Y", "x"), ("XNA", "N", "Y", "x")],
        "CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, NAME_EDUCATION_TYPE string",
    )
    entries = [e for e in encode.vocabulary_entries(encode.category_vocabulary(prepared)) if e.column == "CODE_GENDER"]
    assert [e.encoded_name for e in entries] == ["CODE_GENDER_F", "CODE_GENDER_M", "CODE_GENDER_XNA"]
    request = spark.createDataFrame([("Unknown", 0), (None, 0), ("M", 1)], f"CODE_GENDER string, {config.SENTINEL_FLAG} int")
    found = encode.with_input_vector(request, entries, numerics=[]).collect()
    assert [list(r["FEATURES"].toArray()) for r in found] == [[0, 0, 0, 0], [0, 0, 0, 0], [1, 0, 1, 0]]


def test_split_quotas_and_class_weight(spark):
    rows = [(i, 1 if i < 10 else 0) for i in range(100)]
    prepared = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int")
    parts = split.stratified_split(prepared)
    counts = {(r["TARGET"], r["PART"]): r["count"] for r in parts.groupBy("TARGET", "PART").count().collect()}
    assert counts == {(0, "validation"): 18, (1, "validation"): 2, (0, "train"): 72, (1, "train"): 8}
    w = split.class_weight(parts).collect()[0]
    assert w["POS_WEIGHT"] == 9.0
    assert sorted(parts.collect()) == sorted(split.stratified_split(prepared).collect())


def test_quota_rule_largest_remainder_ties_to_positive():
    assert split.class_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert split.class_quotas({0: 3, 1: 2}) == {0: 1, 1: 0}
    assert split.class_quotas({0: 1, 1: 1}) == {0: 0, 1: 1}


def test_class_weight_fails_on_one_class(spark):
    parts = spark.createDataFrame([(1, 0, "train")], "SK_ID_CURR bigint, TARGET int, PART string")
    with pytest.raises(ValueError):
        split.class_weight(parts)


def test_auc_and_ks_with_ties(spark):
    rows = [("f", 0.1, 0), ("f", 0.4, 0), ("f", 0.4, 1), ("f", 0.8, 1)]
    df = spark.createDataFrame(rows, "G string, S double, Y int")
    r = order_stats.auc_ks(df, "G", "S", "Y").collect()[0]
    assert r["AUC"] == pytest.approx(0.875)
    assert r["KS"] == pytest.approx(0.5)


def test_separation_of_one_class_is_unknown(spark):
    df = spark.createDataFrame([("f", 0.1, 0), ("f", 0.4, 0)], "G string, S double, Y int")
    r = order_stats.auc_ks(df, "G", "S", "Y").collect()[0]
    assert (r["N_POS"], r["N_NEG"], r["AUC"], r["KS"]) == (0, 2, None, None)


def test_decisions_and_scores(spark):
    ps = [0.0, 0.09996, 0.10, 0.25, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    out = df.select(columns.decision(F.col("p")).alias("d"), columns.risk_score(F.col("p")).alias("s")).collect()
    assert [r["d"] for r in out] == ["APPROVE", "APPROVE", "REVIEW", "REJECT", "REJECT", None]
    assert [r["s"] for r in out] == [850, 795, 795, 712, 300, None]


def test_ks_pvalue_bounds(spark):
    df = spark.createDataFrame([(0.0, 100, 100), (0.02, 100, 100), (0.5, 100, 100)], "d double, a bigint, b bigint")
    ps = [r[0] for r in df.select(columns.ks_pvalue(F.col("d"), F.col("a"), F.col("b"))).collect()]
    assert ps[0] == 1.0 and ps[1] == 1.0
    assert 0.0 <= ps[2] < 1e-8


def test_ntile_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(23)], "k bigint, p double").withColumn("g", F.lit(0))
    ranked = order_stats.row_ranks(df, ["g"], "p", ["k"])
    tiles = ranked.select(order_stats.ntile_of_rank(F.col("_rank"), F.col("_group_size"), 10).alias("t"))
    sizes = sorted(r["count"] for r in tiles.groupBy("t").count().collect())
    assert sizes == [2] * 7 + [3] * 3


def test_row_ranks_with_a_heavily_repeated_value(spark):
    rows = [(k % 2, k, 0.5 if k % 3 else float(k % 7)) for k in range(300)]
    df = spark.createDataFrame(rows, "g int, k bigint, v double")
    ranked = order_stats.row_ranks(df, ["g"], "v", ["k"])
    got = {(r["g"], r["k"]): (r["_rank"], r["_group_size"]) for r in ranked.collect()}
    for grp in (0, 1):
        members = sorted((v, k) for g, k, v in rows if g == grp)
        for rank, (_, k) in enumerate(members, start=1):
            assert got[(grp, k)] == (rank, len(members))


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        moment = dt.datetime(2026, 9, 2, 6, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(moment,)], "t timestamp")
        assert df.select(columns.utc_date(F.col("t"))).collect()[0][0] == dt.date(2026, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
