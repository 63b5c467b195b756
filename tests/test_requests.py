"""Request validation rules. The broken payloads are made up for the test, from a valid one of the request table."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from loanrisk import config
from loanrisk.operators import requests
from loanrisk.sources import tables


def _first_valid():
    """The payload of the first delivery that the rules below accept, as a dictionary in field order."""
    payloads = pq.read_table(f"{data_dir('sf0.001')}/score_requests.parquet", columns=["payload"])["payload"]
    return next(json.loads(p) for p in payloads.to_pylist() if _python_errors(p) == [])


def _cases():
    """Payload and the errors it must have."""
    valid = _first_valid()
    whole = json.dumps(valid)

    def changed(**values):
        return json.dumps(valid | values)

    def raw(field, text):
        return json.dumps(valid | {field: "@"}).replace('"@"', text)

    cases = [(whole, []), ("\n\t " + whole + " ", []), (changed(remark="x" * 5000, other=[1, {"a": 2}]), [])]
    for field in config.REQUEST_FIELDS:
        absent = {k: v for k, v in valid.items() if k != field}
        cases += [(json.dumps(absent), [f"{field}:missing"]), (changed(**{field: None}), [f"{field}:missing"]),
                  (changed(**{field: [7]}), [f"{field}:type"])]
    for field in config.NUMERIC_FEATURES:
        cases += [(raw(field, "-Infinity"), [f"{field}:not_finite"]), (raw(field, "NaN"), [f"{field}:not_finite"]),
                  (changed(**{field: "12.5d"}), [f"{field}:type"]), (changed(**{field: "12f"}), [f"{field}:type"]),
                  (changed(**{field: "many"}), [f"{field}:type"])]
    for field in config.INTEGER_REQUEST_FIELDS:
        cases.append((changed(**{field: -7.25}), [f"{field}:type"]))
    cases += [
        (changed(AMT_ANNUITY=0), ["AMT_ANNUITY:range"]), (changed(AMT_CREDIT="7.25e3"), []),
        (changed(DAYS_BIRTH=0), ["DAYS_BIRTH:range"]), (changed(CNT_CHILDREN="4"), []),
        (changed(EXT_SOURCE_3=1.01, FLAG_OWN_REALTY="Yes"), ["EXT_SOURCE_3:range", "FLAG_OWN_REALTY:enum"]),
        (changed(CODE_GENDER="Unknown"), []), (changed(CODE_GENDER="m"), ["CODE_GENDER:enum"]),
    ]
    broken = ["", "null", "7", "[]", f"[{whole}]", whole[:-1], whole + "x", whole + whole, whole + "," + whole,
              whole + "][" + whole, whole + "]}", whole.replace('"', "'")]
    return cases + [(text, ["*:malformed"]) for text in broken]


def test_validation_rules(spark):
    ts = dt.datetime(2026, 9, 1)
    cases = _cases()
    rows = [(i, ts, ts, 1, "web", p) for i, (p, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, request_ts timestamp, "
                                     "SK_ID_CURR bigint, channel string, payload string")
    got = {r["request_id"]: list(r["ERRORS"]) for r in requests.with_validation(df).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, cases[i][0]


def test_valid_requests_are_typed_and_deduplicated(spark):
    early, late = dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 1, 10, 30)
    p = json.dumps(_first_valid() | {"CNT_CHILDREN": 2.0, "DAYS_EMPLOYED": 365243})
    rows = [(1, late, None, 5, "web", p), (1, early, None, 5, "web", p), (2, early, None, None, "web", "")]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, request_ts timestamp, "
                                     "SK_ID_CURR bigint, channel string, payload string")
    valid = requests.validate_requests(df).collect()
    assert len(valid) == 1
    r = valid[0]
    assert r["received_at"] == early and r["CNT_CHILDREN"] == 2 and r["DAYS_EMPLOYED"] == 365243
    inputs = requests.scoring_inputs(requests.validate_requests(df)).collect()[0]
    assert inputs["DAYS_EMPLOYED"] == 0.0 and inputs["DAYS_EMPLOYED_ANOM"] == 1
    median = requests.scoring_inputs(requests.validate_requests(df), "median", -250.0).collect()[0]
    assert median["DAYS_EMPLOYED"] == -250.0
    quarantine = requests.request_quarantine(df).collect()
    assert [(q["request_id"], list(q["ERRORS"])) for q in quarantine] == [(2, ["*:malformed"])]


def _python_errors(payload):
    """Independent row-at-a-time statement of the request rules, for comparison."""
    import math

    if payload is None:
        return ["*:malformed"]
    try:
        obj = json.loads(payload)
    except ValueError:
        return ["*:malformed"]
    if not isinstance(obj, dict):
        return ["*:malformed"]
    numeric = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH",
               "DAYS_LAST_PHONE_CHANGE", "CNT_CHILDREN", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    whole = {"DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "DAYS_LAST_PHONE_CHANGE", "CNT_CHILDREN"}
    enums = {"CODE_GENDER": {"M", "F", "Unknown"}, "FLAG_OWN_CAR": {"Y", "N"}, "FLAG_OWN_REALTY": {"Y", "N"}}
    errors = []
    for f in numeric:
        v = obj.get(f)
        if v is None:
            errors.append(f"{f}:missing")
            continue
        if isinstance(v, bool) or not isinstance(v, (int, float, str)):
            errors.append(f"{f}:type")
            continue
        try:
            d = float(v)
        except ValueError:
            errors.append(f"{f}:type")
            continue
        finite = math.isfinite(d)
        if f in whole and finite and d != math.floor(d):
            errors.append(f"{f}:type")
        elif not finite:
            errors.append(f"{f}:not_finite")
        elif (f.startswith("AMT_") and d <= 0) or (f == "DAYS_BIRTH" and d >= 0) or \
                (f == "CNT_CHILDREN" and d < 0) or (f.startswith("EXT_SOURCE_") and not 0 <= d <= 1):
            errors.append(f"{f}:range")
    for f in ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_EDUCATION_TYPE"]:
        v = obj.get(f)
        if v is None:
            errors.append(f"{f}:missing")
        elif not isinstance(v, str):
            errors.append(f"{f}:type")
        elif f in enums and v not in enums[f]:
            errors.append(f"{f}:enum")
    return sorted(errors)



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_an_independent_statement_on_every_delivery(spark, folder):
    deliveries = tables.read_table(spark, data_dir(folder), "score_requests")
    got = requests.with_validation(deliveries).select("request_id", "received_at", "payload", "ERRORS").collect()
    mismatches = [(r["payload"], list(r["ERRORS"]), _python_errors(r["payload"]))
                  for r in got if list(r["ERRORS"]) != _python_errors(r["payload"])]
    assert not mismatches, mismatches[:3]


def test_error_counts_match_independent_rules(spark):
    from collections import Counter

    deliveries = tables.read_table(spark, data_dir("sf0.01"), "score_requests")
    quarantine = requests.request_quarantine(deliveries)
    got = {r["ERROR"]: r["N_DELIVERIES"] for r in requests.request_error_counts(quarantine).collect()}
    distinct = {(r["request_id"], r["received_at"]): r["payload"] for r in deliveries.collect()}
    expected = Counter(e for p in distinct.values() for e in set(_python_errors(p)))
    assert got == dict(expected)


def test_channel_rejection_matches_independent_rules(spark):
    from collections import defaultdict

    deliveries = tables.read_table(spark, data_dir("odd"), "score_requests")
    got = {r["channel"]: (r["N_REQUESTS"], r["N_REJECTED"]) for r in requests.channel_rejection_rate(deliveries).collect()}
    by_request = defaultdict(list)
    for r in deliveries.collect():
        by_request[r["request_id"]].append(r)
    expected = defaultdict(lambda: [0, 0])
    for rows in by_request.values():
        first = min(rows, key=lambda r: r["received_at"])["channel"]
        expected[first][0] += 1
        expected[first][1] += all(_python_errors(r["payload"]) != [] for r in rows)
    assert got == {c: tuple(v) for c, v in expected.items()}


def test_request_over_two_channels(spark):
    """The deliveries are made up for the test from a valid payload of the request table."""
    good, day = json.dumps(_first_valid()), dt.datetime(2026, 9, 1)
    rows = [(1, 2, "app", good), (1, 1, "web", "{}"), (2, 1, "web", "{}"), (2, 5, "app", "[]"), (3, 1, "app", good)]
    deliveries = spark.createDataFrame(
        [(i, day + dt.timedelta(minutes=m), None, 7, channel, payload) for i, m, channel, payload in rows],
        tables.spark_schema("score_requests"))
    got = {r["channel"]: (r["N_REQUESTS"], r["N_REJECTED"]) for r in requests.channel_rejection_rate(deliveries).collect()}
    assert got == {"web": (2, 1), "app": (1, 0)}


def test_valid_requests_typed_like_an_independent_parse(spark):
    deliveries = tables.read_table(spark, data_dir("sf0.01"), "score_requests").collect()
    earliest = {}
    for r in sorted(deliveries, key=lambda r: r["received_at"]):
        if not _python_errors(r["payload"]) and r["request_id"] not in earliest:
            earliest[r["request_id"]] = r
    rows = requests.validate_requests(tables.read_table(spark, data_dir("sf0.01"), "score_requests")).collect()
    assert {r["request_id"] for r in rows} == set(earliest)
    ints = {"DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "DAYS_LAST_PHONE_CHANGE", "CNT_CHILDREN"}
    for r in rows:
        source = earliest[r["request_id"]]
        assert r["received_at"] == source["received_at"] and r["SK_ID_CURR"] == source["SK_ID_CURR"]
        parsed = json.loads(source["payload"])
        for field in config.REQUEST_FIELDS:
            value = parsed[field]
            if field in ints:
                assert r[field] == int(float(value)), field
            elif field in config.CATEGORICAL_FEATURES:
                assert r[field] == value, field
            else:
                assert r[field] == float(value), field
