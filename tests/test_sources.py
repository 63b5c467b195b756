"""Typed readers: CSV by header name with missing-value tokens, optional sources, NaN to null."""

from __future__ import annotations

import math

from loanrisk.sources import tables
from loanrisk.sources.ingest import clean_table


def test_csv_binds_by_header_and_maps_missing_tokens(spark, tmp_path):
    path = tmp_path / "pos.csv"
    # columns in a different order, plus an extra column; the rows are made up for the test
    path.write_text(
        "SK_DPD_DEF,EXTRA,SK_ID_PREV,SK_DPD,SK_ID_CURR\n"
        "1.5,x,10,NA,100\n"
        "null,y,11,NaN,100\n"
        ",z,12,3,101\n"
    )
    rows = sorted(tables.read_csv_table(spark, str(path), "pos_cash_balance").collect())
    assert [tuple(r) for r in rows] == [(100, 10, None, 1.5), (100, 11, None, None), (101, 12, 3.0, None)]


def test_missing_column_fails(spark, tmp_path):
    path = tmp_path / "bb.csv"
    path.write_text("SK_ID_BUREAU\n1\n")
    try:
        tables.read_csv_table(spark, str(path), "bureau_balance")
    except ValueError as exc:
        assert "STATUS" in str(exc)
    else:
        raise AssertionError("a missing required column must fail")


def test_absent_history_table_is_empty_and_typed(spark, tmp_path):
    df = tables.read_optional(spark, str(tmp_path), "bureau")
    assert df.count() == 0
    assert df.schema == tables.spark_schema("bureau")


def test_parquet_nan_becomes_null_and_is_counted(spark, tmp_path):
    raw = spark.createDataFrame([(1, 5, "0"), (2, 6, None)], "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string")
    cleaned, obs = clean_table(raw, "bureau_balance")
    cleaned.write.parquet(str(tmp_path / "out"))
    assert obs.get["rows"] == 2 and obs.get["nans"] == 0
    nan_rows = spark.createDataFrame([(1, 2, math.nan, 1.0)], "SK_ID_CURR bigint, SK_ID_PREV bigint, SK_DPD double, SK_DPD_DEF double")
    nan_rows.write.parquet(str(tmp_path / "pos_cash_balance.parquet"))
    got = tables.read_table(spark, str(tmp_path), "pos_cash_balance").collect()[0]
    assert got["SK_DPD"] is None and got["SK_DPD_DEF"] == 1.0


def test_ingest_counts_match_arrow(spark):
    import os
    import tempfile

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from loanrisk.sources.ingest import INGEST_SCHEMAS, ingest_tables

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="ingest-")
    report = {r["TABLE_NAME"]: r for r in ingest_tables(spark, folder, out, list(INGEST_SCHEMAS)).collect()}
    for name, cols in INGEST_SCHEMAS.items():
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        nans = sum(pc.sum(pc.is_nan(table[c])).as_py() or 0 for c, t in cols if t == "double")
        assert report[name]["N_ROWS"] == table.num_rows
        assert report[name]["N_NAN_TO_NULL"] == nans
        written = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        assert written.count() == table.num_rows
