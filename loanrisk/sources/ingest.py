"""Typed ingestion of the raw tables into clean Parquet copies.

Each table is read by column name with declared types, NaN in double
columns becomes null, and the copy is written in one pass. Row and NaN
counts are gathered during that same write with ``DataFrame.observe``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanrisk.sources.tables import table_path, write_table

# Full declared schemas of the raw tables (identifiers bigint, categories
# string, measures double).
INGEST_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "application_train": [
        ("SK_ID_CURR", "bigint"), ("TARGET", "int"), ("NAME_CONTRACT_TYPE", "string"),
        ("CODE_GENDER", "string"), ("FLAG_OWN_CAR", "string"), ("FLAG_OWN_REALTY", "string"),
        ("CNT_CHILDREN", "double"), ("AMT_INCOME_TOTAL", "double"), ("AMT_CREDIT", "double"),
        ("AMT_ANNUITY", "double"), ("AMT_GOODS_PRICE", "double"), ("NAME_EDUCATION_TYPE", "string"),
        ("DAYS_BIRTH", "double"), ("DAYS_EMPLOYED", "double"), ("DAYS_ID_PUBLISH", "double"),
        ("ORGANIZATION_TYPE", "string"), ("EXT_SOURCE_1", "double"), ("EXT_SOURCE_2", "double"),
        ("EXT_SOURCE_3", "double"), ("DAYS_LAST_PHONE_CHANGE", "double"),
    ],
    "bureau": [
        ("SK_ID_CURR", "bigint"), ("SK_ID_BUREAU", "bigint"), ("CREDIT_ACTIVE", "string"),
        ("CREDIT_TYPE", "string"), ("DAYS_CREDIT", "double"), ("CREDIT_DAY_OVERDUE", "double"),
        ("DAYS_CREDIT_ENDDATE", "double"), ("AMT_CREDIT_SUM", "double"), ("AMT_CREDIT_SUM_DEBT", "double"),
        ("AMT_CREDIT_SUM_OVERDUE", "double"),
    ],
    "bureau_balance": [("SK_ID_BUREAU", "bigint"), ("MONTHS_BALANCE", "bigint"), ("STATUS", "string")],
    "previous_application": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("NAME_CONTRACT_TYPE", "string"),
        ("AMT_ANNUITY", "double"), ("AMT_APPLICATION", "double"), ("AMT_CREDIT", "double"),
        ("NAME_CONTRACT_STATUS", "string"), ("DAYS_DECISION", "double"), ("DAYS_FIRST_DUE", "double"),
    ],
    "pos_cash_balance": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("MONTHS_BALANCE", "bigint"),
        ("CNT_INSTALMENT", "double"), ("CNT_INSTALMENT_FUTURE", "double"), ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "double"), ("SK_DPD_DEF", "double"),
    ],
    "installments_payments": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("NUM_INSTALMENT_VERSION", "double"),
        ("NUM_INSTALMENT_NUMBER", "bigint"), ("DAYS_INSTALMENT", "double"), ("DAYS_ENTRY_PAYMENT", "double"),
        ("AMT_INSTALMENT", "double"), ("AMT_PAYMENT", "double"),
    ],
    "credit_card_balance": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("MONTHS_BALANCE", "bigint"),
        ("AMT_BALANCE", "double"), ("AMT_CREDIT_LIMIT_ACTUAL", "double"), ("AMT_DRAWINGS_CURRENT", "double"),
        ("AMT_PAYMENT_CURRENT", "double"), ("NAME_CONTRACT_STATUS", "string"), ("SK_DPD", "double"),
    ],
}


def clean_table(raw: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Typed, NaN-free projection of ``raw`` plus an observation of its row and NaN counts."""
    columns = INGEST_SCHEMAS[name]
    missing = [c for c, _ in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in columns])
    doubles = [c for c, t in columns if t == "double"]
    nan_cells = sum((F.isnan(F.col(c)).cast("long") for c in doubles), F.lit(0).cast("long"))
    obs = Observation(f"ingest_{name}")
    observed = typed.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nan_cells), F.lit(0)).alias("nans"),
    )
    cleaned = observed.select(
        *[
            (F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)) if t == "double" else F.col(c))
            .alias(c)
            for c, t in columns
        ]
    )
    return cleaned, obs


def ingest_tables(spark: SparkSession, tables_dir: str, out_dir: str, names: Sequence[str]) -> DataFrame:
    """Write clean copies of ``names`` under ``out_dir`` and report rows and NaN cells per table."""
    report = []
    for name in names:
        raw = spark.read.parquet(table_path(tables_dir, name))
        cleaned, obs = clean_table(raw, name)
        write_table(cleaned, f"{out_dir.rstrip('/')}/{name}.parquet")
        metrics = obs.get
        report.append((name, int(metrics["rows"]), int(metrics["nans"])))
    return spark.createDataFrame(report, "TABLE_NAME string, N_ROWS bigint, N_NAN_TO_NULL bigint")
