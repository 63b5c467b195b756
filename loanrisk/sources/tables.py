"""Typed readers and writers for the raw applicant, history and request tables.

Every table is read by column name, cast to a declared type and has NaN
turned into null, so later aggregates skip missing values the same way
whether the source stored null or NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loanrisk.functions.columns import nan_to_null

# Declared column types of each input table: the columns the jobs read.
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "application_train": [
        ("SK_ID_CURR", "bigint"),
        ("TARGET", "int"),
        ("AMT_INCOME_TOTAL", "double"),
        ("AMT_CREDIT", "double"),
        ("AMT_ANNUITY", "double"),
        ("DAYS_BIRTH", "double"),
        ("DAYS_EMPLOYED", "double"),
        ("DAYS_ID_PUBLISH", "double"),
        ("DAYS_LAST_PHONE_CHANGE", "double"),
        ("CNT_CHILDREN", "double"),
        ("EXT_SOURCE_1", "double"),
        ("EXT_SOURCE_2", "double"),
        ("EXT_SOURCE_3", "double"),
        ("CODE_GENDER", "string"),
        ("FLAG_OWN_CAR", "string"),
        ("FLAG_OWN_REALTY", "string"),
        ("NAME_EDUCATION_TYPE", "string"),
    ],
    "bureau": [
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_BUREAU", "bigint"),
        ("CREDIT_ACTIVE", "string"),
        ("DAYS_CREDIT", "double"),
        ("CREDIT_DAY_OVERDUE", "double"),
        ("AMT_CREDIT_SUM", "double"),
        ("AMT_CREDIT_SUM_DEBT", "double"),
        ("AMT_CREDIT_SUM_OVERDUE", "double"),
    ],
    "bureau_balance": [
        ("SK_ID_BUREAU", "bigint"),
        ("STATUS", "string"),
    ],
    "previous_application": [
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_PREV", "bigint"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("AMT_CREDIT", "double"),
        ("AMT_ANNUITY", "double"),
        ("DAYS_DECISION", "double"),
    ],
    "pos_cash_balance": [
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_PREV", "bigint"),
        ("SK_DPD", "double"),
        ("SK_DPD_DEF", "double"),
    ],
    "installments_payments": [
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_PREV", "bigint"),
        ("DAYS_INSTALMENT", "double"),
        ("DAYS_ENTRY_PAYMENT", "double"),
        ("AMT_INSTALMENT", "double"),
        ("AMT_PAYMENT", "double"),
    ],
    "credit_card_balance": [
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_PREV", "bigint"),
        ("AMT_BALANCE", "double"),
        ("AMT_CREDIT_LIMIT_ACTUAL", "double"),
        ("SK_DPD", "double"),
    ],
    "score_requests": [
        ("request_id", "bigint"),
        ("received_at", "timestamp"),
        ("request_ts", "timestamp"),
        ("SK_ID_CURR", "bigint"),
        ("channel", "string"),
        ("payload", "string"),
    ],
    "prediction_log": [
        ("logged_at", "timestamp"),
        ("model_version", "string"),
        ("features_json", "string"),
        ("probability_of_default", "double"),
    ],
}

# Cell texts that mean "missing" in delimited files, as the pandas CSV reader treats them.
CSV_NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}


def spark_schema(name: str) -> T.StructType:
    """Declared schema of a table as a Spark ``StructType``."""
    return T.StructType([T.StructField(c, SPARK_TYPES[t], True) for c, t in TABLE_SCHEMAS[name]])


def _typed(df: DataFrame, name: str, columns: list[tuple[str, str]]) -> DataFrame:
    missing = [c for c, _ in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    out = []
    for c, t in columns:
        col = F.col(c).cast(t)
        if t == "double":
            col = nan_to_null(col)
        out.append(col.alias(c))
    return df.select(*out)


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Read a Parquet table by column name with declared types; NaN becomes null."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return _typed(df, name, columns or TABLE_SCHEMAS[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of ``name``."""
    return spark.createDataFrame([], spark_schema(name))


def read_optional(
    spark: SparkSession, tables_dir: str, name: str, absent: frozenset[str] = frozenset()
) -> DataFrame:
    """Read a history table, or an empty typed frame when it is absent.

    ``absent`` names tables to treat as missing; a table whose path does not
    exist is treated the same way. Any other read failure propagates.
    """
    if name in absent:
        return empty_table(spark, name)
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_table(spark, name)
        raise


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV by header name as text, map missing tokens to null, then cast.

    A CSV schema would bind by position, so every cell is read as a string and
    the declared columns are selected by name before casting.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = TABLE_SCHEMAS[name]
    missing = [c for c, _ in cols if c not in raw.columns]
    if missing:
        raise ValueError(f"file {path} lacks required columns {missing}")
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])
    cleaned = raw.select(
        *[
            F.when(F.array_contains(tokens, F.col(c)) | F.col(c).isNull(), None)
            .otherwise(F.col(c))
            .alias(c)
            for c, _ in cols
        ]
    )
    typed = []
    for c, t in cols:
        col = F.col(c)
        if t in ("bigint", "int"):
            # Some exports write whole numbers as 100001.0.
            col = F.regexp_replace(F.trim(col), r"\.0*$", "")
        if t != "string":
            col = col.try_cast(t)
        if t == "double":
            col = nan_to_null(col)
        typed.append(col.alias(c))
    return cleaned.select(*typed)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
