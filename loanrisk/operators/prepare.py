"""Application cleaning: employment sentinel, exact medians and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions.columns import flag, nan_to_null
from loanrisk.operators.order_stats import exact_medians

KEY = config.KEY


def sentinel_repair(df: DataFrame, column: str = "DAYS_EMPLOYED") -> DataFrame:
    """Flag the not-employed sentinel and turn it into a missing value.

    The flag is 1 only for the sentinel itself; null or NaN give 0 and stay
    missing. Other columns are kept.
    """
    value = nan_to_null(F.col(column).cast("double"))
    return df.withColumn(config.SENTINEL_FLAG, flag(value == config.EMPLOYMENT_SENTINEL).cast("int")).withColumn(
        column, F.when(value == config.EMPLOYMENT_SENTINEL, F.lit(None).cast("double")).otherwise(value)
    )


def feature_values(df: DataFrame, features: Sequence[str] = config.NUMERIC_FEATURES) -> DataFrame:
    """Long form ``(FEATURE, VALUE)`` of the numeric features, nulls kept."""
    return df.select(*[nan_to_null(F.col(f).cast("double")).alias(f) for f in features]).unpivot(
        [], list(features), "FEATURE", "VALUE"
    )


def application_medians(repaired: DataFrame, features: Sequence[str] = config.NUMERIC_FEATURES) -> DataFrame:
    """Exact median and value count of each numeric feature (one row per feature).

    A feature with no values has a null median and count 0.
    """
    spark = repaired.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "FEATURE string")
    medians = exact_medians(feature_values(repaired, features))
    return (
        names.join(medians, "FEATURE", "left")
        .select(
            "FEATURE",
            F.col("MEDIAN"),
            F.coalesce(F.col("N_VALUES"), F.lit(0)).cast("bigint").alias("N_VALUES"),
        )
    )


def medians_map(medians: DataFrame) -> dict[str, float | None]:
    """The per-feature medians as a small driver-side dict (one value per feature)."""
    return {r["FEATURE"]: r["MEDIAN"] for r in medians.select("FEATURE", "MEDIAN").collect()}


def fill_numeric(df: DataFrame, medians: dict[str, float | None],
                 features: Sequence[str] = config.NUMERIC_FEATURES) -> DataFrame:
    """Replace missing numeric values by the given medians; a null median leaves them missing."""
    out = df
    for f in features:
        m = medians.get(f)
        col = nan_to_null(F.col(f).cast("double"))
        out = out.withColumn(f, col if m is None else F.coalesce(col, F.lit(float(m))))
    return out


def fill_categories(df: DataFrame, features: Sequence[str] = config.CATEGORICAL_FEATURES) -> DataFrame:
    """Missing categories become 'Unknown'; present values are kept exactly."""
    out = df
    for f in features:
        out = out.withColumn(f, F.coalesce(F.col(f).cast("string"), F.lit(config.UNKNOWN_CATEGORY)))
    return out


PREPARED_COLUMNS = (
    [KEY, config.TARGET] + config.NUMERIC_FEATURES + config.CATEGORICAL_FEATURES + [config.SENTINEL_FLAG]
)


def prepare_applications(applications: DataFrame, medians: dict[str, float | None] | None = None
                         ) -> tuple[DataFrame, dict[str, float | None]]:
    """Repair the sentinel, fill numeric gaps with exact medians and category gaps with 'Unknown'.

    Returns the prepared frame and the medians used. Pass ``medians`` to
    apply medians fitted elsewhere (for example on a training part only).
    """
    repaired = sentinel_repair(applications)
    if medians is None:
        medians = medians_map(application_medians(repaired))
    prepared = fill_categories(fill_numeric(repaired, medians))
    return prepared.select(*PREPARED_COLUMNS), medians


def processed_table_summary(prepared: DataFrame) -> DataFrame:
    """Row count and unrounded default rate."""
    return prepared.agg(
        F.count(F.lit(1)).cast("bigint").alias("N_ROWS"),
        F.avg(F.col(config.TARGET).cast("double")).alias("DEFAULT_RATE"),
    )
