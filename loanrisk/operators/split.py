"""Stratified train/validation split with exact sizes, and the class weight."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.operators.order_stats import row_ranks

KEY = config.KEY


def class_quotas(class_sizes: dict[int, int], fraction: float = config.VALIDATION_FRACTION) -> dict[int, int]:
    """Validation rows per class: ceil(fraction * n) shared by largest remainder.

    Each class gets the floor of its proportional share; leftover rows go to
    the largest fractional parts, ties to the higher class label.
    """
    n = sum(class_sizes.values())
    if n == 0:
        return {c: 0 for c in class_sizes}
    total = math.ceil(Fraction(str(fraction)) * n)
    exact = {c: Fraction(total * size, n) for c, size in class_sizes.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (exact[c] - quotas[c], c), reverse=True)
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(prepared: DataFrame, seed: int = config.SPLIT_SEED,
                     fraction: float = config.VALIDATION_FRACTION) -> DataFrame:
    """Assign each applicant to 'train' or 'validation' with exact per-class sizes.

    Rows are ordered within their class by a seeded hash of the key (ties by
    key) and the first quota rows go to validation. Only the class sizes
    reach the driver; the ranking is distributed (see ``row_ranks``).
    """
    keyed = prepared.select(KEY, config.TARGET).withColumn("_h", F.xxhash64(F.lit(seed), F.col(KEY)))
    sizes = {r[config.TARGET]: r["n"] for r in keyed.groupBy(config.TARGET).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(sizes, fraction)
    quota_col = F.lit(0)
    for label, q in quotas.items():
        quota_col = F.when(F.col(config.TARGET) == label, F.lit(q)).otherwise(quota_col)
    ranked = row_ranks(keyed, [config.TARGET], "_h", [KEY])
    return ranked.select(
        KEY,
        config.TARGET,
        F.when(F.col("_rank") <= quota_col, F.lit("validation")).otherwise(F.lit("train")).alias("PART"),
    )


def class_weight(split: DataFrame) -> DataFrame:
    """Negatives over positives in the training part; fails when a class is absent."""
    train = split.where(F.col("PART") == "train")
    row = train.agg(
        F.count_if(F.col(config.TARGET) == 0).cast("bigint").alias("N_NEG"),
        F.count_if(F.col(config.TARGET) == 1).cast("bigint").alias("N_POS"),
    ).collect()[0]
    if row["N_NEG"] == 0 or row["N_POS"] == 0:
        raise ValueError(
            f"class weight needs both classes in the training part; got {row['N_NEG']} negatives "
            f"and {row['N_POS']} positives"
        )
    return split.sparkSession.createDataFrame(
        [(row["N_NEG"], row["N_POS"], row["N_NEG"] / row["N_POS"])], "N_NEG bigint, N_POS bigint, POS_WEIGHT double"
    )
