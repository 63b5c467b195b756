"""Approximate statistics with bounded state, cheap at any scale.

Medians and drift come from mergeable quantile sketches
(``percentile_approx``), distinct applicants from HyperLogLog++
(``approx_count_distinct``), and score separation from scores binned on a
fixed grid, so every aggregate keeps a state whose size does not grow with
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.operators.order_stats import auc_ks

SKETCH_ACCURACY = 10000
CDF_POINTS = 1000
SCORE_GRID = 10000


def approx_medians(long_values: DataFrame, features: Sequence[str] = config.NUMERIC_FEATURES) -> DataFrame:
    """Exact value count and sketch median (one of the values) per feature."""
    spark = long_values.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "FEATURE string")
    sketches = long_values.where(F.col("VALUE").isNotNull()).groupBy("FEATURE").agg(
        F.count("VALUE").cast("bigint").alias("N_VALUES"),
        F.percentile_approx("VALUE", 0.5, SKETCH_ACCURACY).alias("APPROX_MEDIAN"),
    )
    return names.join(sketches, "FEATURE", "left").select(
        "FEATURE", F.coalesce("N_VALUES", F.lit(0)).cast("bigint").alias("N_VALUES"), "APPROX_MEDIAN"
    )


def approx_distinct_applicants(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null applicants per channel and over all channels ('ALL')."""
    rolled = deliveries.rollup("channel").agg(
        F.approx_count_distinct("SK_ID_CURR", rsd).cast("bigint").alias("APPROX_APPLICANTS"),
        F.grouping("channel").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("channel")).alias("channel"),
        "APPROX_APPLICANTS",
    )


def binned_auc_ks(scored: DataFrame, group_col: str, score_col: str, label_col: str,
                  grid: int = SCORE_GRID) -> DataFrame:
    """AUC and KS from scores rounded to a fixed grid of ``1 / grid`` (at most ``grid + 1`` bins per group)."""
    binned = scored.withColumn(score_col, F.round(F.col(score_col) * grid) / grid)
    return auc_ks(binned, group_col, score_col, label_col)


def sketch_ks(train_long: DataFrame, live_long: DataFrame, points: int = CDF_POINTS) -> DataFrame:
    """KS statistic per feature from quantile sketches of both sides.

    Each side's CDF is read off ``points + 1`` sketch quantiles; the gap is
    taken at every quantile of either side. The error is within about
    ``2 / points`` plus the sketch's rank error.
    """
    probs = [i / points for i in range(points + 1)]
    tagged = train_long.withColumn("_side", F.lit("t")).unionByName(live_long.withColumn("_side", F.lit("l")))
    sketches = tagged.where(F.col("VALUE").isNotNull()).groupBy("FEATURE").agg(
        F.count_if(F.col("_side") == "t").cast("bigint").alias("N_TRAIN"),
        F.count_if(F.col("_side") == "l").cast("bigint").alias("N_LIVE"),
        F.percentile_approx(F.when(F.col("_side") == "t", F.col("VALUE")), probs, SKETCH_ACCURACY).alias("_qt"),
        F.percentile_approx(F.when(F.col("_side") == "l", F.col("VALUE")), probs, SKETCH_ACCURACY).alias("_ql"),
    )

    def cdf(qs, x):
        below = F.size(F.filter(qs, lambda q: q <= x))
        return F.when(below > 0, (below - 1) / F.lit(float(points))).otherwise(F.lit(0.0))

    gaps = F.transform(
        F.array_union("_qt", "_ql"), lambda x: F.abs(cdf(F.col("_qt"), x) - cdf(F.col("_ql"), x))
    )
    return sketches.where((F.col("N_TRAIN") > 0) & (F.col("N_LIVE") > 0)).select(
        "FEATURE", "N_TRAIN", "N_LIVE", F.array_max(gaps).alias("KS_STATISTIC")
    )
