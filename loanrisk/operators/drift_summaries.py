"""Drift tests from small daily summaries instead of the log.

A summary of a day and feature holds exact counts and a quantile sketch of its
values. Summaries of any days can be merged, so a new question about the log needs
no second look at it. Sketches of ``SKETCH_SIZE`` are off by about 0.13 % of the
values, and the distributions are compared at ``STEPS`` ranks of each side, which
adds another 0.1 %. So the statistic is within 0.01 of the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions.columns import nan_to_null, utc_date
from loanrisk.operators.drift import expand_prediction_log, with_pvalue

SKETCH_SIZE = 4000
STEPS = 1000
SUMMARY = "DAY date, FEATURE string, N_ROWS bigint, HAS_KEY boolean, N_VALUES bigint, SKETCH binary"


def day_marks(log: DataFrame) -> DataFrame:
    """``DAY`` and ``MARK``, a checksum of the day's rows from two narrow columns; it tells if the day has changed."""
    row = F.xxhash64("logged_at", "probability_of_default").cast("decimal(20,0)")
    return log.groupBy(utc_date(F.col("logged_at")).alias("DAY")).agg(
        F.concat_ws(":", F.count("*"), F.sum(row)).alias("MARK"))


def summarise_days(log: DataFrame) -> DataFrame:
    """One summary for each UTC day of the log and numeric feature."""
    rows = expand_prediction_log(log.withColumn("model_version", F.json_object_keys("features_json")))
    values = F.array(*[F.struct(F.lit(f).alias("FEATURE"), nan_to_null(F.col(f).cast("double")).alias("VALUE"))
                       for f in config.NUMERIC_FEATURES])
    long = rows.select(utc_date(F.col("logged_at")).alias("DAY"), F.col("model_version").alias("keys"), F.inline(values))
    return long.groupBy("DAY", "FEATURE").agg(
        F.count("*").alias("N_ROWS"),
        F.coalesce(F.bool_or(F.array_contains("keys", F.col("FEATURE"))), F.lit(False)).alias("HAS_KEY"),
        F.count("VALUE").alias("N_VALUES"), F.kll_sketch_agg_double("VALUE", F.lit(SKETCH_SIZE)).alias("SKETCH"))


def summarise_reference(long_values: DataFrame) -> DataFrame:
    """``FEATURE, N_TRAIN, REFERENCE`` (a sketch) of a table of ``FEATURE, VALUE``."""
    return long_values.groupBy("FEATURE").agg(
        F.count("VALUE").alias("N_TRAIN"), F.kll_sketch_agg_double("VALUE", F.lit(SKETCH_SIZE)).alias("REFERENCE"))


def merged(summaries: DataFrame, group: list[str]) -> DataFrame:
    """The summaries of each ``group`` and feature put together."""
    return summaries.groupBy(*group, "FEATURE").agg(
        F.sum("N_ROWS").alias("N_ROWS"), F.bool_or("HAS_KEY").alias("HAS_KEY"), F.sum("N_VALUES").alias("N_VALUES"),
        F.kll_merge_agg_double("SKETCH").alias("SKETCH"))


def trailing_windows(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Merged summaries of every day that has rows and the ``days - 1`` dates before it."""
    present = summaries.select("DAY").distinct()
    reached = summaries.select(F.explode(F.sequence("DAY", F.date_add("DAY", days - 1))).alias("_day"), "*").drop("DAY")
    return merged(reached.withColumnRenamed("_day", "DAY").join(F.broadcast(present), "DAY", "left_semi"), ["DAY"])


def sketch_distances(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``KS_STATISTIC`` between ``SKETCH`` and ``REFERENCE`` of each row, told by ``keys``.

    Both are read at ``STEPS`` evenly spaced ranks, so the work for a row is the same
    whatever its sketches stand for.
    """
    ranks = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    sides = [pairs.select(*keys, F.explode(F.kll_sketch_get_quantile_double(side, ranks)).alias("_value"), F.lit(sign).alias("_step"))
             for side, sign in (("SKETCH", 1), ("REFERENCE", -1))]
    steps = sides[0].union(sides[1]).groupBy(*keys, "_value").agg(F.sum("_step").alias("_step"))
    upto = Window.partitionBy(*keys).orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = steps.select(*keys, F.abs(F.sum("_step").over(upto)).alias("_gap"))
    return gaps.groupBy(*keys).agg((F.max("_gap") / STEPS).alias("KS_STATISTIC"))


def drift_from_summaries(live: DataFrame, reference: DataFrame, minimum: int = config.DRIFT_MIN_ROWS) -> DataFrame:
    """Drift test of merged summaries against the reference, for the features that occur as keys.

    Too few log rows, or a side without values, give 'insufficient_data'.
    """
    keys = [c for c in live.columns if c not in ("N_ROWS", "HAS_KEY", "N_VALUES", "SKETCH")]
    sides = live.where("HAS_KEY").join(F.broadcast(reference), "FEATURE", "left").fillna(0, ["N_TRAIN"])
    enough = (F.col("N_ROWS") >= minimum) & (F.col("N_VALUES") > 0) & (F.col("N_TRAIN") > 0)
    distances = sketch_distances(sides.where(enough), keys)
    tested = with_pvalue(sides.withColumnRenamed("N_VALUES", "N_LIVE").join(distances, keys, "left"))
    known = F.col("KS_STATISTIC").isNotNull()
    return tested.select(*keys, "N_TRAIN", "N_LIVE", "KS_STATISTIC", F.when(known, F.col("P_VALUE")).alias("P_VALUE"),
                         F.when(known, F.col("STATUS")).otherwise(config.DRIFT_STATUS_INSUFFICIENT).alias("STATUS"))
