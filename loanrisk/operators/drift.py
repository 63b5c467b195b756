"""Drift of logged or incoming requests against the training distribution.

The two-sample KS statistic is exact. The training side is counted per
distinct value once and its empirical CDF is looked up at every distinct
live value; the statistic of each live group (the whole log, or one day)
is the largest gap at or just below a live value. So per-day tests never
copy the training sample per day, and all sorting goes through the
range-split running sums of :mod:`loanrisk.operators.order_stats`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import config
from loanrisk.functions.chi_square import chi_square_pvalue
from loanrisk.functions.columns import drift_status, ks_pvalue, round4
from loanrisk.operators.order_stats import running_totals
from loanrisk.operators.prepare import feature_values
from loanrisk.workspace import materialize, new_path

LOG_FIELD_TYPES = {
    f: ("bigint" if f in config.INTEGER_REQUEST_FIELDS else "double" if f in config.NUMERIC_FEATURES else "string")
    for f in config.REQUEST_FIELDS
}
LOG_SCHEMA = "struct<" + ", ".join(f"`{f}`: {t}" for f, t in LOG_FIELD_TYPES.items()) + ">"

DRIFT_COLUMNS = ["FEATURE", "N_TRAIN", "N_LIVE", "KS_STATISTIC", "P_VALUE", "STATUS"]
DRIFT_SCHEMA = "FEATURE string, N_TRAIN bigint, N_LIVE bigint, KS_STATISTIC double, P_VALUE double, STATUS string"


def expand_prediction_log(log: DataFrame) -> DataFrame:
    """Typed request fields parsed from each log row's JSON; absent keys give null, values uncleaned."""
    parsed = log.withColumn("_r", F.from_json("features_json", LOG_SCHEMA))
    return parsed.select(
        "logged_at",
        "model_version",
        "probability_of_default",
        *[F.col("_r")[f].alias(f) for f in config.REQUEST_FIELDS],
    )


def logged_keys(log: DataFrame, group_cols: Sequence[str] = (),
                features: Sequence[str] = config.NUMERIC_FEATURES) -> DataFrame:
    """Distinct keys among ``features`` present in the log's JSON, optionally per group."""
    keys = log.select(*group_cols, F.explode(F.json_object_keys("features_json")).alias("FEATURE"))
    return keys.where(F.col("FEATURE").isin(list(features))).distinct()


def drift_sample_gate(log: DataFrame, minimum: int = config.DRIFT_MIN_ROWS) -> DataFrame:
    """Logged rows (repeats and nulls included) and whether they reach the minimum."""
    return log.agg(F.count(F.lit(1)).cast("bigint").alias("N_LIVE")).select(
        "N_LIVE", (F.col("N_LIVE") >= minimum).alias("ENOUGH")
    )


def side_samples(train: DataFrame, live: DataFrame, live_keys: DataFrame | None,
                 features: Sequence[str] = config.NUMERIC_FEATURES) -> DataFrame:
    """Non-null and null counts per feature and side; live features absent from every row are skipped."""
    t = feature_values(train, features).withColumn("SIDE", F.lit("train"))
    lv = feature_values(live, features).withColumn("SIDE", F.lit("live"))
    counts = t.unionByName(lv).groupBy("FEATURE", "SIDE").agg(
        F.count("VALUE").cast("bigint").alias("N_VALUES"),
        F.count_if(F.col("VALUE").isNull()).cast("bigint").alias("N_NULL"),
    )
    if live_keys is None:
        return counts
    present = live_keys.select("FEATURE").withColumn("_present", F.lit(True))
    return (
        counts.join(present, "FEATURE", "left")
        .where((F.col("SIDE") == "train") | F.col("_present").isNotNull())
        .drop("_present")
    )


def value_counts(long_values: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows of each value of each feature as ``N``, nulls included, optionally per group.

    They are written, so that the tests below read the samples once.
    """
    counts = long_values.groupBy(*group_cols, "FEATURE", "VALUE").agg(F.count("*").alias("N"))
    return materialize(counts, new_path(long_values.sparkSession, "value_counts"))


def sample_sizes(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """All rows (``N_ROWS``) and those with a value (``N_VALUES``) of each feature, from ``value_counts``."""
    held = F.when(F.col("VALUE").isNotNull(), F.col("N")).otherwise(0)
    return counts.groupBy(*group_cols, "FEATURE").agg(F.sum("N").alias("N_ROWS"), F.sum(held).alias("N_VALUES"))


def ks_against_reference(train_long: DataFrame, live_long: DataFrame, group_cols: Sequence[str] = ()
                         ) -> DataFrame:
    """Exact two-sample KS of each live group against the training sample, per feature.

    ``train_long`` is ``(FEATURE, VALUE)``; ``live_long`` is
    ``(*group_cols, FEATURE, VALUE)``; nulls are dropped here. Returns
    ``(*group_cols, FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC)`` for every
    (group, feature) with live values.
    """
    return ks_of_counts(value_counts(train_long), value_counts(live_long, group_cols), group_cols)


def ks_of_counts(train_counts: DataFrame, live_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``ks_against_reference`` for samples given as ``value_counts``."""
    g = list(group_cols)
    train_counts = train_counts.where(F.col("VALUE").isNotNull()).withColumnRenamed("N", "_tn")
    live_counts = live_counts.where(F.col("VALUE").isNotNull()).withColumnRenamed("N", "_ln")
    live_values = live_counts.select("FEATURE", "VALUE").distinct()
    union = train_counts.join(live_values, ["FEATURE", "VALUE"], "full").fillna(0, subset=["_tn"])
    train_cdf = running_totals(union, ["FEATURE"], "VALUE", ["_tn"]).select(
        "FEATURE",
        "VALUE",
        F.col("cum__tn").alias("_t_le"),
        (F.col("cum__tn") - F.col("_tn")).alias("_t_lt"),
        F.col("total__tn").alias("_nt"),
    )
    live_cdf = running_totals(live_counts, g + ["FEATURE"], "VALUE", ["_ln"])
    joined = live_cdf.join(train_cdf, ["FEATURE", "VALUE"])
    nt = F.col("_nt").cast("double")
    nl = F.col("total__ln").cast("double")
    gap_le = F.abs(F.try_divide(F.col("_t_le"), nt) - F.col("cum__ln") / nl)
    gap_lt = F.abs(F.try_divide(F.col("_t_lt"), nt) - (F.col("cum__ln") - F.col("_ln")) / nl)
    return joined.groupBy(*g, "FEATURE").agg(
        F.max("_nt").cast("bigint").alias("N_TRAIN"),
        F.max("total__ln").cast("bigint").alias("N_LIVE"),
        F.max(F.greatest(gap_le, gap_lt)).alias("KS_STATISTIC"),
    )


def with_pvalue(ks: DataFrame, alpha: float = config.DRIFT_ALPHA) -> DataFrame:
    p = ks_pvalue(F.col("KS_STATISTIC"), F.col("N_TRAIN"), F.col("N_LIVE"))
    return ks.withColumn("P_VALUE", p).withColumn("STATUS", drift_status(F.col("P_VALUE"), alpha))


def drift_test(train: DataFrame, live: DataFrame, live_keys: DataFrame | None,
               features: Sequence[str] = config.NUMERIC_FEATURES,
               minimum: int = config.DRIFT_MIN_ROWS, alpha: float = config.DRIFT_ALPHA) -> DataFrame:
    """KS drift test per feature of ``live`` against ``train``; no rows when ``live`` is too small.

    ``live_keys`` restricts the test to features that occur as keys in the
    live data (None tests every feature).
    """
    return drift_of_values(feature_values(train, features), live, features, live_keys, minimum, alpha)


def drift_of_values(reference: DataFrame, live: DataFrame, features: Sequence[str], live_keys: DataFrame | None = None,
                    minimum: int = config.DRIFT_MIN_ROWS, alpha: float = config.DRIFT_ALPHA) -> DataFrame:
    """The drift test with the reference side given as ``FEATURE, VALUE``."""
    spark = live.sparkSession
    live_counts = value_counts(feature_values(live, features))
    size = sample_sizes(live_counts).first()
    if (size.N_ROWS if size else 0) < minimum:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    train_counts = value_counts(reference)
    ks = ks_of_counts(train_counts, live_counts)
    names = spark.createDataFrame([(f,) for f in features], "FEATURE string")
    if live_keys is not None:
        names = names.join(live_keys.select("FEATURE"), "FEATURE")
    train_n = sample_sizes(train_counts).select("FEATURE", F.col("N_VALUES").alias("_ntr"))
    tested = names.join(ks, "FEATURE", "left").join(train_n, "FEATURE", "left").select(
        "FEATURE",
        F.coalesce("N_TRAIN", "_ntr", F.lit(0)).cast("bigint").alias("N_TRAIN"),
        F.coalesce("N_LIVE", F.lit(0)).cast("bigint").alias("N_LIVE"),
        "KS_STATISTIC",
    )
    return with_pvalue(tested, alpha).select(*DRIFT_COLUMNS)


def drift_summary(drift: DataFrame, n_train: int, n_live: int,
                  features: Sequence[str] = config.NUMERIC_FEATURES,
                  minimum: int = config.DRIFT_MIN_ROWS) -> DataFrame:
    """One-line outcome: sizes, flagged features in feature order and overall status."""
    spark = drift.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "FEATURE string, _pos int")
    flagged = drift.where(F.col("STATUS") == config.DRIFT_STATUS_DRIFT).join(order, "FEATURE")
    listed = flagged.agg(
        F.count(F.lit(1)).cast("int").alias("N_FLAGGED"),
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "FEATURE"))), lambda s: s["FEATURE"]).alias("FLAGGED"),
    )
    insufficient = n_live < minimum
    return listed.select(
        F.lit(n_train).cast("bigint").alias("N_TRAIN"),
        F.lit(n_live).cast("bigint").alias("N_LIVE"),
        (F.lit(0) if insufficient else F.col("N_FLAGGED")).cast("int").alias("N_FLAGGED"),
        (F.array().cast(T.ArrayType(T.StringType())) if insufficient else F.col("FLAGGED")).alias("FLAGGED"),
        F.when(F.lit(insufficient), F.lit(config.DRIFT_STATUS_INSUFFICIENT))
        .when(F.col("N_FLAGGED") > 0, F.lit("drift"))
        .otherwise(F.lit("ok"))
        .alias("STATUS"),
    )


def drift_by_group(train: DataFrame, live: DataFrame, group_col: str, live_keys: DataFrame | None,
                   features: Sequence[str] = config.NUMERIC_FEATURES,
                   minimum: int = config.DRIFT_MIN_ROWS, alpha: float = config.DRIFT_ALPHA) -> DataFrame:
    """Drift test per live group (for example per day); small groups are 'insufficient_data'.

    ``live_keys`` is ``(group_col, FEATURE)`` of keys present per group, or
    None to test every feature in every group with rows.
    """
    live_long = live.select(group_col, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        [group_col], list(features), "FEATURE", "VALUE"
    )
    train_counts, live_counts = value_counts(feature_values(train, features)), value_counts(live_long, [group_col])
    ks = ks_of_counts(train_counts, live_counts, [group_col])
    cells = sample_sizes(live_counts, [group_col])
    train_n = sample_sizes(train_counts).select("FEATURE", F.col("N_VALUES").alias("_ntr"))
    if live_keys is not None:
        cells = cells.join(live_keys.select(group_col, "FEATURE"), [group_col, "FEATURE"])
    out = (
        cells.join(train_n, "FEATURE", "left")
        .join(ks.drop("N_TRAIN", "N_LIVE"), [group_col, "FEATURE"], "left")
    )
    enough = F.col("N_ROWS") >= minimum
    out = out.select(
        group_col,
        "FEATURE",
        F.coalesce("_ntr", F.lit(0)).cast("bigint").alias("N_TRAIN"),
        F.col("N_VALUES").alias("N_LIVE"),
        F.when(enough, F.col("KS_STATISTIC")).alias("KS_STATISTIC"),
        enough.alias("_enough"),
    )
    out = with_pvalue(out, alpha)
    return out.select(
        group_col,
        "FEATURE",
        "N_TRAIN",
        "N_LIVE",
        "KS_STATISTIC",
        F.when(F.col("_enough"), F.col("P_VALUE")).alias("P_VALUE"),
        F.when(F.col("_enough"), F.col("STATUS")).otherwise(F.lit(config.DRIFT_STATUS_INSUFFICIENT)).alias("STATUS"),
    )


def category_counts(train: DataFrame, live: DataFrame,
                    features: Sequence[str] = config.CATEGORICAL_FEATURES) -> DataFrame:
    """Training and live rows of each value of each categorical feature; null counts as 'Unknown'."""

    def values(rows: DataFrame, side: str) -> DataFrame:
        known = [F.coalesce(f, F.lit(config.UNKNOWN_CATEGORY)).alias(f) for f in features]
        return rows.select(*known).unpivot([], list(features), "FEATURE", "VALUE").withColumn("SIDE", F.lit(side))

    return values(train, "train").unionByName(values(live, "live")).groupBy("FEATURE", "VALUE").agg(
        F.count_if(F.col("SIDE") == "train").alias("TRAIN"), F.count_if(F.col("SIDE") == "live").alias("LIVE")
    )


def category_drift_test(counts: DataFrame, live_keys: DataFrame, minimum: int = config.DRIFT_MIN_ROWS) -> DataFrame:
    """Pearson's chi-square test of each feature in ``live_keys``, from ``category_counts``.

    ``counts`` is read twice, so pass a written table. Fewer than ``minimum``
    live rows give no result. Without training rows there is nothing to compare
    with: the statistic and its p-value are null.
    """
    sides = counts.groupBy("FEATURE").agg(F.sum("TRAIN").alias("N_TRAIN"), F.sum("LIVE").alias("N_LIVE"))
    n_train, n_live = F.col("N_TRAIN").cast("double"), F.col("N_LIVE").cast("double")
    gap = F.col("TRAIN") * n_live - F.col("LIVE") * n_train
    tested = (
        counts.join(sides.where(F.col("N_LIVE") >= minimum), "FEATURE")
        .join(live_keys, "FEATURE", "left_semi")
        .groupBy("FEATURE", "N_TRAIN", "N_LIVE")
        .agg(
            F.sum(F.when(F.col("TRAIN") == 0, F.col("LIVE")).otherwise(0)).alias("N_UNSEEN"),
            F.sum(F.try_divide(gap * gap, n_train * n_live * (F.col("TRAIN") + F.col("LIVE")))).alias("CHI_SQUARE"),
            F.count("*").alias("_values"),
        )
        .withColumn("_p", chi_square_pvalue("CHI_SQUARE", F.col("_values") - 1))
    )
    return tested.select("FEATURE", "N_TRAIN", "N_LIVE", "N_UNSEEN", "CHI_SQUARE", round4(F.col("_p")).alias("P_VALUE"),
                         drift_status(F.col("_p")).alias("STATUS"))
