"""Exact order statistics at scale: running sums, medians, ranks, AUC and KS.

A window partitioned only by a feature or a class would put every value of
that group in one task. Instead, :func:`running_totals` range-partitions the
rows by group, value and tie columns, writes them with the number of the
partition they fell in, totals each partition, turns those small totals into
offsets, and runs the window within ``(group, partition)``. The same plan runs
at every size, and a value that many rows share is split like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.workspace import materialize, new_path


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums of ``count_cols`` in ascending ``value_col`` order.

    ``group_cols`` must be non-empty and non-null. Rows with equal value are
    ordered by ``order_cols``; pre-aggregate to one row per value when ties
    must move together. For each count column ``c`` the result has
    ``cum_c`` (running sum, this row included) and ``total_c`` (group total).
    """
    g, order = list(group_cols), [value_col, *order_cols]
    if not g:
        raise ValueError("running_totals needs at least one group column")
    ranged = df.repartitionByRange(*g, *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, new_path(df.sparkSession, "ranges"))

    totals = ranged.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_rt_{c}") for c in count_cols])
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g,
        "_range",
        *[F.coalesce(F.sum(f"_rt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in count_cols],
        *[F.sum(f"_rt_{c}").over(whole).alias(f"total_{c}") for c in count_cols],
    )
    upto = (
        Window.partitionBy(*g, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranged.join(offsets, g + ["_range"]).select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in count_cols],
        *[F.col(f"total_{c}") for c in count_cols],
    )


def row_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """1-based rank of each row within its group by (value, ties), plus the group size.

    Adds ``_rank`` and ``_group_size``.
    """
    counted = running_totals(df.withColumn("_one", F.lit(1).cast("bigint")), group_cols, value_col, ["_one"], tie_cols)
    return counted.withColumnsRenamed({"cum__one": "_rank", "total__one": "_group_size"}).drop("_one")


def exact_medians(long_values: DataFrame, group_col: str = "FEATURE", value_col: str = "VALUE") -> DataFrame:
    """Exact median of the non-null values of each group.

    Returns ``group_col, MEDIAN, N_VALUES``; an even count averages the two
    middle values. Groups with no values are absent.
    """
    counts = (
        long_values.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cum = running_totals(counts, [group_col], value_col, ["_n"])
    n = F.col("total__n")
    k_lo = F.floor((n + 1) / 2)
    k_hi = F.floor(n / 2) + 1
    start = F.col("cum__n") - F.col("_n")
    covers_lo = (start < k_lo) & (k_lo <= F.col("cum__n"))
    covers_hi = (start < k_hi) & (k_hi <= F.col("cum__n"))
    picked = cum.where(covers_lo | covers_hi)
    return picked.groupBy(group_col).agg(
        ((F.max(F.when(covers_lo, F.col(value_col))) + F.max(F.when(covers_hi, F.col(value_col)))) / 2.0)
        .cast("double")
        .alias("MEDIAN"),
        F.max("total__n").cast("bigint").alias("N_VALUES"),
    )


def auc_ks(scored: DataFrame, group_col: str, score_col: str, label_col: str) -> DataFrame:
    """ROC AUC (ties count half) and KS separation per group.

    ``scored`` has one row per observation with a non-null score and a 0/1
    label. Returns ``group_col, N_POS, N_NEG, AUC, KS``; AUC and KS are null if
    one class is absent. Scores are first counted per distinct value so tied
    scores move together.
    """
    counts = (
        scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(group_col, score_col)
        .agg(
            F.count_if(F.col(label_col) == 1).alias("_pos"),
            F.count_if(F.col(label_col) == 0).alias("_neg"),
        )
    )
    cum = running_totals(counts, [group_col], score_col, ["_pos", "_neg"])
    p = F.col("total__pos").cast("double")
    n = F.col("total__neg").cast("double")
    below_neg = F.col("cum__neg") - F.col("_neg")
    return cum.groupBy(group_col).agg(
        F.max("total__pos").cast("bigint").alias("N_POS"),
        F.max("total__neg").cast("bigint").alias("N_NEG"),
        (F.sum(F.col("_pos") * (below_neg + F.col("_neg") / 2.0)) / F.nullif(F.max(p * n), F.lit(0.0))).alias("AUC"),
        F.max(F.abs(F.try_divide("cum__pos", p) - F.try_divide("cum__neg", n))).alias("KS"),
    )


def two_sample_ks(long_values: DataFrame, group_cols: Sequence[str], side_col: str, value_col: str,
                  side_a: str, side_b: str) -> DataFrame:
    """Two-sample KS statistic per group between ``side_a`` and ``side_b``.

    Returns ``group_cols, N_A, N_B, KS`` for groups where both sides have
    values; nulls must already be dropped.
    """
    g = list(group_cols)
    counts = long_values.groupBy(*g, value_col).agg(
        F.count_if(F.col(side_col) == side_a).alias("_a"),
        F.count_if(F.col(side_col) == side_b).alias("_b"),
    )
    cum = running_totals(counts, g, value_col, ["_a", "_b"])
    na = F.col("total__a").cast("double")
    nb = F.col("total__b").cast("double")
    return (
        cum.groupBy(*g)
        .agg(
            F.max("total__a").cast("bigint").alias("N_A"),
            F.max("total__b").cast("bigint").alias("N_B"),
            F.max(F.abs(F.try_divide("cum__a", na) - F.try_divide("cum__b", nb))).alias("KS"),
        )
        .where((F.col("N_A") > 0) & (F.col("N_B") > 0))
    )


def ntile_of_rank(rank: Column, size: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank, sizes differing by at most one, larger tiles first."""
    q = F.floor(size / tiles)
    rem = size - q * tiles
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
