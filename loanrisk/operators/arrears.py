"""Arrears: how credits move between payment states, and what is still owed on instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk import config

#: An instalment counts as paid when no more than this is missing.
TOLERANCE = 0.01


def roll_rates(bureau_balance: DataFrame) -> DataFrame:
    """How often credits move from one payment state to the next month's, and the share among moves from that state.

    Repeated months count once. Months that don't follow one another make no move,
    and neither does a month without a state.
    """
    months = bureau_balance.repartition("SK_ID_BUREAU").dropDuplicates(["SK_ID_BUREAU", "MONTHS_BALANCE"])
    by_month = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = months.select(
        F.lag("STATUS").over(by_month).alias("FROM_STATUS"), F.col("STATUS").alias("TO_STATUS"),
        (F.col("MONTHS_BALANCE") - F.lag("MONTHS_BALANCE").over(by_month)).alias("_apart"),
    ).where("_apart = 1 and FROM_STATUS is not null and TO_STATUS is not null")
    counts = moves.groupBy("FROM_STATUS", "TO_STATUS").agg(F.count("*").alias("N_MOVES"))
    # A row for each pair of states.
    return counts.withColumn("SHARE", F.col("N_MOVES") / F.sum("N_MOVES").over(Window.partitionBy("FROM_STATUS")))


def installment_arrears(payments: DataFrame) -> DataFrame:
    """What each applicant still owes on instalments and how late they paid, part payments put together.

    An instalment is settled on the day when the payments so far reach what is
    owed; payments without a day come last, and settle it without a day. Rows that
    repeat count once. All steps for an instalment run where its rows are, so the
    table is shuffled once by instalment; an applicant with very many is summed up
    in parts.
    """
    instalment = [config.KEY, "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
    days = payments.repartition(*instalment).distinct().groupBy(*instalment, "DAYS_ENTRY_PAYMENT").agg(
        F.max(F.coalesce("AMT_INSTALMENT", F.lit(0.0))).alias("owed"), F.sum(F.coalesce("AMT_PAYMENT", F.lit(0.0))).alias("paid"))
    whole = Window.partitionBy(*instalment)
    so_far = whole.orderBy(F.col("DAYS_ENTRY_PAYMENT").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = days.withColumns({"all_owed": F.max("owed").over(whole), "so_far": F.sum("paid").over(so_far)}).withColumn(
        "enough", F.col("so_far") >= F.col("all_owed") - TOLERANCE)
    settled = reached.groupBy(*instalment).agg(
        F.bool_or("enough").alias("done"), F.min(F.when(F.col("enough"), F.col("DAYS_ENTRY_PAYMENT"))).alias("day"),
        (F.max("all_owed") - F.sum("paid")).alias("missing"))
    late = F.when(F.col("done") & (F.col("day") > F.col("DAYS_INSTALMENT")), F.col("day") - F.col("DAYS_INSTALMENT"))
    return settled.groupBy(config.KEY).agg(
        F.count("*").alias("N_INSTALMENTS"), F.count_if(~F.col("done")).alias("N_OPEN"),
        F.coalesce(F.sum(F.when(~F.col("done"), F.col("missing"))), F.lit(0.0)).alias("AMT_OPEN"),
        F.count(late).alias("N_LATE"), F.coalesce(F.max(late), F.lit(0.0)).alias("MAX_DAYS_LATE"))
