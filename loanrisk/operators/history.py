"""Credit-history roll-ups: one row of engineered features per applicant.

Each history table contributes a row projection (flags and measures with
table-specific column names) and a list of aggregate expressions over it.
A single table's features are its projection grouped by applicant. The
feature store unions all five projections and groups once, so the whole
store costs one shuffle by applicant (after map-side partial aggregation)
instead of five aggregations followed by four full outer joins. Partial
aggregation also keeps a hot applicant, such as a bulk portfolio account
holding a large share of the rows, from landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions.columns import flag

KEY = config.KEY

# Strings of STATUS that mark a delinquent month ('1' to '5' months late).
DELINQUENT_STATUSES = ["1", "2", "3", "4", "5"]


@dataclass(frozen=True)
class HistorySource:
    """How one history table feeds the feature store.

    ``measures`` names each feature, what is taken (count, sum, avg or max) and of
    which projected column. All of these can be put together from the same
    measures of parts of the table.
    """

    name: str
    marker: str
    measures: tuple[tuple[str, str, str], ...]

    @property
    def aggregates(self) -> list[tuple[str, Column]]:
        """The features as aggregates; a count is null when the applicant has no rows of the table."""
        take = {
            "count": lambda c: F.when(F.max(self.marker).isNotNull(), F.count(c)),
            "sum": lambda c: F.sum(c).cast("bigint"),
            "avg": F.avg,
            "max": F.max,
        }
        return [(name, take[kind](column)) for name, kind, column in self.measures]

    def features(self, rows: DataFrame) -> DataFrame:
        """Group this table's projected rows by applicant."""
        return rows.groupBy(KEY).agg(*[expr.alias(name) for name, expr in self.aggregates])


def bureau_balance_rate(bureau_balance: DataFrame) -> DataFrame:
    """Share of delinquent months per bureau credit.

    Every row counts in the denominator, null or unknown statuses included;
    the status comparison is exact.
    """
    return (
        bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(F.avg(flag(F.col("STATUS").isin(DELINQUENT_STATUSES))).alias("BUREAU_BALANCE_DPD_RATE"))
    )


def bureau_rows(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Bureau credits with their delinquency rate (left join: no balance rows gives null)."""
    return credit_rows(bureau.join(bureau_balance_rate(bureau_balance), "SK_ID_BUREAU", "left"))


def credit_rows(bureau: DataFrame) -> DataFrame:
    """Measures of bureau credits that have their delinquency rate beside them."""
    return bureau.where(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        F.lit(1).alias("_in_bureau"),
        F.col("SK_ID_BUREAU").alias("_b_id"),
        flag(F.col("CREDIT_ACTIVE") == "Active").alias("_b_active"),
        F.col("DAYS_CREDIT").alias("_b_days"),
        F.col("AMT_CREDIT_SUM").alias("_b_sum"),
        F.col("AMT_CREDIT_SUM_DEBT").alias("_b_debt"),
        F.col("CREDIT_DAY_OVERDUE").alias("_b_overdue_days"),
        F.col("AMT_CREDIT_SUM_OVERDUE").alias("_b_overdue_sum"),
        F.col("BUREAU_BALANCE_DPD_RATE").alias("_b_rate"),
    )


def previous_rows(previous: DataFrame) -> DataFrame:
    status = F.col("NAME_CONTRACT_STATUS")
    return previous.where(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        F.lit(1).alias("_in_prev"),
        F.col("SK_ID_PREV").alias("_p_id"),
        flag(status == "Approved").alias("_p_approved"),
        flag(status == "Refused").alias("_p_refused"),
        F.col("AMT_CREDIT").alias("_p_credit"),
        F.col("AMT_ANNUITY").alias("_p_annuity"),
        F.col("DAYS_DECISION").alias("_p_days"),
    )


def pos_cash_rows(pos_cash: DataFrame) -> DataFrame:
    return pos_cash.where(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        F.lit(1).alias("_in_pos"),
        F.col("SK_ID_PREV").alias("_pos_id"),
        F.col("SK_DPD").alias("_pos_dpd"),
        F.col("SK_DPD_DEF").alias("_pos_dpd_def"),
    )


def installment_rows(installments: DataFrame) -> DataFrame:
    """Late flag (strictly after the due day; a missing paid day is not late) and
    payment difference (null when either amount is missing)."""
    return installments.where(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        F.lit(1).alias("_in_inst"),
        F.col("SK_ID_PREV").alias("_inst_id"),
        flag(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("_inst_late"),
        (F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")).alias("_inst_diff"),
    )


def card_rows(cards: DataFrame) -> DataFrame:
    """Utilisation is balance over limit; a zero or missing limit gives no ratio."""
    return cards.where(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        F.lit(1).alias("_in_cc"),
        F.col("SK_ID_PREV").alias("_cc_id"),
        F.col("AMT_BALANCE").alias("_cc_balance"),
        F.try_divide(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL")).alias("_cc_util"),
        F.col("SK_DPD").alias("_cc_dpd"),
    )


BUREAU = HistorySource(
    "bureau",
    "_in_bureau",
    (
        ("BUREAU_COUNT", "count", "_b_id"),
        ("BUREAU_ACTIVE_COUNT", "sum", "_b_active"),
        ("BUREAU_DAYS_CREDIT_MEAN", "avg", "_b_days"),
        ("BUREAU_CREDIT_SUM_MEAN", "avg", "_b_sum"),
        ("BUREAU_CREDIT_SUM_DEBT_MEAN", "avg", "_b_debt"),
        ("BUREAU_CREDIT_DAY_OVERDUE_MAX", "max", "_b_overdue_days"),
        ("BUREAU_CREDIT_SUM_OVERDUE_MEAN", "avg", "_b_overdue_sum"),
        ("BUREAU_BALANCE_DPD_RATE_MEAN", "avg", "_b_rate"),
    ),
)
PREVIOUS = HistorySource(
    "previous_application",
    "_in_prev",
    (
        ("PREV_APP_COUNT", "count", "_p_id"),
        ("PREV_APP_APPROVED_RATE", "avg", "_p_approved"),
        ("PREV_APP_REFUSED_RATE", "avg", "_p_refused"),
        ("PREV_APP_AMT_CREDIT_MEAN", "avg", "_p_credit"),
        ("PREV_APP_AMT_ANNUITY_MEAN", "avg", "_p_annuity"),
        ("PREV_APP_DAYS_DECISION_MEAN", "avg", "_p_days"),
    ),
)
POS_CASH = HistorySource(
    "pos_cash_balance",
    "_in_pos",
    (
        ("POS_CASH_COUNT", "count", "_pos_id"),
        ("POS_CASH_DPD_MEAN", "avg", "_pos_dpd"),
        ("POS_CASH_DPD_DEF_MEAN", "avg", "_pos_dpd_def"),
    ),
)
INSTALLMENTS = HistorySource(
    "installments_payments",
    "_in_inst",
    (
        ("INSTALLMENTS_COUNT", "count", "_inst_id"),
        ("INSTALLMENTS_LATE_RATE", "avg", "_inst_late"),
        ("INSTALLMENTS_PAYMENT_DIFF_MEAN", "avg", "_inst_diff"),
    ),
)
CARDS = HistorySource(
    "credit_card_balance",
    "_in_cc",
    (
        ("CC_COUNT", "count", "_cc_id"),
        ("CC_BALANCE_MEAN", "avg", "_cc_balance"),
        ("CC_UTILIZATION_MEAN", "avg", "_cc_util"),
        ("CC_DPD_MEAN", "avg", "_cc_dpd"),
    ),
)
SOURCES = (BUREAU, PREVIOUS, POS_CASH, INSTALLMENTS, CARDS)


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    return BUREAU.features(bureau_rows(bureau, bureau_balance))


def previous_application_features(previous: DataFrame) -> DataFrame:
    return PREVIOUS.features(previous_rows(previous))


def pos_cash_features(pos_cash: DataFrame) -> DataFrame:
    return POS_CASH.features(pos_cash_rows(pos_cash))


def installment_features(installments: DataFrame) -> DataFrame:
    return INSTALLMENTS.features(installment_rows(installments))


def credit_card_features(cards: DataFrame) -> DataFrame:
    return CARDS.features(card_rows(cards))


def all_rows(credits: DataFrame, previous: DataFrame, pos_cash: DataFrame, installments: DataFrame,
             cards: DataFrame) -> DataFrame:
    """The projected rows of all history tables, each with its own measures and null for the others'."""
    parts = [credits, previous_rows(previous), pos_cash_rows(pos_cash), installment_rows(installments), card_rows(cards)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def feature_store(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    previous: DataFrame,
    pos_cash: DataFrame,
    installments: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """One row of 26 features per applicant seen in any history table.

    Features of a table where the applicant has no rows stay null (counts
    included); the two cold-start flags are 1 when the applicant has any
    bureau, respectively previous-application, row.
    """
    rows = all_rows(bureau_rows(bureau, bureau_balance), previous, pos_cash, installments, cards)
    aggregates = [
        expr.alias(name)
        for source in SOURCES
        for name, expr in source.aggregates
    ]
    aggregates += [
        F.coalesce(F.max(BUREAU.marker), F.lit(0)).cast("int").alias("HAS_BUREAU_HISTORY"),
        F.coalesce(F.max(PREVIOUS.marker), F.lit(0)).cast("int").alias("HAS_PREVIOUS_APPLICATION"),
    ]
    return rows.groupBy(KEY).agg(*aggregates).select(*config.STORE_COLUMNS)


def feature_store_summary(store: DataFrame) -> DataFrame:
    """Applicant count and number of engineered feature columns of a store."""
    n_features = len([c for c in store.columns if c != KEY])
    return store.agg(F.count(F.lit(1)).alias("n_applicants")).select(
        "n_applicants", F.lit(n_features).cast("int").alias("n_features")
    )


def history_coverage(store: DataFrame, applications: DataFrame) -> DataFrame:
    """Applicants by cold-start flags and by whether their outcome is known.

    The population is every store applicant and every application applicant;
    applicants absent from the store have both flags 0.
    """
    from_store = store.select(
        KEY,
        F.col("HAS_BUREAU_HISTORY").alias("_hb"),
        F.col("HAS_PREVIOUS_APPLICATION").alias("_hp"),
        F.lit(0).alias("_in_train"),
    )
    from_train = applications.where(F.col(KEY).isNotNull()).select(
        KEY, F.lit(0).alias("_hb"), F.lit(0).alias("_hp"), F.lit(1).alias("_in_train")
    )
    per_applicant = (
        from_store.unionByName(from_train)
        .groupBy(KEY)
        .agg(
            F.max("_hb").cast("int").alias("HAS_BUREAU_HISTORY"),
            F.max("_hp").cast("int").alias("HAS_PREVIOUS_APPLICATION"),
            F.max("_in_train").cast("int").alias("IN_TRAIN"),
        )
    )
    return per_applicant.groupBy("HAS_BUREAU_HISTORY", "HAS_PREVIOUS_APPLICATION", "IN_TRAIN").agg(
        F.count(F.lit(1)).alias("n_applicants")
    )


# Parent table and key of each child table, for orphan counts.
PARENTS = {
    "bureau_balance": ("bureau", "SK_ID_BUREAU"),
    "pos_cash_balance": ("previous_application", "SK_ID_PREV"),
    "installments_payments": ("previous_application", "SK_ID_PREV"),
    "credit_card_balance": ("previous_application", "SK_ID_PREV"),
}


def table_quality(name: str, table: DataFrame, parent: DataFrame | None = None,
                  parent_key: str | None = None) -> DataFrame:
    """Row count, exact repeats, null applicant keys and orphans of one raw table.

    Repeats are counted by grouping on every column (nulls equal), which
    spreads even a hot applicant over many groups. Orphans are rows whose
    parent key is null or missing from ``parent`` (a left anti join).
    """
    cols = table.columns
    groups = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    null_curr = (
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("_n")).otherwise(F.lit(0))), F.lit(0))
        if KEY in cols
        else F.lit(None)
    )
    counts = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("N_ROWS"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("N_REPEATED"),
        null_curr.cast("bigint").alias("N_NULL_CURR"),
        F.lit(None).cast("bigint").alias("N_ORPHANS"),
    )
    if parent is not None and parent_key is not None:
        keys = parent.select(parent_key).where(F.col(parent_key).isNotNull()).distinct()
        orphans = table.select(parent_key).join(keys, parent_key, "left_anti").agg(
            F.count(F.lit(1)).cast("bigint").alias("N_ORPHANS")
        )
        counts = counts.unionByName(orphans, allowMissingColumns=True)
    return counts.agg(
        F.lit(name).alias("TABLE_NAME"),
        F.max("N_ROWS").alias("N_ROWS"),
        F.max("N_REPEATED").alias("N_REPEATED"),
        F.max("N_NULL_CURR").alias("N_NULL_CURR"),
        F.max("N_ORPHANS").alias("N_ORPHANS"),
    )
