"""Column lists, thresholds and model settings shared by every job.

Each value here is a default; the operators take them as arguments so a
caller can change them without editing the library.
"""

from __future__ import annotations

# The 11 numeric application features, in model-input order.
NUMERIC_FEATURES = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "DAYS_ID_PUBLISH",
    "DAYS_LAST_PHONE_CHANGE",
    "CNT_CHILDREN",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
]

# The 4 categorical application features, in encoding order.
CATEGORICAL_FEATURES = [
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_EDUCATION_TYPE",
]

# Request fields that carry whole numbers (day offsets and child count).
INTEGER_REQUEST_FIELDS = [
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "DAYS_ID_PUBLISH",
    "DAYS_LAST_PHONE_CHANGE",
    "CNT_CHILDREN",
]

REQUEST_FIELDS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

TARGET = "TARGET"
KEY = "SK_ID_CURR"

# DAYS_EMPLOYED value that means "not employed".
EMPLOYMENT_SENTINEL = 365243
SENTINEL_FLAG = "DAYS_EMPLOYED_ANOM"

# Placeholder for a missing category.
UNKNOWN_CATEGORY = "Unknown"

# Decision policy on the unrounded probability of default:
# APPROVE below the first threshold, REVIEW below the second, else REJECT.
APPROVE_BELOW = 0.10
REVIEW_BELOW = 0.25

# Risk score scale: floor(SCORE_MIN + (1 - p) * SCORE_SPAN), 300 to 850.
SCORE_MIN = 300
SCORE_SPAN = 550

# Drift check: significance level and the minimum number of logged rows.
DRIFT_ALPHA = 0.05
DRIFT_MIN_ROWS = 30
DRIFT_STATUS_DRIFT = "DRIFT DETECTED"
DRIFT_STATUS_OK = "ok"
DRIFT_STATUS_INSUFFICIENT = "insufficient_data"

# Boosted-tree settings of the default classifier.
GBT_PARAMS = {
    "maxIter": 300,
    "maxDepth": 4,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "maxBins": 256,
    "seed": 42,
}

SPLIT_SEED = 42
VALIDATION_FRACTION = 0.2

# Number of reasons reported with each score.
TOP_REASONS = 5

# Feature-store columns produced by each history table, in store order.
BUREAU_FEATURES = [
    "BUREAU_COUNT",
    "BUREAU_ACTIVE_COUNT",
    "BUREAU_DAYS_CREDIT_MEAN",
    "BUREAU_CREDIT_SUM_MEAN",
    "BUREAU_CREDIT_SUM_DEBT_MEAN",
    "BUREAU_CREDIT_DAY_OVERDUE_MAX",
    "BUREAU_CREDIT_SUM_OVERDUE_MEAN",
    "BUREAU_BALANCE_DPD_RATE_MEAN",
]
PREVIOUS_FEATURES = [
    "PREV_APP_COUNT",
    "PREV_APP_APPROVED_RATE",
    "PREV_APP_REFUSED_RATE",
    "PREV_APP_AMT_CREDIT_MEAN",
    "PREV_APP_AMT_ANNUITY_MEAN",
    "PREV_APP_DAYS_DECISION_MEAN",
]
POS_CASH_FEATURES = ["POS_CASH_COUNT", "POS_CASH_DPD_MEAN", "POS_CASH_DPD_DEF_MEAN"]
INSTALLMENT_FEATURES = [
    "INSTALLMENTS_COUNT",
    "INSTALLMENTS_LATE_RATE",
    "INSTALLMENTS_PAYMENT_DIFF_MEAN",
]
CARD_FEATURES = ["CC_COUNT", "CC_BALANCE_MEAN", "CC_UTILIZATION_MEAN", "CC_DPD_MEAN"]
HISTORY_FEATURES = (
    BUREAU_FEATURES + PREVIOUS_FEATURES + POS_CASH_FEATURES + INSTALLMENT_FEATURES + CARD_FEATURES
)
# History features that a request may bring along in its credit_history.
SENT_HISTORY = [
    "BUREAU_COUNT",
    "BUREAU_ACTIVE_COUNT",
    "BUREAU_CREDIT_SUM_DEBT_MEAN",
    "BUREAU_CREDIT_DAY_OVERDUE_MAX",
    "PREV_APP_COUNT",
    "PREV_APP_APPROVED_RATE",
    "PREV_APP_REFUSED_RATE",
    "INSTALLMENTS_LATE_RATE",
    "CC_UTILIZATION_MEAN",
    "CC_DPD_MEAN",
]
HISTORY_FLAGS = ["HAS_BUREAU_HISTORY", "HAS_PREVIOUS_APPLICATION"]
STORE_COLUMNS = [KEY] + HISTORY_FEATURES + HISTORY_FLAGS

HISTORY_TABLES = [
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
]
