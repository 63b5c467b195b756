"""Named jobs over a folder of tables, one function per job.

Each function takes a Spark session and the folder that holds the input
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame. Jobs that write tables or model bundles keep them under the
session's shared working folder (see :mod:`loanrisk.workspace`).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions import columns
from loanrisk.functions.ks_exact import EXACT_MAX_N, exact_ks_pvalue
from loanrisk.operators import approx, arrears, drift, encode, history, order_stats, prepare, requests, split
from loanrisk.sources import tables
from loanrisk.workspace import fingerprint, input_signature, materialize, new_path, table_exists, work_dir

KEY = config.KEY
log = logging.getLogger(__name__)


# ---------------------------------------------------------------- history


def _history_tables(spark: SparkSession, tables_dir: str, absent: frozenset[str] = frozenset()
                    ) -> dict[str, DataFrame]:
    return {name: tables.read_optional(spark, tables_dir, name, absent) for name in config.HISTORY_TABLES}


def _store(spark: SparkSession, tables_dir: str, absent: frozenset[str] = frozenset()) -> DataFrame:
    t = _history_tables(spark, tables_dir, absent)
    return history.feature_store(
        t["bureau"],
        t["bureau_balance"],
        t["previous_application"],
        t["pos_cash_balance"],
        t["installments_payments"],
        t["credit_card_balance"],
    )


def bureau_balance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delinquent months per bureau credit."""
    return history.bureau_balance_rate(tables.read_table(spark, tables_dir, "bureau_balance"))


def bureau_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight roll-up features of credits held at other lenders, per applicant."""
    return history.bureau_features(
        tables.read_table(spark, tables_dir, "bureau"), tables.read_table(spark, tables_dir, "bureau_balance")
    )


def previous_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six roll-up features of earlier applications, per applicant."""
    return history.previous_application_features(tables.read_table(spark, tables_dir, "previous_application"))


def pos_cash_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three roll-up features of monthly point-of-sale and cash balances, per applicant."""
    return history.pos_cash_features(tables.read_table(spark, tables_dir, "pos_cash_balance"))


def installment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-payment rate and mean underpayment of instalments, per applicant."""
    return history.installment_features(tables.read_table(spark, tables_dir, "installments_payments"))


def credit_card_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four roll-up features of monthly card balances, per applicant."""
    return history.credit_card_features(tables.read_table(spark, tables_dir, "credit_card_balance"))


def feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27-column feature store as a lazy plan (not written)."""
    return _store(spark, tables_dir)


def _signature(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    return fingerprint(tuple(input_signature(spark, tables.table_path(tables_dir, n)) for n in names))


def store_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{work_dir(spark)}/feature_store/{_signature(spark, tables_dir, config.HISTORY_TABLES)}"


def build_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature store, overwrite it in the working folder and return the stored table.

    The applicant count is observed during the write itself and reported
    with the feature count.
    """
    path = store_path(spark, tables_dir)
    store = _store(spark, tables_dir)
    obs = Observation("feature_store")
    tables.write_table(store.observe(obs, F.count(F.lit(1)).alias("n_applicants")), path)
    log.info("feature store: %d applicants, %d features", obs.get["n_applicants"], len(store.columns) - 1)
    return spark.read.parquet(path)


def stored_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written feature store, building it first when it does not exist yet."""
    path = store_path(spark, tables_dir)
    if not table_exists(spark, path):
        return build_feature_store(spark, tables_dir)
    return spark.read.parquet(path)


def feature_store_optional_sources(spark: SparkSession, tables_dir: str,
                                   absent: tuple[str, ...] = ("bureau", "credit_card_balance")) -> DataFrame:
    """The feature store with the named history tables treated as absent; all 27 columns kept."""
    return _store(spark, tables_dir, frozenset(absent))


def feature_store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant and feature counts of the feature store."""
    return history.feature_store_summary(_store(spark, tables_dir))


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants by cold-start flags and known outcome."""
    return history.history_coverage(_store(spark, tables_dir), tables.read_table(spark, tables_dir, "application_train"))


QUALITY_TABLES = ["application_train"] + config.HISTORY_TABLES


def history_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, null applicant keys and orphans of the raw tables."""
    raw = {name: spark.read.parquet(tables.table_path(tables_dir, name)) for name in QUALITY_TABLES}
    parts = []
    for name in QUALITY_TABLES:
        parent_name, key = history.PARENTS.get(name, (None, None))
        parent = raw[parent_name] if parent_name else None
        parts.append(history.table_quality(name, raw[name], parent, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_history_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw tables with declared types, turn NaN into null and write clean copies."""
    from loanrisk.sources.ingest import ingest_tables

    out_dir = f"{work_dir(spark)}/clean/{fingerprint(tables_dir)}"
    return ingest_tables(spark, tables_dir, out_dir, QUALITY_TABLES)


# ------------------------------------------------------------ preparation


def _applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "application_train")


def sentinel_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment sentinel flagged and turned into a missing value."""
    repaired = prepare.sentinel_repair(_applications(spark, tables_dir))
    return repaired.select(KEY, "DAYS_EMPLOYED", config.SENTINEL_FLAG)


def application_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric application feature after the sentinel repair."""
    return prepare.application_medians(prepare.sentinel_repair(_applications(spark, tables_dir)))


def prepared_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{work_dir(spark)}/prepared/{_signature(spark, tables_dir, ['application_train'])}"


def write_prepared(spark: SparkSession, tables_dir: str) -> str:
    """Prepare the applications and write the table, its medians and its manifest (overwriting)."""
    path = prepared_path(spark, tables_dir)
    prepared, medians = prepare.prepare_applications(_applications(spark, tables_dir))
    obs = Observation("prepared")
    prepared = prepared.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.avg(F.col(config.TARGET).cast("double")).alias("rate")
    )
    spark.createDataFrame(list(medians.items()), "FEATURE string, MEDIAN double").write.mode("overwrite") \
        .parquet(f"{path}/medians")
    spark.createDataFrame(
        [(config.NUMERIC_FEATURES + [config.SENTINEL_FLAG], config.CATEGORICAL_FEATURES, config.TARGET)],
        "numeric_features array<string>, categorical_features array<string>, target string",
    ).write.mode("overwrite").parquet(f"{path}/manifest")
    prepared.write.mode("overwrite").parquet(f"{path}/table")
    log.info("prepared applications: %d rows, default rate %.4f", obs.get["rows"], obs.get["rate"] or 0.0)
    return path


def prepared_applications(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, float | None]]:
    """The prepared table and its medians, written once per input and read back afterwards."""
    path = prepared_path(spark, tables_dir)
    if not table_exists(spark, f"{path}/table"):
        write_prepared(spark, tables_dir)
    medians = {r["FEATURE"]: r["MEDIAN"] for r in spark.read.parquet(f"{path}/medians").collect()}
    return spark.read.parquet(f"{path}/table"), medians


def prepare_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the applications anew (sentinel repaired, median and 'Unknown' fills) and overwrite the prepared table."""
    return spark.read.parquet(f"{write_prepared(spark, tables_dir)}/table")


def prepared_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table of the present input, written first if it isn't there."""
    return prepared_applications(spark, tables_dir)[0]


def processed_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and default rate of the prepared application table."""
    return prepare.processed_table_summary(prepared_table(spark, tables_dir))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct values of each categorical feature and their encoded names."""
    return encode.category_vocabulary(prepared_table(spark, tables_dir))


def default_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per value of each categorical feature."""
    return encode.default_rate_by_category(prepared_table(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input array of each prepared applicant."""
    prepared, medians = prepared_applications(spark, tables_dir)
    entries = encode.vocabulary_entries(encode.category_vocabulary(prepared))
    return encode.feature_vectors(prepared, entries, medians)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 train/validation assignment with exact per-class sizes."""
    return split.stratified_split(prepared_table(spark, tables_dir))


def class_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of defaulters in training: negatives over positives of the training part."""
    return split.class_weight(stratified_split(spark, tables_dir))


EXTERNAL_SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def _risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = _applications(spark, tables_dir)
    long = apps.select(config.TARGET, *EXTERNAL_SCORES).unpivot([config.TARGET], EXTERNAL_SCORES, "FEATURE", "VALUE")
    return long.where(F.col("VALUE").isNotNull()).select(
        "FEATURE", config.TARGET, (F.lit(1.0) - F.col("VALUE")).alias("SCORE")
    )


def score_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC and KS of each external score (as risk, 1 - value) against default."""
    return order_stats.auc_ks(_risk_scores(spark, tables_dir), "FEATURE", "SCORE", config.TARGET)


# --------------------------------------------------------------- requests


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "score_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scoring requests as typed rows, one per request_id."""
    return requests.validate_requests(_deliveries(spark, tables_dir))


def request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid deliveries with every broken rule."""
    return requests.request_quarantine(_deliveries(spark, tables_dir))


def request_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined deliveries per rule and field."""
    return requests.request_error_counts(request_quarantine(spark, tables_dir))


def dedup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries collapsed per request_id with their count."""
    return requests.dedup_requests(_deliveries(spark, tables_dir))


def channel_rejection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests rejected by validation, per channel."""
    return requests.channel_rejection_rate(_deliveries(spark, tables_dir))


def request_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late deliveries arrive, per channel."""
    return requests.request_lateness_profile(_deliveries(spark, tables_dir))


def scoring_inputs(spark: SparkSession, tables_dir: str, impute: str = "zero") -> DataFrame:
    """Valid requests prepared as the scoring service prepares them (sentinel flagged and zeroed)."""
    median = None
    if impute == "median":
        median = prepared_applications(spark, tables_dir)[1].get("DAYS_EMPLOYED")
    return requests.scoring_inputs(validate_requests(spark, tables_dir), impute, median)


def one_hot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded category columns of valid requests, null where the value is unseen."""
    vocab = category_vocabulary(spark, tables_dir)
    return encode.one_hot_long(validate_requests(spark, tables_dir), vocab)


# ---------------------------------------------------------- prediction log


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "prediction_log")


def expand_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request fields of every prediction-log row."""
    return drift.expand_prediction_log(_log(spark, tables_dir))


def log_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision band and risk score of every logged probability."""
    log = _log(spark, tables_dir)
    p = F.col("probability_of_default")
    return log.select("logged_at", "model_version", p.alias("P"), columns.decision(p).alias("DECISION"),
                      columns.risk_score(p).alias("RISK_SCORE"))


def log_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, mean probability and decision mix of logged scores per model version."""
    log = _log(spark, tables_dir)
    band = columns.decision(F.col("probability_of_default"))
    return log.groupBy(columns.utc_date(F.col("logged_at")).alias("DAY"), "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("N_ROWS"),
        F.avg("probability_of_default").alias("MEAN_P"),
        F.count_if(band == "APPROVE").cast("bigint").alias("N_APPROVE"),
        F.count_if(band == "REVIEW").cast("bigint").alias("N_REVIEW"),
        F.count_if(band == "REJECT").cast("bigint").alias("N_REJECT"),
    )


# ------------------------------------------------------------------ drift


def drift_sample_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the prediction log holds enough rows for a drift comparison."""
    return drift.drift_sample_gate(_log(spark, tables_dir))


def drift_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample sizes of each feature's drift test, per side."""
    log = _log(spark, tables_dir)
    return drift.side_samples(prepared_table(spark, tables_dir), drift.expand_prediction_log(log),
                              drift.logged_keys(log))


def drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS drift test of logged requests against the prepared training table."""
    log = _log(spark, tables_dir)
    return drift.drift_test(prepared_table(spark, tables_dir), drift.expand_prediction_log(log),
                            drift.logged_keys(log))


def raw_vs_raw_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS drift test of logged requests against the raw, uncleaned applications."""
    log = _log(spark, tables_dir)
    return drift.drift_test(_applications(spark, tables_dir), drift.expand_prediction_log(log), drift.logged_keys(log))


def drift_check_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS drift test of valid incoming requests against the prepared training table."""
    return drift.drift_test(prepared_table(spark, tables_dir), validate_requests(spark, tables_dir), None)


def drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and flagged features of the drift check."""
    prepared = prepared_table(spark, tables_dir)
    log = _log(spark, tables_dir)
    result = drift.drift_test(prepared, drift.expand_prediction_log(log), drift.logged_keys(log))
    return drift.drift_summary(result, prepared.count(), log.count())


def drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift test per UTC day of logged requests."""
    log = _log(spark, tables_dir).withColumn("DAY", columns.utc_date(F.col("logged_at")))
    live = drift.expand_prediction_log(log).withColumn("DAY", columns.utc_date(F.col("logged_at")))
    return drift.drift_by_group(prepared_table(spark, tables_dir), live, "DAY",
                                drift.logged_keys(log, ["DAY"]))


def exact_ks_pvalues_small_samples(spark: SparkSession, tables_dir: str, max_n: int = EXACT_MAX_N) -> DataFrame:
    """Drift check of the log with exact two-sample KS p-values where both samples are small.

    Features whose samples both have at most ``max_n`` values get the
    exact p-value (METHOD 'exact'); larger samples keep the asymptotic one.
    P_VALUE_ASYMPTOTIC shows the series value next to it for comparison.
    """
    result = drift_check(spark, tables_dir).withColumnRenamed("P_VALUE", "P_VALUE_ASYMPTOTIC")
    result = materialize(result, new_path(spark, "drift"))
    is_small = F.coalesce(F.greatest("N_TRAIN", "N_LIVE") <= max_n, F.lit(False)) & F.col("KS_STATISTIC").isNotNull()
    # Spark runs a Python function for every row it is given, so only small samples may reach it.
    small = result.where(is_small).repartition("FEATURE")
    exact = small.withColumn("P_VALUE", exact_ks_pvalue(F.col("KS_STATISTIC"), F.col("N_TRAIN"), F.col("N_LIVE")))
    large = result.where(~is_small).withColumn("P_VALUE", F.col("P_VALUE_ASYMPTOTIC"))
    both = exact.withColumn("METHOD", F.lit("exact")).unionByName(large.withColumn("METHOD", F.lit("asymptotic")))
    return both.select("FEATURE", "N_TRAIN", "N_LIVE", "KS_STATISTIC", "P_VALUE", "METHOD",
                       columns.drift_status(F.col("P_VALUE")).alias("STATUS"), "P_VALUE_ASYMPTOTIC")


def category_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square drift test of the logged requests' categories, with the rows whose value training never saw."""
    requests_log = _log(spark, tables_dir)
    counts = drift.category_counts(prepared_table(spark, tables_dir), drift.expand_prediction_log(requests_log))
    return drift.category_drift_test(materialize(counts, new_path(spark, "category_counts")),
                                     drift.logged_keys(requests_log, features=config.CATEGORICAL_FEATURES))


def prediction_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each day's logged probabilities against the validation scores of the model version that logged them."""
    probability = F.nanvl(F.col("probability_of_default"), F.lit(None).cast("double")).alias("VALUE")
    version = F.col("model_version").alias("FEATURE")
    live = _log(spark, tables_dir).select(columns.utc_date(F.col("logged_at")).alias("DAY"), version, probability)
    scores = spark.read.parquet(tables.table_path(tables_dir, "model_validation_scores")).select(version, probability)
    ks = drift.ks_against_reference(scores, live, ["DAY"]).select("DAY", "FEATURE", "KS_STATISTIC")
    sizes = live.groupBy("DAY", "FEATURE").agg(F.count("*").alias("_rows"), F.count("VALUE").alias("N_LIVE"))
    known = scores.groupBy("FEATURE").agg(F.count("VALUE").alias("N_TRAIN"))
    rows = sizes.join(known, "FEATURE", "left").join(ks, ["DAY", "FEATURE"], "left").fillna(0, ["N_TRAIN"])
    enough = (F.col("_rows") >= config.DRIFT_MIN_ROWS) & (F.col("N_TRAIN") > 0) & (F.col("N_LIVE") > 0)
    tested = drift.with_pvalue(rows.withColumn("KS_STATISTIC", F.when(enough, F.col("KS_STATISTIC"))))
    return tested.select(
        "DAY", F.col("FEATURE").alias("model_version"), F.col("N_TRAIN").alias("N_VALIDATION"), "N_LIVE", "KS_STATISTIC",
        F.when(enough, F.col("P_VALUE")).alias("P_VALUE"),
        F.when(enough, F.col("STATUS")).otherwise(config.DRIFT_STATUS_INSUFFICIENT).alias("STATUS"))


def csv_tables_path(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the typed tables that are written from this input folder's CSV extracts."""
    return f"{work_dir(spark)}/csv_tables/{fingerprint(tables_dir)}"


# ------------------------------------------------------------ approximate


def approx_application_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median of each numeric application feature after the sentinel repair."""
    repaired = prepare.sentinel_repair(_applications(spark, tables_dir))
    return approx.approx_medians(prepare.feature_values(repaired))


def approx_distinct_requesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct applicants sending requests, per channel and overall."""
    return approx.approx_distinct_applicants(_deliveries(spark, tables_dir))


def approx_score_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and KS of each external score from scores binned on a fixed grid."""
    return approx.binned_auc_ks(_risk_scores(spark, tables_dir), "FEATURE", "SCORE", config.TARGET)


def approx_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift check of the log against the prepared table from quantile sketches."""
    log = _log(spark, tables_dir)
    n_live = log.count()
    if n_live < config.DRIFT_MIN_ROWS:
        return spark.createDataFrame([], drift.DRIFT_SCHEMA)
    train_long = prepare.feature_values(prepared_table(spark, tables_dir))
    live_long = prepare.feature_values(drift.expand_prediction_log(log))
    ks = approx.sketch_ks(train_long, live_long).join(drift.logged_keys(log), "FEATURE")
    return drift.with_pvalue(ks).select(*drift.DRIFT_COLUMNS)
