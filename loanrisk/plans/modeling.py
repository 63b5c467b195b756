"""Jobs that train, save, load and apply the default model.

Training runs once per input and settings: the bundle is saved under the
session's shared working folder, named by a fingerprint of the input files
and the model settings, and every later job that needs the model loads it
from there. The training set is split, weighted and fitted on Spark; only
the model, vocabulary, medians and metrics reach the driver.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions import columns
from loanrisk.operators import calibration, drift, encode, explain, model, order_stats, prepare, requests, split
from loanrisk.plans import queries as q
from loanrisk.sources import tables
from loanrisk.versions import Versions
from loanrisk.workspace import fingerprint, input_signature, materialize, new_path, table_exists, work_dir

KEY = config.KEY
STORE_NUMERICS = config.HISTORY_FEATURES
STORE_FLAGS = config.HISTORY_FLAGS

# Columns of a scored request or applicant.
SCORE_COLUMNS = ["probability_of_default", "risk_score", "decision", "top_reasons", "model_version"]


def _runs_path(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/model_runs"


def _bundle_versions(spark: SparkSession, tables_dir: str, with_history: bool, params: dict) -> Versions:
    """The published bundles for this input and these settings."""
    inputs = [tables.table_path(tables_dir, "application_train")]
    if with_history:
        inputs += [tables.table_path(tables_dir, t) for t in config.HISTORY_TABLES]
    signature = tuple(input_signature(spark, p) for p in inputs)
    name = fingerprint(signature, with_history, sorted(params.items()), sorted(config.GBT_PARAMS.items()))
    return Versions(spark, f"{work_dir(spark)}/bundles/{'history' if with_history else 'default'}-{name}")


# ----------------------------------------------------------- training data


def applications_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared applications with their store features and cold-start flags (flags never null)."""
    prepared = q.prepared_table(spark, tables_dir)
    store = q.stored_feature_store(spark, tables_dir)
    joined = prepared.join(store, KEY, "left")
    return joined.select(
        *prepare.PREPARED_COLUMNS,
        *[F.col(c) for c in STORE_NUMERICS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in STORE_FLAGS],
    )


def training_table_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw CSV extracts to the table that models train on; every table on the way is written anew."""
    typed = q.tables_from_csv(spark, tables_dir)
    q.build_feature_store(spark, typed)
    q.prepare_applications(spark, typed)
    return applications_with_history(spark, typed)


def _history_training_frame(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    """Applications with history, store gaps filled by exact medians over that table."""
    prepared, medians = q.prepared_applications(spark, tables_dir)
    store = q.stored_feature_store(spark, tables_dir)
    with_hist = prepared.join(store, KEY, "left").select(
        *prepare.PREPARED_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in STORE_NUMERICS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in STORE_FLAGS],
    )
    base = f"{work_dir(spark)}/history_training/{fingerprint(q.prepared_path(spark, tables_dir), q.store_path(spark, tables_dir))}"
    with_hist = materialize(with_hist, f"{base}/joined")
    store_medians = prepare.medians_map(prepare.application_medians(with_hist, STORE_NUMERICS))
    filled = materialize(prepare.fill_numeric(with_hist, store_medians, STORE_NUMERICS), f"{base}/filled")
    all_medians = dict(medians)
    all_medians.update(store_medians)
    return filled, all_medians


# ----------------------------------------------------------------- bundles


def train_bundle(spark: SparkSession, tables_dir: str, with_history: bool = False,
                 params: dict | None = None) -> tuple[model.ModelBundle, str]:
    """Train on the present input, record the run and publish the bundle; returns the fitted model's own bundle.

    Every bundle gets a new folder, so jobs that use an earlier one aren't disturbed.
    """
    params = dict(params or {})
    versions = _bundle_versions(spark, tables_dir, with_history, params)
    path = f"{versions.path}/{uuid.uuid4().hex}"
    if with_history:
        frame, medians = _history_training_frame(spark, tables_dir)
        extra = STORE_NUMERICS + STORE_FLAGS
    else:
        frame, medians = q.prepared_applications(spark, tables_dir)
        extra = []
    entries = encode.vocabulary_entries(encode.category_vocabulary(frame))
    parts = materialize(split.stratified_split(frame), f"{path}/split")
    run = model.train_and_evaluate(frame, parts, entries, medians, params=params, extra=extra)
    run.bundle.path = path
    model.append_run(run.metrics.withColumn("BUNDLE", F.lit(path)), _runs_path(spark))
    model.save_bundle(run.bundle, path)
    versions.publish({"bundle": path}, after=versions.current()[0])
    return run.bundle, path


def ensure_bundle(spark: SparkSession, tables_dir: str, with_history: bool = False,
                  params: dict | None = None) -> tuple[model.ModelBundle, str]:
    """The published bundle for this input and settings, trained first when there is none."""
    versions = _bundle_versions(spark, tables_dir, with_history, dict(params or {}))
    if not versions.numbers():
        train_bundle(spark, tables_dir, with_history, params)
    path = versions.current()[1]["bundle"]
    return _published_bundle(spark, path), path


@lru_cache(maxsize=4)
def _published_bundle(spark: SparkSession, path: str) -> model.ModelBundle:
    """A published bundle, loaded once: its folder never changes, and runs that follow each other use the same."""
    return model.load_bundle(spark, path)


def _metrics_row(spark: SparkSession, bundle: model.ModelBundle) -> DataFrame:
    m = bundle.metrics
    return spark.createDataFrame(
        [(m["AUC"], m["KS_STATISTIC"], m["N_TRAIN"], m["N_VAL"], m["DEFAULT_RATE"], m["TRAINED_ON"],
          list(m["FEATURE_NAMES"]))],
        "AUC double, KS_STATISTIC double, N_TRAIN bigint, N_VAL bigint, DEFAULT_RATE double, TRAINED_ON string, "
        "FEATURE_NAMES array<string>",
    )


def train_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default classifier, record the run and return its metrics row."""
    bundle, _ = train_bundle(spark, tables_dir)
    return _metrics_row(spark, bundle)


def train_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier with credit-history features, record the run and return its metrics row."""
    bundle, _ = train_bundle(spark, tables_dir, with_history=True)
    return _metrics_row(spark, bundle)


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, validation quality, date and training size of the latest default-model run."""
    bundle, path = ensure_bundle(spark, tables_dir)
    runs = spark.read.parquet(_runs_path(spark)).where(F.col("BUNDLE") == path)
    return model.model_info(runs)


# ----------------------------------------------------------------- scoring


def leaf_table(spark: SparkSession, bundle_path: str, bundle: model.ModelBundle) -> explain.LeafTable:
    if bundle.leaves is None:
        nodes = explain.read_tree_nodes(spark, f"{bundle_path}/model")
        bundle.leaves = explain.build_leaf_table(nodes, bundle.model.treeWeights, len(bundle.feature_names))
    return bundle.leaves


def score_frame(spark: SparkSession, frame: DataFrame, bundle: model.ModelBundle, bundle_path: str,
                key_cols: list[str]) -> DataFrame:
    """Probability, decision, risk score, top reasons and version for rows holding model inputs.

    Scoring stays in the JVM (tree ensemble transform); only the Shapley
    contributions cross into Python, in Arrow batches.
    """
    rows = bundle.with_features(frame).select(*key_cols, "FEATURES")
    scored = model.positive_probability(bundle.model, rows)
    explained = explain.explain(scored, leaf_table(spark, bundle_path, bundle))
    p = F.col("P")
    return explained.select(
        *key_cols,
        columns.round4(p).alias("probability_of_default"),
        columns.risk_score(p).alias("risk_score"),
        columns.decision(p).alias("decision"),
        explain.top_reasons(F.col("CONTRIBUTIONS"), bundle.feature_names).alias("top_reasons"),
        F.lit(bundle.version).alias("model_version"),
        p.alias("_p"),
        F.col("CONTRIBUTIONS").alias("_contrib"),
    )


def _valid_inputs(spark: SparkSession, tables_dir: str, valid: DataFrame | None = None,
                  impute: str = "zero", employed_median: float | None = None) -> DataFrame:
    valid = q.validate_requests(spark, tables_dir) if valid is None else valid
    return requests.with_scoring_inputs(valid, impute, employed_median)


def probability_of_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded model probability for each valid request."""
    bundle, _ = ensure_bundle(spark, tables_dir)
    rows = bundle.with_features(_valid_inputs(spark, tables_dir)).select("request_id", "FEATURES")
    return model.positive_probability(bundle.model, rows).select("request_id", "P")


def shap_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapley contribution of every model input of every valid request, with the base value."""
    bundle, path = ensure_bundle(spark, tables_dir)
    table = leaf_table(spark, path, bundle)
    rows = bundle.with_features(_valid_inputs(spark, tables_dir)).select("request_id", "FEATURES")
    explained = explain.explain(rows, table)
    names = columns.text_array(bundle.feature_names)
    return explained.select("request_id", F.posexplode("CONTRIBUTIONS").alias("_i", "CONTRIBUTION")).select(
        "request_id",
        names[F.col("_i")].alias("FEATURE"),
        "CONTRIBUTION",
        F.lit(table.base_value).alias("BASE_VALUE"),
    )


def top_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five strongest signed reasons behind each valid request's score."""
    bundle, path = ensure_bundle(spark, tables_dir)
    rows = bundle.with_features(_valid_inputs(spark, tables_dir)).select("request_id", "FEATURES")
    explained = explain.explain(rows, leaf_table(spark, path, bundle))
    return explained.select("request_id", explain.top_reasons(F.col("CONTRIBUTIONS"), bundle.feature_names)
                            .alias("TOP_REASONS"))


def _request_scores(spark: SparkSession, tables_dir: str, bundle: model.ModelBundle, path: str,
                    valid: DataFrame | None = None) -> DataFrame:
    return score_frame(spark, _valid_inputs(spark, tables_dir, valid), bundle, path, ["request_id", "SK_ID_CURR"])


def _log_rows(valid: DataFrame, scores: DataFrame, version: str) -> DataFrame:
    fields = F.to_json(F.struct(*[F.col(f) for f in config.REQUEST_FIELDS]))
    return valid.join(scores.select("request_id", "_p"), "request_id").select(
        F.current_timestamp().alias("logged_at"),
        F.lit(version).alias("model_version"),
        "request_id",
        fields.alias("features_json"),
        F.col("_p").alias("probability_of_default"),
    )


def score_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Validate, quarantine, score and log a table of raw requests.

    Writes the quarantine table and the scores table (overwriting), then
    appends one log row per scored request to the prediction log. A log
    failure is reported as a warning and never loses the written scores.
    Returns the scores and the rows appended to the log.
    """
    import warnings

    out = (out_dir or f"{work_dir(spark)}/scoring/{fingerprint(tables_dir)}").rstrip("/")
    bundle, path = ensure_bundle(spark, tables_dir)
    tables.write_table(q.request_quarantine(spark, tables_dir), f"{out}/quarantine")
    valid = materialize(q.validate_requests(spark, tables_dir), f"{out}/valid")
    scores = _request_scores(spark, tables_dir, bundle, path, valid)
    tables.write_table(scores.drop("_contrib"), f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    run_id = uuid.uuid4().hex
    log_path = f"{out}/prediction_log"
    try:
        rows = _log_rows(valid, written, bundle.version)
        rows.withColumn("run_id", F.lit(run_id)).withColumn("log_date", columns.utc_date(F.col("logged_at"))) \
            .write.mode("append").partitionBy("log_date").parquet(log_path)
        appended = spark.read.parquet(log_path).where(F.col("run_id") == run_id).select(
            "logged_at", "model_version", "request_id", "features_json", "probability_of_default"
        )
    except Exception as exc:
        warnings.warn(f"prediction log append failed; scores are kept: {exc}", stacklevel=2)
        appended = spark.createDataFrame(
            [], "logged_at timestamp, model_version string, request_id bigint, features_json string, "
                "probability_of_default double"
        )
    return written.select("request_id", "SK_ID_CURR", *SCORE_COLUMNS), appended


def score_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every valid request (written with quarantine and log; see ``score_requests``)."""
    return score_requests(spark, tables_dir)[0]


def append_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction-log rows appended for one batch scoring run."""
    return score_requests(spark, tables_dir)[1]


def score_requests_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every valid request with the not-employed sentinel set to the training median instead of 0.

    The same model and rules as ``score_requests_batch``, with the other
    preparation the scoring service offers; comparing both shows how much
    the imputation choice moves decisions. Nothing is written or logged.
    """
    bundle, path = ensure_bundle(spark, tables_dir)
    median = bundle.medians.get("DAYS_EMPLOYED")
    inputs = _valid_inputs(spark, tables_dir, impute="median", employed_median=median)
    scored = score_frame(spark, inputs, bundle, path, ["request_id", "SK_ID_CURR"])
    return scored.select("request_id", "SK_ID_CURR", *SCORE_COLUMNS)


def score_applicant_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every prepared applicant with the saved model."""
    bundle, path = ensure_bundle(spark, tables_dir)
    prepared = q.prepared_table(spark, tables_dir)
    scored = score_frame(spark, prepared, bundle, path, [KEY])
    return scored.select(KEY, *SCORE_COLUMNS)


# -------------------------------------------------------------- validation


def _split_of(spark: SparkSession, tables_dir: str, bundle: model.ModelBundle) -> DataFrame:
    """The train/validation split the bundle was trained with (recomputed when not saved with it)."""
    if bundle.path and table_exists(spark, f"{bundle.path}/split"):
        return spark.read.parquet(f"{bundle.path}/split")
    return split.stratified_split(q.prepared_table(spark, tables_dir))


def _validation_rows(spark: SparkSession, tables_dir: str, bundle: model.ModelBundle) -> DataFrame:
    prepared = q.prepared_table(spark, tables_dir)
    parts = _split_of(spark, tables_dir, bundle).where(F.col("PART") == "validation").select(KEY)
    return bundle.with_features(prepared.join(parts, KEY)).select(KEY, config.TARGET, "FEATURES")


def validation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded probability of each held-out validation applicant next to the true outcome."""
    bundle, _ = ensure_bundle(spark, tables_dir)
    rows = _validation_rows(spark, tables_dir, bundle)
    return model.positive_probability(bundle.model, rows).select(KEY, config.TARGET, "P")


def decision_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate of validation applicants per decision band."""
    scored = validation_scores(spark, tables_dir)
    return scored.groupBy(columns.decision(F.col("P")).alias("DECISION")).agg(
        F.count(F.lit(1)).cast("bigint").alias("N"),
        F.count_if(F.col(config.TARGET) == 1).cast("bigint").alias("N_DEFAULTS"),
        (F.count_if(F.col(config.TARGET) == 1) / F.count(F.lit(1))).cast("double").alias("DEFAULT_RATE"),
    )


def decision_threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad loans granted and good customers refused at every approval threshold from 1 to 99 percent."""
    credit = q.prepared_table(spark, tables_dir).select(KEY, "AMT_CREDIT")
    scored = validation_scores(spark, tables_dir).join(credit, KEY)
    steps = F.array(*[F.lit(t / 100) for t in range(1, 100)])
    # The lowest threshold that approves the applicant, 100 if none does.
    first = F.size(F.filter(steps, lambda t: F.col("P") >= t)) + 1
    bad = F.col(config.TARGET) == 1
    sums = scored.groupBy(first.alias("THRESHOLD_PCT")).agg(
        F.count("*").alias("n"), F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good"),
        F.sum(F.when(bad, F.col("AMT_CREDIT")).otherwise(0.0)).alias("credit_bad"),
        F.sum(F.when(~bad, F.col("AMT_CREDIT")).otherwise(0.0)).alias("credit_good"))
    every = spark.range(1, 101).select(F.col("id").cast("int").alias("THRESHOLD_PCT")).join(sums, "THRESHOLD_PCT", "left").fillna(0)
    # A hundred rows at most.
    upto = Window.orderBy("THRESHOLD_PCT").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.orderBy("THRESHOLD_PCT").rowsBetween(1, Window.unboundedFollowing)
    return every.select(
        "THRESHOLD_PCT", F.sum("n").over(upto).alias("N_APPROVED"), F.sum("bad").over(upto).alias("N_BAD_APPROVED"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("N_GOOD_REFUSED"),
        F.sum("credit_bad").over(upto).alias("CREDIT_BAD_APPROVED"),
        F.coalesce(F.sum("credit_good").over(above), F.lit(0.0)).alias("CREDIT_GOOD_REFUSED"),
    ).where("THRESHOLD_PCT < 100")


def approval_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approvals, and good customers rejected, by each category of the validation applicants."""
    groups = q.prepared_table(spark, tables_dir).select(KEY, *config.CATEGORICAL_FEATURES)
    scored = validation_scores(spark, tables_dir).withColumn("d", columns.decision(F.col("P")))
    overall = scored.agg(F.avg((F.col("d") == "APPROVE").cast("double"))).first()[0]
    good = F.col(config.TARGET) == 0
    rows = scored.join(groups, KEY).unpivot([config.TARGET, "d"], config.CATEGORICAL_FEATURES, "COLUMN", "VALUE")
    return rows.groupBy("COLUMN", "VALUE").agg(
        F.count("*").alias("N"), F.avg((F.col("d") == "APPROVE").cast("double")).alias("APPROVAL_RATE"),
        F.avg(F.when(good, (F.col("d") == "REJECT").cast("double"))).alias("GOOD_REJECT_RATE"),
    ).select("COLUMN", "VALUE", "N", "APPROVAL_RATE",
             F.try_divide("APPROVAL_RATE", F.lit(overall).cast("double")).alias("APPROVAL_RATIO"), "GOOD_REJECT_RATE")


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probability against observed default rate in ten probability bands of the validation part."""
    scored = validation_scores(spark, tables_dir).withColumn("_g", F.lit(0))
    ranked = order_stats.row_ranks(scored, ["_g"], "P", [KEY])
    tiles = ranked.withColumn("DECILE", order_stats.ntile_of_rank(F.col("_rank"), F.col("_group_size"), 10))
    return tiles.groupBy("DECILE").agg(
        F.count(F.lit(1)).cast("bigint").alias("N"),
        F.avg("P").alias("MEAN_P"),
        F.avg(F.col(config.TARGET).cast("double")).alias("DEFAULT_RATE"),
    )


def model_bundle_roundtrip(spark: SparkSession, tables_dir: str, params: dict | None = None) -> DataFrame:
    """Probabilities of the validation part by a newly fitted model and by its saved and reloaded bundle."""
    bundle, _ = train_bundle(spark, tables_dir, params=params)
    copy_path = f"{work_dir(spark)}/roundtrip/{uuid.uuid4().hex}"
    model.save_bundle(bundle, copy_path)
    reloaded = model.load_bundle(spark.newSession(), copy_path)
    rows = _validation_rows(spark, tables_dir, bundle)
    before = model.positive_probability(bundle.model, rows).select(KEY, F.col("P").alias("P_BEFORE"))
    rows_after = _validation_rows(spark, tables_dir, reloaded)
    after = model.positive_probability(reloaded.model, rows_after).select(KEY, F.col("P").alias("P_AFTER"))
    joined = before.join(after, KEY)
    return joined.select(KEY, "P_BEFORE", "P_AFTER", (F.col("P_BEFORE") == F.col("P_AFTER")).alias("SAME"))


# ---------------------------------------------------------- credit history


def feature_store_for_requests(spark: SparkSession, tables_dir: str, valid: DataFrame | None = None) -> DataFrame:
    """Store features of each valid request's applicant; no match gives null features and 0 flags.

    The requested ids are written first. If they are few, Spark sends them to where the
    store is instead of shuffling it. Requests without an applicant take no part in
    the lookup. ``valid`` are the valid requests, if they have been written already.
    """
    if valid is None:
        valid = materialize(q.validate_requests(spark, tables_dir).select("request_id", KEY), new_path(spark, "requests"))
    requested = valid.select("request_id", KEY)
    ids = materialize(requested.select(KEY).where(F.col(KEY).isNotNull()).distinct(), new_path(spark, "requested"))
    store = q.stored_feature_store(spark, tables_dir).join(ids, KEY, "left_semi").withColumn("_matched", F.lit(True))
    known = requested.where(F.col(KEY).isNotNull()).join(store, KEY, "left")
    joined = known.unionByName(requested.where(F.col(KEY).isNull()), allowMissingColumns=True)
    return joined.select(
        "request_id",
        "SK_ID_CURR",
        *[F.col(c) for c in STORE_NUMERICS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in STORE_FLAGS],
        F.col("_matched").isNotNull().alias("USED_CREDIT_HISTORY"),
    )


def score_with_history(spark: SparkSession, inputs: DataFrame, bundle: model.ModelBundle, path: str) -> DataFrame:
    """Score model inputs that have history features beside them, filling gaps with the stored medians."""
    filled = prepare.fill_numeric(inputs, bundle.medians, STORE_NUMERICS)
    scored = score_frame(spark, filled, bundle, path, ["request_id", "SK_ID_CURR", "USED_CREDIT_HISTORY"])
    return scored.select("request_id", "SK_ID_CURR", *SCORE_COLUMNS, F.col("USED_CREDIT_HISTORY")
                         .alias("used_credit_history"))


def score_requests_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score valid requests with the history model, adding the history of those whose applicant has any."""
    bundle, path = ensure_bundle(spark, tables_dir, with_history=True)
    valid = materialize(q.validate_requests(spark, tables_dir), new_path(spark, "requests"))
    store = feature_store_for_requests(spark, tables_dir, valid).drop("SK_ID_CURR")
    return score_with_history(spark, _valid_inputs(spark, tables_dir, valid).join(store, "request_id"), bundle, path)


def score_requests_sent_history(spark: SparkSession, tables_dir: str, model_tables: str | None = None) -> DataFrame:
    """Score valid requests by the credit history sent within them; the store isn't looked at.

    A request may hold ``credit_history``, an object with any of ten features of the
    store. Invalid requests, among them those with a bad ``credit_history``, are
    written to a quarantine table with all their errors. ``model_tables`` is the
    folder that the model is trained on, if it isn't that of the requests.
    """
    bundle, path = ensure_bundle(spark, model_tables or tables_dir, with_history=True)
    deliveries = tables.read_table(spark, tables_dir, "score_requests")
    out = f"{work_dir(spark)}/scoring/{fingerprint(tables_dir)}"
    tables.write_table(requests.request_quarantine(deliveries, history=True), f"{out}/quarantine_sent_history")
    valid = materialize(requests.validate_requests(deliveries, history=True), new_path(spark, "requests"))
    sent = valid.withColumns({c: F.lit(None).cast("double") for c in STORE_NUMERICS if c not in config.SENT_HISTORY})
    given = sent.withColumns({
        "HAS_BUREAU_HISTORY": F.col("BUREAU_COUNT").isNotNull().cast("int"),
        "HAS_PREVIOUS_APPLICATION": F.col("PREV_APP_COUNT").isNotNull().cast("int"),
    })
    return score_with_history(spark, requests.with_scoring_inputs(given), bundle, path)


# ------------------------------------------------------------- calibration


def score_requests_calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions on valid requests by probabilities that match default rates, beside those by the model's own.

    The calibration is fitted on the validation part and saved with its model.
    """
    bundle, path = ensure_bundle(spark, tables_dir)
    saved = f"{path}/calibration"
    if not table_exists(spark, saved):
        calibration.fit_calibration(validation_scores(spark, tables_dir)).write().overwrite().save(saved)
    rows = bundle.with_features(_valid_inputs(spark, tables_dir)).select("request_id", "FEATURES")
    scored = model.positive_probability(bundle.model, rows).select("request_id", "P")
    return calibration.with_calibrated(scored, IsotonicRegressionModel.load(saved)).select(
        "request_id", "P", "CALIBRATED_P", columns.decision(F.col("CALIBRATED_P")).alias("DECISION"),
        columns.decision(F.col("P")).alias("UNCALIBRATED_DECISION"))


# ----------------------------------------------------------------- release


def replay_logged_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every logged request again with the current model and count how many decisions change."""
    bundle, _ = ensure_bundle(spark, tables_dir)
    log = drift.expand_prediction_log(tables.read_table(spark, tables_dir, "prediction_log"))
    filled = prepare.fill_categories(log).fillna(0, config.NUMERIC_FEATURES)
    rows = bundle.with_features(requests.with_scoring_inputs(filled)).select("model_version", "probability_of_default", "FEATURES")
    old, new = F.col("probability_of_default"), F.col("P")
    return model.positive_probability(bundle.model, rows).groupBy(
        "model_version", columns.decision(old).alias("OLD_DECISION"), columns.decision(new).alias("NEW_DECISION")
    ).agg(F.count("*").alias("N"), F.avg(old).alias("MEAN_OLD_P"), F.avg(new).alias("MEAN_NEW_P"))


def service_versions(spark: SparkSession, tables_dir: str) -> Versions:
    """The models that were put into service for this input folder, each as ``{"model": name, "bundle": path}``.

    To go back to an earlier one, publish its record again.
    """
    return Versions(spark, f"{work_dir(spark)}/service/{fingerprint(tables_dir)}")


def release_better_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the models with and without credit history on the validation part and put the better one into service.

    New customers, who have no history, are also compared apart from the others.
    """
    applicants = materialize(applications_with_history(spark, tables_dir), new_path(spark, "applicants"))
    is_new = (F.col("HAS_BUREAU_HISTORY") == 0) & (F.col("HAS_PREVIOUS_APPLICATION") == 0)
    segments = F.array(F.lit("all"), F.when(is_new, "new").otherwise("known"))
    scored, paths = [], {}
    for name in ("application", "history"):
        bundle, paths[name] = ensure_bundle(spark, tables_dir, with_history=name == "history")
        held_out = _split_of(spark, tables_dir, bundle).where(F.col("PART") == "validation").select(KEY)
        gaps = [c for c in bundle.extra if c in STORE_NUMERICS]
        filled = prepare.fill_numeric(applicants.join(held_out, KEY), bundle.medians, gaps)
        rows = bundle.with_features(filled).select(config.TARGET, segments.alias("segments"), "FEATURES")
        scores = model.positive_probability(bundle.model, rows).select("segments", config.TARGET, "P")
        scored.append(materialize(scores, new_path(spark, "held_out")).withColumn("MODEL", F.lit(name)))
    both = scored[0].unionByName(scored[1]).select(
        F.explode("segments").alias("SEGMENT"), "MODEL", config.TARGET, "P").withColumn("_group", F.concat_ws("/", "MODEL", "SEGMENT"))
    found = {r["_group"]: r for r in order_stats.auc_ks(both, "_group", "P", config.TARGET).collect()}
    auc = {name: found[f"{name}/all"]["AUC"] or 0.0 for name in paths}
    best = "history" if auc["history"] > auc["application"] else "application"
    service = service_versions(spark, tables_dir)
    number, record = service.current()
    if record != {"model": best, "bundle": paths[best]}:
        service.publish({"model": best, "bundle": paths[best]}, after=number)
    report = []
    for name in paths:
        for segment in ("all", "new", "known"):
            r = found.get(f"{name}/{segment}")
            sizes = (r["N_POS"] + r["N_NEG"], r["N_POS"], r["AUC"], r["KS"]) if r else (0, 0, None, None)
            report.append((name, segment, *sizes, name == best))
    return spark.createDataFrame(report, "MODEL string, SEGMENT string, N bigint, N_DEFAULTS bigint, AUC double, "
                                         "KS_STATISTIC double, IN_SERVICE boolean")


def score_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score valid requests with the model in service; one that is released meanwhile is used from the next run on."""
    _, record = service_versions(spark, tables_dir).current()
    if not record:
        raise ValueError("no model has been put into service for these tables")
    bundle, path = model.load_bundle(spark, record["bundle"]), record["bundle"]
    valid = materialize(q.validate_requests(spark, tables_dir), new_path(spark, "requests"))
    inputs = _valid_inputs(spark, tables_dir, valid)
    if record["model"] == "history":
        store = feature_store_for_requests(spark, tables_dir, valid).drop("SK_ID_CURR", "USED_CREDIT_HISTORY")
        inputs = prepare.fill_numeric(inputs.join(store, "request_id"), bundle.medians, STORE_NUMERICS)
    scored = score_frame(spark, inputs, bundle, path, ["request_id", "SK_ID_CURR"])
    return scored.select("request_id", "SK_ID_CURR", *SCORE_COLUMNS)


# ------------------------------------------------------------- explanation


def shap_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each model input moves the validation applicants' scores.

    One row per model input: MEAN_ABS_CONTRIBUTION (mean absolute Shapley
    value in log-odds), MEAN_CONTRIBUTION (mean signed value) and N_ROWS,
    over the held-out validation part. The signed means plus the base value
    add up to the mean log-odds of the part.
    """
    bundle, path = ensure_bundle(spark, tables_dir)
    table = leaf_table(spark, path, bundle)
    explained = explain.explain(_validation_rows(spark, tables_dir, bundle), table)
    names = columns.text_array(bundle.feature_names)
    long = explained.select(F.posexplode("CONTRIBUTIONS").alias("POSITION", "_c"))
    return long.groupBy("POSITION").agg(
        F.avg(F.abs("_c")).alias("MEAN_ABS_CONTRIBUTION"),
        F.avg("_c").alias("MEAN_CONTRIBUTION"),
        F.count(F.lit(1)).cast("bigint").alias("N_ROWS"),
    ).select(
        names[F.col("POSITION")].alias("FEATURE"),
        F.col("POSITION").cast("int").alias("POSITION"),
        "MEAN_ABS_CONTRIBUTION",
        "MEAN_CONTRIBUTION",
        "N_ROWS",
        F.lit(table.base_value).alias("BASE_VALUE"),
    )
