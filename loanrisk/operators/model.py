"""Boosted-tree default model: training, evaluation and the saved bundle.

Model input is a vector (numerics, sentinel flag, one 0/1 entry per
vocabulary entry), sparse where that is shorter, so every tree split is a
threshold on one input. The bundle saves the MLlib model with the
vocabulary, medians, manifest and metrics as Parquet next to it; a run
row is appended to a model-runs table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions.columns import round4
from loanrisk.operators import encode
from loanrisk.operators.explain import LeafTable
from loanrisk.operators.order_stats import auc_ks

KEY = config.KEY


@dataclass
class ModelBundle:
    """A trained model with everything needed to prepare and explain its input."""

    model: GBTClassificationModel
    entries: list[encode.VocabularyEntry]
    medians: dict[str, float | None]
    numerics: list[str]
    metrics: dict = field(default_factory=dict)
    extra: list[str] = field(default_factory=list)
    path: str = ""
    #: The model's tables of contributions, once they have been needed.
    leaves: LeafTable | None = None

    @property
    def feature_names(self) -> list[str]:
        return encode.feature_names(self.entries, self.numerics, self.extra)

    @property
    def version(self) -> str:
        return self.metrics.get("TRAINED_ON", "")

    def with_features(self, prepared: DataFrame) -> DataFrame:
        """A prepared frame with the model input beside it, as ``FEATURES``."""
        return encode.with_input_vector(prepared, self.entries, self.numerics, self.extra)


def positive_probability(model: GBTClassificationModel, df: DataFrame, features_col: str = "FEATURES") -> DataFrame:
    """Add ``P``, the positive-class probability, to a frame holding the input vector."""
    scored = model.setFeaturesCol(features_col).setProbabilityCol("_prob").setRawPredictionCol("_raw") \
        .setPredictionCol("_pred").transform(df)
    return scored.withColumn("P", vector_to_array("_prob")[1]).drop("_prob", "_raw", "_pred")


def train_gbt(train: DataFrame, pos_weight: float, params: dict | None = None,
              features_col: str = "FEATURES", partitions: int | None = None) -> GBTClassificationModel:
    """Fit the boosted trees on rows holding the input vector and TARGET; defaulters weigh ``pos_weight``.

    The rows are spread over ``partitions``, by default as many as the cluster runs tasks at once.
    """
    p = dict(config.GBT_PARAMS)
    p.update(params or {})
    parts = partitions or train.sparkSession.sparkContext.defaultParallelism
    data = train.select(
        F.col(features_col).alias("_vec"),
        F.col(config.TARGET).cast("double").alias("_label"),
        F.when(F.col(config.TARGET) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)).alias("_weight"),
    ).repartition(parts)
    gbt = GBTClassifier(featuresCol="_vec", labelCol="_label", weightCol="_weight", **p)
    return gbt.fit(data)


def evaluate(scored: DataFrame) -> tuple[float, float]:
    """Validation AUC and KS of ``P`` against TARGET, rounded to 4 places."""
    one = scored.select(F.lit("all").alias("_g"), "P", config.TARGET)
    row = auc_ks(one, "_g", "P", config.TARGET).select(round4(F.col("AUC")).alias("a"), round4(F.col("KS")).alias("k")).collect()[0]
    return row["a"], row["k"]


@dataclass
class TrainingRun:
    bundle: ModelBundle
    validation: DataFrame
    metrics: DataFrame


def train_and_evaluate(prepared: DataFrame, split: DataFrame, entries: list[encode.VocabularyEntry],
                       medians: dict[str, float | None], numerics: list[str] | None = None,
                       params: dict | None = None, trained_on: str | None = None,
                       extra: list[str] | None = None) -> TrainingRun:
    """Train on the 'train' part, score the 'validation' part and build the run's metrics row.

    ``extra`` names further input columns placed after the sentinel flag
    (for example credit-history features); they must already be filled.
    """
    numerics = list(config.NUMERIC_FEATURES) if numerics is None else list(numerics)
    extra = list(extra or [])
    encode.check_filled(medians, numerics + extra)
    spark = prepared.sparkSession
    rows = encode.with_input_vector(prepared.join(split.select(KEY, "PART"), KEY), entries, numerics, extra).select(
        KEY, config.TARGET, "PART", "FEATURES"
    )
    train = rows.where(F.col("PART") == "train")
    counts = train.agg(
        F.count_if(F.col(config.TARGET) == 0).alias("neg"), F.count_if(F.col(config.TARGET) == 1).alias("pos")
    ).collect()[0]
    if counts["neg"] == 0 or counts["pos"] == 0:
        raise ValueError("training needs both classes in the training part")
    model = train_gbt(train, counts["neg"] / counts["pos"], params)
    validation = positive_probability(model, rows.where(F.col("PART") == "validation")).select(
        KEY, config.TARGET, "P"
    )
    auc, ks = evaluate(validation)
    totals = rows.agg(
        F.count_if(F.col("PART") == "train").alias("n_train"),
        F.count_if(F.col("PART") == "validation").alias("n_val"),
        F.avg(F.col(config.TARGET).cast("double")).alias("rate"),
    ).collect()[0]
    trained_on = trained_on or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    names = encode.feature_names(entries, numerics, extra)
    metrics = {
        "AUC": auc,
        "KS_STATISTIC": ks,
        "N_TRAIN": int(totals["n_train"]),
        "N_VAL": int(totals["n_val"]),
        "DEFAULT_RATE": round(float(totals["rate"]), 4),
        "TRAINED_ON": trained_on,
        "FEATURE_NAMES": names,
    }
    metrics_df = spark.createDataFrame(
        [tuple(metrics.values())],
        "AUC double, KS_STATISTIC double, N_TRAIN bigint, N_VAL bigint, DEFAULT_RATE double, "
        "TRAINED_ON string, FEATURE_NAMES array<string>",
    ).select("AUC", "KS_STATISTIC", "N_TRAIN", "N_VAL", round4(F.col("DEFAULT_RATE")).alias("DEFAULT_RATE"),
             "TRAINED_ON", "FEATURE_NAMES")
    bundle = ModelBundle(model, list(entries), dict(medians), numerics, metrics, extra)
    return TrainingRun(bundle, validation, metrics_df)


# ----------------------------------------------------------------- bundle


def save_bundle(bundle: ModelBundle, path: str) -> None:
    """Save model, vocabulary, medians, manifest and metrics under ``path``; the manifest is written last."""
    spark = SparkSession.getActiveSession()
    path = path.rstrip("/")
    bundle.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame(
        [(e.column, e.value, e.position, e.encoded_name) for e in bundle.entries],
        "COLUMN string, VALUE string, POSITION int, ENCODED_NAME string",
    ).write.mode("overwrite").parquet(f"{path}/vocabulary")
    spark.createDataFrame(
        [(k, v) for k, v in bundle.medians.items()], "FEATURE string, MEDIAN double"
    ).write.mode("overwrite").parquet(f"{path}/medians")
    m = bundle.metrics
    spark.createDataFrame(
        [(m["AUC"], m["KS_STATISTIC"], m["N_TRAIN"], m["N_VAL"], m["DEFAULT_RATE"], m["TRAINED_ON"],
          m["FEATURE_NAMES"])],
        "AUC double, KS_STATISTIC double, N_TRAIN bigint, N_VAL bigint, DEFAULT_RATE double, TRAINED_ON string, "
        "FEATURE_NAMES array<string>",
    ).write.mode("overwrite").parquet(f"{path}/metrics")
    spark.createDataFrame(
        [(bundle.numerics + [config.SENTINEL_FLAG], list(config.CATEGORICAL_FEATURES),
          bundle.feature_names, config.TARGET, bundle.extra)],
        "numeric_features array<string>, categorical_features array<string>, all_features array<string>, "
        "target string, extra_features array<string>",
    ).write.mode("overwrite").parquet(f"{path}/manifest")


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    path = path.rstrip("/")
    model = GBTClassificationModel.load(f"{path}/model")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    manifest = spark.read.parquet(f"{path}/manifest").collect()[0]
    numerics = [c for c in manifest["numeric_features"] if c != config.SENTINEL_FLAG]
    entries = encode.vocabulary_entries(vocab, manifest["categorical_features"])
    medians = {r["FEATURE"]: r["MEDIAN"] for r in spark.read.parquet(f"{path}/medians").collect()}
    metrics = spark.read.parquet(f"{path}/metrics").collect()[0].asDict()
    return ModelBundle(model, entries, medians, numerics, metrics, list(manifest["extra_features"] or []), path)


def append_run(metrics: DataFrame, runs_path: str) -> None:
    """Append a run row to the model-runs table."""
    metrics.withColumn("RECORDED_AT", F.current_timestamp()).write.mode("append").parquet(runs_path)


def model_info(runs: DataFrame, version: str | None = None) -> DataFrame:
    """Version, validation quality, date and training size of the latest run."""
    latest = runs.orderBy(F.col("RECORDED_AT").desc()).limit(1)
    return latest.select(
        (F.lit(version) if version else F.col("TRAINED_ON")).alias("MODEL_VERSION"),
        "AUC",
        "KS_STATISTIC",
        "TRAINED_ON",
        "N_TRAIN",
    )
