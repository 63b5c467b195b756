"""Jobs that watch the scoring log: drift from kept daily summaries, and of the log that scoring itself writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions.columns import utc_date
from loanrisk.operators import drift, drift_summaries
from loanrisk.operators.prepare import feature_values
from loanrisk.plans import modeling
from loanrisk.plans import queries as q
from loanrisk.sources import tables
from loanrisk.workspace import fingerprint, materialize, new_path, table_exists, work_dir

PROBABILITY = "probability_of_default"


def update_day_summaries(log: DataFrame, path: str) -> list:
    """Summarise the days of ``log`` that are new or have changed since the last update; returns these days.

    Summaries stand under ``path`` in a folder for each day, and those of other days
    are neither read nor written. Which days have changed follows from a checksum
    over two narrow columns of the log.
    """
    spark = log.sparkSession
    marks = {r.DAY: r.MARK for r in drift_summaries.day_marks(log).collect()}
    known = ({r.DAY: r.MARK for r in spark.read.parquet(path).select("DAY", "MARK").distinct().collect()}
             if table_exists(spark, path) else {})
    days = sorted(day for day, mark in marks.items() if known.get(day) != mark)
    if days:
        of_day = F.create_map(*(F.lit(v) for day in days for v in (day, marks[day])))
        new = drift_summaries.summarise_days(log.where(utc_date(F.col("logged_at")).isin(days)))
        (new.withColumn("MARK", F.element_at(of_day, F.col("DAY"))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("DAY").parquet(path))
    return days


def drift_trailing_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the last seven days of logged requests, for every day of the log, from the days' summaries alone."""
    source = tables.table_path(tables_dir, "prediction_log")
    path = f"{work_dir(spark)}/log_summaries/{fingerprint(source)}"
    update_day_summaries(tables.read_table(spark, tables_dir, "prediction_log"), path)
    reference = f"{q.prepared_path(spark, tables_dir)}/summary"
    prepared = q.prepared_table(spark, tables_dir)
    if not table_exists(spark, reference):
        materialize(drift_summaries.summarise_reference(feature_values(prepared)), reference)
    if not table_exists(spark, path):
        summaries = spark.createDataFrame([], drift_summaries.SUMMARY)
    else:
        summaries = spark.read.parquet(path)
    return drift_summaries.drift_from_summaries(drift_summaries.trailing_windows(summaries), spark.read.parquet(reference))


def monitor_scoring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the valid requests, log them, and test that log for drift of the model's inputs and of its predictions.

    Inputs are compared with the training data and predictions with those for the
    validation part, by the same model.
    """
    log = modeling.append_prediction_log(spark, tables_dir)
    features = [*config.NUMERIC_FEATURES, PROBABILITY]
    live = materialize(drift.expand_prediction_log(log).select(*features), new_path(spark, "scoring_log"))
    predicted = modeling.validation_scores(spark, tables_dir).select(F.lit(PROBABILITY).alias("FEATURE"), F.col("P").alias("VALUE"))
    reference = feature_values(q.prepared_table(spark, tables_dir)).unionByName(predicted)
    return drift.drift_of_values(reference, live, features).withColumnRenamed("N_TRAIN", "N_REFERENCE")
