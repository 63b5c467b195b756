"""Category vocabulary, one-hot encoding and model input vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk import config

KEY = config.KEY


@dataclass(frozen=True)
class VocabularyEntry:
    column: str
    value: str
    position: int

    @property
    def encoded_name(self) -> str:
        return f"{self.column}_{self.value}"


def category_values(df: DataFrame, categoricals: Sequence[str] = config.CATEGORICAL_FEATURES) -> DataFrame:
    """Long form ``(COLUMN, VALUE)`` of the categorical columns."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in categoricals]).unpivot(
        [], list(categoricals), "COLUMN", "VALUE"
    )


def category_vocabulary(prepared: DataFrame, categoricals: Sequence[str] = config.CATEGORICAL_FEATURES
                        ) -> DataFrame:
    """Sorted distinct values of each categorical column and their encoded column names.

    Values compare exactly (case, blanks and Unicode matter); POSITION is the
    0-based rank in code-point order, which is Spark's binary string order.
    """
    distinct = category_values(prepared, categoricals).where(F.col("VALUE").isNotNull()).distinct()
    w = Window.partitionBy("COLUMN").orderBy("VALUE")
    return distinct.select(
        "COLUMN",
        "VALUE",
        (F.row_number().over(w) - 1).cast("int").alias("POSITION"),
        F.concat(F.col("COLUMN"), F.lit("_"), F.col("VALUE")).alias("ENCODED_NAME"),
    )


def vocabulary_entries(vocabulary: DataFrame, categoricals: Sequence[str] = config.CATEGORICAL_FEATURES
                       ) -> list[VocabularyEntry]:
    """The vocabulary on the driver in model-input order: column order, then position.

    Its size is the number of category levels, not the number of rows.
    """
    order = {c: i for i, c in enumerate(categoricals)}
    rows = vocabulary.select("COLUMN", "VALUE", "POSITION").collect()
    entries = [VocabularyEntry(r["COLUMN"], r["VALUE"], r["POSITION"]) for r in rows]
    return sorted(entries, key=lambda e: (order[e.column], e.position))


def feature_names(entries: Sequence[VocabularyEntry], numerics: Sequence[str] | None = None,
                  extra: Sequence[str] = ()) -> list[str]:
    """Display names of the model input: numerics, sentinel flag, extra columns, encoded categories."""
    numerics = list(config.NUMERIC_FEATURES) if numerics is None else list(numerics)
    return numerics + [config.SENTINEL_FLAG] + list(extra) + [e.encoded_name for e in entries]


def with_input_vector(df: DataFrame, entries: Sequence[VocabularyEntry], numerics: Sequence[str] | None = None,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Add ``FEATURES``, the model input as a vector: numerics, flag, extra columns, one-hot entries; no scaling.

    Each category is found in a hash table and takes one place in a sparse vector, so
    neither the plan nor a row grows with the vocabulary. An unseen or null
    category is 0 everywhere; a null number becomes NaN.
    """
    numerics = list(config.NUMERIC_FEATURES) if numerics is None else list(numerics)
    levels: dict[str, list[str]] = {}
    for e in entries:
        levels.setdefault(e.column, []).append(e.value)
    positions, encoded = [f"_position_{c}" for c in levels], [f"_encoded_{c}" for c in levels]
    out = df
    # Unseen values get a level of their own, the last one, which the encoder leaves out.
    for (column, values), position in zip(levels.items(), positions, strict=True):
        out = StringIndexerModel.from_labels(values, inputCol=column, outputCol=position, handleInvalid="keep").transform(out)
    if levels:
        out = OneHotEncoder(inputCols=positions, outputCols=encoded, dropLast=True).fit(out).transform(out)
    inputs = [*numerics, config.SENTINEL_FLAG, *extra, *encoded]
    assembler = VectorAssembler(inputCols=inputs, outputCol="FEATURES", handleInvalid="keep")
    # Without the encoder's notes on the inputs, trees split all of them by threshold, as the contributions expect.
    return assembler.transform(out).drop(*positions, *encoded).withMetadata("FEATURES", {})


def check_filled(medians: dict[str, float | None], numerics: Sequence[str]) -> None:
    empty = [f for f in numerics if f in medians and medians[f] is None]
    if empty:
        raise ValueError(f"numeric features with no values cannot enter the model: {empty}")


def feature_vectors(prepared: DataFrame, entries: Sequence[VocabularyEntry],
                    medians: dict[str, float | None], numerics: Sequence[str] | None = None) -> DataFrame:
    """One row per applicant with TARGET and the model input as an array, ``FEATURES``."""
    numerics = list(config.NUMERIC_FEATURES) if numerics is None else list(numerics)
    check_filled(medians, numerics)
    rows = with_input_vector(prepared, entries, numerics)
    return rows.select(KEY, config.TARGET, vector_to_array("FEATURES").alias("FEATURES"))


def default_rate_by_category(prepared: DataFrame,
                             categoricals: Sequence[str] = config.CATEGORICAL_FEATURES) -> DataFrame:
    """Applicants, defaulters and default rate per value of each categorical column."""
    long = prepared.select(
        F.col(config.TARGET), *[F.col(c).cast("string").alias(c) for c in categoricals]
    ).unpivot([config.TARGET], list(categoricals), "COLUMN", "VALUE")
    return long.groupBy("COLUMN", "VALUE").agg(
        F.count(F.lit(1)).cast("bigint").alias("N_APPLICANTS"),
        F.count_if(F.col(config.TARGET) == 1).cast("bigint").alias("N_DEFAULTS"),
        (F.count_if(F.col(config.TARGET) == 1) / F.count(F.lit(1))).cast("double").alias("DEFAULT_RATE"),
    )


def one_hot_long(requests: DataFrame, vocabulary: DataFrame, id_col: str = "request_id",
                 categoricals: Sequence[str] = config.CATEGORICAL_FEATURES) -> DataFrame:
    """Encoded column of each request's category, null when the value is unseen.

    An absent category counts as 'Unknown'. The vocabulary is small (one row
    per category level), so the join is planned as a broadcast.
    """
    cats = requests.select(
        id_col, *[F.coalesce(F.col(c).cast("string"), F.lit(config.UNKNOWN_CATEGORY)).alias(c) for c in categoricals]
    ).unpivot([id_col], list(categoricals), "COLUMN", "VALUE")
    vocab = vocabulary.select("COLUMN", "VALUE", "ENCODED_NAME")
    return cats.join(vocab, ["COLUMN", "VALUE"], "left").select(id_col, "COLUMN", "ENCODED_NAME")
