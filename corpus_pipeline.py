"""From raw documents to training batches, in five stages.

Each stage takes all that the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontaminate import remove_items
from loanrisk.llm.language_id import known_language_only
from loanrisk.llm.line_dedup import drop_shared_lines
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.scratch import Scratch
from loanrisk.llm.simhash import keep_one_per_group


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` of the present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is in a language that the labels tell."""
    return known_language_only(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that three or more of them hold; one place keeps each line."""
    return _recounted(drop_shared_lines(docs), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with passages of ``benchmark`` cut out."""
    return _recounted(remove_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet")), docs.columns)


def batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training batch of every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("lines", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables), name)
    return docs
