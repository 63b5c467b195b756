"""Token totals by source, language and tokenizer version, kept up by changes.

Every batch of changes is summed to one signed row for each group and written to a
folder of its own. The batch counts from the moment a small record names its
folder, so one that fails halfway changes nothing, and one that arrives again is
known by its name and left out. Totals are the sums over all batches; when these
have become many, the next one takes them in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.packing import token_counts
from loanrisk.llm.scratch import Scratch
from loanrisk.llm.token_store import tokenizer_file
from loanrisk.versions import Versions

#: Tables of changes that are kept apart before they are added up.
MOST_TABLES = 32
#: Characters in a token, for totals before the texts are tokenized.
CHARS_PER_TOKEN = 4
ESTIMATE = "estimate"
#: Parts in which estimates are replaced by counts.
PARTS = 4
GROUP = ["source", "lang", "tokenizer_version"]
SUMS = ["n_docs", "n_tokens"]
DELTA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that turn the counts ``before`` into those ``after``.

    Both hold the changed documents only, as ``source, lang, tokenizer_version,
    n_tokens``: inserts are in ``after`` alone, deletes in ``before`` alone, and
    revised documents in both. Null token counts add a document without tokens.
    """
    parts = [rows.select(*GROUP, F.lit(sign).cast("long").alias("n_docs"),
                         (F.coalesce("n_tokens", F.lit(0)) * sign).cast("long").alias("n_tokens"))
             for rows, sign in ((before, -1), (after, 1)) if rows is not None]
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


class TokenTotals:
    """Totals in a folder of batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.versions = Versions(spark, f"{path}/versions")

    def commit(self, batch: str, signed: DataFrame) -> None:
        """Add a batch of signed rows; a batch of this name that was added before makes this do nothing."""
        number, record = self.versions.current()
        batches, tables = record.get("batches", []), record.get("tables", [])
        if batch in batches:
            return
        if len(tables) >= MOST_TABLES:
            signed, tables = signed.unionByName(self._changes(tables)), []
        table = f"{self.path}/changes/{uuid.uuid4().hex}"
        signed.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)).write.parquet(table)
        self.versions.publish({"batches": [*batches, batch], "tables": [*tables, table]}, after=number)

    def _changes(self, tables: list[str]) -> DataFrame:
        return self.spark.read.schema(DELTA).parquet(*tables) if tables else self.spark.createDataFrame([], DELTA)

    def read(self) -> DataFrame:
        """Totals of every group that has documents. Null sources and languages are groups of their own."""
        changes_so_far = self._changes(self.versions.current()[1].get("tables", []))
        return changes_so_far.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)).where("n_docs <> 0 or n_tokens <> 0")


def corpus_token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Totals of the whole ``documents`` table under the 50,000-token byte vocabulary.

    Estimates from the lengths of all texts are there first. Then the texts are
    tokenized, and part by part their counts replace the estimates.
    """
    scratch = Scratch(spark, "token-totals")
    totals = TokenTotals(spark, scratch.path("totals"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    estimated = docs.select("part", "source", "lang", F.lit(ESTIMATE).alias("tokenizer_version"),
                            F.ceil(F.col("n_chars") / CHARS_PER_TOKEN).alias("n_tokens"))
    totals.commit("estimates", changes(None, estimated))
    counted = scratch.keep(count_by_group(docs, "byte_bpe_50k", ["part"]), "counted")
    for part in range(PARTS):
        this = F.col("part") == part
        totals.commit(f"counts-{part}", changes(estimated.where(this), counted.where(this)))
    return totals.read()


def count_by_group(docs: DataFrame, version: str, keep: list[str] | None = None) -> DataFrame:
    """``source, lang, tokenizer_version, n_tokens`` of every document under the named vocabulary of ranks.

    The columns ``keep`` come first.
    """
    keep = keep or []
    counted = token_counts(docs, tokenizer_file(f"{version}.tiktoken"), [*keep, "source", "lang"])
    return counted.select(*keep, "source", "lang", F.lit(version).alias("tokenizer_version"), "n_tokens")
