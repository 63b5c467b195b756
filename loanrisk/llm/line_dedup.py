"""Removal of lines that many documents share, with levelled runs of line hashes.

Every batch of documents adds one run: its line keys, sorted by hash, with the
number of documents that hold each and the largest such ``doc_id``. When a
level has ``FANOUT`` runs they merge into one run of the next level, so a key
is rewritten a logarithmic number of times and a lookup reads few runs. All lines
are joined with the runs once, after the last batch: a line stays in the largest
``doc_id`` that holds it, and any batch may bring a larger one.

All of it is DataFrame code: the sorts, merges and joins are Spark's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 4
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, line, h1, h2`` of every line whose key has at least ``min_chars`` characters.

    Two 64-bit hashes stand for the key.
    """
    lines = docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("line", "raw"))
    key = line_key(F.col("raw"))
    return (lines.select("doc_id", "line", key.alias("key")).where(F.char_length("key") >= min_chars)
            .select("doc_id", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2")))


class LineRuns:
    """Levelled runs of line keys. ``doc_id`` must be unique over all batches added."""

    def __init__(self, scratch: Scratch, fanout: int = FANOUT):
        self.scratch, self.fanout = scratch, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add the keyed lines of a batch as one run, and compact the levels that are full."""
        once = lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        run = once.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self.levels[0].append(self.scratch.keep(run.sortWithinPartitions("h1", "h2"), "run-0"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level]).sortWithinPartitions("h1", "h2")
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(self.scratch.keep(merged, f"run-{level}"))

    def frequent(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """``h1, h2, last_doc`` of the keys that at least ``min_docs`` documents hold."""
        runs = [run for level in self.levels for run in level]
        rows = self._merged(runs) if len(runs) > 1 else runs[0]
        return rows.where(F.col("n_docs") >= min_docs).select("h1", "h2", "last_doc")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      batches: int = BATCHES) -> DataFrame:
    """All columns of ``docs`` with the kept text, and ``n_lines`` and ``n_dropped``.

    A line whose key has ``min_chars`` characters or more and occurs in at least
    ``min_docs`` documents stays only in the largest ``doc_id`` that holds it, as
    often as it occurs there. All other lines stay, joined by a line feed. Null
    text counts as one empty line and comes back as empty text. ``doc_id`` must
    be unique and not null; an input column called ``n_lines`` or ``n_dropped``
    is replaced.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-runs")
    lines = scratch.keep(
        keyed_lines(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")),
        "lines")
    runs = LineRuns(scratch)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    repeated = (lines.join(runs.frequent(min_docs), ["h1", "h2"]).where("doc_id <> last_doc")
                .groupBy("doc_id").agg(F.collect_list("line").alias("__drop")))
    rows = docs.drop("n_lines", "n_dropped").join(repeated, "doc_id", "left")
    split = text_lines(F.col("text"))
    numbers = F.sequence(F.lit(0), F.size("__lines") - 1)
    kept = F.transform(F.array_except(numbers, "__drop"), lambda i: F.get("__lines", i))
    return (rows.withColumn("__lines", split)
            .withColumn("text", F.when(F.col("__drop").isNull(), F.coalesce("text", F.lit("")))
                        .otherwise(F.array_join(kept, "\n")))
            .withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("__drop"), F.lit(0)).cast("long"))
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays of every text of ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
