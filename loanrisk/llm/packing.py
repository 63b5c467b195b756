"""Training batches of similar lengths with the least padding.

A histogram of all lengths goes to the driver, at most one count for each
length. Dynamic programming over it finds the bucket boundaries that need the
least padding in all. Inside a bucket every batch holds as many sequences as
its token budget allows at the bucket's length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.scratch import Scratch
from loanrisk.llm.token_store import tokenizer_file

MAX_TOKENS = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
#: How texts are cut before merges, for the vocabulary in rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the split pattern would need too deep a search for. It cuts off a run's last character.
LONG_BLANKS = re.compile("[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class TokenCounter:
    """Counts the tokens of texts by a byte-level vocabulary of ranks."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=known, special_tokens={})

    def __call__(self, text: str) -> int:
        n = at = 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))
            n += len(self.words.encode_ordinary(text[at:run.start()])) + len(self.blanks.encode_ordinary(text[run.start():end]))
            at = end
        return n + len(self.words.encode_ordinary(text[at:]))


def token_counts(docs: DataFrame, ranks: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``n_tokens`` of every whole text by a byte-level vocabulary of ranks; null has none."""
    rows = docs.select(*keep, F.col("text").cast("string").alias("__text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(ranks)
        for batch in batches:
            counts = [count(t.as_py() or "") for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], schema.names)

    return rows.mapInArrow(run, schema)


def best_boundaries(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that need the least padding for these counts by length."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()])))
    # cost[j]: padded tokens of the first j lengths; a bucket from i to j pads all to lengths[j - 1].
    cost, cuts = np.concatenate(([0], counts[1:] * lengths)), []
    for _ in range(min(buckets, len(lengths)) - 1):
        after, cut = cost.copy(), np.zeros(len(cost), np.int64)
        for j in range(1, len(cost)):
            ways = cost[:j] + (counts[j] - counts[:j]) * lengths[j - 1]
            cut[j] = np.argmin(ways)
            after[j] = ways[cut[j]]
        cost = after
        cuts.append(cut)
    at, found = len(lengths), []
    for cut in [*reversed(cuts), np.zeros(len(cost), np.int64)]:
        if at:
            found.append(int(lengths[at - 1]))
            at = int(cut[at])
    return found[::-1]


def numbered_within(rows: DataFrame, group: str, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``place``, counting from 0 within each ``group`` in the given order.

    ``order`` must tell all rows of a group apart. Groups are spread over tasks by
    ranges, and what earlier tasks hold of a group is added, so no task needs a
    whole group.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = scratch.keep(ranged.withColumn("__row", F.monotonically_increasing_id())
                        .withColumn("__task", F.shiftright("__row", 33)), "ranged")
    parts = rows.groupBy(group, "__task").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    # One row for each task and group in it: a few more than there are tasks.
    before = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "__task", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (rows.join(starts, [group, "__task"])
            .withColumn("place", F.col("__row") - F.col("__first") + F.col("__start"))
            .drop("__row", "__task", "__first", "__start"))


def pack(sizes: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Batches for sequences of at most ``max_tokens`` tokens.

    ``sizes`` has ``doc_id`` (unique) and ``n_tokens``. A longer document becomes
    several pieces, all full but the last; null and zero tokens give no piece.
    Returns ``doc_id, piece, first_token, n_tokens, bucket_tokens, batch``.
    ``batch`` counts within a bucket, in an order shuffled by document.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold a sequence of max_tokens")
    scratch = Scratch(sizes.sparkSession, "packing")
    piece = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_tokens") - 1) / max_tokens)))
    pieces = (sizes.where("n_tokens > 0").select("doc_id", F.col("n_tokens").alias("all"), piece.alias("piece"))
              .withColumn("first_token", F.col("piece") * max_tokens)
              .withColumn("n_tokens", F.least(F.col("all") - F.col("first_token"), F.lit(max_tokens).cast("long")))
              .drop("all"))
    pieces = scratch.keep(pieces, "pieces")
    histogram = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    ends = best_boundaries(histogram, buckets) or [max_tokens]
    bucket = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("n_tokens")), 1)
    rows = (pieces.withColumn("bucket_tokens", bucket.cast("long")).withColumn("__shuffled", F.xxhash64("doc_id")))
    placed = numbered_within(rows, "bucket_tokens", ["__shuffled", "doc_id", "piece"], scratch)
    return placed.select("doc_id", "piece", "first_token", "n_tokens", "bucket_tokens",
                         F.floor(F.col("place") / F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))).alias("batch"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Batches for all texts of ``docs``, counted with the 50,000-token byte vocabulary."""
    return pack(token_counts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ["doc_id"]))


def training_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Batches for the whole ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
