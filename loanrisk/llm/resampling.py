"""Documents drawn so that they look like a target corpus.

Words and pairs of words are hashed to buckets. How much more often a bucket
occurs in the target than in the documents is its gain; a document's weight is the
mean gain of its features, looked up in one array. Noise that depends on the
document's id turns drawing by weight into taking the highest scores.

The cutoff among them is found without sorting them all: a quantile sketch names a
bracket of scores, exact counts of what lies above it and inside it tell whether
the cutoff is there, and only the bracket is sorted. If it isn't there, the bracket
is widened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from
from loanrisk.llm.decontaminate import words_of
from loanrisk.llm.packing import numbered_within
from loanrisk.llm.scratch import Scratch

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Percent of the other documents that are drawn.
SHARE = 25
SEED = 7
#: Half the width of the first bracket, as a share of all scores.
MARGIN = 0.001


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of every word and every pair of neighbours."""
    words = words_of(text)
    sums = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), sums))
    return len(words), np.fromiter((*sums, *pairs), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    found = np.zeros(BUCKETS, np.int64)
    # One row for each bucket.
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down: the log of how much likelier it is in the target."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


FIELDS = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down; 0 without features."""
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text in part.column(part.schema.get_field_index("text")).cast(pa.binary()):
            n_words, buckets = feature_buckets(text.as_py())
            rows.append((n_words, len(buckets), int(known.value[buckets].sum()) // max(1, len(buckets))))
        return [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]

    return with_columns_from(docs.drop(*(f.name for f in FIELDS)), "text", FIELDS, run)


def with_score(weighted: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight and Gumbel noise in thousandths, which depends on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(uniform))))


def cutoff(scored: DataFrame, n: int, scratch: Scratch, margin: float = MARGIN) -> tuple[int, int] | None:
    """Score and id of the last of the ``n`` rows that come first by falling score, then by id.

    ``scored`` is a written table of ``doc_id`` and ``score``. None if ``n`` is 0.
    """
    total = scored.count()
    if not 0 < n <= total:
        return None
    while True:
        at = 1 - n / total
        ends = [max(0.0, at - margin), min(1.0, at + margin)]
        low, high = scored.agg(F.percentile_approx("score", ends, 10_000)).first()[0]
        # At the ends of the scale the bracket is open, as a sketch may miss the extremes.
        low, high = (None if ends[0] == 0 else low), (None if ends[1] == 1 else high)
        above = F.lit(False) if high is None else F.col("score") > high
        below = F.lit(False) if low is None else F.col("score") < low
        counts = scored.agg(F.count_if(above).alias("above"), F.count_if(~above & ~below).alias("inside")).first()
        if counts.above < n <= counts.above + counts.inside:
            break
        margin *= 4
    inside = scored.where(~above & ~below).select(F.lit(0).alias("all"), (-F.col("score")).alias("down"), "doc_id")
    last = numbered_within(inside, "all", ["down", "doc_id"], scratch).where(F.col("place") == n - counts.above - 1).first()
    return -last.down, last.doc_id


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``share`` percent of the documents with at least ``min_words`` words are drawn,
    rounded down: those with the highest scores, ties to the smaller ``doc_id``.
    ``rank`` counts them from 1 and is null for all others. Null text has no words;
    a row with a null ``doc_id`` has no score and is never drawn. Columns called
    like the new ones are replaced. ``docs`` and ``target`` need a column ``text``.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = scratch.keep(with_score(with_weights(docs.drop("rank", "score"), gains), seed), "scored")
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    n = scored.where(fit).count() * share // 100
    last = cutoff(scored.where(fit).select("doc_id", "score"), n, scratch)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = F.coalesce(fit & ((F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("doc_id") <= last[1]))),
                       F.lit(False))
    ranked = numbered_within(scored.where(drawn).withColumns({"__all": F.lit(0), "__down": -F.col("score")}),
                             "__all", ["__down", "doc_id"], scratch)
    # More than n rows are drawn only if the id of the last one repeats.
    ranked = ranked.withColumn("rank", F.when(F.col("place") < n, F.col("place") + 1))
    return ranked.select(*scored.columns, "rank").union(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of ``documents`` drawn to look like ``benchmark``: weight, score and rank of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = resample(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
