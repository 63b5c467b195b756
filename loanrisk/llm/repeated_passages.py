"""Removal of passages that occur in more than one place of a corpus.

Texts are cut into sentences. A run is any number of consecutive sentences with at
least ``MIN_SENTENCES`` sentences and ``MIN_WORDS`` words. The shortest runs from
each sentence on and up to each sentence are hashed, which together cover every
longer run, and equal hashes are brought together over the whole corpus. The first
place of a run stays; at every later place the sentences that it covers are removed.

Copied passages often start or stop within a sentence, and some sentences are
very long. So a sentence here ends at punctuation, commas included, and a stretch of
more than ``WINDOW`` words without any also ends at the word with the smallest
hash in each window of so many. No sentence is longer than that, and copies fall
into step a few words after they begin: any passage of over 50 words holds a run
of 24 words that is cut alike wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from
from loanrisk.llm.scratch import Scratch

MIN_SENTENCES = 3
MIN_WORDS = 24
SENTENCE_END = np.isin(np.arange(256), list(b".!?,;:"))
#: A window's smallest hash is found by taking the smaller of two neighbours at each of these distances in turn.
STEPS = (1, 2, 3)
WINDOW = 1 + sum(STEPS)
LOW = np.uint64(2**32 - 1)
WORD = re.compile(rb"[^ \t-\r]+")
#: Base of the rolling hash and its inverse, both modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Words whose powers of the base are computed at once.
STRETCH = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    small = np.ones(min(n, STRETCH), np.uint64)
    small[1:] = base
    small = np.multiply.accumulate(small)
    steps = [pow(base, i, 2**64) for i in range(0, n, STRETCH)]
    return (np.array(steps, np.uint64)[:, None] * small).reshape(-1)[:n]


def sentence_starts(words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """Places of the words that begin a sentence, and the number of words at the end."""
    last = np.fromiter((w[-1] for w in words), np.uint8, len(words))
    starts = np.unique(np.concatenate(([0], np.flatnonzero(SENTENCE_END[last]) + 1, [len(words)])))
    long = np.diff(starts) > WINDOW
    if not long.any():
        return starts
    # A word is hashed with the one before it. The low half holds the place, so that the last of equal words wins.
    least = hashes.copy()
    least[1:] += hashes[:-1] * np.uint64(BASE)
    least = least & ~LOW | LOW - np.arange(len(words), dtype=np.uint64)
    for step in STEPS:
        least = np.minimum(least[step:], least[:-step])
    chosen = (LOW - (least & LOW)).astype(np.int64)
    chosen = chosen[long[np.searchsorted(starts, chosen, "right") - 1]]
    return np.unique(np.concatenate((starts, chosen + 1)))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def sentence_runs(text: bytes | None, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS,
                  ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Places of the sentences' first words, the runs' first sentences and those after their last, and their hashes.

    Runs are the shortest that are long enough, from each sentence on and up to each
    sentence, in the order of their first sentences.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    starts = sentence_starts(words, hashes)
    last = np.maximum(np.searchsorted(starts, starts[:-1] + min_words), np.arange(len(starts) - 1) + min_sentences)
    last = last[last < len(starts)]
    first = np.arange(len(last))
    if len(last):
        # Sentences that no run above ends with.
        ends = np.setdiff1d(np.arange(last[0], len(starts)), last)
        first = np.concatenate((first, np.searchsorted(last, ends, "right") - 1))
        order = first.argsort(kind="stable")
        first, last = first[order], np.concatenate((last, ends))[order]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, len(words)))))
    begin = starts[first]
    found = (sums[starts[last]] - sums[begin]) * _powers(INVERSE, len(words))[begin] if len(last) else sums[:0]
    return starts, (first, last), (found ^ found >> np.uint64(29)).view(np.int64)


def _cut(text: str | None, repeated: list[int], min_sentences: int, min_words: int) -> tuple[str | None, int, int]:
    """The text without runs in ``repeated`` or seen earlier in it, its sentences and how many of them went."""
    raw = (text or "").encode()
    starts, (first, last), hashes = sentence_runs(raw, min_sentences, min_words)
    seen = np.ones(len(hashes), bool)
    seen[np.unique(hashes, return_index=True)[1]] = False
    out = seen | np.isin(hashes, repeated) if repeated else seen
    if not out.any():
        return text, len(starts) - 1, 0
    change = np.bincount(first[out], minlength=len(starts)) - np.bincount(last[out], minlength=len(starts))
    gone = np.cumsum(change)[:-1] > 0
    places = np.array([m.start() for m in WORD.finditer(raw)] + [len(raw)])[starts]
    places[0] = 0
    kept = [raw[a:b] for a, b, out in zip(places[:-1].tolist(), places[1:].tolist(), gone.tolist()) if not out]
    return b"".join(kept).decode(), len(gone), int(gone.sum())


def remove_repeats(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_sentences`` and ``n_removed``.

    A run stays in the smallest ``doc_id`` that has it, at its first place there.
    ASCII case and white space don't matter. Texts without a repeated run stay as
    they are, null included. ``doc_id`` must be unique and not null; input columns
    called like the new ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "repeats")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [np.unique(sentence_runs(t.as_py(), min_sentences, min_words)[2]) for t in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["run", "doc_id"])

    found = scratch.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                         .mapInArrow(find, "run long, doc_id long"), "runs")
    origin = found.groupBy("run").agg(F.min("doc_id").alias("origin"))
    later = scratch.keep(found.join(origin, "run").where("doc_id > origin")
                         .groupBy("doc_id").agg(F.collect_list("run").alias("__repeated")), "later-places")
    scratch.drop(found)

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        columns = (batch.column(batch.schema.get_field_index(n)).to_pylist() for n in ("text", "__repeated"))
        rows = [_cut(text, repeated, min_sentences, min_words) for text, repeated in zip(*columns)]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]

    fields = [T.StructField("text", T.StringType()), T.StructField("n_sentences", T.LongType()),
              T.StructField("n_removed", T.LongType())]
    rows = docs.drop("n_sentences", "n_removed").join(later, "doc_id", "left")
    return with_columns_from(rows, "text", fields, cut).drop("__repeated")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with what stays of its text and the number of sentences removed."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
