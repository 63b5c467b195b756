"""Near-duplicate documents by SimHash fingerprints and a segment-ring filter.

A fingerprint has 64 bits in eight segments arranged in a ring. If two
fingerprints differ in at most four bits, some start on the ring has chains
whose cumulative differences never exceed half a bit a segment: 0 bits in the
first segment, 1 in the first three, 2 in the first five, and so on. So the
first segment is equal, and so are two of the next four, one of them among the
next two. Those three segments are the join key; the chain budgets then prune
the candidates before all 64 bits count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.components import connected_components
from loanrisk.llm.scratch import Scratch

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 8
#: Offsets, from the first segment of a chain, of the two further segments in a key.
KEY_OFFSETS = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4)]
#: Fingerprints of one bucket that a task compares with another such part.
PART_ROWS = 2048
#: Groups up to this size are compared pair by pair, all groups at once.
SMALL_GROUP = 8


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over the XXH64 (seed 42) of its word shingles; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), 16384):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(first[at:at + 16384], last[at:at + 16384])],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(ones * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _within_budgets(difference: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the chains from segment ``start`` keep their budgets, the whole ring included."""
    bits = np.bitwise_count(difference.view(np.uint8).reshape(-1, SEGMENTS))
    chain = (start[:, None] + np.arange(SEGMENTS)) % SEGMENTS
    sums = np.cumsum(np.take_along_axis(bits, chain, 1), axis=1, dtype=np.int16)
    return (sums * SEGMENTS <= np.arange(1, SEGMENTS + 1) * max_bits).all(1)


def _tree_links(prints: np.ndarray, start: int, max_bits: int) -> tuple[list[int], list[int]]:
    """Positions of links that join a bucket's fingerprints as all its links would, one per joined row."""
    left, right, rest = [], [], np.arange(len(prints))
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _within_budgets(prints[rest] ^ prints[at], np.full(len(rest), start), max_bits)
            found = rest[near].tolist()
            left += [at] * len(found)
            right += found
            queue += found
            rest = rest[~near]
    return left, right


def bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int = MAX_BITS) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` within each group of rows ``bucket, part, start, fingerprint, node``, sorted by group."""
    held: list[np.ndarray] | None = None

    def links(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        bucket, part, start, prints, node = columns
        if not len(bucket):
            return
        new = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0)) + 1
        edges = np.concatenate(([0], new, [len(bucket)]))
        sizes = np.diff(edges)
        group = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[group] <= SMALL_GROUP
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for lag in range(1, SMALL_GROUP):
            i = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:]) if lag < len(group) else []
            if len(i):
                i = i[_within_budgets(prints[i] ^ prints[i + lag], start[i], max_bits)]
                left.append(node[i])
                right.append(node[i + lag])
        for g in np.flatnonzero(sizes > SMALL_GROUP):
            rows = slice(edges[g], edges[g + 1])
            i, j = _tree_links(prints[rows], int(start[edges[g]]), max_bits)
            left.append(node[rows][i])
            right.append(node[rows][j])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])

    for batch in batches:
        now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        now[3] = now[3].view(np.uint64)
        held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
        last = (held[0] == held[0][-1]) & (held[1] == held[1][-1]) if len(held[0]) else np.empty(0, bool)
        cut = int(np.argmax(last)) if len(last) else 0
        if cut:
            yield from links([c[:cut] for c in held])
            held = [c[cut:] for c in held]
    if held is not None:
        yield from links(held)


def bucket_rows(prints: DataFrame) -> DataFrame:
    """The rows of :func:`bucket_links` for all fingerprints that share a bucket with another one.

    Every fingerprint has 40 keys, which Spark's size estimates don't see. So the join is told to
    shuffle: one side of it sent to all executors would first fill the driver.
    """

    def segment(i: int):
        return F.shiftrightunsigned("fingerprint", 8 * (i % SEGMENTS)).bitwiseAND(F.lit(255))

    keys = [F.lit((s * len(KEY_OFFSETS) + k) << 24) + segment(s) * 65536 + segment(s + x) * 256 + segment(s + y)
            for s in range(SEGMENTS) for k, (x, y) in enumerate(KEY_OFFSETS)]
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("bucket"))
    shared = keyed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (keyed.join(shared.hint("merge"), "bucket").withColumn("own", own).withColumn("other", other)
            .select("bucket", (F.greatest("own", "other") * 2**31 + F.least("own", "other")).alias("part"),
                    F.floor(F.col("bucket") / (len(KEY_OFFSETS) << 24)).alias("start"), "fingerprint", "node"))


def fingerprint_links(prints: DataFrame, scratch: Scratch, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` (4 at most) of each other.

    ``prints`` has distinct ``fingerprint`` values and the ``node`` that stands
    for each. Fingerprints that are close are joined, if not always by a link
    of their own: within a bucket only a tree of its links is returned. Buckets
    over ``PART_ROWS`` rows are split, and every pair of parts is compared in
    a task of its own.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is {max_bits}; keys are laid out for 0 to {MAX_BITS}")
    return scratch.keep(
        bucket_rows(prints).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
        .mapInArrow(lambda batches: bucket_links(batches, max_bits), "a long, b long"), "bucket-links")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups: ``doc_id, fingerprint, component_id`` for every document.

    ``docs`` needs ``doc_id`` (not null) and ``text``; other columns are
    ignored. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. Equal fingerprints count as one node, so thousands of copies add
    no pairs. ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    found = scratch.keep(fingerprints(docs, shingle_words), "fingerprints")
    nodes = scratch.keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    joined = connected_components(fingerprint_links(nodes, scratch, max_bits), scratch)
    groups = nodes.join(joined.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash groups of the whole ``documents`` table."""
    return simhash_components(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Documents without near-duplicates: of each group the smallest ``doc_id`` stays, columns unchanged."""
    kept = simhash_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi")
