"""Drawn documents against a plain restatement that sorts all scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from loanrisk.llm.resampling import cutoff, resample
from loanrisk.llm.scratch import Scratch


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_version(docs, target):
    s = Counter(b for t in docs.values() for b in features(t)[1])
    t = Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = {}
    for i, text in docs.items():
        n_words, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(order[:25 * len(order) // 100], 1):
        rows[i][4] = rank
    return rows


def test_drawn_documents(spark):
    rng = random.Random(8)
    words = ["Rain", "snow", "día", "x1", "loan,", "THE", "of", "\n", "..."]
    docs = {i: " ".join(rng.choices(words, rng.choices(range(1, 9), k=9), k=rng.randint(0, 60))) for i in range(1200)}
    docs |= {5000: None, 5001: "", 5002: "rain " * 200_000, -3: docs[7]}
    target = ["rain and snow", "The día of snow", None]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, rank string")
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found} == plain_version(docs, target)
    assert len(found) == len(docs)


@pytest.mark.parametrize("scores", [[5] * 900, [i % 3 for i in range(900)], list(range(900)), [0] * 890 + [9] * 10])
def test_cutoff_among_ties(spark, scores):
    scratch = Scratch(spark, "test")
    table = scratch.keep(spark.createDataFrame(list(enumerate(scores)), "doc_id long, score long"), "scores")
    order = sorted(enumerate(scores), key=lambda r: (-r[1], r[0]))
    for n in (1, 225, 899, 900):
        assert cutoff(table, n, scratch) == order[n - 1][::-1]
    assert cutoff(table, 0, scratch) is None


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e " * 5)] * 40 + [(None, "a b c d e " * 5)] * 8
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r["rank"] for r in resample(docs, docs).collect()]
    assert len(found) == 48 and sorted(r for r in found if r) == list(range(1, 11))
    assert resample(docs.limit(0), docs).collect() == []
    assert len(resample(docs, docs.limit(0)).collect()) == 48
