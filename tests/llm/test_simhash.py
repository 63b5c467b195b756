"""SimHash groups against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch
from loanrisk.llm.simhash import bucket_rows, fingerprint_links, keep_one_per_group, simhash_components, text_fingerprint
from loanrisk.llm.components import connected_components


def plain_fingerprint(text, width=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int], bits=4):
    group = {d: d for d in prints}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {d: root(d) for d in ids}


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "One TWO three", "a b c d", "a b c d e f g h a b c d",
                                  "É é x \x1c y ÀB", "z " * 40000])
def test_fingerprint_of_odd_texts(text):
    assert text_fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(60):
        seed = rng.getrandbits(64)
        prints.add(seed)
        for _ in range(rng.choice([0, 1, 3, 40])):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(seed)
    by_node = dict(enumerate(sorted(prints)))
    rows = [(p - (1 << 64) if p >> 63 else p, n) for n, p in by_node.items()]
    scratch = Scratch(spark, "test")
    links = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), scratch)
    assert all((by_node[r.a] ^ by_node[r.b]).bit_count() <= 4 for r in links.collect())
    found = {n: n for n in by_node} | {r.node: r.component for r in connected_components(links, scratch).collect()}
    assert found == plain_components(by_node)


def test_keys_of_fingerprints_are_not_sent_to_every_executor(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
    plan = bucket_rows(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 300]))) for _ in range(40)]
    texts += [t + " tail" for t in texts[:25]] + texts[:10] + [None, "", "  ", "x"]
    rows = [(i * 3 + 1, t, "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = plain_components(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (3, 2), (2, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 100 for i in range(101, 161)} | {i: 7 for i in range(1000, 1100)} | {3: 2})


def test_no_documents(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
