"""Shared-line removal against a row-at-a-time version."""

from __future__ import annotations

import random
from collections import defaultdict

from loanrisk.llm.line_dedup import drop_shared_lines


def plain_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain_removal(texts, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for d, t in texts.items():
        for line in (t or "").split("\n"):
            holders[plain_key(line)].add(d)
    out = {}
    for d, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(plain_key(x)) < min_chars or len(holders[plain_key(x)]) < min_docs
                or d == max(holders[plain_key(x)])]
        out[d] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_of_odd_documents(spark):
    rng = random.Random(3)
    pool = [f"line number {i} of the shared pool" for i in range(30)] + ["short", "", " ", "x" * 20, "É" * 20, "y" * 19]
    texts = {i: "\n".join(rng.choice([str.upper, str, lambda s: f"\t{s} "])(rng.choice(pool))
                          for _ in range(rng.randint(0, 12))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "\n\n", 103: "\n".join(["x" * 20] * 3000), 104: "a\r\nb\r"}
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts.items()], "doc_id long, text string, n_lines int")
    for batches in (1, 6):
        found = drop_shared_lines(docs, batches=batches)
        assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == plain_removal(texts)


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
