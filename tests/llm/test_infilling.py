"""Cuts and round trips of fill-in-the-middle examples against a plain restatement with Python's own tools."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from loanrisk.llm.infilling import SPAN, BoundarySet, fill_in_middle, restored


@pytest.mark.parametrize("share", [0.001, 0.04, 0.3, 0.97, 1])
def test_every_member_is_found(share):
    marks = np.random.default_rng(3).random(3 * SPAN + 50) < share
    marks[SPAN:SPAN + 900], marks[2 * SPAN:2 * SPAN + 70_000] = True, False
    places = np.flatnonzero(marks)
    found = BoundarySet(places)
    assert len(found) == len(places)
    picks = [0, len(places) - 1, *random.Random(1).sample(range(len(places)), min(2000, len(places)))]
    assert [found.select(i) for i in picks] == places[picks].tolist()
    with pytest.raises(IndexError):
        found.select(len(places))


def plain_version(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_of_odd_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["word", "Wörd", " ", "\n", "7", "<S", "P>", "☃𝔘", "\x00", "<"], k=rng.randint(0, 40)))
             for _ in range(400)]
    texts += [None, "", "<P>", "a <M> b", "x", "é" * 70_000, "long words " * 30_000, " " * 200_000, "z" * 200_000]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(3, texts[3], "mine"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"psm", "spm", "plain"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert fill_in_middle(docs.limit(0)).collect() == []
