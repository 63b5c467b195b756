"""Benchmark passages found and cut, against a window-by-window search."""

from __future__ import annotations

import random
import re

import pytest

from loanrisk.llm import decontaminate
from loanrisk.llm.decontaminate import find_items, item_automaton, remove_items, words_of


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_matches(text, items, window=10):
    words, hit, ids = plain_words(text), set(), set()
    for item, other in items:
        whole = plain_words(other)
        width = min(window, len(whole))
        windows = {tuple(whole[i:i + width]) for i in range(len(whole) - width + 1)} if width else set()
        for i in range(len(words) - width + 1 if width else 0):
            if tuple(words[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                ids.add(str(item))
    return len(words), hit, sorted(ids)


@pytest.mark.parametrize("text", [None, "", "A-b c9", "x\x7fy{z}", "Éa éB ß", "1,000.5"])
def test_words_of_odd_texts(text):
    assert [w.decode() for w in words_of(None if text is None else text.encode())] == plain_words(text)


def test_automaton_finds_every_window():
    rng = random.Random(2)
    for _ in range(300):
        letters = "abc"[:rng.randint(2, 3)]
        items = [(i, " ".join(rng.choices(letters, k=rng.randint(0, 12)))) for i in range(rng.randint(1, 6))]
        automaton = item_automaton({str(i): [t.encode()] for i, t in items}, window=4)
        text = " ".join(rng.choices(letters + "z", k=60))
        spans, ids = automaton.matches(words_of(text.encode()))
        n, hit, expected = plain_matches(text, items, window=4)
        assert ({w for a, b in spans for w in range(a, b)}, sorted(ids)) == (hit, expected)


@pytest.mark.parametrize("chars", [decontaminate.AUTOMATON_CHARS, 200])
def test_documents_with_passages(spark, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", chars)
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices([f"w{j}" for j in range(40)], k=rng.choice([3, 15, 30])))) for i in range(20)]
    items += [(20, None), (21, "..."), (3, items[4][1]), (None, "never counted at all")]
    texts = [None, "", "nothing here", items[0][1], " ".join(rng.choices(["p", "q"], k=3000))]
    for _ in range(40):
        part = plain_words(rng.choice(items[:20])[1])
        start = rng.randint(0, max(0, len(part) - 10))
        texts.append("Intro text, " + " - ".join(part[start:start + 12]).upper() + "! " + "tail words of a page " * 5)
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, n_words double")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [x for x in items if x[0] is not None]
    for r in find_items(docs, bench).collect():
        n, hit, ids = plain_matches(r.text, known)
        assert (r.n_words, {w for a, b in r.item_spans for w in range(a, b)}, r.item_ids) == (n, hit, ids)
    clean = remove_items(docs, bench)
    assert clean.columns == docs.columns
    kept = {r.doc_id: r.text for r in clean.collect()}
    for i, t in enumerate(texts):
        n, hit, _ = plain_matches(t, known)
        assert (i in kept) == (len(hit) <= 0.8 * n)
        if i in kept:
            assert kept[i] == t if not hit else not plain_matches(kept[i], known)[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).first().item_ids == []
    assert remove_items(docs.limit(0), none).count() == 0
