"""Repeated passages against a search over word lists, and odd texts."""

from __future__ import annotations

import random

from loanrisk.llm.repeated_passages import remove_repeats, sentence_runs


def plain_removal(texts, min_sentences, min_words):
    seen, out = {}, {}
    for d in sorted(texts):
        words = (texts[d] or "").encode().lower().split()
        starts = sentence_runs((texts[d] or "").encode())[0].tolist()
        gone = set()
        enough = lambda i, j: j - i >= min_sentences and starts[j] - starts[i] >= min_words
        runs = {(i, next((j for j in range(i, len(starts)) if enough(i, j)), None)) for i in range(len(starts))}
        runs |= {(next((i for i in range(j, -1, -1) if enough(i, j)), None), j) for j in range(len(starts))}
        for i, j in sorted(r for r in runs if None not in r):
            if seen.setdefault(tuple(words[starts[i]:starts[j]]), (d, i)) != (d, i):
                gone |= set(range(i, j))
        out[d] = ([w for i in range(len(starts) - 1) if i not in gone for w in words[starts[i]:starts[i + 1]]], len(gone))
    return out


def test_repeats_of_all_kinds(spark):
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + rng.choice("rstuvw") + rng.choice(["", "", "", ".", ","])
    pool = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = {i * 2: "  ".join([" ".join(word() for _ in range(rng.randint(0, 30))), rng.choice(pool), word()])
             for i in range(40)}
    texts |= {101: None, 103: "", 105: " \n ", 107: "same words again. " * 3000, 109: pool[0].upper(), 111: "Ä" * 100000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, n_removed string")
    found = remove_repeats(docs, 2, 8)
    assert found.columns == ["doc_id", "text", "n_sentences", "n_removed"]
    expected = plain_removal(texts, 2, 8)
    for r in found.collect():
        assert ((r.text or "").encode().lower().split(), r.n_removed) == expected[r.doc_id]
        assert r.n_removed or r.text == texts[r.doc_id]


def test_long_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passages = [words(51) for _ in range(100)]
    rows = [(k * 1000 + i, f"{words(41)} {p} {words(33)}") for i, p in enumerate(passages) for k in (1, 2)]
    rows += [(9000 + i, words(130)) for i in range(50)]
    found = {r.doc_id: r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(n == 0 for d, n in found.items() if d // 1000 != 2)
    assert all(found[2000 + i] > 0 for i in range(100))


def test_copies_go_to_their_last_word(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) + rng.choice(["", "", "", "."]) for _ in range(n))
             for n in range(40, 90)]
    docs = spark.createDataFrame([(k * 100 + i, t) for k in (1, 2) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert found == {k * 100 + i: t if k == 1 else "" for k in (1, 2) for i, t in enumerate(texts)}


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert len(sentence_runs(None)[2]) == 0
