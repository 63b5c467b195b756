"""Token totals after inserts, deletes, revisions and repeated batches equal a recount."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from loanrisk.llm import token_totals
from loanrisk.llm.packing import TokenCounter
from loanrisk.llm.scratch import Scratch
from loanrisk.llm.token_store import tokenizer_file
from loanrisk.llm.token_totals import TokenTotals, changes, count_by_group

COUNTS = "source string, lang string, tokenizer_version string, n_tokens long"


def test_totals_follow_the_changes(spark):
    rng = random.Random(1)
    totals = TokenTotals(spark, Scratch(spark, "test").path("totals"))
    held = {}
    for batch in range(4):
        gone = {i: held.pop(i) for i in rng.sample(sorted(held), len(held) // 3)}
        new = {rng.randrange(100): (rng.choice(["a", "b", None]), rng.choice(["en", None]), "v1", rng.randint(0, 9))
               for _ in range(20)}
        gone |= {i: held[i] for i in new if i in held}
        held |= new
        signed = changes(spark.createDataFrame(list(gone.values()), COUNTS), spark.createDataFrame(list(new.values()), COUNTS))
        for _ in range(1 + batch % 2):
            totals.commit(f"day-{batch}", signed)
        expected = defaultdict(lambda: [0, 0])
        for source, lang, version, n in held.values():
            expected[source, lang, version][0] += 1
            expected[source, lang, version][1] += n
        found = {tuple(r)[:3]: list(r)[3:] for r in totals.read().collect()}
        assert found == dict(expected)


def test_failed_and_many_batches(spark, monkeypatch):
    monkeypatch.setattr(token_totals, "MOST_TABLES", 3)
    totals = TokenTotals(spark, Scratch(spark, "test").path("totals"))
    assert totals.read().collect() == []
    for i in range(8):
        one = changes(None, spark.createDataFrame([("a", None, "v1", i), ("b", "en", "v1", None)], COUNTS))
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(totals.versions, "publish", stopped)
            totals.commit(f"batch {i}", one)
        totals.commit(f"batch {i}", one)
        totals.commit(f"batch {i // 2}", one)
        assert len(totals.versions.current()[1]["tables"]) <= 3
    assert {tuple(r) for r in totals.read().collect()} == {("a", None, "v1", 8, 28), ("b", "en", "v1", 8, 0)}


def stopped(*args, **named):
    raise RuntimeError("stopped before the batch was published")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_corpus_totals_equal_a_recount(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    count, expected = TokenCounter(tokenizer_file("byte_bpe_50k.tiktoken")), defaultdict(lambda: [0, 0])
    for r in docs.collect():
        expected[r.source, r.lang, "byte_bpe_50k"][0] += 1
        expected[r.source, r.lang, "byte_bpe_50k"][1] += count(r.text or "")
    found = {tuple(r)[:3]: list(r)[3:] for r in token_totals.corpus_token_totals(spark, data_dir(name)).collect()}
    assert found == dict(expected)


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([("s", None, None, 1), ("s", "en", "", 1), (None, "en", "two words", 1)],
                                 "source string, lang string, text string, n_tokens int")
    found = [tuple(r) for r in count_by_group(docs, "byte_bpe_50k").collect()]
    assert sorted(found, key=str) == sorted(
        [("s", None, "byte_bpe_50k", 0), ("s", "en", "byte_bpe_50k", 0), (None, "en", "byte_bpe_50k", 2)], key=str)
