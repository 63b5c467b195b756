"""Length buckets against every choice of boundaries, and batches that hold each token once."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from loanrisk.llm.packing import TokenCounter, best_boundaries, pack, pack_documents
from loanrisk.llm.token_store import tokenizer_file


def padding(histogram, ends):
    return sum(n * (min(e for e in ends if e >= length) - length) for length, n in histogram.items())


def test_boundaries_need_the_least_padding():
    rng = random.Random(9)
    for _ in range(60):
        histogram = {rng.randint(1, 60): rng.randint(1, 50) for _ in range(rng.randint(1, 9))}
        for buckets in (1, 2, 4, 20):
            ends = best_boundaries(histogram, buckets)
            assert len(ends) <= buckets and ends == sorted(ends)
            choices = combinations(sorted(histogram), min(buckets, len(histogram)))
            assert padding(histogram, ends) == min(padding(histogram, c) for c in choices if c[-1] == max(histogram))
    assert best_boundaries({}) == []


def test_batches_hold_every_token_once(spark):
    rng = random.Random(2)
    sizes = {i: rng.choice([0, 1, 7, 7, 7, 30, 64, 65, 500]) for i in range(900)}
    rows = [*sizes.items(), (5000, None)]
    found = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 64, 4, 256).collect()
    by_doc, by_batch = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append((r.piece, r.first_token, r.n_tokens))
        by_batch[r.bucket_tokens, r.batch].append(r.n_tokens)
    assert {d: sum(n for _, _, n in p) for d, p in by_doc.items()} == {d: n for d, n in sizes.items() if n}
    assert all(first == 64 * piece for p in by_doc.values() for piece, first, _ in p)
    for (size, batch), lengths in by_batch.items():
        assert max(lengths) <= size and len(lengths) <= 256 // size
        last = max(b for s, b in by_batch if s == size)
        assert batch == last or len(lengths) == 256 // size
    with pytest.raises(ValueError):
        pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 64, 4, 32)


def test_documents_with_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 2), (2, "", 2), (3, "some text", 2), (4, "some text", 2)],
                                 "doc_id long, text string, batch int")
    assert sorted((r.doc_id, r.n_tokens) for r in pack_documents(docs).collect()) == [(3, 2), (4, 2)]
    assert pack_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("blank", [" ", "\n", "\t", "\u3000"])
def test_long_runs_of_blanks(blank):
    count = TokenCounter(tokenizer_file("byte_bpe_50k.tiktoken"))
    for n in (9_999, 10_000, 12_345):
        for text in (blank * n, f"a{blank * n}b", f"{blank * n}b c", f"a {blank * n}", f"a{blank * n}\n.{blank * n}"):
            assert count(text) == len(count.words.encode_ordinary(text))


def test_millions_of_blanks(spark):
    count = TokenCounter(tokenizer_file("byte_bpe_50k.tiktoken"))
    # Pieces of equal runs repeat, so a long run's count follows from shorter ones.
    rows = []
    for i, blank in enumerate(" \n"):
        shorter = [len(count.words.encode_ordinary(blank * n)) for n in (10_240, 20_480)]
        rows.append((i, blank * 3_072_000, shorter[0] + 299 * (shorter[1] - shorter[0])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected long")
    found = pack_documents(docs).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in found} == {i: n for i, _, n in rows}
