"""Token ids: exact round trips of the coder and the store, and equality with the plain tokenizer."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanrisk.llm import token_store
from loanrisk.llm.scratch import Scratch
from loanrisk.llm.token_coder import decode, encode
from loanrisk.llm.token_store import WordEncoder, read_tokens, tokenizer_file, write_tokens

FILE = tokenizer_file("word_bpe_49k.json")
PLAIN, BY_WORD = Tokenizer.from_file(FILE), WordEncoder(FILE)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**32 - 1)), max_size=300), st.integers(1, 40))
def test_any_ids_come_back(ids, block_ids):
    data = encode(np.array(ids, "<u4"), block_ids)
    assert decode(data).tolist() == ids
    assert decode(data, 1, 3).tolist() == ids[block_ids:3 * block_ids]


def test_long_runs_shrink_and_damage_shows():
    ids = np.tile(np.arange(50, dtype="<u4"), 2000)
    data = encode(ids)
    assert (decode(data) == ids).all() and len(data) < len(ids) // 4
    for at in (len(data) - 40, len(data) // 2):
        broken = bytearray(data)
        broken[at] ^= 16
        with pytest.raises(ValueError):
            decode(bytes(broken))
    with pytest.raises(ValueError):
        decode(b"NOPE" + data[4:])


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t\x0b\x1c\x85 'sΣςéİ<|>"))))
def test_word_by_word_equals_whole_text(text):
    assert BY_WORD([text])[0].tolist() == PLAIN.encode(text, add_special_tokens=False).ids


def test_store_of_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(token_store, "WORDS_KEPT", 50)
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices(["One", "two.", "thrée", "f'our", "<|endoftext|>"], k=rng.randint(0, 80)))
             for i in rng.sample(range(10**6), 200)}
    texts |= {-5: None, 7: "", 8: " \n ", 9: "long " * 50000}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int")
    path = Scratch(spark, "test").path("tokens")
    write_tokens(docs, path, FILE)
    start, rows = 0, {r.doc_id: r for r in read_tokens(spark, path).collect()}
    assert len(rows) == len(texts)
    for i in sorted(texts):
        ids = PLAIN.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (rows[i].ids, rows[i].start, rows[i].n_tokens) == (ids, start, len(ids))
        assert rows[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_store_of_no_documents(spark):
    path = Scratch(spark, "test").path("tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert read_tokens(spark, path).collect() == []
