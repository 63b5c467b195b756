"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanrisk.llm.pieces import PieceCodec, encode_pieces
from loanrisk.llm.token_store import tokenizer_file

FILE = tokenizer_file("piece_bpe_32k.model")
LIBRARY, CODEC = SentencePieceProcessor(model_file=FILE), PieceCodec(FILE)


def same(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == LIBRARY.encode(text)
    assert CODEC.decode(ids) == LIBRARY.decode(ids.tolist() + [LIBRARY.eos_id()])


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aeinst th \n\x00▁<0x>é☃"))))
def test_any_text(text):
    same(text)


def test_texts_made_of_pieces():
    rng, pieces = random.Random(5), [t.replace("▁", " ") for t in CODEC.text.values()]
    for _ in range(20_000):
        same("".join(rng.choices(pieces, k=rng.randint(1, 7))))


@pytest.mark.parametrize("unit", [" ", "\n", "a", "ab", "▁ ", "é", "𝔘", "0"])
def test_runs_of_all_lengths(unit):
    for n in [*range(120), 5000]:
        same(unit * n)
        same("x" + unit * n + "the")


def test_very_long_runs():
    for unit in " \na":
        text = unit * 1_000_000
        assert CODEC.encode(text).tolist() == LIBRARY.encode(text)


def test_table_of_odd_texts(spark):
    texts = [None, "", " ", "same text", "same text", "two\n\nlines ", "word " * 100_000]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, ids double")
    found = {r.doc_id: r for r in encode_pieces(docs, FILE).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == LIBRARY.encode(text or "") + [2] and found[i].decoded == (text or "")
    assert encode_pieces(docs.limit(0), FILE).collect() == []
