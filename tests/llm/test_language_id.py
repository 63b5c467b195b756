"""Language identification: codewords, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loanrisk.llm.language_id import (codewords, document_languages, fit_language_model, has_letter, identify,
                                      known_language_only)
from conftest import data_dir

SYLLABLES = {"aa": "ba ko mi ru ten".split(), "bb": "sch ung ei ber ten".split(), "cc": "zio ne lla mi qua".split()}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 30])
def test_codewords_differ(n):
    code = codewords(n).astype(int)
    apart = (code.shape[1] - code @ code.T) // 2
    assert (apart + np.eye(n, dtype=int) * 99).min() >= max(1, 2 ** (n - 2) if n <= 5 else code.shape[1] // 5)
    assert (np.abs(code.sum(0)) < n).all()


def test_languages_of_new_texts(spark):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, lang, rng.choice([5, 60])), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    model = fit_language_model(spark.createDataFrame(
        rows + [(900, None, "aa"), (901, "12 34", "bb"), (902, "text", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    texts = [(i, made_up_text(rng, lang, 20), lang, 7) for i, lang in enumerate(list(SYLLABLES) * 20)]
    texts += [(100, None, None, None), (101, "", None, 1), (102, "12 %%% …", None, 1), (103, "ba" * 200000, "aa", 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "aa"]
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in texts[:60]) >= 58


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 250
    assert sum(r.lang_pred == labels[r.doc_id] for r in rows) / len(rows) > 0.97


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_language_model(none)
    assert identify(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first().lang_pred == "und"
    assert known_language_only(none).collect() == []
    assert has_letter("Ж") and not has_letter("… 42")
