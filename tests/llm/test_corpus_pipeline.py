"""The stages keep clean documents, drop what they should, and pass columns on."""

from __future__ import annotations

import pytest

import corpus_pipeline
from conftest import data_dir
from loanrisk.llm.scratch import Scratch


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages(spark, name):
    folder = data_dir(name)
    raw = docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch, rows = Scratch(spark, "test"), [raw.count()]
    for stage, function in corpus_pipeline.STAGES[:-1]:
        docs = scratch.keep(function(spark, docs, folder), stage)
        assert docs.dtypes == raw.dtypes
        rows.append(docs.count())
        assert rows[-1] == docs.select("doc_id").distinct().count()
    assert rows[1] > 0.97 * rows[0] and rows[2] == rows[1] and rows[3] < rows[2] and rows[4] >= 0.97 * rows[3]
    packed = corpus_pipeline.batches(spark, docs, folder)
    filled = docs.where("trim(text) <> ''").select("doc_id")
    assert packed.select("doc_id").distinct().join(filled, "doc_id", "left_semi").count() == filled.count()


def test_no_documents(spark, tmp_path):
    source = data_dir("sf0.001")
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
