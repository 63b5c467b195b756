"""Model inputs of a column that holds thousands of different values."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions import columns
from loanrisk.operators import encode, explain, model, split

N_VALUES = 5000


@pytest.fixture(scope="module")
def applicants(spark):
    """Every education value is held by one applicant only; defaults follow the first external score."""
    n = F.col("id")
    score = (n * 7919 % 1000) / 1000
    numbers = {f: score if f == "EXT_SOURCE_1" else (n * 31 % 17).cast("double") for f in config.NUMERIC_FEATURES}
    return spark.range(N_VALUES).select(
        n.alias(config.KEY), (score < 0.2).cast("int").alias(config.TARGET), *[v.alias(f) for f, v in numbers.items()],
        F.lit(0).alias(config.SENTINEL_FLAG), F.when(n % 2 == 0, "F").otherwise("M").alias("CODE_GENDER"),
        F.lit("N").alias("FLAG_OWN_CAR"), F.lit("Y").alias("FLAG_OWN_REALTY"),
        F.format_string("école %05d", n).alias("NAME_EDUCATION_TYPE"))


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _expression_size(node) -> int:
    return 1 + sum(map(_expression_size, _items(node.children())))


def _plan_size(plan) -> int:
    """Operators and expressions of a plan; a constant counts once, whatever it holds."""
    return 1 + sum(map(_expression_size, _items(plan.expressions()))) + sum(map(_plan_size, _items(plan.children())))


def test_trains_with_thousands_of_single_values(spark, applicants):
    entries = encode.vocabulary_entries(encode.category_vocabulary(applicants))
    assert len(entries) == N_VALUES + 4
    run = model.train_and_evaluate(applicants, split.stratified_split(applicants), entries, {}, params={"maxIter": 2, "maxDepth": 2})
    assert run.bundle.metrics["AUC"] > 0.99
    assert len(run.bundle.feature_names) == len(config.NUMERIC_FEATURES) + 1 + len(entries)


def test_vectors_hold_one_place_for_each_category(spark, applicants):
    entries = encode.vocabulary_entries(encode.category_vocabulary(applicants))
    names = encode.feature_names(entries)
    row = encode.with_input_vector(applicants.where(f"{config.KEY} = 4321"), entries).first()
    assert isinstance(row["FEATURES"], SparseVector)
    held = {names[i] for i in row["FEATURES"].indices if i > len(config.NUMERIC_FEATURES)}
    assert held == {"CODE_GENDER_M", "FLAG_OWN_CAR_N", "FLAG_OWN_REALTY_Y", "NAME_EDUCATION_TYPE_école 04321"}


def test_plan_does_not_grow_with_the_vocabulary(spark, applicants):
    sizes = []
    for kept in (10, N_VALUES):
        entries = encode.vocabulary_entries(encode.category_vocabulary(applicants.where(f"{config.KEY} < {kept}")))
        inputs = encode.with_input_vector(applicants, entries)
        reasons = explain.top_reasons(F.array(F.lit(0.5)), encode.feature_names(entries))
        sizes.append(_plan_size(inputs.select("FEATURES", reasons)._jdf.queryExecution().analyzed()))
    assert sizes[0] == sizes[1]


def test_constant_arrays_keep_odd_names(spark):
    names = ['a"b', "c\\d", "é\n", "", "x,y", " "]
    assert spark.range(1).select(columns.text_array(names)).first()[0] == names
