"""TreeSHAP against brute-force Shapley values, additivity and top-reason ordering."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanrisk.operators import explain


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)).round(2)
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] + rng.normal(scale=0.5, size=400)) > 0).astype(float)
    rows = [(list(map(float, r)), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"),
                                                                             "label", "f")
    model = GBTClassifier(maxIter=6, maxDepth=3, seed=1).fit(df)
    path = str(tmp_path_factory.mktemp("gbt") / "model")
    model.save(path)
    nodes = explain.read_tree_nodes(spark, path)
    table = explain.build_leaf_table(nodes, model.treeWeights, 4)
    return model, table, nodes, x


def _tree_value(nodes, tree_id, weight, row, coalition):
    """Path-dependent expectation of one tree given the features in ``coalition``."""
    tree = nodes[nodes.treeID == tree_id]
    by_id = {int(r.id): r for r in tree.itertuples(index=False)}

    def walk(node_id):
        n = by_id[node_id]
        if int(n.left) < 0:
            return 2.0 * weight * n.prediction
        f = int(n.feature)
        if f in coalition:
            return walk(int(n.left) if row[f] <= n.threshold else int(n.right))
        left, right = by_id[int(n.left)], by_id[int(n.right)]
        return (left.cover * walk(int(n.left)) + right.cover * walk(int(n.right))) / n.cover

    return walk(int(tree["id"].min()))


def test_matches_brute_force_shapley(small_model):
    model, table, nodes, x = small_model
    d = 4
    for row in x[:8]:
        def value(coalition):
            return sum(_tree_value(nodes, t, w, row, coalition) for t, w in enumerate(model.treeWeights))

        brute = np.zeros(d)
        for i in range(d):
            others = [j for j in range(d) if j != i]
            for k in range(d):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                    brute[i] += w * (value(set(s) | {i}) - value(set(s)))
        fast = explain.contributions(table, row.reshape(1, -1))[0]
        assert np.allclose(fast, brute, atol=1e-12)


def test_trees_share_tables_between_leaves(small_model):
    model, table, _, _ = small_model
    looked_up = sum(len(subtree) for subtree, _, _ in table.slots.values())
    # A leaf of these trees has three splits above it; looked up one by one, eight leaves take up to 24 places.
    assert looked_up <= 12 * len(model.treeWeights)


def test_additivity_through_spark(spark, small_model):
    model, table, _, x = small_model
    df = spark.createDataFrame([(list(map(float, r)),) for r in x[:50]], "FEATURES array<double>")
    scored = model.setFeaturesCol("_v").transform(df.withColumn("_v", array_to_vector("FEATURES")))
    from pyspark.ml.functions import vector_to_array

    out = explain.explain(scored.withColumn("P", vector_to_array("probability")[1]), table).collect()
    for r in out:
        logit = math.log(r["P"] / (1 - r["P"]))
        assert table.base_value + sum(r["CONTRIBUTIONS"]) == pytest.approx(logit, abs=1e-6)


def test_top_reasons_order_and_rounding(spark):
    df = spark.createDataFrame([([0.2, -0.2, 0.5, 0.000049999],)], "c array<double>")
    out = df.select(explain.top_reasons(F.col("c"), ["a", "b", "c", "d"], 5).alias("r")).collect()[0]["r"]
    assert [(s["feature"], s["impact"]) for s in out] == [("c", 0.5), ("a", 0.2), ("b", -0.2), ("d", 0.0)]
