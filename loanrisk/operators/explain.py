"""Per-feature Shapley contributions of the boosted trees, in log-odds.

Path-dependent TreeSHAP (Lundberg, Erion and Lee, "Consistent
Individualized Feature Attribution for Tree Ensembles", 2018) in per-leaf
form. For a leaf with value ``v`` (its share of the log-odds) and the
distinct features ``D`` split on along its path, each feature ``j`` has an
interval ``(lo, hi]`` a row must fall in to follow the path, and a weight
``z_j``: the product of child-to-parent cover ratios of the splits on
``j``. With ``o_j`` = 1 when the row's value is inside the interval, the
leaf adds to feature ``i``::

    v * (o_i - z_i) * sum over S in D \\ {i} of
        |S|! (|D|-|S|-1)! / |D|! * prod_{j in S} o_j * prod_{j not in S, j != i} z_j

and the base value is the sum over leaves of ``v * prod_j z_j``. Since
``|D|`` is at most the tree depth, each leaf has at most ``2^|D|`` patterns
of ``o``. Neighbouring leaves share most splits of their paths, so the leaves of
a small subtree are added up to one table: for every outcome of the splits
within the subtree and above it, what all its leaves add to each feature. The
tables are computed once on the driver from the model (whose size is bounded by
trees x leaves, not by data) and looked up per Arrow batch in a vectorised UDF.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import config
from loanrisk.functions.columns import text_array

ROW_CHUNK = 1024
SLOT_CHUNK = 64
#: Splits that leaves may have on and between their paths to share a table, which has a row for each outcome.
TABLE_SPLITS = 6


@dataclass
class LeafTable:
    """What the leaves of each subtree add to the features, by the outcomes of its splits."""

    n_features: int
    base_value: float
    # The different splits of all trees.
    split_feature: np.ndarray
    threshold: np.ndarray
    # By number of splits: the splits (subtrees, n) that decide the subtrees' outcomes.
    subtrees: list[np.ndarray]
    # By feature: the subtrees that add to it, where each one's entries begin, and the entries by outcome.
    slots: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def read_tree_nodes(spark: SparkSession, model_path: str) -> pd.DataFrame:
    """Nodes of a saved tree-ensemble model as a small pandas frame (trees x nodes rows)."""
    data = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    flat = data.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.try_element_at(F.col("nodeData.impurityStats"), F.lit(1)).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
    )
    return flat.toPandas()


def _shapley_weight(s: int, d: int) -> float:
    return math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)


def pattern_contributions(z: np.ndarray) -> np.ndarray:
    """Contribution factors (leaves, 2^k patterns, k features) of leaves with k path features, before v.

    ``z`` is (leaves, k). For pattern bits ``o`` and feature ``i`` the factor
    is ``(o_i - z_i) * sum_S w(|S|) prod_{j in S} o_j prod_{j not in S, j != i} z_j``.
    """
    n_leaves, k = z.shape
    patterns = ((np.arange(2 ** k)[:, None] >> np.arange(k)[None, :]) & 1).astype(float)
    out = np.zeros((n_leaves, 2 ** k, k))
    for i in range(k):
        others = [j for j in range(k) if j != i]
        total = np.zeros((n_leaves, 2 ** k))
        for size in range(len(others) + 1):
            w = _shapley_weight(size, k)
            for subset in itertools.combinations(others, size):
                rest = [j for j in others if j not in subset]
                o_part = patterns[:, list(subset)].prod(axis=1) if subset else np.ones(2 ** k)
                z_part = z[:, rest].prod(axis=1) if rest else np.ones(n_leaves)
                total += w * z_part[:, None] * o_part[None, :]
        out[:, :, i] = (patterns[None, :, i] - z[:, i][:, None]) * total
    return out


def _subtrees(by_id: dict[int, tuple], root: int) -> list[tuple[list[int], int]]:
    """Subtrees that cover all leaves, each with the split nodes above it and its root."""

    def splits_below(node: int) -> int:
        left, right = by_id[node].left, by_id[node].right
        return 1 + splits_below(int(left)) + splits_below(int(right)) if left >= 0 else 0

    found, stack = [], [([], root)]
    while stack:
        above, node = stack.pop()
        if by_id[node].left < 0 or len(above) + splits_below(node) <= TABLE_SPLITS:
            found.append((above, node))
        else:
            stack += [([*above, node], int(child)) for child in (by_id[node].left, by_id[node].right)]
    return found


def _leaf_paths(by_id: dict[int, tuple], root: int) -> dict[int, list[tuple[int, bool, float]]]:
    """By leaf, the split nodes on its path, whether it lies to their left, and the share of their cover that goes there."""
    found, stack = {}, [(root, [])]
    while stack:
        at, path = stack.pop()
        node = by_id[at]
        if node.left < 0:
            found[at] = path
            continue
        for child, is_left in ((int(node.left), True), (int(node.right), False)):
            ratio = float(by_id[child].cover) / float(node.cover) if node.cover else 0.0
            stack.append((child, [*path, (at, is_left, ratio)]))
    return found


def build_leaf_table(nodes: pd.DataFrame, tree_weights: Sequence[float], n_features: int) -> LeafTable:
    """Turn the saved nodes into tables of contributions by the outcomes of splits."""
    base, subtrees, leaves = 0.0, [], {}
    split_ids: dict[tuple[int, float], int] = {}
    for tree_id, tree in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        scale, root = 2.0 * float(tree_weights[int(tree_id)]), int(tree["id"].min())
        paths = _leaf_paths(by_id, root)
        for above, top in _subtrees(by_id, root):
            own = [leaf for leaf, path in paths.items() if leaf == top or top in [at for at, *_ in path]]
            bits = {at: i for i, at in enumerate(dict.fromkeys([*above, *(at for x in own for at, *_ in paths[x])]))}
            outcome = np.arange(2 ** len(bits))
            for leaf in own:
                followed: dict[int, np.ndarray] = {}
                share: dict[int, float] = {}
                for at, is_left, ratio in paths[leaf]:
                    f = int(by_id[at].feature)
                    followed[f] = followed.get(f, True) & ((outcome >> bits[at] & 1) == is_left)
                    share[f] = share.get(f, 1.0) * ratio
                value, features = scale * float(by_id[leaf].prediction), sorted(share)
                base += value * math.prod(share.values())
                pattern = sum((followed[f].astype(int) << i for i, f in enumerate(features)), np.zeros(len(outcome), int))
                leaves.setdefault(len(features), []).append((len(subtrees), features, [share[f] for f in features], value, pattern))
            subtrees.append([split_ids.setdefault((int(by_id[at].feature), float(by_id[at].threshold)), len(split_ids))
                             for at in bits])
    entries: dict[tuple[int, int], np.ndarray] = {}
    for k, items in leaves.items():
        added = pattern_contributions(np.array([z for _, _, z, _, _ in items], float).reshape(len(items), k))
        for (subtree, features, _, value, pattern), factors in zip(items, added):
            for i, f in enumerate(features):
                entries[f, subtree] = entries.get((f, subtree), 0.0) + value * factors[pattern, i]
    order = sorted(range(len(subtrees)), key=lambda i: len(subtrees[i]))
    place = {subtree: i for i, subtree in enumerate(order)}
    slots = {}
    for f, keys in itertools.groupby(sorted(entries), key=lambda key: key[0]):
        keys = list(keys)
        sizes = [len(entries[key]) for key in keys]
        slots[f] = (np.array([place[subtree] for _, subtree in keys]), np.cumsum([0, *sizes[:-1]]),
                    np.concatenate([entries[key] for key in keys]))
    splits = np.array(list(split_ids), float).reshape(-1, 2)
    by_size = [np.array([subtrees[i] for i in same], int).reshape(-1, n)
               for n, same in itertools.groupby(order, key=lambda i: len(subtrees[i]))
               for same in [list(same)]]
    return LeafTable(n_features, base, splits[:, 0].astype(int), splits[:, 1], by_size, slots)


def contributions(table: LeafTable, x: np.ndarray) -> np.ndarray:
    """Shapley contributions (rows x features) of a dense input block."""
    out = np.zeros((table.n_features, len(x)))
    left = (x.T[table.split_feature] <= table.threshold[:, None]).astype(np.int64)
    outcome = np.concatenate([sum((left[splits[:, i]] << i for i in range(splits.shape[1])),
                                  np.zeros((len(splits), len(x)), np.int64)) for splits in table.subtrees])
    for f, (subtree, start, entries) in table.slots.items():
        for at in range(0, len(subtree), SLOT_CHUNK):
            part = slice(at, at + SLOT_CHUNK)
            out[f] += entries[outcome[subtree[part]] + start[part, None]].sum(0)
    return out.T


def contributions_udf(table: LeafTable):
    """An Arrow UDF mapping the input array column to the contribution array.

    This module is shipped to the Python workers by value, so they need
    only NumPy, pandas and PyArrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def shap(arrays: pa.Array) -> pa.Array:
        rows = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), table.n_features)
        found = [contributions(table, rows[at:at + ROW_CHUNK]).ravel() for at in range(0, len(rows), ROW_CHUNK)]
        ends = np.arange(len(rows) + 1, dtype=np.int32) * table.n_features
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0)))

    return shap


def explain(df: DataFrame, table: LeafTable, features_col: str = "FEATURES", out_col: str = "CONTRIBUTIONS"
            ) -> DataFrame:
    """Add the contribution array for each row's input, a vector or an array."""
    inputs = F.col(features_col)
    if isinstance(df.schema[features_col].dataType, VectorUDT):
        inputs = vector_to_array(inputs)
    return df.withColumn(out_col, contributions_udf(table)(inputs))


def top_reasons(contrib: Column, names: Sequence[str], k: int = config.TOP_REASONS) -> Column:
    """The ``k`` largest absolute contributions as ``array<struct<feature, impact>>``.

    Ordered by descending absolute value, ties in input order; the signed
    impact is rounded half-even to 4 places after ordering.
    """
    name_arr = text_array(names)
    keyed = F.transform(contrib, lambda v, i: F.struct((-F.abs(v)).alias("k"), i.alias("i"), v.alias("impact")))
    top = F.slice(F.array_sort(keyed), 1, k)
    return F.transform(
        top, lambda s: F.struct(name_arr[s["i"]].alias("feature"), F.bround(s["impact"], 4).alias("impact"))
    )
