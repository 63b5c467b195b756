"""Embedding groups against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from loanrisk.llm import multi_index
from loanrisk.llm.multi_index import Grid, embedding_groups, near_duplicate_vectors


def plain_groups(vectors: dict[int, list | None], least=0.9):
    good = {i: np.array(v, float) for i, v in vectors.items()
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    width = max(map(len, good.values()), default=0)
    rows = np.array([np.pad(good[i], (0, width - len(good[i]))) for i in ids]).reshape(-1, max(width, 1))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= least
    group = np.arange(len(ids))
    while True:
        new = np.where(near, group, len(ids)).min(1, initial=len(ids))
        if (new == group).all():
            break
        group = new
    out = {i: (0, i, True) for i in vectors}
    return out | {i: (int(near[k].sum()) - 1, ids[group[k]], k == group[k]) for k, i in enumerate(ids)}


def test_walk_visits_cells_in_order():
    rng = np.random.default_rng(0)
    grid, rows = Grid((rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))), rng.normal(size=(20, 5))
    for row, left, right, found in zip(rows, *grid.distances(rows), grid.visits(rows, 35)):
        sums = (left[:, None] + right).reshape(-1)
        assert sorted(found) == list(range(35)) and (np.diff(sums[found]) >= -1e-12).all()
        assert found[0] == grid.cells(row[None])[0]


@pytest.mark.parametrize("part", [2048, 16])
def test_groups_of_odd_vectors(spark, monkeypatch, part):
    monkeypatch.setattr(multi_index, "PART_ROWS", part)
    monkeypatch.setattr(multi_index, "TASK_NUMBERS", part * 32)
    rng = np.random.default_rng(part)
    rows = []
    for size in [1] * 200 + [2] * 30 + [12, 60]:
        center = rng.normal(size=8)
        rows += [(center + rng.normal(size=8) * 0.15).astype("f4").tolist() for _ in range(size)]
    rows += [rows[-1]] * 50 + [[x * 2 for x in rows[0]]]
    rows += [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, rows[5][:3]]
    vectors = {i * 2 + 1: v for i, v in enumerate(rows)}
    table = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<float>, n_links long")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(table).collect()}
    expected = plain_groups(vectors)
    assert found.keys() == expected.keys()
    links = sum(n for n, _, _ in expected.values())
    assert 0.99 * links <= sum(n for n, _, _ in found.values()) <= links
    assert sum(found[i] == expected[i] for i in found) >= 0.98 * len(found)


def test_rare_pairs_at_the_least_cosine(spark, monkeypatch):
    # So few sample vectors that hardly any has a near-duplicate to measure with.
    monkeypatch.setattr(multi_index, "QUERY_ROWS", 20)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(12000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    across = rows[1000:1300] - (rows[1000:1300] * rows[:300]).sum(1, keepdims=True) * rows[:300]
    near = 0.905 * rows[:300] + (1 - 0.905**2) ** 0.5 * across / np.linalg.norm(across, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate((rows, near)))],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in embedding_groups(table).where("n_links > 0").collect()}
    assert sum(found.get(12000 + i) == i for i in range(300)) >= 297


def test_embedding_table(spark):
    folder = data_dir("sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark, folder).collect()}
    assert found == plain_groups(vectors)


def test_no_usable_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in embedding_groups(none).collect()] == [(1, 0, 1, True)]
    assert embedding_groups(none.limit(0)).collect() == []
