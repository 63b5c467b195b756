"""Near-duplicate embeddings with an inverted multi-index.

Vectors are scaled to length 1 and cut into halves. Each half has a codebook of
its own, and the pairs of codewords form a grid of cells. A vector lives in one
cell and visits the cells nearest to it, in order of distance. How many it visits
is measured: the number is the smallest that finds ``TARGET_RECALL`` of the sample
vectors' near-duplicates in the whole table, and as many of the partners made for
them at the least cosine, which are the hardest to find. So it holds for tables
with few near-duplicates too. Vectors that meet in a cell are then compared in full.

A vector is sent once to each row of the grid it visits, with its cells there.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.components import connected_components
from loanrisk.llm.scratch import Scratch

MIN_COSINE = 0.9
TARGET_RECALL = 0.999
#: Different vectors in an average cell.
CELL_ROWS = 64
#: Vectors that codebooks are fitted on, and those of them that the number of visits is measured with.
SAMPLE_ROWS, QUERY_ROWS = 20_000, 500
#: Partners made for each of these.
PARTNERS = 8
LEAST_VISITS = 4
#: Vectors of a cell compared at once, on either side.
PART_ROWS = 2048
#: Numbers in the vectors that a task gets at once, on either side.
TASK_NUMBERS = 1 << 20


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1 in double precision from lists of numbers; short ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


@dataclass
class Grid:
    """Codebooks of the two halves."""

    books: tuple[np.ndarray, np.ndarray]

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each row's halves to the codewords."""
        at = rows.shape[1] // 2
        return [(half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
                for half, book in zip((rows[:, :at], rows[:, at:]), self.books)]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The cell each row lives in."""
        left, right = self.distances(rows)
        return left.argmin(1) * len(self.books[1]) + right.argmin(1)

    def visits(self, rows: np.ndarray, n: int) -> Iterator[list[int]]:
        """The ``n`` nearest cells of each row, nearest first, by walking both sorted lists of codewords at once."""
        wide = len(self.books[1])
        for left, right in zip(*self.distances(rows)):
            by_left, by_right = left.argsort(kind="stable").tolist(), right.argsort(kind="stable").tolist()
            a, b = left[by_left].tolist(), right[by_right].tolist()
            heap, found, reached = [(a[0] + b[0], 0, 0)], [], [-1] * len(a)
            while heap and len(found) < n:
                _, i, j = heapq.heappop(heap)
                found.append(by_left[i] * wide + by_right[j])
                reached[i] = j
                if i + 1 < len(a) and reached[i + 1] == j - 1:
                    heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
                if j + 1 < len(b) and (i == 0 or reached[i - 1] > j):
                    heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            yield found

    def ranks(self, rows: np.ndarray, which: np.ndarray, cells: np.ndarray) -> list[int]:
        """Visits after which row ``which[k]`` has reached ``cells[k]``, for every ``k``."""
        left, right = self.distances(rows)
        ordered, found = np.sort(right), []
        for row, cell in zip(which, cells):
            reach = left[row, cell // len(self.books[1])] + right[row, cell % len(self.books[1])]
            found.append(int(np.searchsorted(ordered[row], reach - left[row] + 1e-12, "right").sum()))
        return found


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Codewords by k-means."""
    rng = np.random.default_rng(seed)
    book = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (-2 * rows @ book.T + (book**2).sum(1)).argmin(1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, rows)
        held = np.bincount(nearest, minlength=len(book))
        book = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], book)
    return book


def made_partners(rows: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of rows and a vector at ``cosine`` to each, turned towards another row so that it keeps to their space."""
    places, partners = [np.zeros(0, np.int64)], [rows[:0]]
    for step in range(1, min(PARTNERS + 1, len(rows))):
        across = np.roll(rows, step, 0)
        across = across - (across * rows).sum(1, keepdims=True) * rows
        length = np.linalg.norm(across, axis=1)
        usable = np.flatnonzero(length > 1e-6)
        places.append(usable)
        partners.append(cosine * rows[usable] + (1 - cosine**2) ** 0.5 * across[usable] / length[usable, None])
    return np.concatenate(places), np.concatenate(partners)


def _visits_for(counts: dict[int, int], recall: float) -> int:
    """Visits that reach ``recall`` of the pairs, given how many pairs need each number."""
    found, total = 0, sum(counts.values())
    for visits in sorted(counts):
        found += counts[visits]
        if found >= recall * total:
            return visits
    return 0


def _needed_visits(vectors: DataFrame, grid: Grid, queries: np.ndarray, width: int, min_cosine: float,
                   recall: float) -> int:
    """Visits after which the queries have found ``recall`` of their near-duplicates in the table and of made ones."""
    shared = vectors.sparkSession.sparkContext.broadcast((grid, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, queries = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = unit_rows(batch.column(0).slice(at, 1024), width)
                cosines = rows @ queries.T
                i, j = np.nonzero((cosines >= min_cosine) & (cosines < 1 - 1e-12))
                ranks = grid.ranks(queries, j, grid.cells(rows[i])) if len(i) else []
                yield pa.RecordBatch.from_arrays([pa.array(ranks, pa.int64())], ["visits"])

    counts = {r.visits: r["count"] for r in vectors.select("embedding").mapInArrow(run, "visits long")
              .groupBy("visits").count().collect()}
    places, partners = made_partners(queries, min_cosine)
    # A pair meets as soon as one of the two visits the other.
    made = Counter(map(min, grid.ranks(queries, places, grid.cells(partners)),
                       grid.ranks(partners, np.arange(len(partners)), grid.cells(queries)[places])))
    return max(LEAST_VISITS, _visits_for(counts, recall), _visits_for(made, recall))


def _joined(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node each row and column of a matrix of links can reach in it."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(links, right, none).min(1, initial=none))
        new_right = np.minimum(right, np.where(links, new_left[:, None], none).min(0, initial=none))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare_cell(rows: np.ndarray, node: np.ndarray, n: np.ndarray, home: np.ndarray, visits: np.ndarray,
                  h: np.ndarray, v: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """``node, links, joined`` of the links between vectors ``h``, who live in a cell, and its visitors ``v``."""
    links = rows[v] @ rows[h].T >= min_cosine
    same = node[v][:, None] == node[h]
    links &= ~same
    h, v, links, same = (h[keep := links.any(0) | same.any(0)], v[rows_kept := links.any(1)],
                         links[rows_kept][:, keep], same[rows_kept][:, keep])
    # If the one at home visits the visitor's cell as well, the pair meets twice, and each time the visitor counts it.
    homes, place = np.unique(home[v], return_inverse=True)
    both = np.array([(visits[h] == cell).any(1) for cell in homes], bool).reshape(len(homes), len(h))[place]
    first, second = _joined(links | same, node[v], node[h])
    return [np.concatenate(x) for x in ((node[v], node[h]), (links @ n[h], n[v] @ (links & ~both)), (first, second))]


def _compare(table: pa.Table, width: int, min_cosine: float, part: int) -> pa.Table:
    """Links between a part of those who live in a row of the grid and a part of its visitors: ``node, links, joined``."""
    # Those at home come first, by cell.
    table = table.sort_by([("at_home", "descending"), ("home", "ascending")]).combine_chunks()
    node, n, home = (table.column(c).to_numpy() for c in ("node", "n", "home"))
    rows, cells = (table.column(c).combine_chunks() for c in ("embedding", "cells"))
    rows, residents = unit_rows(rows, width), int(np.count_nonzero(table.column("at_home").to_numpy()))
    visits = cells.slice(0, residents).flatten().to_numpy().reshape(residents, -1) if residents else None
    visitor = np.repeat(np.arange(residents, len(node)), cells.slice(residents).value_lengths().to_numpy())
    visited = cells.slice(residents).flatten().to_numpy()
    order = visited.argsort(kind="stable")
    visitor, visited = visitor[order], visited[order]
    out = [[np.zeros(0, np.int64)] * 3]
    for cell in np.unique(home[:residents]):
        (h, h_end), (v, v_end) = (np.searchsorted(x, [cell, cell + 1]) for x in (home[:residents], visited))
        out += [_compare_cell(rows, node, n, home, visits, np.arange(i, min(i + part, h_end)),
                              visitor[j:min(j + part, v_end)], min_cosine)
                for i in range(h, h_end, part) for j in range(v, v_end, part)]
    return pa.table({k: pa.array(np.concatenate(x).astype(np.int64)) for k, x in zip(("node", "links", "joined"), zip(*out))})


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors with a cosine of ``min_cosine`` or more;
    ``component_id`` is the smallest ``vec_id`` reachable over links. Vectors that
    are null, empty or zero, or hold a null or a number that isn't finite, have no
    links. Vectors of unequal length are compared as if filled up with zeros.
    Equal vectors are compared once and counted each. ``vec_id`` must be unique and
    not null; other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", usable.alias("usable"))
    keys = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    groups = rows.where("usable").select("vec_id", *keys).groupBy("h1", "h2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n"))
    groups = scratch.keep(groups, "groups")
    distinct = scratch.keep(rows.join(groups, F.col("vec_id") == F.col("node")).select("node", "n", "embedding"), "distinct")
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if not total:
        return alone

    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(total)) < SAMPLE_ROWS).select("embedding").toArrow()
    sample = unit_rows(sample.column(0).combine_chunks(), width) if len(sample) else np.eye(1, width)
    size, at = max(1, round((total / CELL_ROWS) ** 0.5)), width // 2
    grid = Grid((fit_codebook(sample[:, :at], size), fit_codebook(sample[:, at:], size)))
    n = _needed_visits(distinct, grid, sample[:QUERY_ROWS], width, min_cosine, recall)
    n = min(n, len(grid.books[0]) * len(grid.books[1]))
    shared, wide = spark.sparkContext.broadcast(grid), len(grid.books[1])

    def by_row(cells: list[int]) -> list[list[int]]:
        found: dict[int, list[int]] = {}
        for cell in cells:
            found.setdefault(cell // wide, []).append(cell)
        return list(found.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = list(shared.value.visits(unit_rows(batch.column(2), width), n)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([v[0] for v in visits], pa.int32()),
                 pa.array(map(by_row, visits), pa.list_(pa.list_(pa.int32())))],
                [*batch.schema.names, "home", "visits"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = scratch.keep(distinct.mapInArrow(
        place, f"node long, n long, embedding {kind}, home int, visits array<array<int>>"), "placed")
    part, task_rows = PART_ROWS, max(1, TASK_NUMBERS // width)

    def in_parts(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy("row").agg(F.ceil(F.count("*") / task_rows).alias(name))

    visitors = placed.withColumn("cells", F.explode("visits")).withColumn("row", F.floor(F.col("cells")[0] / wide))
    residents = placed.withColumn("cells", F.flatten("visits")).withColumn("row", F.floor(F.col("home") / wide))
    parts = in_parts(residents.select("row"), "resident_parts").join(in_parts(visitors.select("row"), "visitor_parts"), "row")

    def dealt(of: DataFrame, at_home: bool) -> DataFrame:
        own, other = ("resident_parts", "visitor_parts")[::1 if at_home else -1]
        mine = F.pmod(F.xxhash64("node"), F.col(own))
        return (of.join(parts, "row").withColumn("mine", mine)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("row", F.col("mine" if at_home else "other").alias("resident_part"),
                        F.col("other" if at_home else "mine").alias("visitor_part"), F.lit(at_home).alias("at_home"),
                        "node", "n", "embedding", "home", "cells"))

    found = scratch.keep(
        dealt(residents, True).union(dealt(visitors, False)).groupBy("row", "resident_part", "visitor_part")
        .applyInArrow(lambda t: _compare(t, width, min_cosine, part), "node long, links long, joined long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")), scratch)
    groups = groups.join(counts, "node", "left").join(joined, "node", "left").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where("usable").select("vec_id", *keys).join(groups, ["h1", "h2"])
    linked = linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.union(alone.join(rows.where("not usable").select("vec_id"), "vec_id", "left_semi"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicates in the whole ``embeddings`` table."""
    return embedding_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
