"""Nearest neighbours by cosine, searched in a projection to a few dimensions.

The squared projected distance of two vectors, divided by their squared
distance, follows a chi-square distribution with as many degrees of freedom as
the projection has dimensions. Candidates are therefore verified in the order of
projected distance, until the next one is so far off that the chance of its
being nearer than the k-th best found is small.

A kd-tree over the projection deals the vectors into cells. A query first
searches its own cell, then each cell that the same test doesn't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.session import landed
from rigwatch.llm.vectors import matrix, unit, usable

DIMENSIONS = 8
LEAF = 64
#: The kd-tree's splits are fitted on at most this many vectors; every vector is indexed.
SAMPLE = 20_000
MOST_CELLS = 1_024


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    certainty: float = 0.98,
    per_cell: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """Find each query's ``k`` nearest of all ``vectors`` except those with its own ID.

    ``queries`` has the same two columns. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score`` (the cosine), ties in favour of the smaller ID; fewer than
    ``k`` rows where there are fewer candidates. A true neighbour is missed with
    a chance of at most about 1 - ``certainty``.

    Null and zero vectors, and those with null or non-finite components, take no
    part. All others must have one length. Of rows that repeat an ID with the
    same vector one is returned. ``per_cell`` bounds the vectors, and the queries, that a task holds.
    """
    ids = (F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    base = usable(vectors.select(*ids), "vector").where("id is not null")
    asked = usable(queries.select(*ids), "vector").where("id is not null")
    kind = base.schema["id"].dataType.simpleString()
    # However many vectors are equal, only the k + 1 smallest of their IDs can be an answer (one may be the query's own).
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    base = base.distinct().withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")
    base = landed(base, "vectors")
    sample = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    points = unit(matrix(sample["vector"]))
    planes = np.random.default_rng(seed).normal(size=(points.shape[1], DIMENSIONS))
    count, n_asked = base.count(), asked.count()
    cells = min(MOST_CELLS, 1 << max(0, (count // per_cell).bit_length()), 1 << (max(1, len(points) // LEAF).bit_length() - 1))
    tree = Cells.fitted(points @ planes, cells)
    parts, blocks = -(-2 * count // (cells * per_cell)), max(1, -(-n_asked // per_cell))
    limit = chi_square_quantile(certainty)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell = tree.of(unit(matrix(batch.column("vector"))) @ planes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], names=["id", "vector", "cell"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every further cell that may hold a nearer vector than the k-th found."""
        for batch in batches:
            if len(batch):
                spots = unit(matrix(batch.column("vector"))) @ planes
                reach = np.asarray(batch.column("reach"), np.float64)
                query, cell = np.nonzero(tree.distances(spots) <= limit * reach[:, None] + 1e-9)
                away = cell != np.asarray(batch.column("cell"))[query]
                took = pa.array(query[away])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(took), batch.column("vector").take(took), pa.array(cell[away], pa.int32())],
                    names=["id", "vector", "cell"],
                )

    shape = f"id {kind}, vector {base.schema['vector'].dataType.simpleString()}, cell int"
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stored = base.mapInArrow(located, shape).withColumn("part", part).withColumn("block", every_block)
    search = _search(k, planes, limit)

    def searched(placed: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        placed = placed.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        keys = ["cell", "part", "block"]
        both = placed.groupBy(*keys).cogroup(stored.groupBy(*keys))
        return both.applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    home = landed(asked.mapInArrow(located, shape), "queries")
    near = landed(searched(home), "near")
    kth = near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    # Squared distance of unit vectors; a query with fewer than k candidates so far reaches everywhere.
    reach = kth.select(F.col("query_id").alias("id"), (2 - 2 * F.col("score")).alias("reach"))
    wide = home.join(reach, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(4.0 * limit * 1e3)))
    far = searched(wide.mapInArrow(others, shape))
    ranked = near.union(far).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(part: float, freedom: int = DIMENSIONS) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with chance ``part``."""
    low, high = 0.0, 1e3
    for _ in range(80):
        x, term, total = (low + high) / 4, 1.0, 1.0
        for i in range(1, freedom // 2):
            term *= x / i
            total += term
        low, high = (2 * x, high) if 1 - exp(-x) * total < part else (low, 2 * x)
    return high


class Cells:
    """The boxes of a balanced kd-tree: every leaf's bounds, and the splits that lead to it."""

    def __init__(self, splits: list[tuple[int, float]], low: np.ndarray, high: np.ndarray):
        self.splits, self.low, self.high = splits, low, high

    @classmethod
    def fitted(cls, points: np.ndarray, cells: int) -> Cells:
        """Split at medians along the widest side until there are ``cells`` leaves, a power of 2."""
        wide = np.full(points.shape[1], np.inf)
        level, splits = [(points, -wide, wide)], []
        while len(level) < cells:
            below = []
            for own, low, high in level:
                axis = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
                cut = float(np.median(own[:, axis])) if len(own) else 0.0
                splits.append((axis, cut))
                upper, lower = low.copy(), high.copy()
                upper[axis], lower[axis] = max(low[axis], cut), min(high[axis], cut)
                left = own[:, axis] < cut
                below += [(own[left], low, lower), (own[~left], upper, high)]
            level = below
        return cls(splits, np.stack([x[1] for x in level]), np.stack([x[2] for x in level]))

    def of(self, points: np.ndarray) -> np.ndarray:
        """Each point's leaf."""
        axes, cuts = np.array([s[0] for s in self.splits], int), np.array([s[1] for s in self.splits])
        node = np.zeros(len(points), np.int64)
        while len(node) and node[0] < len(self.splits):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] >= cuts[node])
        return node - len(self.splits)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances from each point to each leaf's box."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            x = points[:, axis, None]
            out += np.maximum(0, np.maximum(self.low[:, axis] - x, x - self.high[:, axis])) ** 2
        return out


def _search(k: int, planes: np.ndarray, limit: float):
    def search(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and stored.num_rows:
            vectors, asked = unit(matrix(stored["vector"])), unit(matrix(queries["vector"]))
            order, starts, low, high = _leaves(vectors @ planes)
            vectors, ids = vectors[order], np.asarray(stored["id"])[order]
            boxes = Cells([], low, high)
            for one, name in zip(asked, np.asarray(queries["id"])):
                at, scores = _nearest(one, vectors, ids != name, boxes.distances((one @ planes)[None])[0], starts, k, limit)
                best = sorted(zip(scores.tolist(), ids[at].tolist()), key=lambda found: (-found[0], found[1]))[:k]
                found += [(name, one_id, score) for score, one_id in best]
        kind = queries.schema.field("id").type
        columns = zip(*found) if found else ([], [], [])
        kinds = (kind, kind, pa.float64())
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    return search


def _leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A kd-tree's leaves of at most LEAF points: the points' order, each leaf's start, and the bounds of its points."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        own = waiting.pop()
        if len(own) <= LEAF:
            done.append(own)
            continue
        axis = np.ptp(points[own], axis=0).argmax()
        half = len(own) // 2
        own = own[np.argpartition(points[own, axis], half)]
        waiting += [own[:half], own[half:]]
    starts = np.cumsum([0] + [len(x) for x in done])
    return (
        np.concatenate(done), starts,
        np.stack([points[x].min(axis=0) for x in done]), np.stack([points[x].max(axis=0) for x in done]),
    )


def _nearest(one, vectors, allowed, gaps, starts, k, limit) -> tuple[np.ndarray, np.ndarray]:
    """Verify leaf after leaf, nearest first, until the test holds for all that are left."""
    nearness = np.full(len(vectors), -np.inf)
    order = np.argsort(gaps)
    at, step, kth = 0, 4, -np.inf
    while at < len(order) and (kth == -np.inf or gaps[order[at]] <= limit * (2 - 2 * kth) + 1e-9):
        own = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in order[at : at + step]])
        own = own[allowed[own]]
        nearness[own] = vectors[own] @ one
        if len(vectors) >= k:
            kth = np.partition(nearness, -k)[-k]
        at, step = at + step, step * 2
    # Equal vectors must score equally, so the best are scored again row by row.
    best = np.flatnonzero(nearness >= max(kth - 1e-12, -2))
    return best, (vectors[best] * one).sum(axis=1)
