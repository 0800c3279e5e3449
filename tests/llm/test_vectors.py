"""Vector search and near-duplicate vectors against exact comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rigwatch.llm.lattice import lattice_point, near_vectors
from rigwatch.llm.neighbours import chi_square_quantile, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows(seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(600, 16))
    near = base[:40].repeat(5, axis=0) + rng.normal(size=(200, 16)) * rng.uniform(0.02, 0.35, (200, 1))
    hot = base[:1] + rng.normal(size=(150, 16)) * 0.1
    data = np.concatenate([base, near, hot, base[:3].repeat(20, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3 == 0) if i < 600 else 1, "clash") for i, v in enumerate(data)]
    ids = len(rows)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows += [(ids + i, v, 1, "odd") for i, v in enumerate(odd)]
    return rows + [(ids + 9, data[0].tolist(), None, "no label"), rows[1]]


def _usable(rows):
    rows = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in rows], float)
    return rows, x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize("per_cell", [20_000, 90])
def test_nearest_finds_what_a_full_search_finds(spark, per_cell):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest(df, df.where("vec_id % 10 = 0"), per_cell=per_cell).collect()
    known, x = _usable(rows)
    ids = np.array([r[0] for r in known])
    hits = wanted = 0
    for query in {i for i in ids if i % 10 == 0}:
        mine = sorted([r for r in got if r.query_id == query], key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id)) and query not in [r.vec_id for r in mine]
        cosines = x @ x[np.flatnonzero(ids == query)[0]]
        assert all(abs(cosines[np.flatnonzero(ids == r.vec_id)[0]] - r.score) < 1e-12 for r in mine)
        best = dict(sorted(((i, c) for i, c in zip(ids, cosines) if i != query), key=lambda p: (-round(p[1], 12), p[0]))[:5])
        hits, wanted = hits + len(best.keys() & {r.vec_id for r in mine}), wanted + len(best)
    assert hits >= 0.97 * wanted


def test_nearest_takes_the_smallest_ids_of_many_equal_vectors(spark):
    rng = np.random.default_rng(4)
    hot = rng.normal(size=16).tolist()
    rows = [(i, hot if i % 2 else rng.normal(size=16).tolist(), 0, "") for i in rng.permutation(2000).tolist()]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest(df, df.where("vec_id in (3, 25, 1999)")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {3: [1, 5, 7, 9, 11], 25: [1, 3, 5, 7, 9], 1999: [1, 3, 5, 7, 9]}


def test_nearest_with_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [1.0, 1.0], 0, "")], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(two, two).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert nearest(two.limit(0), two).collect() == []


def test_chi_square_quantile():
    assert chi_square_quantile(0.95) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_lattice_point_is_the_nearest_of_many():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 2
    found = lattice_point(x)
    for shift in (0.0, 0.5):
        offset = np.random.default_rng(1).integers(-1, 2, (300, 8))
        others = np.floor(x)[:, None] + offset[None] + shift
        others = np.where(((others - shift).sum(axis=2) % 2 == 0)[..., None], others, np.inf)
        assert (((x - found) ** 2).sum(axis=1) <= ((x[:, None] - others) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()


@pytest.mark.parametrize("block", [4_000, 50])
def test_near_vectors_link_what_all_pairs_link(spark, block):
    rows = _rows(2)
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert len(got) == len(rows)
    known, x = _usable([r for r in rows if r[2] is not None])
    labels = np.array([r[2] for r in known])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    exact = {r[0]: int(n) for r, n in zip(known, linked.sum(axis=1))}
    links = {r.vec_id: r.n_links for r in got}
    assert all(links[i] <= exact.get(i, 0) for i in links)
    assert sum(links.values()) >= 0.99 * sum(exact.values())
    root = list(range(len(known)))
    for _ in known:
        new = [min([root[i], *(root[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(known))]
        if new == root:
            break
        root = new
    first = {}
    for i, r in enumerate(known):
        first[root[i]] = min(first.get(root[i], r[0]), r[0])
    component = {r[0]: first[root[i]] for i, r in enumerate(known)}
    wrong = [r for r in got if r.component_id != component.get(r.vec_id, r.vec_id)]
    assert len(wrong) <= 2 and all(r.kept == (r.component_id == r.vec_id) for r in got)


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(6)
    one, off = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (off * one).sum(axis=1, keepdims=True) * one
    other = 0.931 * one + (1 - 0.931**2) ** 0.5 * off / np.linalg.norm(off, axis=1, keepdims=True)
    rows = [(i, v.tolist(), i % 3000, "") for i, v in enumerate(np.concatenate([one, other]))]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links = 1").count()
    assert got >= 0.999 * len(rows)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
