"""Near-duplicate vectors, found in cells of the E8 lattice.

Random projections take a vector to eight dimensions, where the nearest point
of the E8 lattice names its cell. A vector is compared with those of its own
cell and of the lattice cells next nearest to it, in several tables, and
links are confirmed by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.graph import components
from rigwatch.session import landed
from rigwatch.llm.vectors import matrix, unit, usable

#: The 240 shortest vectors of E8, which lead from a lattice point to its neighbours.
STEPS = np.array(
    [
        [a if i == x else b if i == y else 0.0 for i in range(8)]
        for x, y in combinations(range(8), 2)
        for a, b in product((1.0, -1.0), repeat=2)
    ]
    + [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
)


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
    tables: int = 5,
    probes: int = 4,
    width: float = 2.0,
    block: int = 4_000,
    seed: int = 11,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: the ID, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest ID reachable over links)
    and ``kept`` (whether that is the own ID). Vectors that are null, zero or hold null or
    non-finite components, and those without a label, link with nothing.

    Equal vectors are compared once, whatever their number. With the defaults, a
    pair at cosine 0.93 is missed about once in 100,000 times, a closer one more
    rarely; a smaller ``width`` makes cells smaller, and then needs more
    ``tables`` or ``probes``. At most two blocks of ``block`` vectors of a cell meet in a task;
    counts and connecting links leave it, not pairs.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    name = F.concat(F.hex(F.xxhash64("label", "vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "label", "vector")))
    named = usable(rows, "vector").where("label is not null").select("id", "label", "vector", name.alias("print"))
    classes = named.groupBy("print").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")
    )
    keyed = classes.mapInArrow(
        _keyed(tables, probes, width, seed),
        f"print string, copies bigint, label {rows.schema['label'].dataType.simpleString()}, "
        f"vector {rows.schema['vector'].dataType.simpleString()}, cells array<bigint>",
    )
    keyed = landed(keyed, "cells")
    found = landed(_links(keyed, cosine, tables, probes, block), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("print")).agg(F.sum("n").alias("near"))
    groups = landed(components(found.where("b is not null").select("a", "b")), "components")
    own = landed(classes.select("print", "id", "copies"), "classes")
    groups = own.join(groups.withColumnRenamed("node", "print"), "print")
    smallest = groups.groupBy("component").agg(F.min("id").alias("linked_id"))
    groups = groups.join(smallest, "component").select("print", "linked_id")
    own = own.join(counts, "print", "left").join(groups, "print", "left")
    own = own.select(
        "print",
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("linked_id", "id").alias("component_id"),
    )
    valid = F.when(F.col("label").isNotNull(), name)
    out = rows.withColumn("print", valid).join(own, "print", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _links(keyed: DataFrame, cosine: float, tables: int, probes: int, block: int) -> DataFrame:
    """Per class the number of linked rows in other classes, and links that connect the classes."""
    spread = keyed.select("*", F.posexplode("cells").alias("at", "cell"))
    spread = spread.withColumn("home", F.col("at") % (probes + 1) == 0)
    sizes = spread.groupBy("label", "cell").agg(F.count("*").alias("size"), F.max("home").alias("homes"))
    sizes = sizes.where("size > 1 and homes").select("label", "cell", F.ceil(F.col("size") / block).cast("int").alias("parts"))
    met = spread.drop("at").join(sizes, ["label", "cell"])
    met = met.withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    # Part i meets part j in group (min, max), so each pair of parts has one group.
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    keys = ["label", "cell", "low", "high"]
    return met.select(*keys, "part", "home", "print", "copies", "vector", "cells").groupBy(*keys).applyInArrow(
        _compared(cosine, tables, probes), "a string, b string, n bigint"
    )


def lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8: of whole numbers with an even sum, or of those shifted by a half."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] < 0, -1.0, 1.0)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def cells(vectors: np.ndarray, tables: int, probes: int, width: float, seed: int) -> np.ndarray:
    """Per unit vector and table the key of its own cell, then of the next nearest ones."""
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        points = vectors @ (rng.normal(size=(vectors.shape[1], 8)) / width)
        mix = rng.integers(1, 2**62, 8) | 1
        home = lattice_point(points)
        nearest = np.argsort(-((points - home) @ STEPS.T), axis=1, kind="stable")[:, :probes]
        for point in [home, *(home + STEPS[nearest[:, i]] for i in range(probes))]:
            out.append((np.rint(2 * point).astype(np.int64) * mix).sum(axis=1) * 64 + table)
    return np.stack(out, axis=1)


def _keyed(tables: int, probes: int, width: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = cells(unit(matrix(batch.column("vector"))), tables, probes, width, seed)
            ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
            columns = [batch.column(c) for c in ("print", "copies", "label", "vector")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["print", "copies", "label", "vector", "cells"],
            )

    return run


def _compared(cosine: float, tables: int, probes: int):
    def run(group: pa.Table) -> pa.Table:
        vectors = unit(matrix(group["vector"]))
        keys = matrix_of_longs(group["cells"]).reshape(len(vectors), tables, probes + 1)
        home, part, copies = (np.asarray(group[c]) for c in ("home", "part", "copies"))
        here = group["cell"][0].as_py()
        crossing = group["low"][0] != group["high"][0]
        component, near = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        a, b = [], []
        for one in range(len(vectors) - 1):
            rest = np.arange(one + 1, len(vectors))
            rest = rest[(home[rest] | home[one]) & ((part[rest] != part[one]) | (not crossing))]
            rest = rest[vectors[rest] @ vectors[one] >= cosine]
            if not len(rest):
                continue
            rest = rest[first_meeting(keys[one], keys[rest]) == here]
            near[one] += copies[rest].sum()
            near[rest] += copies[one]
            joined, first = np.unique(component[rest], return_index=True)
            for c, i in zip(joined, rest[first]):
                if c != component[one]:
                    a.append(one)
                    b.append(int(i))
            component[np.isin(component, joined)] = component[one]
        names = group["print"].combine_chunks()
        counted = np.flatnonzero(near)
        left = pa.concat_arrays([names.take(pa.array(counted)), names.take(pa.array(a, pa.int64()))])
        right = pa.concat_arrays([pa.nulls(len(counted), names.type), names.take(pa.array(b, pa.int64()))])
        return pa.table({"a": left, "b": right, "n": pa.array([*near[counted].tolist(), *[0] * len(a)], pa.int64())})

    return run


def matrix_of_longs(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.asarray(c.flatten(), np.int64) for c in column.chunks])


def first_meeting(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The first cell that ``one`` shares with each of ``others``, the same from either side; a pair counts only there."""
    owner, open_ = np.zeros(len(others), np.int64), np.ones(len(others), bool)
    top = np.iinfo(np.int64).max
    for table in range(one.shape[0]):
        for probe in range(one.shape[1]):
            a = np.where(others[:, table, probe] == one[table, 0], one[table, 0], top)
            b = np.where(others[:, table, 0] == one[table, probe], others[:, table, 0], top)
            met = np.minimum(a, b)
            new = open_ & (met != top)
            owner[new], open_[new] = met[new], False
    return owner
