"""Near-duplicate documents by fast similarity sketching.

A document's set of word shingles is thrown into the bins of its sketch in
rounds: in each early round a shingle picks a bin by hash, and in the late
rounds every shingle goes to one given bin, so each bin is filled by the end.
The smallest hash of the first round that reached a bin is its coordinate. Two
sketches agree in a coordinate with the probability of their sets' Jaccard
similarity, and a long text needs about one pass over its shingles.

Coordinates are joined into bands, documents that share a band are candidates,
and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from rigwatch.llm.graph import components
from rigwatch.session import landed

BINS = 128
#: Shingles that one pass of the sketch or one task's group of sets holds at a time.
PASS = 500_000
GROUP = 2_000_000
_EMPTY = np.uint64(2**64 - 1)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    bins: int = BINS,
    group: int = GROUP,
) -> DataFrame:
    """Group the documents whose shingle sets are alike, directly or over others.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    shingle is ``words`` words in a row, or the whole text if it has fewer. Two
    documents are linked if their sets share at least ``percent`` % of their
    union. Returns one row per row of ``docs``: the ID, ``n_shingles``,
    ``component_id`` (the smallest ID reachable over links, the own one
    included), ``kept`` (whether that is the own ID) and ``text_hash``.

    A null text counts as empty; a text without words has no shingles and is
    linked with nothing. Equal texts are one node of the link graph, whatever
    their number. Rows that repeat an ID are judged by their own texts. A text
    found only in rows without an ID is linked with nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows, per_row = band_rows(percent, bins)
    sketches = landed(
        texts.mapInArrow(
            _sketcher(words, bins, rows, per_row),
            f"id {id_type}, text_hash bigint, n_shingles bigint, print binary, bands array<bigint>",
        ),
        "sketches",
    )
    classes = landed(
        sketches.where("n_shingles > 0")
        .groupBy("print")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        "classes",
    )
    members = _shared_bands(classes, group)
    wanted = members.select("id").distinct()
    sets = landed(
        texts.join(landed(wanted, "wanted"), "id", "left_semi").mapInArrow(
            _shingler(words), "print binary, shingles binary"
        ),
        "sets",
    )
    links = landed(_confirmed(members.withColumns({"part": _own_part(), "side": F.lit(0)}), sets, percent), "confirmed")
    if members.where("parts > 1").limit(1).count():
        links = links.union(_across_parts(members, links, sets, percent, group))
    found = landed(components(links), "components").withColumnRenamed("node", "print")
    named = found.join(classes.select("print", "id"), "print")
    named = named.join(
        named.groupBy("component").agg(F.min("id").alias("component_id")), "component"
    ).select("print", F.col("component_id").alias("linked_id"))
    own = classes.select("print", F.col("id").alias("class_id")).join(named, "print", "left")
    own = own.select("print", F.coalesce("linked_id", "class_id").alias("component_id"))
    out = sketches.drop("bands").join(own, "print", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        "text_hash",
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps: one of each group.

    Of rows that repeat both ID and text one stays.
    """
    near = landed(near_duplicates(docs, id_col, text_col, **options), "near-duplicates")
    near = near.select(F.col(id_col).alias("_of"), F.col("text_hash").alias("_hash"), "kept")
    mark = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))

    def having(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return rows.join(ids, rows[id_col].eqNullSafe(ids["_of"]) & (mark == ids["_hash"]), how)

    rest = having(docs, landed(near.where("not kept").select("_of", "_hash").distinct(), "dropped"), "left_anti")
    repeated = near.where("kept and _of is not null").groupBy("_of", "_hash").count().where("count > 1")
    repeated = landed(repeated.select("_of", "_hash"), "repeated")
    return having(rest, repeated, "left_anti").union(
        having(rest, repeated, "left_semi").dropDuplicates([id_col, text_col])
    )


def band_rows(percent: int, bins: int, miss: float = 1e-4) -> tuple[int, int]:
    """Number of bands and coordinates per band: the longest bands that miss a pair at the threshold with at most ``miss``."""
    for per_row in range(bins, 1, -1):
        if (1 - (percent / 100) ** per_row) ** (bins // per_row) <= miss:
            return bins // per_row, per_row
    return bins, 1


def _shared_bands(classes: DataFrame, group: int) -> DataFrame:
    """Classes by band key, for keys that several classes share.

    Of keys with the same classes one is enough. ``parts`` is how many groups of
    bounded size a key's classes are dealt over, ``lead`` its smallest class.
    """
    keyed = classes.select("print", "id", "n", F.explode("bands").alias("key"))
    mark = F.xxhash64("print")
    keys = (
        keyed.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.sum("n").alias("total"),
            F.min("print").alias("lead"),
            F.bit_xor(mark).alias("mark"),
            F.sum(F.shiftrightunsigned(mark, 24)).alias("sum"),
        )
        .where("size > 1")
        .groupBy("size", "total", "lead", "mark", "sum")
        .agg(F.min("key").alias("key"))
        .select("key", "lead", F.ceil(F.col("total") / group).cast("int").alias("parts"))
    )
    return landed(keyed.join(keys, "key"), "members")


def _own_part():
    """A key's lead goes to each part, every other class to one."""
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    one = F.array(F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    return F.explode(F.when(F.col("print") == F.col("lead"), everywhere).otherwise(one))


def _across_parts(members: DataFrame, links: DataFrame, sets: DataFrame, percent: int, group: int) -> DataFrame:
    """The links between parts of one key.

    Classes of the key's largest component need no comparison with each other.
    The rest, usually few, are dealt over parts of their own. Each of these meets
    every part in a task of its own, so a task holds two parts at most.
    """
    found = landed(components(links), "components")
    own = found.select(F.col("node").alias("print"), F.col("component").alias("own"))
    wide = landed(members.where("parts > 1").select("key", "print", "n").join(own, "print", "left"), "wide")
    totals = wide.groupBy("key", "own").agg(F.sum("n").alias("n"))
    totals = totals.groupBy("key").agg(
        F.sum("n").alias("total"), F.max(F.when(F.col("own").isNotNull(), F.struct("n", "own"))).alias("main")
    )
    joined = F.coalesce("main.n", F.lit(0))
    keys = totals.select(
        "key",
        F.col("main.own").alias("main"),
        F.ceil((F.col("total") - joined) / group).cast("int").alias("apart"),
        F.ceil(joined / group).cast("int").alias("joined"),
    )
    wide = wide.join(keys.where("apart > 0"), "key")

    def one_of(parts: str):
        return F.pmod(F.xxhash64("print"), F.greatest(F.col(parts), F.lit(1))).cast("int")

    inside = F.coalesce(F.col("own") == F.col("main"), F.lit(False))
    parts = F.col("apart") + F.col("joined")
    wide = wide.withColumn("side", F.when(inside, F.col("apart") + one_of("joined")).otherwise(one_of("apart")))
    wide = wide.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("apart")).otherwise(parts) - 1)))
    # Side i meets side j in part (min, max), so each pair of sides has one part.
    pair = F.least("side", "other").cast("long") * parts + F.greatest("side", "other")
    return landed(_confirmed(wide.withColumn("part", pair), sets, percent), "confirmed")


def _confirmed(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is alike in each key and part, checked on full sets.

    In a part with two sides, only sets of different sides are compared.
    """

    def link(table: pa.Table) -> pa.Table:
        prints = table["print"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        a, b = spanning_links(sets, percent, np.asarray(table["side"]))
        kind = pa.binary()
        return pa.table({"a": pa.array([prints[i] for i in a], kind), "b": pa.array([prints[i] for i in b], kind)})

    dealt = members.select("key", "part", "side", "print").join(sets, "print")
    return dealt.groupBy("key", "part").applyInArrow(link, "a binary, b binary")


def spanning_links(sets: list[np.ndarray], percent: int, side: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of positions that connect all sets which pairwise links would connect.

    One set at a time is compared with all others. Once all sets still to be
    taken lie in one component, no comparison can connect anything more; a group
    of close copies is thus done after one or two. If the sets have two sides,
    only pairs across them count, and none is left once one side is taken.
    """
    crossing = side.min() != side.max()
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    items, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(items), np.int64)
    component, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    a, b = [], []
    while True:
        largest = np.bincount(component[waiting]).argmax()
        rest = np.flatnonzero(waiting & (component != largest))
        if not len(rest) or crossing and np.ptp(side[waiting]) == 0:
            return a, b
        one = rest[side[rest].argmin()]
        own = ids[starts[one] : starts[one] + sizes[one]]
        marked[own] = 1
        common = np.add.reduceat(marked[ids], starts)
        marked[own] = 0
        alike = 100 * common >= percent * (sizes + sizes[one] - common)
        alike = np.flatnonzero(alike & (side != side[one]) if crossing else alike)
        joined, first = np.unique(component[alike], return_index=True)
        for c, i in zip(joined, alike[first]):
            if c != component[one]:
                a.append(int(one))
                b.append(int(i))
        component[np.isin(component, joined)] = component[one]
        waiting[one] = False


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a well-known splittable generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's shingles."""
    found = text.lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = _mixed(out + hashes[i : i + n])
    return np.unique(out)


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set; all sets must have members."""
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full(len(sets) * bins, _EMPTY)
    for turn in range(2 * bins):
        hashes = _mixed(items ^ _mixed(np.full(1, turn + 1, np.uint64)))
        at = (hashes % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        cell = owner * bins + at
        free = out[cell] == _EMPTY
        np.minimum.at(out, cell[free], hashes[free])
        short = (out.reshape(-1, bins) == _EMPTY).any(axis=1)
        if not short.any():
            break
        left = short[owner]
        items, owner = items[left], owner[left]
    return out.reshape(-1, bins)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per sketch and band."""
    cut = sketches[:, : bands * rows].reshape(len(sketches), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), cut.shape[:2])
    for i in range(rows):
        keys = _mixed(keys + cut[:, :, i])
    return keys.view(np.int64)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for text in batch.column("text").cast(pa.binary()):
        yield shingle_set(text.as_py(), words)


def _sketcher(words: int, bins: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, total = 0, [], 0
            for at, found in enumerate(_sets(batch, words), 1):
                held.append(found)
                total += len(found)
                if total >= PASS or at == len(batch):
                    yield described(batch.slice(start, len(held)), held)
                    start, held, total = at, [], 0

    def described(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        keys = band_keys(sketch(full, bins), bands, rows) if full else np.zeros((0, bands), np.int64)
        ends = np.cumsum([0] + [bands * bool(len(s)) for s in sets]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
            ],
            names=["id", "text_hash", "n_shingles", "print", "bands"],
        )

    return run


def _shingler(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in _sets(batch, words)]
            prints = [xxh3_128_digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints, pa.binary()), pa.array(sets, pa.binary())], names=["print", "shingles"]
            )

    return run
