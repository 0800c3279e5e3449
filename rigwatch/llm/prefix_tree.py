"""The tree of all conversations' beginnings, to see what they share and what encoding it once would save.

Each turn gets an ID of fixed width, so a conversation is a byte string and a
shared beginning a shared prefix. The strings are sorted over all tasks and cut
into chunks of bounded size; each chunk grows an adaptive radix tree. Only nodes
on a chunk's rim can also lie in other chunks. Their counts are added up afterwards, all
other nodes are final at once. A beginning that most conversations share
is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.llm.mixing import word_count
from rigwatch.session import landed

#: Bytes of a turn's ID: 12 of a hash of role and text, then the text's number of words, big-endian.
WIDTH, WORDS = 16, 4
#: Bytes of keys, and 100 more for each key, that one tree holds; a longer key gets a tree of its own.
CHUNK = 2_000_000
#: On which side of a chunk a key lies that it only borders on.
BEFORE, AFTER = 1, 2
#: Conversation IDs are joined in runs of so many numbers before they are hashed.
RUN = 10_000

_NODES = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``.
    ``conversations`` may name further ``conv_id``, which have no turns. A null
    role or text is empty. Null turns come first; turns that share a number are
    ordered by a hash of role and text. Rows without ``conv_id`` belong to no
    conversation and are left out. Without conversations there are no nodes.

    Returns for each node ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens``
    (words at or below it that needn't be encoded again) and ``ends_sha256`` (of
    the comma-joined IDs of the conversations that end there). Conversations in
    which all turns agree are handled as one, whatever their number.
    """
    keys = landed(_distinct(_keys(turns, conversations)), "conversation-keys")
    grown = landed(_chunked(keys).groupBy("part", "chunk").applyInArrow(_grown, _NODES), "tree-chunks")
    rim = grown.where("node is not null").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth")),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    rim = landed(rim, "tree-rim")
    above = rim.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = grown.where("node is null").drop("node")
    nodes = rest.unionByName(rim.drop("node"), allowMissingColumns=True).join(above, "parent", "left")
    return nodes.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its ``key``: the IDs of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256)
    words = F.lpad(F.hex(word_count("text")), 2 * WORDS, "0")
    turn = F.struct("turn", F.concat(F.substring(said, 1, 2 * (WIDTH - WORDS)), words).alias("id"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    # collect_list leaves out the null turns of conversations without any.
    key = F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"]), "")
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(key).alias("key"))


def _distinct(keyed: DataFrame) -> DataFrame:
    """Each distinct key with its conversations: ``n``, the smallest ``conv_id``, and ``ends``, the hash of all."""
    run = F.floor(F.col("conv_id") / RUN).alias("run")
    runs = keyed.groupBy("key", run).agg(
        F.count("*").alias("n"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ends"),
    )
    # A hash takes its input in order, so the runs of a key pass through one task, a batch at a time.
    ordered = runs.repartition("key").sortWithinPartitions("key", "run")
    return ordered.select("key", "n", "conv_id", "ends").mapInArrow(_hashed, "key binary, n bigint, conv_id bigint, ends string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["key", "n", "conv_id", "ends"])

    done, last, total, least, state = [], None, 0, None, None
    for part in batches:
        for key, n, conv, ends in zip(*(column.to_pylist() for column in part.columns)):
            if key == last:
                state.update(b"," + ends.encode())
                total += n
                continue
            if last is not None:
                done.append((last, total, least, state.hexdigest()))
            last, total, least, state = key, n, conv, sha256(ends.encode())
        if done:
            yield batch(done)
            done = []
    if last is not None:
        yield batch([(last, total, least, state.hexdigest())])


def _chunked(keys: DataFrame) -> DataFrame:
    """The keys in order, cut into chunks; each also gets the keys next to it on both sides, with ``n`` 0."""
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(parts, "key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
    ranged = landed(ranged, "ordered-keys")
    size = F.sum(F.length("key") + 100).over(Window.partitionBy("part").orderBy("key"))
    chunks = ranged.withColumn("chunk", F.floor(size / CHUNK))
    rims = chunks.groupBy("part", "chunk").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("part", "chunk")  # one row per chunk
    beside = F.array(F.lag("last").over(order), F.lead("first").over(order))
    beside = rims.select("part", "chunk", beside.alias("beside")).select("part", "chunk", F.explode("beside").alias("key"))
    return chunks.unionByName(beside.where("key is not null").withColumn("n", F.lit(0)), allowMissingColumns=True)


class Node:
    """A node of an adaptive radix tree. ``edge`` holds all bytes from the node above to this one.

    Children are found by the first byte of their edge: up to 16 by search in
    ``heads``, up to 48 over ``heads`` as an index of 256 slots, and more in ``kids`` itself.
    """

    __slots__ = ("edge", "end", "heads", "kids", "sums")

    def __init__(self, edge: bytes, end: tuple | None = None):
        self.edge, self.end, self.heads, self.kids, self.sums = edge, end, bytearray(), [], None

    def find(self, byte: int) -> Node | None:
        if self.heads is None:
            return self.kids[byte]
        slot = self.heads[byte] - 1 if len(self.heads) == 256 else self.heads.find(byte)
        return self.kids[slot] if slot >= 0 else None

    def put(self, kid: Node) -> None:
        """Add a child, or replace the one whose edge starts with the same byte."""
        byte = kid.edge[0]
        if self.heads is None:
            self.kids[byte] = kid
            return
        wide = len(self.heads) == 256
        slot = self.heads[byte] - 1 if wide else self.heads.find(byte)
        if slot >= 0:
            self.kids[slot] = kid
        elif len(self.kids) == 48:
            full = [None] * 256
            for one in (*self.kids, kid):
                full[one.edge[0]] = one
            self.heads, self.kids = None, full
        else:
            self.kids.append(kid)
            if wide:
                self.heads[byte] = len(self.kids)
            elif len(self.kids) <= 16:
                self.heads.append(byte)
            else:
                self.heads = bytearray(256)
                for slot, one in enumerate(self.kids):
                    self.heads[one.edge[0]] = slot + 1

    def insert(self, key: bytes, end: tuple) -> None:
        """Store ``end`` at ``key``, below this node; an edge that the key leaves halfway is split there."""
        node, at = self, 0
        while at < len(key):
            kid = node.find(key[at])
            if kid is None:
                kid = Node(key[at:], end)
                node.put(kid)
            elif not key.startswith(kid.edge, at):
                rest = key[at : at + len(kid.edge)]
                same = next((i for i, (a, b) in enumerate(zip(kid.edge, rest)) if a != b), len(rest))
                fork = Node(kid.edge[:same])
                kid.edge = kid.edge[same:]
                fork.put(kid)
                node.put(fork)
                kid = fork
            node, at = kid, at + len(kid.edge)
        node.end = end


def _grown(chunk: pa.Table) -> pa.Table:
    """Grow a chunk's tree, and describe each node that ends a turn."""
    rows = list(zip(*(chunk[c].to_pylist() for c in ("key", "n", "conv_id", "ends"))))
    first = min(key for key, n, *_ in rows if n)
    root, names = Node(b""), {}
    for key, n, conv, ends in rows:
        side = 0 if n else BEFORE if key < first else AFTER
        if side:
            names[side] = _names(key)
        root.insert(key, (n, conv, ends, side))
    order, waiting = [], [(root, 0)]
    while waiting:
        node, depth = waiting.pop()
        order.append((node, depth))
        waiting += [(kid, depth + len(kid.edge)) for kid in node.kids if kid]

    found = []
    for node, depth in reversed(order):
        n, conv, ends, side = node.end or (0, None, None, 0)
        below = [kid.sums for kid in node.kids if kid]
        children, leaves, saved, orphans = 0, int(n > 0 and not below), 0, []
        for more, least, sides, *sums, open_ in below:
            n, side = n + more, side | sides
            conv = min((c for c in (conv, least) if c is not None), default=None)
            children, leaves, saved = children + sums[0], leaves + sums[1], saved + sums[2]
            orphans += open_
        top = depth - len(node.edge) if depth else -1
        for at in range(depth - depth % WIDTH, top, -WIDTH) if n else ():
            # What also lies in an earlier chunk was counted there.
            new = not side & BEFORE
            saved += (n - new) * int.from_bytes(node.edge[max(0, at - top - WORDS) : at - top], "big")
            name = names[BEFORE if side & BEFORE else AFTER][at // WIDTH] if side else None if at else _names(b"")[0]
            one = [name, None, at // WIDTH, conv, None, n, children, leaves, saved, ends if at == depth else None]
            for orphan in orphans:
                orphan[1 if name else 4] = name or conv
            found.append(one)
            children, orphans = int(new), [one]
        node.sums = (n, conv, side, children, leaves, saved, orphans)
    columns = zip(*found)
    kinds = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in _NODES.split(", ")])


def _names(key: bytes) -> list[bytes]:
    """A short name for each beginning of a key, the same in every chunk."""
    state = blake2b(digest_size=16)
    names = [state.digest()]
    for at in range(0, len(key), WIDTH):
        state.update(key[at : at + WIDTH])
        names.append(state.digest())
    return names
