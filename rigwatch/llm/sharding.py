"""Constant-time placement of rows on shards by a lookup table.

Each shard ranks all slots of a table of prime size by its own permutation, and
the shards take turns claiming their best free slot. All shards thus own nearly
the same number of slots, and when one comes or goes, few others move.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; the table's size is fixed, whatever the data's.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be named once each, at least one and at most one per slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, isqrt(slots) + 1)):
        raise ValueError("slots must be a prime, so that every shard's walk reaches all of them")
    walks = []
    for name in shards:
        seed = blake2b(name.encode(), digest_size=16).digest()
        first, stride = int.from_bytes(seed[:8], "big") % slots, int.from_bytes(seed[8:], "big") % (slots - 1) + 1
        walks.append([first, stride])
    owners, left = [-1] * slots, slots
    while True:
        for shard, walk in enumerate(walks):
            while owners[walk[0]] >= 0:
                walk[0] = (walk[0] + walk[1]) % slots
            owners[walk[0]] = shard
            left -= 1
            if not left:
                return owners


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row, replacing columns of those names.

    Equal keys share a shard; rows with a null key go to one shard, too. The
    broadcast table has ``slots`` rows whatever the size of ``docs``, and no row
    of ``docs`` is shuffled.
    """
    rows = [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards, slots))]
    table = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    placed = docs.drop("slot", "shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table), "slot").select(*(c for c in docs.columns if c not in ("slot", "shard")), "slot", "shard")
