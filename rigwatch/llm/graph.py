"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import landed


def components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by the smallest node in it.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and links of a node with itself don't matter. Returns ``node`` and
    ``component``, one row per node with a link to another.

    Each pass points a node's larger neighbours at the smallest node around it,
    then does the same with its smaller ones, until nothing moves. The number of
    passes grows with the logarithm of a component's diameter. A node with very
    many links is an ordinary skewed join key; no neighbour list is gathered.
    """
    pairs = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    pairs = landed(pairs.where("low < high").distinct(), "links")
    state = _state(pairs)
    while True:
        around = pairs.select(F.col("low").alias("node"), F.col("high").alias("near")).union(
            pairs.select(F.col("high").alias("node"), F.col("low").alias("near"))
        )
        least = around.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("low"))
        pairs = (
            around.join(least, "node")
            .where("near > node")
            .select("low", F.col("near").alias("high"))
            .distinct()
        )
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        joined = pairs.join(least, "high")
        pairs = landed(
            least.select(F.col("least").alias("low"), "high")
            .union(joined.where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high")))
            .distinct(),
            "links",
        )
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(pairs: DataFrame) -> tuple:
    """A count and checksum that change whenever the set of pairs does."""
    mark = F.xxhash64("low", "high")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(mark), F.sum(mark % 1_000_003)).first())
