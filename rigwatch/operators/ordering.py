"""Positions 1..n, over all rows or per key, without moving a whole table or key into one task.

``row_number().over(Window.orderBy(...))`` puts its whole partition in a single
task. ``numbered`` instead range-partitions the rows on the sort key, writes
them once together with their place in the range, and adds the number of rows
in earlier ranges. Range bounds come from a sample, so they must be drawn only
once: counts and places are both read from the written rows.

``top_k`` is for a short head of a large input: Spark plans ``orderBy().limit``
as TakeOrderedAndProject (a top-k per partition, then a merge), and the window
that numbers the k survivors sees only k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.session import landed


def numbered(df: DataFrame, order: list[Column], name: str = "position", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, per value of ``keys`` if given.

    Ranges follow ``keys`` and then ``order``, so a key with very many rows, even
    at one moment, is spread over several tasks. Rows that tie are numbered in any order.
    """
    by = [*(F.col(k) for k in keys), *order]
    # With a number given, small ranges stay apart.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *by).sortWithinPartitions(*by)
    rows = landed(
        ranged.withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), name
    )
    runs = rows.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and range it reaches into.
    shifts = runs.select(
        *(F.col(k).alias(f"_key_{k}") for k in keys),
        F.col("_range").alias("_of"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    out = rows.join(shifts, same).withColumn(name, (F.col("_place") + F.col("_shift")).cast("long"))
    return out.select(*(c for c in df.columns if c != name), name)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``name`` = 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
