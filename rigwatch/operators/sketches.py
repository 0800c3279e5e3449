"""Distinct counts for any period from small stored summaries of each day.

A summary is a distinct-count sketch. Sketches of several days merge into that
of the whole period, in which a machine seen on many days counts once. A sketch takes
at most 16 kB, however many reports the day has; estimates are off by less than
1 % on average, and small counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions.dates import as_date_lit

#: The sketch has 2 to this power registers.
PRECISION = 14


def daily_sketches(reports: DataFrame) -> DataFrame:
    """Per work date, sketches of its machines and of its operators; null is a value like any other."""

    def sketch(c: str) -> Column:
        return F.hll_sketch_agg(F.concat(F.when(F.col(c).isNull(), "-").otherwise("+"), F.coalesce(c, F.lit(""))), PRECISION).alias(c)

    return reports.groupBy("work_date").agg(sketch("machine_id"), sketch("operator"))


def rolling_counts(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For each day from the first to the last work date, the distinct machines and operators of the ``days`` days up to it."""
    last = sketches.agg(F.max("work_date").alias("_last"))
    reach = F.sequence(F.lit(0), F.least(F.lit(days - 1), F.datediff("_last", "work_date")))
    due = sketches.crossJoin(last).withColumn("_day", F.explode(F.transform(reach, lambda i: F.date_add("work_date", i))))  # one row
    # A gap longer than ``days`` leaves days with nothing to merge.
    every = sketches.agg(F.explode(F.sequence(F.min("work_date"), F.max("work_date"))).alias("day"))
    found = _counted(due.groupBy(F.col("_day").alias("day")))
    return every.join(found, "day", "left").select("day", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("machines", "operators")))


def period_counts(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row with the distinct machines and operators from ``start`` to ``end``, both included."""
    inside = sketches.filter(F.col("work_date").between(as_date_lit(start), as_date_lit(end)))
    return _counted(inside.groupBy())


def _counted(groups) -> DataFrame:
    def estimate(c: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long")

    return groups.agg(estimate("machine_id").alias("machines"), estimate("operator").alias("operators"))
