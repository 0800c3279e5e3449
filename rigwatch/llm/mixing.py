"""Mixing sources to target weights that may change during training.

Each source has a weight schedule over training time 0 to 1. The area below it
is the source's share of all words, and the part of the area before a moment is
the part of its words due by then. A document's place in its source, in words,
thus gives the moments at which it is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.session import landed

#: Slices of a source by document hash. Running sums are taken per slice, so no task sees a whole source.
SLICES = 1024
RESULT = ("size", "source_size", "target", "passes", "taken", "positions")


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(
    docs: DataFrame,
    schedule: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: int = 3,
) -> DataFrame:
    """Decide how often each document is taken, and when.

    ``schedule`` has ``source``, ``at`` and ``weight``: per source the corners of
    a line over training time, from 0 to 1. All sources together yield as many
    words as ``docs`` holds. No source yields more than ``most`` times its own
    words; what it can't yield goes to the others by weight.

    Returns every row and column of ``docs`` plus ``size`` (words),
    ``source_size``, ``target`` (words due from the source), ``passes`` (times
    the document is taken), ``taken`` (words that makes) and ``positions`` (a
    moment for each pass), which replace columns of those names. Documents are
    taken whole, so a source ends within half a document of its target. Their
    order within a source follows a hash of the ID and is the same in each run.

    A null source is a source of its own. A source without a schedule, or with
    weight 0 throughout, has target 0. Documents without words are never taken.
    """
    key = ["_mix_source", "_mix_none"]
    sized = docs.drop(*RESULT).withColumns(
        {
            "size": word_count(text_col),
            "_mix_source": F.coalesce(F.col(source_col), F.lit("")),
            "_mix_none": F.col(source_col).isNull(),
            "_mix_order": F.xxhash64(id_col),
        }
    )
    sized = sized.withColumn("_mix_slice", F.pmod("_mix_order", F.lit(SLICES)))
    slices = sized.groupBy(*key, "_mix_slice").agg(F.sum("size").alias("_mix_sum"))
    plan = targets(
        slices.groupBy(*key).agg(F.sum("_mix_sum").alias("source_size")),
        schedule.select(
            F.coalesce("source", F.lit("")).alias("_mix_source"), F.col("source").isNull().alias("_mix_none"), "at", "weight"
        ),
        key,
        most,
    )
    earlier = Window.partitionBy(*key).orderBy("_mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_mix_before", F.coalesce(F.sum("_mix_sum").over(earlier), F.lit(0)))
    slices = slices.drop("_mix_sum").join(plan, key)

    inside = Window.partitionBy(*key, "_mix_slice").orderBy("_mix_order", id_col, "size")
    until = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("_mix_until", until).join(slices, [*key, "_mix_slice"])
    start = F.col("_mix_before") + F.col("_mix_until") - F.col("size")
    whole = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - whole * F.col("source_size")
    passes = whole + F.when(start + F.col("size") / 2 < rest, 1).otherwise(0)
    placed = placed.withColumn("_mix_start", start)
    placed = placed.withColumn("passes", F.when(F.col("size") > 0, passes).otherwise(0).cast("long"))
    moments = F.transform(
        F.sequence(F.lit(0), F.col("passes") - 1),
        lambda n: _moment((F.col("_mix_start") + n * F.col("source_size")) / F.col("target"), "_mix_corners"),
    )
    none = F.array().cast("array<double>")
    return placed.withColumns(
        {"taken": F.col("passes") * F.col("size"), "positions": F.when(F.col("passes") > 0, moments).otherwise(none)}
    ).select(*(c for c in docs.columns if c not in RESULT), *RESULT)


def training_order(mixed: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per pass of a document, range-sorted by the moment it is due, in ``position``; ties by source, then ID."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", source_col, id_col)


def replayed(taken: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Work out from a mix with constant weights alone when each document is due.

    ``taken`` has a row for each pass, in any order. Returns one row per
    distinct document: its ID, text and source, and ``positions``, a moment from
    0 to 1 for each pass. Within a source they follow the order that ``mix``
    gave them.
    """
    once = taken.groupBy(id_col, source_col, F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("_mix_text")).agg(
        F.first(text_col).alias(text_col), F.count("*").alias("passes")
    )
    once = once.withColumns({"size": word_count(text_col), "_mix_order": F.xxhash64(id_col)})
    once = landed(once.withColumn("_mix_slice", F.pmod("_mix_order", F.lit(SLICES))), "mixed-texts")
    sums = once.groupBy(source_col, "_mix_slice").agg(F.sum("size").alias("own"), F.sum(F.col("size") * F.col("passes")).alias("all"))
    whole = Window.partitionBy(source_col)
    sums = sums.select(
        F.col(source_col).alias("_mix_source"),
        F.col("_mix_slice").alias("_mix_at"),
        (F.sum("own").over(whole.orderBy("_mix_slice")) - F.col("own")).alias("_mix_before"),
        F.sum("own").over(whole).alias("_mix_once"),
        F.sum("all").over(whole).alias("_mix_all"),
    )
    order = Window.partitionBy(source_col, "_mix_slice").orderBy("_mix_order", id_col, "size", "_mix_text")
    places = once.drop(text_col).withColumn("_mix_until", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    same = F.col(source_col).eqNullSafe(F.col("_mix_source")) & (F.col("_mix_slice") == F.col("_mix_at"))
    start = F.col("_mix_before") + F.col("_mix_until") - F.col("size")
    moments = F.transform(
        F.sequence(F.lit(0), F.col("passes") - 1),
        lambda n: F.coalesce(F.try_divide(start + n * F.col("_mix_once"), F.col("_mix_all")), F.lit(0.0)),
    )
    places = places.join(sums, same).select(
        F.struct(id_col, source_col, "_mix_text").alias("_mix_document"), moments.alias("positions")
    )
    document = F.struct(id_col, source_col, "_mix_text")
    texts = once.select(id_col, text_col, source_col, document.alias("_mix_named"))
    return texts.join(places, F.col("_mix_named").eqNullSafe(F.col("_mix_document"))).select(id_col, text_col, source_col, "positions")


def targets(sources: DataFrame, schedule: DataFrame, key: list[str], most: int) -> DataFrame:
    """Each source's target words, and the corners of its schedule with the area before each.

    Both tables have a row per source or corner, so windows over all of them stay small.
    """
    by_time = Window.partitionBy(*key).orderBy("at")
    step = (F.col("at") - F.lag("at").over(by_time)) * (F.col("weight") + F.lag("weight").over(by_time)) / 2
    corners = schedule.withColumn("step", F.coalesce(step, F.lit(0.0)))
    corners = corners.withColumn("area", F.sum("step").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    corners = corners.groupBy(*key).agg(
        F.sum("step").alias("_mix_share"),
        F.sort_array(F.collect_list(F.struct("at", F.col("weight").cast("double").alias("weight"), "area"))).alias("_mix_corners"),
    )
    known = sources.join(corners, key, "left").withColumn("_mix_share", F.coalesce("_mix_share", F.lit(0.0)))
    # In the order of most words per weight, the sources held back by their own size come first. The
    # words per weight left for a source and those after it peak where the first one isn't held back.
    cap = most * F.col("source_size")
    order = Window.orderBy(F.when(F.col("_mix_share") > 0, cap / F.col("_mix_share")).asc_nulls_last(), *key)
    held = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = F.sum("_mix_share").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = F.when(F.col("_mix_shares") > 0, (F.sum("source_size").over(every) - F.col("_mix_held")) / F.col("_mix_shares"))
    known = known.withColumns({"_mix_held": held, "_mix_shares": shares}).withColumn("_mix_level", level)
    target = F.least(cap.cast("double"), F.coalesce(F.max("_mix_level").over(every), F.lit(0.0)) * F.col("_mix_share"))
    return known.select(*key, "source_size", target.alias("target"), "_mix_corners")


def _moment(part: Column, corners: str) -> Column:
    """The time before which ``part`` of the area below the corners' line lies."""
    last = F.element_at(corners, -1)
    wanted = part * last["area"]
    lows = F.slice(corners, 1, F.size(corners) - 1)
    highs = F.slice(corners, 2, F.size(corners) - 1)
    legs = F.zip_with(lows, highs, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def solved(leg: Column) -> Column:
        slope = (leg["b"]["weight"] - leg["a"]["weight"]) / (leg["b"]["at"] - leg["a"]["at"])
        due = F.greatest(wanted - leg["a"]["area"], F.lit(0.0))
        root = F.sqrt(F.greatest(leg["a"]["weight"] * leg["a"]["weight"] + 2 * slope * due, F.lit(0.0)))
        return leg["a"]["at"] + F.coalesce(F.try_divide(2 * due, leg["a"]["weight"] + root), F.lit(0.0))

    return F.least(solved(F.get(F.filter(legs, lambda leg: leg["b"]["area"] >= wanted), F.lit(0))), last["at"].cast("double"))
