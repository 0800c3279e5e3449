"""Typed site names that mean the same work site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.session import landed

#: Joins that follow links two, four, eight and sixteen steps. Each step leads to ten times as many events.
_FOLLOWED = 4


def site_aliases(sites: DataFrame, times: int = 10) -> DataFrame:
    """Every distinct ``site`` of ``sites`` (a row per event) with its events and the name it most likely stands for.

    A name stands for another one if a single character was left out, added or
    mistyped, all digits agree (sites are often numbered), and the other has at
    least ``times`` as many events. Of several such names that with the most
    events counts. ``main_name`` is where this leads in the end.

    Names that differ in one character become equal once each loses the right
    one. So only names that share such a remainder are compared; how many can
    do so is limited by the alphabet, not by the number of names.
    """
    names = landed(sites.groupBy(F.col("site").alias("name")).agg(F.count(F.lit(1)).alias("events")), "site-names")
    at = F.sequence(F.lit(1), F.char_length("name"))
    shorter = F.transform(at, lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.char_length("name"))))
    digits = F.regexp_replace("name", "[^0-9]", "")
    keyed = names.select("*", digits.alias("digits"), F.explode(F.array_distinct(F.concat(F.array("name"), shorter))).alias("rest"))
    other = keyed.select("digits", "rest", F.col("name").alias("main_name"), F.col("events").alias("main_events"))
    near = keyed.join(other, ["digits", "rest"]).filter(F.col("main_events") >= times * F.col("events"))
    near = near.filter(F.levenshtein("name", "main_name") == 1)
    best = Window.partitionBy("name").orderBy(F.desc("main_events"), "main_name")
    links = near.select("name", "main_name", "main_events").distinct().withColumn("_rn", F.row_number().over(best)).filter("_rn = 1")
    links = links.select("name", "main_name")
    for _ in range(_FOLLOWED):
        links = landed(links, "site-links")
        further = links.select(F.col("name").alias("main_name"), F.col("main_name").alias("further"))
        links = links.join(further, "main_name", "left").select("name", F.coalesce("further", "main_name").alias("main_name"))
    return names.join(links, "name", "left").select("name", "events", F.coalesce("main_name", "name").alias("main_name"))
