"""Machine statuses over time, from catalog exports that each show only the current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.operators.cleaning import keep_first


def add_export(machines: DataFrame, folder: str, day: dt.date) -> None:
    """Store the statuses that a cleaned catalog export of ``day`` lists; loading it again replaces them by the same."""
    listed = keep_first(machines, "machine_id").select("machine_id", "status")
    listed.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/exported_on={day.isoformat()}")


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All stored exports: ``machine_id``, ``status`` and ``exported_on``."""
    return spark.read.schema("machine_id string, status string, exported_on date").parquet(folder)


def status_periods(exports: DataFrame) -> DataFrame:
    """Each machine's statuses with the days they were valid, and the exports that say so.

    One row per machine and export that lists it: ``valid_from`` is the first day of the unbroken
    run of exports with the same status, ``valid_to`` the day of the export that ended it, null if none did.
    """
    order = Window.orderBy("exported_on")  # one row per export
    dates = exports.select("exported_on").distinct().select(
        "exported_on", F.row_number().over(order).alias("number"), F.lead("exported_on").over(order).alias("until")
    )
    own = Window.partitionBy("machine_id").orderBy("number")
    # A listing starts a period unless the export just before it lists the machine with the same status.
    goes_on = (F.lag("number").over(own) == F.col("number") - 1) & F.lag("status").over(own).eqNullSafe(F.col("status"))
    runs = exports.join(F.broadcast(dates), "exported_on")
    runs = runs.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("exported_on")))
    runs = runs.withColumn("valid_from", F.max("start").over(own))
    whole = Window.partitionBy("machine_id", "valid_from")
    return runs.select(
        "machine_id", "status", "exported_on", "valid_from", F.max_by("until", "number").over(whole).alias("valid_to")
    )


def report_statuses(reports: DataFrame, periods: DataFrame) -> DataFrame:
    """Every cleaned report with its machine's ``status`` on that day, and the period it is from; null where unknown.

    The newest export up to a day counts for it, so reports meet exports by an equal key instead of a range of days.
    """
    # One row per calendar day of the reports.
    days = reports.select("work_date").distinct()
    dates = periods.select("exported_on").distinct()
    newest = days.join(F.broadcast(dates), F.col("exported_on") <= F.col("work_date")).groupBy("work_date").agg(
        F.max("exported_on").alias("exported_on")
    )
    dated = reports.join(F.broadcast(newest), "work_date", "left")
    return dated.join(periods.drop("valid_to"), ["machine_id", "exported_on"], "left").drop("exported_on")


def period_use(periods: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per machine and period with the reports and hours that fall into it."""
    use = statuses.filter("valid_from IS NOT NULL").groupBy("machine_id", "valid_from").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("hours").alias("hours")
    )
    spans = periods.select("machine_id", "status", "valid_from", "valid_to").distinct()
    return spans.join(use, ["machine_id", "valid_from"], "left").select(
        "machine_id",
        "status",
        "valid_from",
        "valid_to",
        F.coalesce("reports", F.lit(0)).alias("reports"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"),
    )
