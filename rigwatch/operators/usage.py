"""Per-machine usage: last known state, utilization profile, recent activity,
silence in days, period usage of roster machines and their operational status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import round_exact, round_even
from rigwatch.functions.dates import as_date_lit, floor_days_between, midnight
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import BOUNDS_CTE, HISTORY_REFUELS_CTE, HISTORY_REPORTS_CTE
from rigwatch.operators.metrics import PERIOD_HOURS_CTE, PERIOD_LITRES_CTE
from rigwatch.operators.roster import ROSTER_LINKS_CTE
from rigwatch.params import DEFAULT_PARAMS, FleetParams

STATUS_NO_DATA = "no_data"
STATUS_NO_ACTIVITY = "no_activity"
STATUS_LOW_OUTPUT = "low_output"
STATUS_ACTIVE = "active"

# ---------------------------------------------------------------- last state


def last_known_state(days: DataFrame) -> DataFrame:
    """Per machine: latest report time, last non-null operator and last non-null site.

    "Last" follows (started_at, src_order); the operator and the site may come
    from different rows. Reads the machine-day rollup (``report_days``).
    """
    return days.groupBy("machine_id").agg(
        F.max("last_started_at").alias("last_report_at"),
        F.max("last_operator")["v"].alias("last_operator"),
        F.max("last_site")["v"].alias("last_site"),
    )


LAST_KNOWN_STATE_BODY = """SELECT machine_id, max(started_at) AS last_report_at,
  arg_max(operator, (started_at, src_order)) FILTER (WHERE operator IS NOT NULL) AS last_operator,
  arg_max(site_text, (started_at, src_order)) FILTER (WHERE site_text IS NOT NULL) AS last_site
FROM history_reports GROUP BY machine_id"""
LAST_KNOWN_STATE_CTE = {**HISTORY_REPORTS_CTE, "last_known_state": LAST_KNOWN_STATE_BODY}
LAST_KNOWN_STATE_SQL = q.with_ctes(LAST_KNOWN_STATE_CTE, "SELECT * FROM last_known_state")


def days_since_report(state: DataFrame, end: dt.date) -> DataFrame:
    """Whole days, rounded down, from the last report to 00:00 of ``end``."""
    return state.select(
        "machine_id",
        "last_report_at",
        floor_days_between(F.col("last_report_at"), midnight(end)).alias("days_since_report"),
    )


DAYS_SINCE_REPORT_BODY = """SELECT machine_id, last_report_at,
  CAST(floor(epoch_us(CAST(b.p_end AS TIMESTAMP) - last_report_at) / 86400000000.0) AS BIGINT)
    AS days_since_report
FROM last_known_state, bounds b"""
DAYS_SINCE_REPORT_CTE = {
    **BOUNDS_CTE,
    **LAST_KNOWN_STATE_CTE,
    "days_since_report": DAYS_SINCE_REPORT_BODY,
}
DAYS_SINCE_REPORT_SQL = q.with_ctes(DAYS_SINCE_REPORT_CTE, "SELECT * FROM days_since_report")

# ---------------------------------------------------------------- utilization


def utilization_profile(
    days: DataFrame, end: dt.date, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Mean and spread of positive daily hours since ``end - days`` (no upper bound).

    Reads the machine-day rollup, so the per-machine statistics see at most one
    row per calendar day. A start at or after 00:00 of the cut day is a work
    date on or after it.
    """
    cut = as_date_lit(end - dt.timedelta(days=params.utilization_days))
    daily = days.filter(F.col("work_date") >= cut).select(
        "machine_id", F.col("hours").alias("_h")
    ).filter(F.col("_h") > 0)
    stats = daily.groupBy("machine_id").agg(
        F.avg("_h").alias("_mean"),
        F.stddev_samp("_h").alias("_std"),
        F.count(F.lit(1)).alias("days"),
    )
    mean = round_exact("_mean", 1)
    std = F.when(F.col("days") > 1, round_exact("_std", 1)).otherwise(F.lit(0.0))
    df = stats.select("machine_id", mean.alias("mean_hours"), std.alias("std_hours"), "days")
    cv = F.when(F.col("mean_hours") > 0, F.col("std_hours") / F.col("mean_hours")).otherwise(0.0)
    df = df.withColumn("_cv", cv)
    usage_class = (
        F.when(F.col("mean_hours") >= 8, "optimal")
        .when(F.col("mean_hours") >= 5, "normal")
        .when(F.col("mean_hours") >= 2, "low")
        .otherwise("irregular")
    )
    variation = F.when(F.col("_cv") > 0.5, "high").when(F.col("_cv") > 0.25, "medium").otherwise("low")
    df = df.withColumns({"usage_class": usage_class, "variation": variation})
    verdict = (
        F.when((F.col("usage_class") == "optimal") & (F.col("variation") != "high"), "well_used")
        .when(F.col("usage_class").isin("low", "irregular") | (F.col("_cv") > 0.5), "review")
        .otherwise("normal_use")
    )
    return df.withColumn("verdict", verdict).select(
        "machine_id", "mean_hours", "std_hours", "days", "usage_class", "variation", "verdict"
    )


UTILIZATION_PROFILE_BODY = f"""SELECT machine_id, mean_hours, std_hours, days,
  CASE WHEN mean_hours >= 8 THEN 'optimal' WHEN mean_hours >= 5 THEN 'normal'
       WHEN mean_hours >= 2 THEN 'low' ELSE 'irregular' END AS usage_class,
  CASE WHEN cv > 0.5 THEN 'high' WHEN cv > 0.25 THEN 'medium' ELSE 'low' END AS variation,
  CASE WHEN mean_hours >= 8 AND cv <= 0.5 THEN 'well_used'
       WHEN mean_hours < 5 OR cv > 0.5 THEN 'review' ELSE 'normal_use' END AS verdict
FROM (SELECT *, CASE WHEN mean_hours > 0 THEN std_hours / mean_hours ELSE 0 END AS cv FROM (
  SELECT machine_id, {q.round_exact('avg(h)', 1)} AS mean_hours,
    CASE WHEN count(*) > 1 THEN {q.round_exact('stddev_samp(h)', 1)} ELSE 0.0 END AS std_hours,
    count(*) AS days
  FROM (SELECT machine_id, work_date, sum(hours) AS h FROM history_reports, bounds
        WHERE started_at >= CAST(bounds.p_end - INTERVAL 30 DAY AS TIMESTAMP)
        GROUP BY machine_id, work_date HAVING sum(hours) > 0)
  GROUP BY machine_id))"""
UTILIZATION_PROFILE_CTE = {
    **BOUNDS_CTE,
    **HISTORY_REPORTS_CTE,
    "utilization_profile": UTILIZATION_PROFILE_BODY,
}
UTILIZATION_PROFILE_SQL = q.with_ctes(UTILIZATION_PROFILE_CTE, "SELECT * FROM utilization_profile")

# ---------------------------------------------------------------- recent activity


def recently_active(
    report_days: DataFrame,
    refuel_days: DataFrame,
    end: dt.date,
    params: FleetParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Machines with a report or a dated refuel at or after 00:00 of ``end - days``."""
    cut = as_date_lit(end - dt.timedelta(days=params.recent_activity_days))
    rep = report_days.filter(F.col("work_date") >= cut).select("machine_id")
    ref = refuel_days.filter(F.col("refuel_day") >= cut).select("machine_id")
    return rep.union(ref).filter(F.col("machine_id").isNotNull()).distinct()


RECENTLY_ACTIVE_BODY = """SELECT DISTINCT machine_id FROM (
  SELECT machine_id FROM history_reports, bounds
    WHERE started_at >= CAST(bounds.p_end - INTERVAL 10 DAY AS TIMESTAMP)
  UNION ALL SELECT machine_id FROM history_refuels, bounds
    WHERE refuel_date >= CAST(bounds.p_end - INTERVAL 10 DAY AS TIMESTAMP)
) WHERE machine_id IS NOT NULL"""
RECENTLY_ACTIVE_CTE = {
    **BOUNDS_CTE,
    **HISTORY_REPORTS_CTE,
    **HISTORY_REFUELS_CTE,
    "recently_active": RECENTLY_ACTIVE_BODY,
}
RECENTLY_ACTIVE_SQL = q.with_ctes(RECENTLY_ACTIVE_CTE, "SELECT * FROM recently_active")

# ---------------------------------------------------------------- roster usage


def fleet_period_usage(links: DataFrame, hours: DataFrame, litres: DataFrame) -> DataFrame:
    """Roster rows with period hours, hours per day, litres and litres per hour (gaps 0)."""
    df = links.select("code", "machine_id").join(hours, "machine_id", "left").join(
        litres, "machine_id", "left"
    )
    h = F.coalesce(F.col("hours"), F.lit(0.0))
    lt = F.coalesce(F.col("litres"), F.lit(0.0))
    return df.select(
        "code",
        "machine_id",
        h.alias("hours"),
        F.coalesce(F.col("hours_per_day"), F.lit(0.0)).alias("hours_per_day"),
        lt.alias("litres"),
        F.when(h > 0, round_even(lt / h, 2)).otherwise(F.lit(0.0)).alias("litres_per_hour"),
    )


FLEET_PERIOD_USAGE_BODY = f"""SELECT k.code, k.machine_id, coalesce(h.hours, 0.0) AS hours,
  coalesce(h.hours_per_day, 0.0) AS hours_per_day, coalesce(l.litres, 0.0) AS litres,
  CASE WHEN coalesce(h.hours, 0.0) > 0
       THEN {q.round_even('coalesce(l.litres, 0.0) / h.hours', 2)} ELSE 0.0 END AS litres_per_hour
FROM roster_links k LEFT JOIN period_hours h ON k.machine_id = h.machine_id
LEFT JOIN period_litres l ON k.machine_id = l.machine_id"""
FLEET_PERIOD_USAGE_CTE = {
    **ROSTER_LINKS_CTE,
    **PERIOD_HOURS_CTE,
    **PERIOD_LITRES_CTE,
    "fleet_period_usage": FLEET_PERIOD_USAGE_BODY,
}
FLEET_PERIOD_USAGE_SQL = q.with_ctes(FLEET_PERIOD_USAGE_CTE, "SELECT * FROM fleet_period_usage")


def operational_status(
    usage: DataFrame, active: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """First match: unlinked -> no_data; not recently active -> no_activity;
    0 < hours per day < limit -> low_output; else active."""
    flagged = usage.join(
        active.select("machine_id", F.lit(True).alias("_recent")), "machine_id", "left"
    )
    hpd = F.col("hours_per_day")
    status = (
        F.when(F.col("machine_id").isNull(), STATUS_NO_DATA)
        .when(F.col("_recent").isNull(), STATUS_NO_ACTIVITY)
        .when((hpd > 0) & (hpd < params.low_utilization_limit), STATUS_LOW_OUTPUT)
        .otherwise(STATUS_ACTIVE)
    )
    return flagged.select("code", "machine_id", "hours_per_day", status.alias("operational_status"))


OPERATIONAL_STATUS_BODY = """SELECT u.code, u.machine_id, u.hours_per_day,
  CASE WHEN u.machine_id IS NULL THEN 'no_data'
       WHEN u.machine_id NOT IN (SELECT machine_id FROM recently_active) THEN 'no_activity'
       WHEN u.hours_per_day > 0 AND u.hours_per_day < 4 THEN 'low_output'
       ELSE 'active' END AS operational_status
FROM fleet_period_usage u"""
OPERATIONAL_STATUS_CTE = {
    **FLEET_PERIOD_USAGE_CTE,
    **RECENTLY_ACTIVE_CTE,
    "operational_status": OPERATIONAL_STATUS_BODY,
}
OPERATIONAL_STATUS_SQL = q.with_ctes(OPERATIONAL_STATUS_CTE, "SELECT * FROM operational_status")


def inactive_machines(
    links: DataFrame, days_since: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Linked roster machines in production silent for more than ``inactive_days``."""
    df = links.filter(
        F.col("machine_id").isNotNull() & F.col("status").isin(list(params.production_states))
    ).join(days_since.select("machine_id", "days_since_report"), "machine_id")
    return df.filter(F.col("days_since_report") > params.inactive_days).select(
        "code", "machine_id", "days_since_report"
    )


INACTIVE_MACHINES_BODY = """SELECT k.code, k.machine_id, d.days_since_report
FROM roster_links k JOIN days_since_report d ON k.machine_id = d.machine_id
WHERE k.status IN ('En producción', 'En Producción') AND d.days_since_report > 7"""
INACTIVE_MACHINES_CTE = {
    **ROSTER_LINKS_CTE,
    **DAYS_SINCE_REPORT_CTE,
    "inactive_machines": INACTIVE_MACHINES_BODY,
}
INACTIVE_MACHINES_SQL = q.with_ctes(INACTIVE_MACHINES_CTE, "SELECT * FROM inactive_machines")
