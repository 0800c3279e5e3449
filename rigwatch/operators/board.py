"""The fleet board (one row per roster code) and what is read off it:
indicators, filters, status counts, machine profiles, event history, facets.

Every input here is roster-sized or machine-sized except the event history,
which is a join of the facts to the linked roster machines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.dates import as_date_lit
from rigwatch.operators import sqltext as q
from rigwatch.operators.alerts import ALL_ALERTS_CTE
from rigwatch.operators.cleaning import BOUNDS_CTE, CLEAN_MACHINES_CTE, CLEAN_REFUELS_CTE
from rigwatch.operators.roster import ORDERED_ROSTER_CTE, ROSTER_LINKS_CTE
from rigwatch.operators.sites import SITE_CHANGES_CTE
from rigwatch.operators.usage import (
    INACTIVE_MACHINES_CTE,
    OPERATIONAL_STATUS_CTE,
    STATUS_ACTIVE,
    STATUS_LOW_OUTPUT,
    STATUS_NO_ACTIVITY,
    STATUS_NO_DATA,
    UTILIZATION_PROFILE_CTE,
)
from rigwatch.params import ALERT_NO_REPORT, ALERT_UNUSUAL_FUEL, DEFAULT_PARAMS, FleetParams


def machine_indicators(
    links: DataFrame,
    changes: DataFrame,
    inactive: DataFrame,
    profile: DataFrame,
    params: FleetParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Per roster code, the ordered indicators: site_change, inactive, usage."""
    df = (
        links.select("code", "machine_id")
        .join(changes.select("code", "flag", F.col("reason").alias("_reason")), "code", "left")
        .join(inactive.select("code", F.col("days_since_report").alias("_inactive")), "code", "left")
        .join(
            profile.filter(F.col("days") >= params.utilization_min_days).select(
                "machine_id", F.col("verdict").alias("_verdict"), F.col("mean_hours").alias("_mean")
            ),
            "machine_id",
            "left",
        )
    )
    site = F.coalesce(F.col("flag"), F.lit(False))
    indicators = F.array_compact(
        F.array(
            F.when(site, F.lit("site_change")),
            F.when(F.col("_inactive").isNotNull(), F.lit("inactive")),
            F.when(F.col("_verdict").isNotNull(), F.lit("usage")),
        )
    )
    return df.select(
        "code",
        "machine_id",
        indicators.alias("indicators"),
        F.when(site, F.col("_reason")).alias("site_change_reason"),
        F.col("_inactive").cast("long").alias("inactive_days"),
        F.col("_verdict").alias("usage_verdict"),
        F.col("_mean").alias("usage_mean_hours"),
    )


MACHINE_INDICATORS_BODY = """SELECT k.code, k.machine_id,
  list_filter([CASE WHEN c.site_change_rule IS NOT NULL THEN 'site_change' END,
               CASE WHEN i.days_since_report IS NOT NULL THEN 'inactive' END,
               CASE WHEN p.verdict IS NOT NULL THEN 'usage' END], lambda x: x IS NOT NULL) AS indicators,
  CASE WHEN c.site_change_rule IS NOT NULL THEN c.f_reason END AS site_change_reason,
  i.days_since_report AS inactive_days, p.verdict AS usage_verdict, p.mean_hours AS usage_mean_hours
FROM roster_links k LEFT JOIN site_changes c ON k.code = c.code
LEFT JOIN inactive_machines i ON k.code = i.code
LEFT JOIN (SELECT * FROM utilization_profile WHERE days >= 5) p ON k.machine_id = p.machine_id"""
MACHINE_INDICATORS_CTE = {
    **SITE_CHANGES_CTE,
    **INACTIVE_MACHINES_CTE,
    **UTILIZATION_PROFILE_CTE,
    "machine_indicators": MACHINE_INDICATORS_BODY,
}
MACHINE_INDICATORS_SQL = q.with_ctes(MACHINE_INDICATORS_CTE, "SELECT * FROM machine_indicators")


def fleet_board(
    ordered: DataFrame,
    links: DataFrame,
    status: DataFrame,
    state: DataFrame,
    usage: DataFrame,
    indicators: DataFrame,
    changes: DataFrame,
    days_since: DataFrame,
) -> DataFrame:
    """Exactly one row per roster code, whatever the facts hold."""
    df = (
        ordered.select("position", "code", "family")
        .join(links.select("code", "machine_id"), "code", "left")
        .join(status.select("code", "operational_status"), "code", "left")
        .join(
            usage.select("code", "hours", "hours_per_day", "litres", "litres_per_hour"),
            "code",
            "left",
        )
        .join(indicators.select("code", "indicators"), "code", "left")
        .join(changes.select("code", "site_change_rule", "reason"), "code", "left")
        .join(
            state.select("machine_id", "last_operator", "last_site").join(
                days_since.select("machine_id", "days_since_report"), "machine_id", "left"
            ),
            "machine_id",
            "left",
        )
    )
    return df.select(
        "position",
        "code",
        "family",
        "machine_id",
        "operational_status",
        "last_operator",
        "last_site",
        "hours",
        "hours_per_day",
        "litres",
        "litres_per_hour",
        "indicators",
        "site_change_rule",
        "reason",
        "days_since_report",
    )


FLEET_BOARD_BODY = """SELECT o.position, o.code, o.family, k.machine_id, s.operational_status,
  l.last_operator, l.last_site, u.hours, u.hours_per_day, u.litres, u.litres_per_hour,
  i.indicators, c.site_change_rule, CASE WHEN c.site_change_rule IS NOT NULL THEN c.f_reason END AS reason,
  d.days_since_report
FROM ordered_roster o JOIN roster_links k ON o.code = k.code
JOIN operational_status s ON o.code = s.code
JOIN fleet_period_usage u ON o.code = u.code
JOIN machine_indicators i ON o.code = i.code
JOIN site_changes c ON o.code = c.code
LEFT JOIN last_known_state l ON k.machine_id = l.machine_id
LEFT JOIN days_since_report d ON k.machine_id = d.machine_id"""
FLEET_BOARD_CTE = {
    **ORDERED_ROSTER_CTE,
    **OPERATIONAL_STATUS_CTE,
    **MACHINE_INDICATORS_CTE,
    "fleet_board": FLEET_BOARD_BODY,
}
FLEET_BOARD_SQL = q.with_ctes(FLEET_BOARD_CTE, "SELECT * FROM fleet_board")


def filter_fleet_board(
    board: DataFrame,
    family: str | None = None,
    status: str | None = None,
    alarms_only: bool = False,
    text: str | None = None,
) -> DataFrame:
    """Board rows meeting every given filter; ``text`` is a literal, case-insensitive
    substring of code or family. Positions are the board's."""
    df = board
    if family and family.strip():
        df = df.filter(F.col("family") == family)
    if status and status.strip():
        df = df.filter(F.col("operational_status") == status)
    if alarms_only:
        df = df.filter(F.col("site_change_rule").isNotNull())
    if text and text.strip():
        needle = text.lower()
        df = df.filter(F.lower("code").contains(needle) | F.lower("family").contains(needle))
    return df.select("position", "code", "family", "operational_status", "site_change_rule")


FILTER_FLEET_BOARD_SQL = q.with_ctes(
    FLEET_BOARD_CTE,
    "SELECT position, code, family, operational_status, site_change_rule FROM fleet_board",
)


def fleet_status_counts(board: DataFrame) -> DataFrame:
    """One row: roster size, machines per operational status, site-change alarms."""
    st = F.col("operational_status")
    return board.agg(
        F.count(F.lit(1)).alias("roster_size"),
        F.count_if(st == STATUS_NO_DATA).alias("no_data"),
        F.count_if(st == STATUS_NO_ACTIVITY).alias("no_activity"),
        F.count_if(st == STATUS_LOW_OUTPUT).alias("low_output"),
        F.count_if(st == STATUS_ACTIVE).alias("active"),
        F.count_if(F.col("site_change_rule").isNotNull()).alias("site_alarms"),
    )


FLEET_STATUS_COUNTS_SQL = q.with_ctes(
    FLEET_BOARD_CTE,
    """SELECT count(*) AS roster_size, count(*) FILTER (WHERE operational_status = 'no_data') AS no_data,
  count(*) FILTER (WHERE operational_status = 'no_activity') AS no_activity,
  count(*) FILTER (WHERE operational_status = 'low_output') AS low_output,
  count(*) FILTER (WHERE operational_status = 'active') AS active,
  count(*) FILTER (WHERE site_change_rule IS NOT NULL) AS site_alarms FROM fleet_board""",
)


def machine_profile(board: DataFrame, report_days: DataFrame, refuels: DataFrame) -> DataFrame:
    """Board row plus last report time (history) and latest refuel date (cleaned refuels)."""
    last_rep = report_days.groupBy("machine_id").agg(F.max("last_started_at").alias("last_report_at"))
    last_ref = refuels.groupBy("machine_id").agg(F.max("refuel_date").alias("last_refuel_date"))
    df = board.join(last_rep, "machine_id", "left").join(last_ref, "machine_id", "left")
    return df.select(
        "code",
        "machine_id",
        "operational_status",
        "days_since_report",
        "last_report_at",
        "last_refuel_date",
    )


MACHINE_PROFILE_SQL = q.with_ctes(
    {**FLEET_BOARD_CTE, **CLEAN_REFUELS_CTE},
    """SELECT b.code, b.machine_id, b.operational_status, b.days_since_report, r.last_report_at,
  f.last_refuel_date FROM fleet_board b
LEFT JOIN (SELECT machine_id, max(started_at) AS last_report_at FROM history_reports GROUP BY 1) r
  ON b.machine_id = r.machine_id
LEFT JOIN (SELECT machine_id, max(refuel_date) AS last_refuel_date FROM clean_refuels GROUP BY 1) f
  ON b.machine_id = f.machine_id""",
)


def machine_history(
    links: DataFrame,
    reports: DataFrame,
    refuels: DataFrame,
    start: dt.date,
    end: dt.date,
    codes: list[str] | None = None,
) -> DataFrame:
    """Every cleaned report and refuel of the linked roster machines, flagged in or
    out of [start, end] (undated events are out)."""
    linked = links.filter(F.col("machine_id").isNotNull()).select("code", "machine_id")
    if codes:
        linked = linked.filter(F.col("code").isin(list(codes)))
    rep = reports.select(
        "machine_id",
        F.lit("report").alias("source"),
        F.col("started_at").alias("event_time"),
        "hours",
        F.lit(None).cast("double").alias("litres"),
        F.col("site_text").alias("site"),
        "src_order",
    )
    ref = refuels.select(
        "machine_id",
        F.lit("refuel").alias("source"),
        F.col("refuel_date").alias("event_time"),
        F.lit(None).cast("double").alias("hours"),
        "litres",
        F.col("site_ref").alias("site"),
        "src_order",
    )
    events = rep.unionByName(ref).join(linked, "machine_id")
    in_period = F.coalesce(
        F.to_date("event_time").between(as_date_lit(start), as_date_lit(end)), F.lit(False)
    )
    return events.select(
        "code",
        "machine_id",
        "source",
        "event_time",
        "hours",
        "litres",
        "site",
        in_period.alias("in_period"),
        "src_order",
    )


MACHINE_HISTORY_SQL = q.with_ctes(
    {**ROSTER_LINKS_CTE, **BOUNDS_CTE, **CLEAN_REFUELS_CTE},
    """SELECT k.code, e.machine_id, e.source, e.event_time, e.hours, e.litres, e.site,
  coalesce(CAST(e.event_time AS DATE) BETWEEN b.p_start AND b.p_end, false) AS in_period, e.src_order
FROM (SELECT machine_id, 'report' AS source, started_at AS event_time, hours, NULL::DOUBLE AS litres,
        site_text AS site, src_order FROM clean_reports
      UNION ALL SELECT machine_id, 'refuel', refuel_date, NULL, litres, site_ref, src_order
        FROM clean_refuels) e
JOIN roster_links k ON e.machine_id = k.machine_id, bounds b""",
)


def facet_values(ordered: DataFrame, alerts: DataFrame, machines: DataFrame) -> DataFrame:
    """Filter values per facet, positions 1..n in display order."""
    fam = ordered.groupBy(F.col("family").alias("value")).agg(
        F.min("position").alias("_num")
    ).select(F.lit("family").alias("facet"), "_num", F.lit(None).cast("string").alias("_txt"), "value")
    kinds = alerts.select(F.col("alert_type").alias("value")).distinct().select(
        F.lit("alert_type").alias("facet"),
        F.when(F.col("value") == ALERT_NO_REPORT, 0)
        .when(F.col("value") == ALERT_UNUSUAL_FUEL, 1)
        .otherwise(2)
        .cast("long")
        .alias("_num"),
        F.col("value").alias("_txt"),
        "value",
    )

    def sorted_distinct(name: str, col: str) -> DataFrame:
        vals = machines.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
        return vals.select(
            F.lit(name).alias("facet"), F.lit(0).cast("long").alias("_num"), F.col("value").alias("_txt"), "value"
        )

    df = fam.unionByName(kinds).unionByName(sorted_distinct("status", "status")).unionByName(
        sorted_distinct("equipment_family", "equipment_family")
    )
    # Each facet holds one vocabulary's distinct values, so its window is small.
    w = Window.partitionBy("facet").orderBy("_num", "_txt")
    return df.select("facet", F.row_number().over(w).cast("long").alias("position"), "value")


FACET_VALUES_SQL = q.with_ctes(
    {**ORDERED_ROSTER_CTE, **ALL_ALERTS_CTE, **CLEAN_MACHINES_CTE},
    """SELECT 'family' AS facet, CAST(row_number() OVER (ORDER BY min(position)) AS BIGINT) AS position,
  family AS value FROM ordered_roster GROUP BY family
UNION ALL SELECT 'alert_type', CAST(row_number() OVER (ORDER BY alert_type) AS BIGINT), alert_type
  FROM (SELECT DISTINCT alert_type FROM all_alerts)
UNION ALL SELECT 'status', CAST(row_number() OVER (ORDER BY status) AS BIGINT), status
  FROM (SELECT DISTINCT status FROM clean_machines WHERE status IS NOT NULL)
UNION ALL SELECT 'equipment_family', CAST(row_number() OVER (ORDER BY equipment_family) AS BIGINT),
  equipment_family FROM (SELECT DISTINCT equipment_family FROM clean_machines
  WHERE equipment_family IS NOT NULL)""",
)
