"""Batch alert rules: silent production machines and unusual refuels.

Silence is measured against the latest report of the whole fleet (a one-row
aggregate joined to every candidate), not against the wall clock, so a rerun
over the same export gives the same alerts.

Unusual refuels compare each refuel with its own machine's mean. The mean is
a per-machine aggregate joined back to the refuels instead of a window over
each machine's rows: a window would put every refuel of the busiest machine
(an outside supplier can hold a quarter of them) in one task, whereas the
aggregate is combined map-side and the join is either a broadcast or a
skew-split sort-merge join under adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions.dates import hours_between
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import (
    CLEAN_REFUELS_CTE,
    CLEAN_REPORTS_CTE,
    PRODUCTION_MACHINES_CTE,
)
from rigwatch.params import ALERT_NO_REPORT, ALERT_UNUSUAL_FUEL, DEFAULT_PARAMS, FleetParams

ALERT_COLUMNS = [
    "machine_id",
    "machine_name",
    "machine_type",
    "status",
    "last_report_at",
    "silent_hours",
    "alert_type",
    "description",
    "threshold_hours",
    "refuel_date",
    "litres",
    "mean_litres",
]


def _whole(c) -> F.Column:
    """Whole number as text, rounding halves to even like a '%.0f' format."""
    return F.format_string("%d", F.rint(c).cast("long"))


def silent_machines(
    production: DataFrame, reports: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Production catalog rows that never reported or whose last report is at least
    ``params.silent_hours`` before the fleet's latest report.

    No reports at all means no reference time and therefore no alerts.
    """
    threshold = params.silent_hours
    ref = reports.agg(F.max("started_at").alias("_ref"))
    last = reports.groupBy("machine_id").agg(F.max("started_at").alias("last_report_at"))
    df = (
        production.join(last, "machine_id", "left")
        .crossJoin(ref)  # one row
        .filter(F.col("_ref").isNotNull())
        .withColumn("silent_hours", hours_between(F.col("last_report_at"), F.col("_ref")))
        .filter(F.col("silent_hours").isNull() | (F.col("silent_hours") >= F.lit(threshold)))
    )
    return df.select(
        "machine_id",
        "machine_name",
        "machine_type",
        "status",
        "last_report_at",
        "silent_hours",
        F.lit(ALERT_NO_REPORT).alias("alert_type"),
        F.when(
            F.col("silent_hours").isNull(), F.lit("Never reported")
        ).otherwise(F.concat(F.lit("No report for "), _whole(F.col("silent_hours")), F.lit(" h"))).alias(
            "description"
        ),
        F.lit(threshold).cast("long").alias("threshold_hours"),
        "src_order",
    )


SILENT_MACHINES_BODY = """SELECT p.machine_id, p.machine_name, p.machine_type, p.status,
  l.last_report_at, epoch_us(r.ref - l.last_report_at) / 3600000000.0 AS silent_hours,
  'NO_REPORT' AS alert_type,
  CASE WHEN l.last_report_at IS NULL THEN 'Never reported'
       ELSE 'No report for ' || CAST(round_even(epoch_us(r.ref - l.last_report_at) / 3600000000.0, 0) AS BIGINT)
            || ' h' END AS description,
  CAST(24 AS BIGINT) AS threshold_hours, p.src_order
FROM production_machines p
LEFT JOIN (SELECT machine_id, max(started_at) AS last_report_at FROM clean_reports GROUP BY machine_id) l
  ON p.machine_id = l.machine_id
CROSS JOIN (SELECT max(started_at) AS ref FROM clean_reports) r
WHERE r.ref IS NOT NULL AND (l.last_report_at IS NULL
  OR epoch_us(r.ref - l.last_report_at) / 3600000000.0 >= 24)"""
SILENT_MACHINES_CTE = {
    **PRODUCTION_MACHINES_CTE,
    **CLEAN_REPORTS_CTE,
    "silent_machines": SILENT_MACHINES_BODY,
}
SILENT_MACHINES_SQL = q.with_ctes(
    SILENT_MACHINES_CTE,
    """SELECT machine_id, machine_name, machine_type, status, last_report_at, silent_hours,
  alert_type, description, threshold_hours FROM silent_machines""",
)


def unusual_refuels(refuels: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Refuels above ``factor`` x their machine's mean, for machines with more than
    ``min_refuels`` refuels; the refuel itself counts in the mean."""
    rows = refuels.filter(F.col("machine_id").isNotNull())
    stats = (
        rows.groupBy("machine_id")
        .agg(F.avg("litres").alias("mean_litres"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > params.unusual_fuel_min_refuels)
        .drop("_n")
    )
    flagged = rows.join(stats, "machine_id").filter(
        F.col("litres") > F.lit(params.unusual_fuel_factor) * F.col("mean_litres")
    )
    return flagged.select(
        "refuel_id",
        "machine_id",
        "refuel_date",
        "litres",
        "mean_litres",
        F.lit(ALERT_UNUSUAL_FUEL).alias("alert_type"),
        F.concat(
            F.lit("Refuel of "),
            _whole(F.col("litres")),
            F.lit(" L (machine mean "),
            _whole(F.col("mean_litres")),
            F.lit(" L)"),
        ).alias("description"),
        "src_order",
    )


UNUSUAL_REFUELS_BODY = """SELECT r.refuel_id, r.machine_id, r.refuel_date, r.litres, s.mean_litres,
  'UNUSUAL_FUEL' AS alert_type,
  'Refuel of ' || CAST(round_even(r.litres, 0) AS BIGINT) || ' L (machine mean '
    || CAST(round_even(s.mean_litres, 0) AS BIGINT) || ' L)' AS description, r.src_order
FROM clean_refuels r JOIN (
  SELECT machine_id, avg(litres) AS mean_litres FROM clean_refuels
  WHERE machine_id IS NOT NULL GROUP BY machine_id HAVING count(*) > 2) s
  ON r.machine_id = s.machine_id
WHERE r.litres > 2.5 * s.mean_litres"""
UNUSUAL_REFUELS_CTE = {**CLEAN_REFUELS_CTE, "unusual_refuels": UNUSUAL_REFUELS_BODY}
UNUSUAL_REFUELS_SQL = q.with_ctes(
    UNUSUAL_REFUELS_CTE,
    "SELECT refuel_id, machine_id, refuel_date, litres, mean_litres, alert_type, description FROM unusual_refuels",
)


def all_alerts(silent: DataFrame, unusual: DataFrame, keep_order: bool = False) -> DataFrame:
    """Silent-machine rows then unusual-refuel rows in one schema; repeats kept.

    With ``keep_order`` an ``alert_order`` column (source, then ``src_order``)
    is kept so that a reader can list alerts in the published order.
    """
    s = silent.withColumn("_source", F.lit(0))
    u = unusual.drop("refuel_id").withColumn("_source", F.lit(1))
    df = s.unionByName(u, allowMissingColumns=True)
    cols = [F.col(c) for c in ALERT_COLUMNS]
    if keep_order:
        cols.append(F.struct("_source", "src_order").alias("alert_order"))
    return df.select(*cols)


ALL_ALERTS_CTE = {
    **SILENT_MACHINES_CTE,
    **UNUSUAL_REFUELS_CTE,
    "all_alerts": """SELECT machine_id, machine_name, machine_type, status, last_report_at,
  silent_hours, alert_type, description, threshold_hours, NULL::TIMESTAMP AS refuel_date,
  NULL::DOUBLE AS litres, NULL::DOUBLE AS mean_litres, 0 AS source, src_order FROM silent_machines
UNION ALL SELECT machine_id, NULL, NULL, NULL, NULL, NULL, alert_type, description, NULL, refuel_date,
  litres, mean_litres, 1, src_order FROM unusual_refuels""",
}
ALL_ALERTS_SQL = q.with_ctes(
    ALL_ALERTS_CTE,
    """SELECT machine_id, machine_name, machine_type, status, last_report_at, silent_hours,
  alert_type, description, threshold_hours, refuel_date, litres, mean_litres FROM all_alerts""",
)


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per type plus a total row whose alert_type is NULL."""
    per_type = alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alerts"))
    total = alerts.agg(F.lit(None).cast("string").alias("alert_type"), F.count(F.lit(1)).alias("alerts"))
    return per_type.unionByName(total)


ALERT_COUNTS_SQL = q.with_ctes(
    ALL_ALERTS_CTE,
    """SELECT alert_type, count(*) AS alerts FROM all_alerts GROUP BY alert_type
UNION ALL SELECT NULL, count(*) FROM all_alerts""",
)


def filter_alerts(alerts: DataFrame, alert_type: str | None = None) -> DataFrame:
    """All alerts, or only those of ``alert_type``."""
    df = alerts if not alert_type else alerts.filter(F.col("alert_type") == alert_type)
    return df.select("machine_id", "alert_type", "silent_hours", "refuel_date", "litres")


FILTER_ALERTS_SQL = q.with_ctes(
    ALL_ALERTS_CTE,
    "SELECT machine_id, alert_type, silent_hours, refuel_date, litres FROM all_alerts",
)
