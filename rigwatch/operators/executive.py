"""Executive view: headline figures, health, compliance, top lists, the digest
and the recommended action.

Headline rows are one-row aggregates combined with cross joins of one-row
sides. Top lists use ``top_k`` (per-partition top-k, then a merge), never a
full sort of the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import round_exact
from rigwatch.operators import sqltext as q
from rigwatch.operators.alerts import ALL_ALERTS_CTE
from rigwatch.operators.cleaning import (
    CLEAN_MACHINES_CTE,
    CLEAN_REFUELS_CTE,
    CLEAN_REPORTS_CTE,
    PERIOD_REPORTS_CTE,
    PRODUCTION_MACHINES_CTE,
)
from rigwatch.operators.metrics import (
    ranking_order,
    FUEL_CONSUMPTION_CTE,
    MACHINE_HOURS_CTE,
    OPERATOR_RANKING_CTE,
    distinct_with_null,
)
from rigwatch.operators.ordering import top_k
from rigwatch.params import ALERT_NO_REPORT, ALERT_UNUSUAL_FUEL, DEFAULT_PARAMS, FleetParams
from rigwatch.operators.usage import DAYS_SINCE_REPORT_CTE, UTILIZATION_PROFILE_CTE


def _band(pct: F.Column, params: FleetParams) -> F.Column:
    return (
        F.when(pct >= params.health_green, "green")
        .when(pct >= params.health_yellow, "yellow")
        .otherwise("red")
    )


def _capped_pct(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, F.least(round_exact(F.lit(100.0) * num / den, 1), F.lit(100.0))).otherwise(
        F.lit(0.0)
    )


# ---------------------------------------------------------------- thresholds


def low_utilization(machine_hours: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Machine-hour rows whose hours per day (rounded) is below the limit, 0 included."""
    return machine_hours.filter(
        F.col("hours_per_day").isNotNull() & (F.col("hours_per_day") < params.low_utilization_limit)
    ).select("machine_id", "machine_label", "machine_type", "total_hours", "active_days", "hours_per_day")


LOW_UTILIZATION_SQL = q.with_ctes(
    MACHINE_HOURS_CTE,
    """SELECT machine_id, machine_label, machine_type, total_hours, active_days, hours_per_day
FROM machine_hours WHERE hours_per_day < 4""",
)

# ---------------------------------------------------------------- health


def fleet_health(
    period_reports: DataFrame, machines: DataFrame, production: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Reporting machines (any status) against production catalog rows, with a band."""
    # A period without reports has no reporting machines, not an unknown number.
    machines_seen = F.coalesce(distinct_with_null("machine_id"), F.lit(0)).cast("long")
    reporting = period_reports.agg(machines_seen.alias("reporting"))
    prod = production.agg(F.count(F.lit(1)).alias("_prod"))
    catalog = machines.agg(F.count(F.lit(1)).alias("_catalog"))
    df = reporting.crossJoin(prod).crossJoin(catalog)  # one-row sides
    df = df.withColumn(
        "production_rows",
        F.when(F.col("_catalog") == 0, F.greatest(F.col("reporting"), F.lit(1)))
        .otherwise(F.col("_prod"))
        .cast("long"),
    )
    pct = _capped_pct(F.col("reporting"), F.col("production_rows"))
    df = df.withColumn("health_pct", pct)
    return df.select(
        F.coalesce(F.col("reporting"), F.lit(0)).cast("long").alias("reporting"),
        "production_rows",
        "health_pct",
        _band(F.col("health_pct"), params).alias("band"),
    )


FLEET_HEALTH_BODY = f"""SELECT reporting, production_rows,
  CASE WHEN production_rows > 0 THEN least({q.round_exact('100.0 * reporting / production_rows', 1)}, 100.0)
       ELSE 0.0 END AS health_pct
FROM (SELECT r.reporting,
        CAST(CASE WHEN c.n = 0 THEN greatest(r.reporting, 1) ELSE p.n END AS BIGINT) AS production_rows
      FROM (SELECT count(DISTINCT machine_id) + coalesce(max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END), 0)
              AS reporting FROM period_reports) r,
           (SELECT count(*) AS n FROM production_machines) p,
           (SELECT count(*) AS n FROM clean_machines) c)"""
FLEET_HEALTH_CTE = {
    **PERIOD_REPORTS_CTE,
    **PRODUCTION_MACHINES_CTE,
    "fleet_health": FLEET_HEALTH_BODY,
}
FLEET_HEALTH_SQL = q.with_ctes(
    FLEET_HEALTH_CTE,
    """SELECT *, CASE WHEN health_pct >= 90 THEN 'green' WHEN health_pct >= 70 THEN 'yellow'
  ELSE 'red' END AS band FROM fleet_health""",
)


def reporting_compliance(
    period_reports: DataFrame, production: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Share of distinct production machine IDs that reported in the period."""
    ids = production.filter(F.col("machine_id").isNotNull()).select("machine_id").distinct()
    reported = ids.join(period_reports.select("machine_id"), "machine_id", "left_semi")
    df = ids.agg(F.count(F.lit(1)).alias("production_ids")).crossJoin(
        reported.agg(F.count(F.lit(1)).alias("reported_ids"))
    )
    df = df.withColumn("compliance_pct", _capped_pct(F.col("reported_ids"), F.col("production_ids")))
    return df.withColumn("band", _band(F.col("compliance_pct"), params))


REPORTING_COMPLIANCE_BODY = f"""SELECT production_ids, reported_ids,
  CASE WHEN production_ids > 0 THEN least({q.round_exact('100.0 * reported_ids / production_ids', 1)}, 100.0)
       ELSE 0.0 END AS compliance_pct
FROM (SELECT count(*) AS production_ids,
        count(*) FILTER (WHERE machine_id IN (SELECT machine_id FROM period_reports)) AS reported_ids
      FROM (SELECT DISTINCT machine_id FROM production_machines WHERE machine_id IS NOT NULL))"""
REPORTING_COMPLIANCE_CTE = {
    **PERIOD_REPORTS_CTE,
    **PRODUCTION_MACHINES_CTE,
    "reporting_compliance": REPORTING_COMPLIANCE_BODY,
}
REPORTING_COMPLIANCE_SQL = q.with_ctes(
    REPORTING_COMPLIANCE_CTE,
    """SELECT *, CASE WHEN compliance_pct >= 90 THEN 'green' WHEN compliance_pct >= 70 THEN 'yellow'
  ELSE 'red' END AS band FROM reporting_compliance""",
)

# ---------------------------------------------------------------- headline


def period_kpis(
    period_reports: DataFrame,
    machine_hours: DataFrame,
    fuel: DataFrame,
    operators: DataFrame,
    alerts: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """One row of headline figures for the period (refuels are never cut to it)."""
    days = (end - start).days + 1
    hours = machine_hours.agg(F.coalesce(F.sum("total_hours"), F.lit(0.0)).alias("total_hours"))
    litres = fuel.agg(F.coalesce(F.sum("total_litres"), F.lit(0.0)).alias("total_litres"))
    facts = period_reports.agg(
        F.coalesce(distinct_with_null("machine_id"), F.lit(0)).cast("long").alias("machines"),
        F.count(F.lit(1)).alias("reports"),
    )
    ops = operators.agg(F.count(F.lit(1)).alias("operators"))
    n_alerts = alerts.agg(F.count(F.lit(1)).alias("alerts"))
    df = hours.crossJoin(litres).crossJoin(facts).crossJoin(ops).crossJoin(n_alerts)  # one-row sides
    return df.select(
        "total_hours",
        "total_litres",
        "machines",
        "operators",
        "alerts",
        "reports",
        F.lit(days).cast("long").alias("days"),
        (F.col("total_hours") / F.lit(float(days))).alias("hours_per_day"),
        (F.col("total_litres") / F.lit(float(days))).alias("litres_per_day"),
    )


def _period_alerts_cte() -> dict[str, str]:
    """all_alerts with silence measured on the period's reports."""
    swapped = {}
    for name, body in ALL_ALERTS_CTE.items():
        if name == "silent_machines":
            body = body.replace("FROM clean_reports", "FROM period_reports")
        swapped[name] = body
    return {**PERIOD_REPORTS_CTE, **swapped}


PERIOD_ALERTS_CTE = {k if k != "all_alerts" else "period_alerts": v for k, v in _period_alerts_cte().items()}
PERIOD_KPIS_SQL = q.with_ctes(
    {
        **PERIOD_ALERTS_CTE,
        **FUEL_CONSUMPTION_CTE,
        "ranked": OPERATOR_RANKING_CTE["operator_ranking"].replace("clean_reports", "period_reports"),
    },
    """SELECT t.total_hours, f.total_litres, m.machines, o.operators, a.alerts, m.reports,
  CAST(b.p_end - b.p_start + 1 AS BIGINT) AS days,
  t.total_hours / (b.p_end - b.p_start + 1) AS hours_per_day,
  f.total_litres / (b.p_end - b.p_start + 1) AS litres_per_day
FROM (SELECT coalesce(sum(hours), 0.0) AS total_hours FROM period_reports) t,
     (SELECT coalesce(sum(total_litres), 0.0) AS total_litres FROM fuel_consumption) f,
     (SELECT count(DISTINCT machine_id) + coalesce(max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END), 0)
        AS machines, count(*) AS reports FROM period_reports) m,
     (SELECT count(*) AS operators FROM ranked) o,
     (SELECT count(*) AS alerts FROM period_alerts) a, bounds b""",
)


def executive_assessment(
    alerts: DataFrame, low: DataFrame, health: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """One recommendation from silent machines, low use, unusual refuels and health."""
    counts = alerts.agg(
        F.count_if(F.col("alert_type") == ALERT_NO_REPORT).alias("silent"),
        F.count_if(F.col("alert_type") == ALERT_UNUSUAL_FUEL).alias("unusual"),
    )
    n_low = low.agg(F.count(F.lit(1)).alias("low"))
    df = counts.crossJoin(n_low).crossJoin(health.select("health_pct"))  # one-row sides
    action = (
        F.when((F.col("silent") + F.col("low") + F.col("unusual")) == 0, "no_action")
        .when(
            F.col("health_pct") >= params.health_yellow,
            F.when(F.col("silent") > 0, "contact_sites").otherwise("review_performance"),
        )
        .otherwise("immediate_action")
    )
    return df.select("silent", "low", "unusual", "health_pct", action.alias("action"))


EXECUTIVE_ASSESSMENT_CTE = {
    **PERIOD_ALERTS_CTE,
    **FLEET_HEALTH_CTE,
    "period_machine_hours": MACHINE_HOURS_CTE["machine_hours"].replace("clean_reports", "period_reports"),
    "executive_assessment": """SELECT silent, low, unusual, health_pct,
  CASE WHEN silent + low + unusual = 0 THEN 'no_action'
       WHEN health_pct >= 70 THEN CASE WHEN silent > 0 THEN 'contact_sites' ELSE 'review_performance' END
       ELSE 'immediate_action' END AS action
FROM (SELECT count(*) FILTER (WHERE alert_type = 'NO_REPORT') AS silent,
        count(*) FILTER (WHERE alert_type = 'UNUSUAL_FUEL') AS unusual FROM period_alerts) a,
     (SELECT count(*) AS low FROM period_machine_hours WHERE hours_per_day < 4) l,
     (SELECT health_pct FROM fleet_health) h""",
}
EXECUTIVE_ASSESSMENT_SQL = q.with_ctes(EXECUTIVE_ASSESSMENT_CTE, "SELECT * FROM executive_assessment")


def operator_kpis(totals: DataFrame) -> DataFrame:
    """One row: ranked operators, mean and maximum hours, the operator ranked first."""
    first = F.struct((-F.col("total_hours")).alias("h"), F.col("operator").alias("o"))
    return totals.agg(
        F.count(F.lit(1)).alias("operators"),
        F.avg("total_hours").alias("mean_hours"),
        F.max("total_hours").alias("max_hours"),
        F.min_by("operator", first).alias("top_operator"),
    )


OPERATOR_KPIS_SQL = q.with_ctes(
    OPERATOR_RANKING_CTE,
    """SELECT count(*) AS operators, avg(total_hours) AS mean_hours, max(total_hours) AS max_hours,
  arg_min(operator, position) AS top_operator FROM operator_ranking""",
)


def fuel_kpis(fuel: DataFrame) -> DataFrame:
    """One row: litres, rows, unweighted mean of per-machine means, top consumer."""
    return fuel.agg(
        F.sum("total_litres").alias("total_litres"),
        F.count(F.lit(1)).alias("machine_rows"),
        F.avg("mean_litres").alias("mean_of_means"),
        F.min_by("machine_id", F.struct((-F.col("total_litres")).alias("l"), F.col("machine_id").alias("m"))).alias(
            "top_machine_id"
        ),
    )


FUEL_KPIS_SQL = q.with_ctes(
    FUEL_CONSUMPTION_CTE,
    """SELECT sum(total_litres) AS total_litres, count(*) AS machine_rows, avg(mean_litres) AS mean_of_means,
  (SELECT machine_id FROM fuel_consumption ORDER BY total_litres DESC, machine_id LIMIT 1) AS top_machine_id
FROM fuel_consumption""",
)

# ---------------------------------------------------------------- trends


def day_over_day(activity: DataFrame) -> DataFrame:
    """Latest versus previous day with data, for active machines and for hours."""
    last_two = top_k(activity, [F.col("work_date").desc()], 2, "_rn")
    pivot = last_two.agg(
        F.max(F.when(F.col("_rn") == 1, F.col("work_date"))).alias("latest_day"),
        F.max(F.when(F.col("_rn") == 2, F.col("work_date"))).alias("previous_day"),
        F.max(F.when(F.col("_rn") == 1, F.col("active_machines"))).cast("double").alias("m1"),
        F.max(F.when(F.col("_rn") == 2, F.col("active_machines"))).cast("double").alias("m0"),
        F.max(F.when(F.col("_rn") == 1, F.col("total_hours"))).alias("h1"),
        F.max(F.when(F.col("_rn") == 2, F.col("total_hours"))).alias("h0"),
    ).filter(F.col("previous_day").isNotNull())
    rows = pivot.select(
        "latest_day",
        "previous_day",
        F.explode(
            F.array(
                F.struct(F.lit("machines").alias("metric"), F.col("m1").alias("a"), F.col("m0").alias("b")),
                F.struct(F.lit("hours").alias("metric"), F.col("h1").alias("a"), F.col("h0").alias("b")),
            )
        ).alias("_m"),
    )
    diff = F.col("_m.a") - F.col("_m.b")
    return rows.select(
        F.col("_m.metric").alias("metric"),
        "latest_day",
        "previous_day",
        F.col("_m.a").alias("latest_value"),
        F.col("_m.b").alias("previous_value"),
        diff.alias("difference"),
        F.when(F.col("_m.b") == 0, F.lit(0.0)).otherwise(diff / F.col("_m.b") * 100).alias("percent"),
        F.when(diff > 0, "up").when(diff < 0, "down").otherwise("flat").alias("direction"),
    )


DAY_OVER_DAY_SQL = q.with_ctes(
    {
        **PERIOD_REPORTS_CTE,
        "act": f"""SELECT work_date,
  count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS m,
  {q.round_even('coalesce(sum(hours), 0.0)', 1)} AS h FROM period_reports GROUP BY work_date""",
        "two": "SELECT *, row_number() OVER (ORDER BY work_date DESC) AS rn FROM act",
        "p": """SELECT max(work_date) FILTER (WHERE rn = 1) AS d1, max(work_date) FILTER (WHERE rn = 2) AS d0,
  CAST(max(m) FILTER (WHERE rn = 1) AS DOUBLE) AS m1, CAST(max(m) FILTER (WHERE rn = 2) AS DOUBLE) AS m0,
  max(h) FILTER (WHERE rn = 1) AS h1, max(h) FILTER (WHERE rn = 2) AS h0 FROM two""",
        "v": """SELECT 'machines' AS metric, d1, d0, m1 AS a, m0 AS b FROM p WHERE d0 IS NOT NULL
  UNION ALL SELECT 'hours', d1, d0, h1, h0 FROM p WHERE d0 IS NOT NULL""",
    },
    """SELECT metric, d1 AS latest_day, d0 AS previous_day, a AS latest_value, b AS previous_value,
  a - b AS difference, CASE WHEN b = 0 THEN 0.0 ELSE (a - b) / b * 100 END AS percent,
  CASE WHEN a > b THEN 'up' WHEN a < b THEN 'down' ELSE 'flat' END AS direction FROM v""",
)

# ---------------------------------------------------------------- top lists


def fuel_share(fuel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest consumers with their percent of all litres and of the leader's."""
    order = [F.col("total_litres").desc(), F.col("machine_id").asc(), F.col("machine_name").asc_nulls_last()]
    head = top_k(fuel, order, k, "rank")
    total = fuel.agg(F.sum("total_litres").alias("_total"), F.max("total_litres").alias("_leader"))
    df = head.crossJoin(total)  # one-row side
    return df.select(
        "rank",
        "machine_id",
        "machine_name",
        "total_litres",
        F.when(F.col("_total") > 0, F.lit(100.0) * F.col("total_litres") / F.col("_total"))
        .otherwise(F.lit(0.0))
        .alias("pct_of_total"),
        F.try_divide(F.lit(100.0) * F.col("total_litres"), F.col("_leader")).alias("pct_of_leader"),
    )


FUEL_SHARE_SQL = q.with_ctes(
    FUEL_CONSUMPTION_CTE,
    """SELECT rank, machine_id, machine_name, total_litres,
  CASE WHEN t > 0 THEN 100.0 * total_litres / t ELSE 0.0 END AS pct_of_total,
  100.0 * total_litres / leader AS pct_of_leader
FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_litres DESC, machine_id, machine_name NULLS LAST)
        AS BIGINT) AS rank FROM fuel_consumption),
     (SELECT sum(total_litres) AS t, max(total_litres) AS leader FROM fuel_consumption)
WHERE rank <= 10""",
)


def _pct_of_first(value: str, first: str) -> F.Column:
    return F.when(
        F.col(first) > 0, F.least(round_exact(F.lit(100.0) * F.col(value) / F.col(first), 1), F.lit(100.0))
    ).otherwise(F.lit(0.0))


def top_machines(machine_hours: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` machine-hour rows with the most hours and their percent of the leader."""
    order = [
        F.col("total_hours").desc(),
        F.col("machine_id").asc_nulls_last(),
        F.col("machine_label").asc_nulls_last(),
        F.col("machine_type").asc_nulls_last(),
    ]
    head = top_k(machine_hours, order, k, "rank")
    leader = head.filter(F.col("rank") == 1).select(F.col("total_hours").alias("_leader"))
    return head.crossJoin(leader).select(  # one-row side
        "rank",
        "machine_id",
        "machine_label",
        "machine_type",
        "total_hours",
        _pct_of_first("total_hours", "_leader").alias("pct_of_leader"),
    )


TOP_MACHINES_SQL = q.with_ctes(
    MACHINE_HOURS_CTE,
    f"""SELECT rank, machine_id, machine_label, machine_type, total_hours,
  CASE WHEN leader > 0 THEN least({q.round_exact('100.0 * total_hours / leader', 1)}, 100.0) ELSE 0.0 END
    AS pct_of_leader
FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_hours DESC, machine_id NULLS LAST,
        machine_label NULLS LAST, machine_type NULLS LAST) AS BIGINT) AS rank,
        max(total_hours) OVER () AS leader FROM machine_hours) WHERE rank <= 5""",
)


def top_operators(totals: DataFrame, k: int = 5, positive_only: bool = False) -> DataFrame:
    """The ``k`` best-ranked operators (optionally only positive hours) with their
    ranking position and percent of the first. Positive hours rank before all
    others, so filtering first keeps the ranking's positions."""
    df = totals.filter(F.col("total_hours") > 0) if positive_only else totals
    head = top_k(df, ranking_order(), k, "position")
    leader = head.agg(F.min_by("total_hours", "position").alias("_leader"))
    return head.crossJoin(leader).select(  # one-row side
        "position",
        "operator",
        "total_hours",
        _pct_of_first("total_hours", "_leader").alias("pct_of_leader"),
    )


TOP_OPERATORS_SQL = q.with_ctes(
    OPERATOR_RANKING_CTE,
    f"""SELECT position, operator, total_hours,
  CASE WHEN leader > 0 THEN least({q.round_exact('100.0 * total_hours / leader', 1)}, 100.0) ELSE 0.0 END
    AS pct_of_leader
FROM operator_ranking, (SELECT total_hours AS leader FROM operator_ranking WHERE position = 1)
WHERE position <= 5""",
)


def top_fuel_consumers(fuel: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` machines with the most (positive) litres, named by catalog name or ID."""
    order = [F.col("total_litres").desc(), F.col("machine_id").asc(), F.col("machine_name").asc_nulls_last()]
    head = top_k(fuel.filter(F.col("total_litres") > 0), order, k, "rank")
    return head.select(
        "rank",
        "machine_id",
        F.coalesce(F.col("machine_name"), F.col("machine_id")).alias("display_name"),
        "total_litres",
        "refuel_count",
    )


TOP_FUEL_CONSUMERS_SQL = q.with_ctes(
    FUEL_CONSUMPTION_CTE,
    """SELECT rank, machine_id, coalesce(machine_name, machine_id) AS display_name, total_litres, refuel_count
FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_litres DESC, machine_id, machine_name NULLS LAST)
        AS BIGINT) AS rank FROM fuel_consumption WHERE total_litres > 0) WHERE rank <= 20""",
)


def attention_list(silent: DataFrame, low: DataFrame, k_silent: int = 12, k_low: int = 5) -> DataFrame:
    """The longest-silent production machines (never-reported first) and the lowest users."""
    s = top_k(
        silent,
        [F.col("silent_hours").desc_nulls_first(), F.col("machine_id").asc_nulls_last()],
        k_silent,
        "position",
    ).select(F.lit("silent").alias("list"), "position", "machine_id", F.col("silent_hours").alias("value"))
    lo = top_k(
        low,
        [F.col("hours_per_day").asc(), F.col("machine_id").asc_nulls_last(), F.col("machine_label").asc_nulls_last()],
        k_low,
        "position",
    ).select(F.lit("low_use").alias("list"), "position", "machine_id", F.col("hours_per_day").alias("value"))
    return s.unionByName(lo)


ATTENTION_LIST_SQL = q.with_ctes(
    {**ALL_ALERTS_CTE, **MACHINE_HOURS_CTE},
    """SELECT 'silent' AS list, position, machine_id, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY silent_hours DESC NULLS FIRST, machine_id NULLS LAST) AS BIGINT)
    AS position, machine_id, silent_hours AS value FROM silent_machines) WHERE position <= 12
UNION ALL SELECT 'low_use', position, machine_id, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY hours_per_day, machine_id NULLS LAST, machine_label NULLS LAST)
    AS BIGINT) AS position, machine_id, hours_per_day AS value FROM machine_hours WHERE hours_per_day < 4)
  WHERE position <= 5""",
)

# ---------------------------------------------------------------- digest


def _item(position: int, label: str, value: F.Column) -> F.Column:
    return F.struct(
        F.lit(position).alias("position"), F.lit(label).alias("label"), value.cast("double").alias("value")
    )


def daily_digest(
    activity: DataFrame,
    machines_top: DataFrame,
    operators: DataFrame,
    fuel: DataFrame,
    alerts_ordered: DataFrame,
    n_alerts: int = 10,
) -> DataFrame:
    """The daily digest as (section, position, label, value) rows.

    ``operators`` are the operator totals; the five best-ranked are listed.

    ``alerts_ordered`` is ``all_alerts(..., keep_order=True)``; its first
    ``n_alerts`` rows in published order are listed, then a 'more' row.
    """
    schema_cols = ["section", "position", "label", "value"]

    latest = top_k(activity, [F.col("work_date").desc()], 1, "_rn").select(
        F.lit("latest_day").alias("section"),
        F.inline(
            F.array(
                _item(1, "machines", F.col("active_machines")),
                _item(2, "operators", F.col("active_operators")),
                _item(3, "hours", F.col("total_hours")),
                _item(4, "reports", F.col("report_count")),
            )
        ),
    )
    tops = machines_top.select(
        F.lit("top_machines").alias("section"),
        F.col("rank").cast("int").alias("position"),
        F.coalesce(F.col("machine_label"), F.col("machine_id")).alias("label"),
        F.col("total_hours").alias("value"),
    )
    ops = top_k(operators, ranking_order(), 5, "position").select(
        F.lit("top_operators").alias("section"),
        F.col("position").cast("int").alias("position"),
        F.col("operator").alias("label"),
        F.col("total_hours").alias("value"),
    )
    fuel_row = fuel.agg(F.sum("total_litres").alias("_l"), F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > 0
    )
    fuel_rows = fuel_row.select(
        F.lit("fuel").alias("section"),
        F.inline(
            F.array(
                _item(1, "total_litres", F.col("_l")),
                _item(2, "machines", F.col("_n")),
            )
        ),
    )
    total = alerts_ordered.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0)
    total_row = total.select(
        F.lit("alerts").alias("section"), F.lit(1).alias("position"), F.lit("total").alias("label"),
        F.col("_n").cast("double").alias("value"),
    )
    listed = top_k(alerts_ordered, [F.col("alert_order").asc()], n_alerts, "_pos").select(
        F.lit("alert_list").alias("section"),
        F.col("_pos").cast("int").alias("position"),
        F.col("alert_type").alias("label"),
        F.lit(None).cast("double").alias("value"),
    )
    more = total.filter(F.col("_n") > n_alerts).select(
        F.lit("alert_list").alias("section"),
        F.lit(n_alerts + 1).alias("position"),
        F.lit("more").alias("label"),
        (F.col("_n") - n_alerts).cast("double").alias("value"),
    )
    parts = [latest, tops, ops, fuel_rows, total_row, listed, more]
    out = parts[0].select(*schema_cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*schema_cols))
    return out.select(
        "section", F.col("position").cast("int").alias("position"), "label", F.col("value").cast("double")
    )


DAILY_DIGEST_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        **ALL_ALERTS_CTE,
        **FUEL_CONSUMPTION_CTE,
        **OPERATOR_RANKING_CTE,
        **MACHINE_HOURS_CTE,
        "act": f"""SELECT work_date,
  count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS m,
  count(DISTINCT operator) + max(CASE WHEN operator IS NULL THEN 1 ELSE 0 END) AS o,
  {q.round_even('coalesce(sum(hours), 0.0)', 1)} AS h, count(*) AS n FROM clean_reports GROUP BY work_date""",
        "last_day": "SELECT * FROM act ORDER BY work_date DESC LIMIT 1",
        "alist": """SELECT alert_type, row_number() OVER (ORDER BY source, src_order) AS pos,
  count(*) OVER () AS total FROM all_alerts""",
    },
    """SELECT 'latest_day' AS section, 1 AS position, 'machines' AS label, CAST(m AS DOUBLE) AS value FROM last_day
UNION ALL SELECT 'latest_day', 2, 'operators', o FROM last_day
UNION ALL SELECT 'latest_day', 3, 'hours', h FROM last_day
UNION ALL SELECT 'latest_day', 4, 'reports', n FROM last_day
UNION ALL SELECT 'top_machines', rank, coalesce(machine_label, machine_id), total_hours FROM (
  SELECT *, row_number() OVER (ORDER BY total_hours DESC, machine_id NULLS LAST, machine_label NULLS LAST,
    machine_type NULLS LAST) AS rank FROM machine_hours) WHERE rank <= 5
UNION ALL SELECT 'top_operators', position, operator, total_hours FROM operator_ranking WHERE position <= 5
UNION ALL SELECT 'fuel', 1, 'total_litres', sum(total_litres) FROM fuel_consumption HAVING count(*) > 0
UNION ALL SELECT 'fuel', 2, 'machines', count(*) FROM fuel_consumption HAVING count(*) > 0
UNION ALL SELECT 'alerts', 1, 'total', count(*) FROM all_alerts HAVING count(*) > 0
UNION ALL SELECT 'alert_list', pos, alert_type, NULL FROM alist WHERE pos <= 10
UNION ALL SELECT 'alert_list', 11, 'more', max(total) - 10 FROM alist HAVING max(total) > 10""",
)

# ---------------------------------------------------------------- scorecard


def machine_scorecard(
    reports: DataFrame,
    refuels: DataFrame,
    machines: DataFrame,
    state: DataFrame,
    days_since: DataFrame,
    profile: DataFrame,
) -> DataFrame:
    """One row per machine ID seen in cleaned reports, refuels or catalog."""
    hours = reports.groupBy("machine_id").agg(F.sum("hours").alias("_h"), F.count_distinct("work_date").alias("_d"))
    fuel = refuels.groupBy("machine_id").agg(F.sum("litres").alias("_l"), F.count(F.lit(1)).alias("_n"))
    # At most one row per machine has each figure, so a maximum picks it.
    seen = hours.unionByName(fuel, allowMissingColumns=True).unionByName(machines.select("machine_id"), allowMissingColumns=True)
    figures = seen.filter(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(*(F.max(c).alias(c) for c in ("_h", "_d", "_l", "_n")))
    df = (
        figures
        .join(state.select("machine_id", "last_report_at", "last_operator"), "machine_id", "left")
        .join(days_since.select("machine_id", "days_since_report"), "machine_id", "left")
        .join(profile.select("machine_id", F.col("verdict").alias("usage_verdict")), "machine_id", "left")
    )
    h = F.coalesce(F.col("_h"), F.lit(0.0))
    lt = F.coalesce(F.col("_l"), F.lit(0.0))
    return df.select(
        "machine_id",
        h.alias("total_hours"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("active_days"),
        lt.alias("total_litres"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("refuel_count"),
        F.when(h > 0, lt / h).alias("litres_per_hour"),
        "last_report_at",
        "last_operator",
        "days_since_report",
        "usage_verdict",
    )


MACHINE_SCORECARD_SQL = q.with_ctes(
    {**CLEAN_REFUELS_CTE, **CLEAN_MACHINES_CTE, **DAYS_SINCE_REPORT_CTE, **UTILIZATION_PROFILE_CTE},
    """SELECT i.machine_id, coalesce(h.h, 0.0) AS total_hours, coalesce(h.d, 0) AS active_days,
  coalesce(f.l, 0.0) AS total_litres, coalesce(f.n, 0) AS refuel_count,
  CASE WHEN coalesce(h.h, 0.0) > 0 THEN coalesce(f.l, 0.0) / h.h END AS litres_per_hour,
  s.last_report_at, s.last_operator, d.days_since_report, u.verdict AS usage_verdict
FROM (SELECT machine_id FROM clean_reports UNION SELECT machine_id FROM clean_refuels
      UNION SELECT machine_id FROM clean_machines) i
LEFT JOIN (SELECT machine_id, coalesce(sum(hours), 0.0) AS h, count(DISTINCT work_date) AS d
           FROM clean_reports GROUP BY 1) h ON i.machine_id = h.machine_id
LEFT JOIN (SELECT machine_id, sum(litres) AS l, count(*) AS n FROM clean_refuels GROUP BY 1) f
  ON i.machine_id = f.machine_id
LEFT JOIN last_known_state s ON i.machine_id = s.machine_id
LEFT JOIN days_since_report d ON i.machine_id = d.machine_id
LEFT JOIN utilization_profile u ON i.machine_id = u.machine_id
WHERE i.machine_id IS NOT NULL""",
)

# ---------------------------------------------------------------- approximate


def litres_quantiles(refuels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per machine: refuel count and approximate median and 95th percentile of litres.

    The quantile sketch merges map-side, so the busiest machine costs no more
    than a quiet one at the reducer.
    """
    return (
        refuels.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("refuels"),
            F.percentile_approx("litres", 0.5, accuracy).alias("p50_litres"),
            F.percentile_approx("litres", 0.95, accuracy).alias("p95_litres"),
        )
    )
