"""Published metrics: machine hours, fuel totals, daily activity, operator ranking.

All aggregations run as partial (map-side) plus final aggregates, so a machine
that holds a large share of the rows costs one partial row per map task, not
a hot reducer. Several distinct counts in one ``agg`` are expanded by Catalyst
into one shuffle keyed by (group, value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import normalize_site, round_even
from rigwatch.functions.dates import as_date_lit
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import (
    BOUNDS_CTE,
    CLEAN_MACHINES_CTE,
    CLEAN_REFUELS_CTE,
    CLEAN_REPORTS_CTE,
    PERIOD_REPORTS_CTE,
)
from rigwatch.operators.ordering import numbered


def distinct_with_null(c: str) -> Column:
    """Exact distinct count in which NULL counts as one more value."""
    return (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def approx_distinct_with_null(c: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count in which NULL counts as one more value."""
    return (F.approx_count_distinct(F.col(c), rsd) + F.max(F.col(c).isNull().cast("int"))).cast(
        "long"
    )


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


# ---------------------------------------------------------------- machine hours


def machine_hours(reports: DataFrame) -> DataFrame:
    """Per (machine_id, machine_label, machine_type), NULLs as their own groups."""
    agg = reports.groupBy("machine_id", "machine_label", "machine_type").agg(
        _sum0("hours").alias("total_hours"),
        F.count_distinct("work_date").alias("active_days"),
        F.max("started_at").alias("last_report_at"),
        F.count("report_id").alias("report_count"),
    )
    return agg.withColumn(
        "hours_per_day", round_even(F.col("total_hours") / F.col("active_days"), 2)
    )


MACHINE_HOURS_BODY = f"""SELECT machine_id, machine_label, machine_type,
  coalesce(sum(hours), 0.0) AS total_hours, count(DISTINCT work_date) AS active_days,
  max(started_at) AS last_report_at, count(report_id) AS report_count,
  {q.round_even('coalesce(sum(hours), 0.0) / count(DISTINCT work_date)', 2)} AS hours_per_day
FROM clean_reports GROUP BY machine_id, machine_label, machine_type"""
MACHINE_HOURS_SQL = q.with_ctes(CLEAN_REPORTS_CTE, MACHINE_HOURS_BODY)
MACHINE_HOURS_CTE = {**CLEAN_REPORTS_CTE, "machine_hours": MACHINE_HOURS_BODY}

# ---------------------------------------------------------------- fuel


def fuel_totals(refuels: DataFrame) -> DataFrame:
    """Per non-null machine: total and mean litres (1 place), count, latest refuel time."""
    agg = (
        refuels.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.sum("litres").alias("_sum"),
            F.count(F.lit(1)).alias("refuel_count"),
            F.avg("litres").alias("_avg"),
            F.max("refueled_at").alias("last_refuel_at"),
        )
    )
    return agg.select(
        "machine_id",
        round_even("_sum", 1).alias("total_litres"),
        "refuel_count",
        round_even("_avg", 1).alias("mean_litres"),
        "last_refuel_at",
    )


FUEL_TOTALS_BODY = f"""SELECT machine_id, {q.round_even('sum(litres)', 1)} AS total_litres,
  count(*) AS refuel_count, {q.round_even('avg(litres)', 1)} AS mean_litres,
  max(refueled_at) AS last_refuel_at
FROM clean_refuels WHERE machine_id IS NOT NULL GROUP BY machine_id"""
FUEL_TOTALS_SQL = q.with_ctes(CLEAN_REFUELS_CTE, FUEL_TOTALS_BODY)
FUEL_TOTALS_CTE = {**CLEAN_REFUELS_CTE, "fuel_totals": FUEL_TOTALS_BODY}


def fuel_consumption(totals: DataFrame, machines: DataFrame) -> DataFrame:
    """fuel_totals with catalog name and type; an ID with two names gives two rows."""
    names = machines.select("machine_id", "machine_name", "machine_type").distinct()
    return totals.join(names, "machine_id", "left").select(
        "machine_id",
        "total_litres",
        "refuel_count",
        "mean_litres",
        "last_refuel_at",
        "machine_name",
        "machine_type",
    )


FUEL_CONSUMPTION_BODY = """SELECT t.machine_id, t.total_litres, t.refuel_count, t.mean_litres,
  t.last_refuel_at, m.machine_name, m.machine_type
FROM fuel_totals t LEFT JOIN (SELECT DISTINCT machine_id, machine_name, machine_type
  FROM clean_machines) m ON t.machine_id = m.machine_id"""
FUEL_CONSUMPTION_CTE = {
    **FUEL_TOTALS_CTE,
    **CLEAN_MACHINES_CTE,
    "fuel_consumption": FUEL_CONSUMPTION_BODY,
}
FUEL_CONSUMPTION_SQL = q.with_ctes(FUEL_CONSUMPTION_CTE, "SELECT * FROM fuel_consumption")


def daily_fuel(refuels: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fleet litres per refuel date within [start, end]; undated refuels are excluded."""
    day = F.to_date("refuel_date")
    return (
        refuels.filter(day.between(as_date_lit(start), as_date_lit(end)))
        .groupBy(day.alias("day"))
        .agg(F.sum("litres").alias("litres"))
    )


DAILY_FUEL_BODY = """SELECT CAST(refuel_date AS DATE) AS day, sum(litres) AS litres
FROM clean_refuels, bounds
WHERE CAST(refuel_date AS DATE) BETWEEN bounds.p_start AND bounds.p_end
GROUP BY 1"""
DAILY_FUEL_CTE = {**BOUNDS_CTE, **CLEAN_REFUELS_CTE, "daily_fuel": DAILY_FUEL_BODY}
DAILY_FUEL_SQL = q.with_ctes(DAILY_FUEL_CTE, "SELECT * FROM daily_fuel")


def period_litres(refuels: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per non-null machine: litres of cleaned refuels dated within [start, end]."""
    day = F.to_date("refuel_date")
    return (
        refuels.filter(day.between(as_date_lit(start), as_date_lit(end)))
        .filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.sum("litres").alias("litres"))
    )


PERIOD_LITRES_BODY = """SELECT machine_id, sum(litres) AS litres FROM clean_refuels, bounds
WHERE CAST(refuel_date AS DATE) BETWEEN bounds.p_start AND bounds.p_end AND machine_id IS NOT NULL
GROUP BY machine_id"""
PERIOD_LITRES_CTE = {**BOUNDS_CTE, **CLEAN_REFUELS_CTE, "period_litres": PERIOD_LITRES_BODY}
PERIOD_LITRES_SQL = q.with_ctes(PERIOD_LITRES_CTE, "SELECT * FROM period_litres")

# ---------------------------------------------------------------- daily activity


def daily_activity(reports: DataFrame, approximate: bool = False) -> DataFrame:
    """Per work date: distinct machines and operators (NULL counts once), hours, reports.

    With ``approximate`` the two distinct counts use HyperLogLog++ sketches
    (relative error about 1%), which merge map-side instead of shuffling every
    distinct (date, value) pair.
    """
    distinct = approx_distinct_with_null if approximate else distinct_with_null
    agg = reports.groupBy("work_date").agg(
        distinct("machine_id").alias("active_machines"),
        distinct("operator").alias("active_operators"),
        _sum0("hours").alias("_hours"),
        F.count(F.lit(1)).alias("report_count"),
    )
    return agg.select(
        "work_date",
        "active_machines",
        "active_operators",
        round_even("_hours", 1).alias("total_hours"),
        "report_count",
    )


DAILY_ACTIVITY_BODY = f"""SELECT work_date,
  count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS active_machines,
  count(DISTINCT operator) + max(CASE WHEN operator IS NULL THEN 1 ELSE 0 END) AS active_operators,
  {q.round_even('coalesce(sum(hours), 0.0)', 1)} AS total_hours, count(*) AS report_count
FROM clean_reports GROUP BY work_date"""
DAILY_ACTIVITY_SQL = q.with_ctes(CLEAN_REPORTS_CTE, DAILY_ACTIVITY_BODY)


def trend_stats(activity: DataFrame, fuel: DataFrame) -> DataFrame:
    """Min, mean and max of daily machines, hours and litres over days with data."""

    def stats(df: DataFrame, metric: str, col: str) -> DataFrame:
        v = F.col(col).cast("double")
        return df.agg(
            F.lit(metric).alias("metric"),
            F.min(v).alias("min_value"),
            F.avg(v).alias("mean_value"),
            F.max(v).alias("max_value"),
        )

    return (
        stats(activity, "machines", "active_machines")
        .unionByName(stats(activity, "hours", "total_hours"))
        .unionByName(stats(fuel, "litres", "litres"))
    )


TREND_STATS_SQL = q.with_ctes(
    {
        **PERIOD_REPORTS_CTE,
        **CLEAN_REFUELS_CTE,
        "act": DAILY_ACTIVITY_BODY.replace("FROM clean_reports", "FROM period_reports"),
        "daily_fuel": DAILY_FUEL_BODY,
    },
    """SELECT 'machines' AS metric, CAST(min(active_machines) AS DOUBLE) AS min_value,
  avg(active_machines) AS mean_value, CAST(max(active_machines) AS DOUBLE) AS max_value FROM act
UNION ALL SELECT 'hours', min(total_hours), avg(total_hours), max(total_hours) FROM act
UNION ALL SELECT 'litres', min(litres), avg(litres), max(litres) FROM daily_fuel""",
)

# ---------------------------------------------------------------- period hours


def period_hours(reports: DataFrame) -> DataFrame:
    """Per non-null machine ID of period reports: hours and hours per active day."""
    agg = (
        reports.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(_sum0("hours").alias("hours"), F.count_distinct("work_date").alias("_days"))
    )
    return agg.select(
        "machine_id", "hours", round_even(F.col("hours") / F.col("_days"), 1).alias("hours_per_day")
    )


PERIOD_HOURS_BODY = f"""SELECT machine_id, coalesce(sum(hours), 0.0) AS hours,
  {q.round_even('coalesce(sum(hours), 0.0) / count(DISTINCT work_date)', 1)} AS hours_per_day
FROM period_reports WHERE machine_id IS NOT NULL GROUP BY machine_id"""
PERIOD_HOURS_CTE = {**PERIOD_REPORTS_CTE, "period_hours": PERIOD_HOURS_BODY}
PERIOD_HOURS_SQL = q.with_ctes(PERIOD_HOURS_CTE, "SELECT * FROM period_hours")

# ---------------------------------------------------------------- operators


def ranking_order() -> list[Column]:
    """Ranking order of operators: most hours first, ties by name (binary order)."""
    return [F.col("total_hours").desc(), F.col("operator").asc()]


def operator_totals(reports: DataFrame) -> DataFrame:
    """Per operator name (NULL and 'nan' left out): hours, days, reports, machines,
    hours per day. The ranking numbers these rows; results that need only its head
    or its size read them directly."""
    named = reports.filter(F.col("operator").isNotNull() & (F.col("operator") != "nan"))
    agg = named.groupBy("operator").agg(
        _sum0("hours").alias("total_hours"),
        F.count_distinct("work_date").alias("active_days"),
        F.count("report_id").alias("report_count"),
        distinct_with_null("machine_id").alias("machine_count"),
    )
    return agg.withColumn(
        "hours_per_day", round_even(F.col("total_hours") / F.col("active_days"), 2)
    )


def operator_ranking(totals: DataFrame) -> DataFrame:
    """Operators numbered 1..n by total hours, ties by name; positions never shared."""
    ranked = numbered(totals, ranking_order())
    return ranked.select(
        "position",
        "operator",
        "total_hours",
        "active_days",
        "report_count",
        "machine_count",
        "hours_per_day",
    )


def operator_ranking_body(source: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY total_hours DESC, operator) AS BIGINT) AS position,
  operator, total_hours, active_days, report_count, machine_count,
  {q.round_even('total_hours / active_days', 2)} AS hours_per_day
FROM (SELECT operator, coalesce(sum(hours), 0.0) AS total_hours,
        count(DISTINCT work_date) AS active_days, count(report_id) AS report_count,
        count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS machine_count
      FROM {source} WHERE operator IS NOT NULL AND operator <> 'nan' GROUP BY operator)"""


OPERATOR_RANKING_CTE = {**CLEAN_REPORTS_CTE, "operator_ranking": operator_ranking_body("clean_reports")}
OPERATOR_RANKING_SQL = q.with_ctes(OPERATOR_RANKING_CTE, "SELECT * FROM operator_ranking")


# ---------------------------------------------------------------- site and week views


def site_activity(reports: DataFrame, refuel_sites: DataFrame) -> DataFrame:
    """Per normalized work site and day: machines seen, reports, report hours, litres.

    Reports count at their typed site, refuels at their resolved site
    (``refuel_sites`` rows with the refuel's ``litres``); blank sites are left
    out. A
    machine counts once per site and day whether it reported, refuelled or both.
    """
    rep = reports.select(
        normalize_site("site_text").alias("site"),
        F.col("work_date").alias("day"),
        "machine_id",
        F.lit(1).alias("_report"),
        F.col("hours").alias("_hours"),
        F.lit(None).cast("double").alias("_litres"),
    )
    fuel = refuel_sites.filter(F.col("refuel_date").isNotNull()).select(
        "site",
        F.to_date("refuel_date").alias("day"),
        "machine_id",
        F.lit(0).alias("_report"),
        F.lit(None).cast("double").alias("_hours"),
        F.col("litres").alias("_litres"),
    )
    events = rep.unionByName(fuel).filter(F.col("site") != "")
    return events.groupBy("site", "day").agg(
        F.count_distinct("machine_id").alias("machines"),
        F.sum("_report").cast("long").alias("reports"),
        F.coalesce(F.sum("_hours"), F.lit(0.0)).alias("report_hours"),
        F.coalesce(F.sum("_litres"), F.lit(0.0)).alias("litres"),
    )


def fuel_per_hour_trend(reports: DataFrame, refuels: DataFrame) -> DataFrame:
    """Per machine and week (weeks start on Monday): hours reported, litres refuelled,
    and litres per reported hour (NULL without positive hours)."""
    hours = (
        reports.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id", F.date_trunc("week", "work_date").cast("date").alias("week"))
        .agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))
    )
    litres = (
        refuels.filter(F.col("machine_id").isNotNull() & F.col("refuel_date").isNotNull())
        .groupBy("machine_id", F.date_trunc("week", "refuel_date").cast("date").alias("week"))
        .agg(F.sum("litres").alias("litres"))
    )
    df = hours.join(litres, ["machine_id", "week"], "full")
    h = F.coalesce(F.col("hours"), F.lit(0.0))
    lt = F.coalesce(F.col("litres"), F.lit(0.0))
    return df.select(
        "machine_id",
        "week",
        h.alias("hours"),
        lt.alias("litres"),
        F.when(h > 0, round_even(lt / h, 2)).alias("litres_per_hour"),
    )


def operator_machine_hours(reports: DataFrame) -> DataFrame:
    """Hours, reports and active days of each named operator on each machine."""
    named = reports.filter(F.col("operator").isNotNull() & (F.col("operator") != "nan"))
    return named.groupBy("operator", "machine_id").agg(
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("work_date").alias("active_days"),
    )


SITE_ACTIVITY_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        **CLEAN_REFUELS_CTE,
        "site_dimension": f"""SELECT site_id, arg_max(site_name, src_order) AS site_name FROM (
  SELECT {q.strip('site_id')} AS site_id, {q.strip('site_name')} AS site_name, src_order FROM work_sites)
  WHERE site_name IS NOT NULL AND regexp_full_match(site_id, '[A-Za-z0-9]{{1,10}}') GROUP BY site_id""",
        "fuel": f"""SELECT f.machine_id, CAST(f.refuel_date AS DATE) AS day, f.litres,
  {q.norm_site('coalesce(d.site_name, ' + q.strip('f.site_ref') + ')')} AS site
  FROM clean_refuels f LEFT JOIN site_dimension d ON {q.strip('f.site_ref')} = d.site_id
  WHERE f.refuel_date IS NOT NULL""",
        "ev": f"""SELECT {q.norm_site('site_text')} AS site, work_date AS day, machine_id, 1 AS rep, hours,
  NULL::DOUBLE AS litres FROM clean_reports
  UNION ALL SELECT site, day, machine_id, 0, NULL, litres FROM fuel""",
    },
    """SELECT site, day, count(DISTINCT machine_id) AS machines, CAST(sum(rep) AS BIGINT) AS reports,
  coalesce(sum(hours), 0.0) AS report_hours, coalesce(sum(litres), 0.0) AS litres
FROM ev WHERE site <> '' GROUP BY site, day""",
)

FUEL_PER_HOUR_TREND_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        **CLEAN_REFUELS_CTE,
        "h": """SELECT machine_id, CAST(date_trunc('week', work_date) AS DATE) AS week,
  coalesce(sum(hours), 0.0) AS hours FROM clean_reports WHERE machine_id IS NOT NULL GROUP BY 1, 2""",
        "l": """SELECT machine_id, CAST(date_trunc('week', refuel_date) AS DATE) AS week, sum(litres) AS litres
  FROM clean_refuels WHERE machine_id IS NOT NULL AND refuel_date IS NOT NULL GROUP BY 1, 2""",
    },
    f"""SELECT coalesce(h.machine_id, l.machine_id) AS machine_id, coalesce(h.week, l.week) AS week,
  coalesce(h.hours, 0.0) AS hours, coalesce(l.litres, 0.0) AS litres,
  CASE WHEN coalesce(h.hours, 0.0) > 0 THEN {q.round_even('coalesce(l.litres, 0.0) / h.hours', 2)} END
    AS litres_per_hour
FROM h FULL JOIN l ON h.machine_id = l.machine_id AND h.week = l.week""",
)

OPERATOR_MACHINE_HOURS_SQL = q.with_ctes(
    PERIOD_REPORTS_CTE,
    """SELECT operator, machine_id, coalesce(sum(hours), 0.0) AS hours, count(*) AS reports,
  count(DISTINCT work_date) AS active_days FROM period_reports
WHERE operator IS NOT NULL AND operator <> 'nan' GROUP BY operator, machine_id""",
)
