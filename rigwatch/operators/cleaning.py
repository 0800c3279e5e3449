"""Cleaning and light typing of the raw exports, periods and production filter.

Two flavours of cleaned facts exist on purpose:

- ``clean_reports`` / ``clean_refuels`` feed the published metrics: first row
  per ID (lowest ``src_order``), positive litres, stripped keys.
- ``history_reports`` / ``history_refuels`` feed history and report control:
  no deduplication and no stripping, so repeated rows count there.

"First row per ID" uses ``row_number() == 1`` over ``src_order``; Spark turns
that filter into a partial WindowGroupLimit below the shuffle, so each map
task ships at most one row per ID, even for the group of NULL IDs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import nan_to_null, strip
from rigwatch.functions.dates import as_date_lit
from rigwatch.operators import sqltext as q
from rigwatch.params import DEFAULT_PARAMS, FleetParams


def keep_first(df: DataFrame, key: str, order: str = "src_order") -> DataFrame:
    """Keep, per ``key`` value (NULL is one value), the row with the lowest ``order``."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _replace(df: DataFrame, **cols) -> DataFrame:
    """withColumns that keeps column positions (withColumns already does)."""
    return df.withColumns(cols)


# ---------------------------------------------------------------- reports


def tidy_reports(kept: DataFrame) -> DataFrame:
    """The per-row part of report cleaning: NaN hours to NULL, stripped keys, work_date."""
    df = _replace(
        kept,
        hours=nan_to_null("hours"),
        machine_id=strip("machine_id"),
        machine_label=strip("machine_label"),
        user_id=strip("user_id"),
        operator=strip("operator"),
    )
    return df.withColumn("work_date", F.to_date("started_at"))


def clean_reports(raw: DataFrame) -> DataFrame:
    """Drop rows without start time, first row per report ID, strip keys, add work_date.

    NaN hours become NULL; zero, negative and huge hours stay.
    """
    df = raw.filter(F.col("started_at").isNotNull())
    return tidy_reports(keep_first(df, "report_id"))


CLEAN_REPORTS_SQL = f"""
SELECT report_id, {q.strip('machine_id')} AS machine_id, {q.strip('machine_label')} AS machine_label,
       machine_type, {q.strip('user_id')} AS user_id, {q.strip('operator')} AS operator,
       started_at, ended_at, {q.nan_null('hours')} AS hours, site_text, description, synced_at,
       src_order, CAST(started_at AS DATE) AS work_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY src_order) AS rn
  FROM work_reports WHERE started_at IS NOT NULL
) WHERE rn = 1
"""
CLEAN_REPORTS_CTE = {"clean_reports": CLEAN_REPORTS_SQL}


def history_reports(raw: DataFrame) -> DataFrame:
    """Reports with a machine and a start time, every row kept, missing hours as 0."""
    df = raw.filter(F.col("started_at").isNotNull() & F.col("machine_id").isNotNull())
    return df.select(
        "report_id",
        "machine_id",
        "operator",
        "started_at",
        F.to_date("started_at").alias("work_date"),
        F.coalesce(nan_to_null("hours"), F.lit(0.0)).alias("hours"),
        "site_text",
        "src_order",
    )


HISTORY_REPORTS_SQL = f"""
SELECT report_id, machine_id, operator, started_at, CAST(started_at AS DATE) AS work_date,
       coalesce({q.nan_null('hours')}, 0.0) AS hours, site_text, src_order
FROM work_reports WHERE started_at IS NOT NULL AND machine_id IS NOT NULL
"""
HISTORY_REPORTS_CTE = {"history_reports": HISTORY_REPORTS_SQL}


def report_days(history: DataFrame) -> DataFrame:
    """History reports reduced to one row per machine and work date.

    Every history rule except the site timeline needs only day-level facts, so
    they all read this rollup instead of the raw rows: report rows and hours,
    the latest start time, and the latest (start, src_order, value) of the
    operator and of the site text among rows where each is set.
    """

    def last_of(c: str) -> F.Column:
        item = F.struct("started_at", "src_order", F.col(c).alias("v"))
        return F.max(F.when(F.col(c).isNotNull(), item))

    return history.groupBy("machine_id", "work_date").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("hours").alias("hours"),
        F.max("started_at").alias("last_started_at"),
        last_of("operator").alias("last_operator"),
        last_of("site_text").alias("last_site"),
    )


# ---------------------------------------------------------------- refuels


def tidy_refuels(kept: DataFrame) -> DataFrame:
    """The per-row part of refuel cleaning: NaN litres and odometer to NULL, stripped machine ID."""
    df = _replace(kept, litres=nan_to_null("litres"), odometer=nan_to_null("odometer"))
    return df.withColumn("machine_id", strip("machine_id"))


def clean_refuels(raw: DataFrame) -> DataFrame:
    """Positive litres, stripped machine ID, then the first remaining row per refuel ID."""
    df = tidy_refuels(raw).filter(F.col("litres") > 0)
    return keep_first(df, "refuel_id")


CLEAN_REFUELS_SQL = f"""
SELECT refuel_id, machine_id, refuel_date, refueled_at, litres, odometer, site_ref, user_id,
       synced_at, src_order
FROM (
  SELECT refuel_id, {q.strip('machine_id')} AS machine_id, refuel_date, refueled_at,
         {q.nan_null('litres')} AS litres, {q.nan_null('odometer')} AS odometer, site_ref,
         user_id, synced_at, src_order,
         row_number() OVER (PARTITION BY refuel_id ORDER BY src_order) AS rn
  FROM fuel_refuels WHERE {q.nan_null('litres')} > 0
) WHERE rn = 1
"""
CLEAN_REFUELS_CTE = {"clean_refuels": CLEAN_REFUELS_SQL}


def history_refuels(raw: DataFrame) -> DataFrame:
    """Refuels with a machine, every row kept, missing litres as 0, plus the refuel day."""
    df = raw.filter(F.col("machine_id").isNotNull())
    return df.select(
        "refuel_id",
        "machine_id",
        "refuel_date",
        F.to_date("refuel_date").alias("refuel_day"),
        F.coalesce(nan_to_null("litres"), F.lit(0.0)).alias("litres"),
        "site_ref",
        "src_order",
    )


HISTORY_REFUELS_SQL = f"""
SELECT refuel_id, machine_id, refuel_date, CAST(refuel_date AS DATE) AS refuel_day,
       coalesce({q.nan_null('litres')}, 0.0) AS litres, site_ref, src_order
FROM fuel_refuels WHERE machine_id IS NOT NULL
"""
HISTORY_REFUELS_CTE = {"history_refuels": HISTORY_REFUELS_SQL}


def refuel_days(history: DataFrame) -> DataFrame:
    """Dated history refuels reduced to one row per machine and refuel day.

    ``litres_at_midnight`` sums the refuels stamped exactly at 00:00, which a
    window ending at a midnight still includes.
    """
    dated = history.filter(F.col("refuel_day").isNotNull())
    at_midnight = F.col("refuel_date") == F.col("refuel_day").cast("timestamp_ntz")
    return dated.groupBy("machine_id", "refuel_day").agg(
        F.sum("litres").alias("litres"),
        F.sum(F.when(at_midnight, F.col("litres"))).alias("litres_at_midnight"),
        F.max("refuel_date").alias("last_refuel_date"),
    )


# ---------------------------------------------------------------- catalog


def clean_machines(raw: DataFrame) -> DataFrame:
    """Drop rows without machine ID, strip ID and status, NaN meters to NULL; no dedup."""
    df = raw.filter(F.col("machine_id").isNotNull())
    return _replace(
        df,
        machine_id=strip("machine_id"),
        status=strip("status"),
        hour_meter=nan_to_null("hour_meter"),
        km_meter=nan_to_null("km_meter"),
    )


CLEAN_MACHINES_SQL = f"""
SELECT {q.strip('machine_id')} AS machine_id, machine_name, machine_type, raw_code,
       equipment_family, {q.strip('status')} AS status, {q.nan_null('hour_meter')} AS hour_meter,
       {q.nan_null('km_meter')} AS km_meter, hours_updated_at, km_updated_at, hour_meter_at,
       km_meter_at, updated_at, src_order
FROM machine_catalog WHERE machine_id IS NOT NULL
"""
CLEAN_MACHINES_CTE = {"clean_machines": CLEAN_MACHINES_SQL}


def production_machines(machines: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Cleaned catalog rows whose status is exactly one of the production states."""
    return machines.filter(F.col("status").isin(list(params.production_states))).select(
        "machine_id", "machine_name", "machine_type", "status", "equipment_family", "src_order"
    )


PRODUCTION_MACHINES_SQL = q.with_ctes(
    CLEAN_MACHINES_CTE,
    """SELECT machine_id, machine_name, machine_type, status, equipment_family, src_order
FROM clean_machines WHERE status IN ('En producción', 'En Producción')""",
)
PRODUCTION_MACHINES_CTE = {
    **CLEAN_MACHINES_CTE,
    "production_machines": """SELECT machine_id, machine_name, machine_type, status,
  equipment_family, src_order FROM clean_machines
  WHERE status IN ('En producción', 'En Producción')""",
}

# ---------------------------------------------------------------- periods


def period_bounds(reports: DataFrame) -> DataFrame:
    """First and last work date of cleaned reports and the day count; no row if empty."""
    agg = reports.agg(
        F.min("work_date").alias("period_start"), F.max("work_date").alias("period_end")
    )
    return agg.filter(F.col("period_start").isNotNull()).withColumn(
        "period_days", (F.datediff("period_end", "period_start") + 1).cast("long")
    )


PERIOD_BOUNDS_SQL = q.with_ctes(
    CLEAN_REPORTS_CTE,
    """SELECT period_start, period_end, CAST(period_end - period_start + 1 AS BIGINT) AS period_days
FROM (SELECT min(work_date) AS period_start, max(work_date) AS period_end FROM clean_reports)
WHERE period_start IS NOT NULL""",
)

# Default parameters of the reference SQL: the data's own period, and "today"
# as the day after its last work date.
BOUNDS_CTE = {
    **CLEAN_REPORTS_CTE,
    "bounds": """SELECT min(work_date) AS p_start, max(work_date) AS p_end,
  CAST(max(work_date) + INTERVAL 1 DAY AS DATE) AS p_today FROM clean_reports""",
}


def reported_period(raw: DataFrame) -> DataFrame:
    """One row (period_start, period_end): the first and last work date of the
    cleaned reports, computed from the raw rows by an aggregate instead of the
    keep-first window. Per report ID (NULL is one ID) it takes the start time of
    the lowest-src_order row that has one, which is exactly the row cleaning keeps."""
    dated = raw.filter(F.col("started_at").isNotNull())
    firsts = dated.groupBy("report_id").agg(F.min_by("started_at", "src_order").alias("_t"))
    return firsts.agg(
        F.min(F.to_date("_t")).alias("period_start"), F.max(F.to_date("_t")).alias("period_end")
    )


def resolve_period(
    reports: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> tuple[dt.date | None, dt.date | None]:
    """Fill an absent start or end from the data's own period (a one-row aggregate).

    Raises ``ValueError`` when the resolved start is after the end.
    """
    if start is None or end is None:
        row = reports.agg(F.min("work_date").alias("s"), F.max("work_date").alias("e")).first()
        start = start if start is not None else row["s"]
        end = end if end is not None else row["e"]
    check_period(start, end)
    return start, end


def check_period(start, end) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"period start {start} is after its end {end}")


def filter_period(reports: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Cleaned reports with ``start <= work_date <= end``; start after end is an error."""
    check_period(start, end)
    return reports.filter(F.col("work_date").between(as_date_lit(start), as_date_lit(end)))


def period_reports(reports: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The published projection of ``filter_period``."""
    return filter_period(reports, start, end).select(
        "report_id",
        "machine_id",
        "machine_label",
        "machine_type",
        "user_id",
        "operator",
        "started_at",
        "hours",
        "site_text",
        "src_order",
        "work_date",
    )


PERIOD_REPORTS_CTE = {
    **BOUNDS_CTE,
    "period_reports": """SELECT r.* FROM clean_reports r, bounds b
  WHERE r.work_date BETWEEN b.p_start AND b.p_end""",
}
PERIOD_REPORTS_SQL = q.with_ctes(
    PERIOD_REPORTS_CTE,
    """SELECT report_id, machine_id, machine_label, machine_type, user_id, operator, started_at,
  hours, site_text, src_order, work_date FROM period_reports""",
)
