"""Report control: which in-scope machines are not reporting, and where fuel was
used without reported work.

All rules run on the lightly typed history (no deduplication). Facts are first
reduced to one row per machine and day; the only per-machine windows run over
those day rows, whose count is bounded by the calendar, not by how many events
the busiest machine has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import strip
from rigwatch.functions.dates import as_date_lit
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import BOUNDS_CTE, CLEAN_REFUELS_CTE, HISTORY_REFUELS_CTE, HISTORY_REPORTS_CTE
from rigwatch.operators.ordering import numbered
from rigwatch.operators.roster import REPORTING_SCOPE_CTE
from rigwatch.params import DEFAULT_PARAMS, NEVER_REPORTED_DAYS, FleetParams

LEVEL_CRITICAL = "critical"
LEVEL_FOLLOW_UP = "follow_up"

# ---------------------------------------------------------------- report control


def report_control(
    scope: DataFrame,
    report_days: DataFrame,
    today: dt.date,
    params: FleetParams = DEFAULT_PARAMS,
) -> DataFrame:
    """In-scope machines that have not reported today, longest silence first.

    days_since is ``today - last work date`` (999 when never reported); rows
    with fewer than one day are dropped. Critical from ``critical_days`` on.
    """
    last = report_days.groupBy("machine_id").agg(F.max("work_date").alias("last_report_date"))
    df = scope.join(last, "machine_id", "left")
    days = F.coalesce(
        F.datediff(as_date_lit(today), F.col("last_report_date")), F.lit(NEVER_REPORTED_DAYS)
    ).cast("long")
    df = df.select(
        "code",
        "machine_id",
        "last_report_date",
        days.alias("days_since"),
        F.col("last_report_date").isNull().alias("never_reported"),
    ).filter(F.col("days_since") >= 1)
    df = df.withColumn(
        "level",
        F.when(F.col("days_since") >= params.critical_days, F.lit(LEVEL_CRITICAL)).otherwise(
            F.lit(LEVEL_FOLLOW_UP)
        ),
    )
    ranked = numbered(df, [F.col("days_since").desc(), F.col("code").asc()])
    return ranked.select(
        "position", "code", "machine_id", "last_report_date", "days_since", "never_reported", "level"
    )


REPORT_CONTROL_BODY = """SELECT CAST(row_number() OVER (ORDER BY days_since DESC, code) AS BIGINT) AS position,
  code, machine_id, last_report_date, days_since, never_reported,
  CASE WHEN days_since >= 5 THEN 'critical' ELSE 'follow_up' END AS level
FROM (SELECT s.code, s.machine_id, l.last_report_date,
        CAST(coalesce(b.p_today - l.last_report_date, 999) AS BIGINT) AS days_since,
        l.last_report_date IS NULL AS never_reported
      FROM reporting_scope s
      LEFT JOIN (SELECT machine_id, max(work_date) AS last_report_date FROM history_reports
                 GROUP BY machine_id) l ON s.machine_id = l.machine_id, bounds b)
WHERE days_since >= 1"""
REPORT_CONTROL_CTE = {
    **BOUNDS_CTE,
    **HISTORY_REPORTS_CTE,
    **REPORTING_SCOPE_CTE,
    "report_control": REPORT_CONTROL_BODY,
}
REPORT_CONTROL_SQL = q.with_ctes(REPORT_CONTROL_CTE, "SELECT * FROM report_control")

# ---------------------------------------------------------------- control per day


def control_history(
    scope: DataFrame, report_days: DataFrame, start: dt.date, end: dt.date, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Report control for every day of a period: machines up to date, to follow up and critical.

    A report day moves its machine to "up to date", the day after to "follow
    up" and ``critical_days`` later to "critical", unless the next report comes first.
    These moves are added up per day and then over the calendar, so no row
    per machine and day is made.
    """
    dated = report_days.filter(F.col("work_date") <= as_date_lit(end)).select("machine_id", "work_date").distinct()
    one = Window.partitionBy("code").orderBy("work_date")
    days = scope.select("code", "machine_id").join(dated, "machine_id").select(
        "work_date", F.lead("work_date").over(one).alias("_next"), F.lag("work_date").over(one).alias("_last")
    )
    after = F.date_add("work_date", 1)
    late = F.least(F.date_add("work_date", params.critical_days), F.col("_next"))

    def move(day: F.Column, up_to_date: int, follow_up: int, reported: F.Column) -> F.Column:
        counts = (F.lit(up_to_date).alias("u"), F.lit(follow_up).alias("f"), reported.cast("int").alias("r"))
        return F.struct(day.alias("day"), *counts)

    moves = days.select(
        F.inline(
            F.array(
                move(F.col("work_date"), 1, 0, F.col("_last").isNull()),
                move(after, -1, 1, F.lit(0)),
                move(late, 0, -1, F.lit(0)),
            )
        )
    )
    first, last = as_date_lit(start), as_date_lit(end)
    moves = moves.groupBy(F.greatest("day", first).alias("day")).agg(
        *(F.sum(c).alias(c) for c in ("u", "f", "r"))
    )
    calendar = scope.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    counts = calendar.join(moves, "day", "left").select(
        "day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("u", "f", "r"))
    )
    total = scope.agg(F.count("*").alias("in_scope"))  # one row
    return counts.crossJoin(total).select(
        "day",
        "in_scope",
        F.col("u").alias("up_to_date"),
        F.col("f").alias("follow_up"),
        (F.col("in_scope") - F.col("u") - F.col("f")).alias("critical"),
        (F.col("in_scope") - F.col("r")).alias("never_reported"),
    )


CONTROL_HISTORY_SQL = q.with_ctes(
    {
        **BOUNDS_CTE,
        **HISTORY_REPORTS_CTE,
        **REPORTING_SCOPE_CTE,
        "calendar": "SELECT CAST(unnest(generate_series(p_start, p_end, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds",
        "silence": """SELECT c.day, s.code, c.day - max(h.work_date) AS days_since
FROM calendar c CROSS JOIN reporting_scope s
LEFT JOIN (SELECT DISTINCT machine_id, work_date FROM history_reports) h
  ON h.machine_id = s.machine_id AND h.work_date <= c.day
GROUP BY c.day, s.code""",
    },
    """SELECT c.day, count(s.code) AS in_scope, count(*) FILTER (WHERE days_since = 0) AS up_to_date,
  count(*) FILTER (WHERE days_since BETWEEN 1 AND 4) AS follow_up,
  count(*) FILTER (WHERE s.code IS NOT NULL AND coalesce(days_since, 999) >= 5) AS critical,
  count(*) FILTER (WHERE s.code IS NOT NULL AND days_since IS NULL) AS never_reported
FROM calendar c LEFT JOIN silence s ON s.day = c.day GROUP BY c.day""",
)

# ---------------------------------------------------------------- refuel pairs


def unreported_refuel_pairs(
    scope: DataFrame,
    report_days: DataFrame,
    refuel_days: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Consecutive fuel days (d1, d2) of a machine with no report day in (d1, d2].

    Fuel days run from ``start`` 00:00 through ``end + 1 day`` 00:00 (so on the
    day after the period only refuels stamped at midnight count) and need
    positive summed litres; report days run through ``end + 1 day``. Both come
    from the machine-day rollups and are unioned per machine; one window pass
    carries the latest report day and the previous fuel day, which answers the
    interval anti-join without a join.
    """
    machines = scope.filter(F.col("machine_id").isNotNull()).select("machine_id").distinct()
    first, after = as_date_lit(start), as_date_lit(end + dt.timedelta(days=1))
    day_litres = (
        F.when(F.col("refuel_day").between(first, as_date_lit(end)), F.col("litres"))
        .when(F.col("refuel_day") == after, F.col("litres_at_midnight"))
    )
    fuel = (
        refuel_days.join(machines, "machine_id", "left_semi")
        .select("machine_id", F.col("refuel_day").alias("day"), day_litres.alias("litres"))
        .filter(F.col("litres") > 0)
        .withColumn("_fuel", F.lit(1))
    )
    worked = (
        report_days.join(machines, "machine_id", "left_semi")
        .filter(F.col("work_date").between(first, after))
        .select("machine_id", F.col("work_date").alias("day"))
        .withColumns({"litres": F.lit(None).cast("double"), "_fuel": F.lit(0)})
    )
    days = fuel.unionByName(worked)
    # Reports sort before fuel on the same day: a report on d2 covers (d1, d2].
    w = Window.partitionBy("machine_id").orderBy("day", "_fuel").rowsBetween(
        Window.unboundedPreceding, 0
    )
    days = days.withColumn(
        "_last_report", F.max(F.when(F.col("_fuel") == 0, F.col("day"))).over(w)
    )
    fuel_w = Window.partitionBy("machine_id").orderBy("day")
    pairs = (
        days.filter(F.col("_fuel") == 1)
        .withColumns(
            {
                "day_1": F.lag("day").over(fuel_w),
                "litres_1": F.lag("litres").over(fuel_w),
            }
        )
        .filter(F.col("day_1").isNotNull())
        .filter(F.col("_last_report").isNull() | (F.col("_last_report") <= F.col("day_1")))
    )
    codes = scope.filter(F.col("machine_id").isNotNull()).select("machine_id", "code")
    return pairs.join(codes, "machine_id").select(
        "machine_id",
        "code",
        "day_1",
        F.col("day").alias("day_2"),
        "litres_1",
        F.col("litres").alias("litres_2"),
    )


UNREPORTED_REFUEL_PAIRS_BODY = """SELECT f.machine_id, s.code, f.day_1, f.day AS day_2,
  f.litres_1, f.litres AS litres_2
FROM (SELECT *, lag(day) OVER w AS day_1, lag(litres) OVER w AS litres_1 FROM fuel_days
      WINDOW w AS (PARTITION BY machine_id ORDER BY day)) f
JOIN reporting_scope s ON f.machine_id = s.machine_id
WHERE f.day_1 IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM report_days r WHERE r.machine_id = f.machine_id AND r.day > f.day_1 AND r.day <= f.day)"""
UNREPORTED_REFUEL_PAIRS_CTE = {
    **BOUNDS_CTE,
    **HISTORY_REPORTS_CTE,
    **HISTORY_REFUELS_CTE,
    **REPORTING_SCOPE_CTE,
    "fuel_days": """SELECT machine_id, refuel_day AS day, sum(litres) AS litres
  FROM history_refuels, bounds
  WHERE machine_id IN (SELECT machine_id FROM reporting_scope) AND refuel_date IS NOT NULL
    AND refuel_date >= CAST(bounds.p_start AS TIMESTAMP)
    AND refuel_date <= CAST(bounds.p_end + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY machine_id, refuel_day HAVING sum(litres) > 0""",
    "report_days": """SELECT DISTINCT machine_id, work_date AS day FROM history_reports, bounds
  WHERE machine_id IN (SELECT machine_id FROM reporting_scope)
    AND work_date BETWEEN bounds.p_start AND CAST(bounds.p_end + INTERVAL 1 DAY AS DATE)""",
    "unreported_refuel_pairs": UNREPORTED_REFUEL_PAIRS_BODY,
}
UNREPORTED_REFUEL_PAIRS_SQL = q.with_ctes(
    UNREPORTED_REFUEL_PAIRS_CTE, "SELECT * FROM unreported_refuel_pairs"
)


def refuel_gap_summary(pairs: DataFrame) -> DataFrame:
    """Per machine: number of unreported refuel pairs, first day_1, last day_2."""
    return pairs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("day_1").alias("first_day"),
        F.max("day_2").alias("last_day"),
    )


REFUEL_GAP_SUMMARY_BODY = """SELECT machine_id, count(*) AS pairs, min(day_1) AS first_day,
  max(day_2) AS last_day FROM unreported_refuel_pairs GROUP BY machine_id"""
REFUEL_GAP_SUMMARY_CTE = {
    **UNREPORTED_REFUEL_PAIRS_CTE,
    "refuel_gap_summary": REFUEL_GAP_SUMMARY_BODY,
}
REFUEL_GAP_SUMMARY_SQL = q.with_ctes(REFUEL_GAP_SUMMARY_CTE, "SELECT * FROM refuel_gap_summary")

# ---------------------------------------------------------------- ledger


def daily_ledger(scope: DataFrame, report_days: DataFrame, refuel_days: DataFrame) -> DataFrame:
    """Per in-scope machine and day with any event: reports, hours, litres, reported 0/1."""
    machines = scope.filter(F.col("machine_id").isNotNull()).select("machine_id").distinct()
    worked = report_days.join(machines, "machine_id", "left_semi").select(
        "machine_id",
        F.col("work_date").alias("day"),
        F.col("report_rows").alias("report_count"),
        F.col("hours").alias("_hours"),
    )
    fuel = refuel_days.join(machines, "machine_id", "left_semi").select(
        "machine_id", F.col("refuel_day").alias("day"), F.col("litres").alias("_litres")
    )
    df = worked.join(fuel, ["machine_id", "day"], "full")
    return df.select(
        "machine_id",
        "day",
        "report_count",
        F.coalesce(F.col("_hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.col("_litres"), F.lit(0.0)).alias("litres"),
        F.col("report_count").isNotNull().cast("int").alias("reported"),
    )


DAILY_LEDGER_BODY = """SELECT coalesce(w.machine_id, f.machine_id) AS machine_id,
  coalesce(w.day, f.day) AS day, w.report_count, coalesce(w.hours, 0.0) AS hours,
  coalesce(f.litres, 0.0) AS litres, CAST(w.report_count IS NOT NULL AS INTEGER) AS reported
FROM (SELECT machine_id, work_date AS day, count(*) AS report_count, sum(hours) AS hours
      FROM history_reports WHERE machine_id IN (SELECT machine_id FROM reporting_scope)
      GROUP BY 1, 2) w
FULL JOIN (SELECT machine_id, refuel_day AS day, sum(litres) AS litres FROM history_refuels
      WHERE machine_id IN (SELECT machine_id FROM reporting_scope) AND refuel_day IS NOT NULL
      GROUP BY 1, 2) f
  ON w.machine_id = f.machine_id AND w.day = f.day"""
DAILY_LEDGER_CTE = {
    **HISTORY_REPORTS_CTE,
    **HISTORY_REFUELS_CTE,
    **REPORTING_SCOPE_CTE,
    "daily_ledger": DAILY_LEDGER_BODY,
}
DAILY_LEDGER_SQL = q.with_ctes(DAILY_LEDGER_CTE, "SELECT * FROM daily_ledger")


def recent_ledger(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Each machine's ``n`` latest ledger rows (rows, not calendar days)."""
    w = Window.partitionBy("machine_id").orderBy(F.col("day").desc())
    df = ledger.withColumn("recency", F.row_number().over(w).cast("long")).filter(
        F.col("recency") <= n
    )
    return df.select("machine_id", "day", "recency", "report_count", "hours", "litres", "reported")


RECENT_LEDGER_SQL = q.with_ctes(
    DAILY_LEDGER_CTE,
    """SELECT machine_id, day, recency, report_count, hours, litres, reported FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY machine_id ORDER BY day DESC) AS BIGINT) AS recency
  FROM daily_ledger) WHERE recency <= 10""",
)

# ---------------------------------------------------------------- alert lists


def control_alerts(control: DataFrame, gaps: DataFrame) -> DataFrame:
    """Ordered alerts per report-control row: the silence alert, then fuel without reports."""
    df = control.join(gaps.select("machine_id", "pairs", "first_day", "last_day"), "machine_id", "left")
    days = F.col("days_since").cast("string")
    silence = (
        F.when(
            F.col("never_reported"),
            F.struct(
                F.lit("no_history").alias("kind"),
                F.lit("critical").alias("severity"),
                F.concat(F.col("code"), F.lit(" has never filed a report")).alias("message"),
            ),
        )
        .when(
            F.col("level") == LEVEL_CRITICAL,
            F.struct(
                F.lit("silent_critical").alias("kind"),
                F.lit("critical").alias("severity"),
                F.concat(F.col("code"), F.lit(" has not reported for "), days, F.lit(" days")).alias(
                    "message"
                ),
            ),
        )
        .otherwise(
            F.struct(
                F.lit("silent_follow_up").alias("kind"),
                F.lit("warning").alias("severity"),
                F.concat(F.col("code"), F.lit(" has not reported for "), days, F.lit(" days")).alias(
                    "message"
                ),
            )
        )
    )
    fuel = F.when(
        F.col("pairs").isNotNull(),
        F.struct(
            F.lit("refuel_without_report").alias("kind"),
            F.lit("fuel").alias("severity"),
            F.concat(
                F.col("code"),
                F.lit(" refuelled without reports between "),
                F.col("first_day").cast("string"),
                F.lit(" and "),
                F.col("last_day").cast("string"),
                F.lit(" ("),
                F.col("pairs").cast("string"),
                F.lit(" refuel pairs)"),
            ).alias("message"),
        ),
    )
    items = F.array_compact(F.array(silence, fuel))
    exploded = df.select("code", "machine_id", F.posexplode(items).alias("_pos", "_a"))
    return exploded.select(
        "code",
        "machine_id",
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.col("_a.kind").alias("kind"),
        F.col("_a.severity").alias("severity"),
        F.col("_a.message").alias("message"),
    )


CONTROL_ALERTS_SQL = q.with_ctes(
    {**REPORT_CONTROL_CTE, **REFUEL_GAP_SUMMARY_CTE},
    """SELECT code, machine_id, 1 AS seq,
  CASE WHEN never_reported THEN 'no_history' WHEN level = 'critical' THEN 'silent_critical'
       ELSE 'silent_follow_up' END AS kind,
  CASE WHEN never_reported OR level = 'critical' THEN 'critical' ELSE 'warning' END AS severity,
  CASE WHEN never_reported THEN code || ' has never filed a report'
       ELSE code || ' has not reported for ' || days_since || ' days' END AS message
FROM report_control
UNION ALL SELECT c.code, c.machine_id, 2, 'refuel_without_report', 'fuel',
  c.code || ' refuelled without reports between ' || g.first_day || ' and ' || g.last_day || ' ('
    || g.pairs || ' refuel pairs)'
FROM report_control c JOIN refuel_gap_summary g ON c.machine_id = g.machine_id""",
)


def control_counts(control: DataFrame, pairs: DataFrame, report_days: DataFrame) -> DataFrame:
    """One row: critical and follow-up machines, machines with pairs, latest report date."""
    levels = control.agg(
        F.count_if(F.col("level") == LEVEL_CRITICAL).alias("critical"),
        F.count_if(F.col("level") == LEVEL_FOLLOW_UP).alias("follow_up"),
    )
    with_pairs = pairs.agg(F.count_distinct("machine_id").alias("machines_with_pairs"))
    latest = report_days.agg(F.max("work_date").alias("latest_report_date"))
    return levels.crossJoin(with_pairs).crossJoin(latest)  # one-row sides


CONTROL_COUNTS_SQL = q.with_ctes(
    {**REPORT_CONTROL_CTE, **UNREPORTED_REFUEL_PAIRS_CTE},
    """SELECT (SELECT count(*) FROM report_control WHERE level = 'critical') AS critical,
  (SELECT count(*) FROM report_control WHERE level = 'follow_up') AS follow_up,
  (SELECT count(DISTINCT machine_id) FROM unreported_refuel_pairs) AS machines_with_pairs,
  (SELECT max(work_date) FROM history_reports) AS latest_report_date""",
)


def filter_report_control(
    control: DataFrame,
    scope: DataFrame,
    hide_discontinued: bool = True,
    hide_never: bool = False,
    family: str | None = None,
    level: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Report-control rows with catalog status and family, narrowed by the filters.

    ``text`` is a literal, case-insensitive substring of the code.
    """
    df = control.join(scope.select("code", "status", "equipment_family"), "code", "left")
    if hide_discontinued:
        df = df.filter(~F.coalesce(F.lower(strip("status")) == "discontinuado", F.lit(False)))
    if hide_never:
        df = df.filter(~F.col("never_reported"))
    if family and family.strip():
        df = df.filter(F.col("equipment_family") == family)
    if level and level.strip():
        df = df.filter(F.col("level") == level)
    if text and text.strip():
        df = df.filter(F.lower("code").contains(text.lower()))
    return df.select("position", "code", "status", "equipment_family", "level", "never_reported")


FILTER_REPORT_CONTROL_SQL = q.with_ctes(
    REPORT_CONTROL_CTE,
    f"""SELECT c.position, c.code, s.status, s.equipment_family, c.level, c.never_reported
FROM report_control c LEFT JOIN reporting_scope s ON c.code = s.code
WHERE NOT coalesce(lower({q.strip('s.status')}) = 'discontinuado', false)""",
)


# ---------------------------------------------------------------- idle refuels


def idle_refuel_machines(
    clean_reports: DataFrame, clean_refuels: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Machines that refuelled on days they filed no report within [start, end]:
    such days, their litres and the first and last of them; most litres first.

    A lighter daily view than the refuel pairs: one anti-join of machine-days,
    then a per-machine aggregate.
    """
    day = F.to_date("refuel_date")
    fuel = clean_refuels.filter(F.col("machine_id").isNotNull() & day.between(as_date_lit(start), as_date_lit(end)))
    fuel = fuel.groupBy("machine_id", day.alias("day")).agg(F.sum("litres").alias("litres"))
    worked = clean_reports.select("machine_id", F.col("work_date").alias("day"))
    idle = fuel.join(worked, ["machine_id", "day"], "left_anti")
    per_machine = idle.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("idle_days"),
        F.sum("litres").alias("litres"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    ranked = numbered(per_machine, [F.col("litres").desc(), F.col("machine_id").asc()], "rank")
    return ranked.select("rank", "machine_id", "idle_days", "litres", "first_day", "last_day")


IDLE_REFUEL_MACHINES_SQL = q.with_ctes(
    {**BOUNDS_CTE, **CLEAN_REFUELS_CTE},
    """SELECT CAST(row_number() OVER (ORDER BY litres DESC, machine_id) AS BIGINT) AS rank, machine_id,
  idle_days, litres, first_day, last_day
FROM (SELECT machine_id, count(*) AS idle_days, sum(litres) AS litres, min(day) AS first_day, max(day) AS last_day
      FROM (SELECT machine_id, CAST(refuel_date AS DATE) AS day, sum(litres) AS litres FROM clean_refuels, bounds
            WHERE machine_id IS NOT NULL AND CAST(refuel_date AS DATE) BETWEEN bounds.p_start AND bounds.p_end
            GROUP BY 1, 2) f
      WHERE NOT EXISTS (SELECT 1 FROM clean_reports r WHERE r.machine_id = f.machine_id AND r.work_date = f.day)
      GROUP BY machine_id)""",
)
