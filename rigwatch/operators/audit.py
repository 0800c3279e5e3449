"""Checks on the exports themselves: broken links between tables, resubmitted
reports, and working time that was reported more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import nan_to_null, normalize_site, strip
from rigwatch.functions.dates import micros_between
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import CLEAN_REFUELS_CTE, CLEAN_REPORTS_CTE
from rigwatch.operators.roster import ROSTER_LINKS_CTE
from rigwatch.operators.sites import REFUEL_SITES_CTE
from rigwatch.session import landed

HOURS_PER_DAY = 24

# ---------------------------------------------------------------- links between tables


def fleet_rules(
    reports: DataFrame,
    refuels: DataFrame,
    machines: DataFrame,
    refuel_sites: DataFrame,
    sites: DataFrame,
    codes: DataFrame,
    links: DataFrame,
    roster: DataFrame,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per rule the rows it examines and those of them that break it.

    ``report_machine`` and ``refuel_machine``: the machine is in the catalog.
    ``report_site`` and ``refuel_site``: a site that is given is a known one.
    ``roster_machine``: a roster code has a catalog machine; ``machine_roster``:
    a catalog machine's code is on the roster. ``machine_repeated``: a machine has
    one catalog row. ``report_hours``: hours are given and fit into a day.
    """
    known = machines.select("machine_id").distinct()
    repeated = machines.groupBy("machine_id").count().filter("count > 1")
    names = sites.select(normalize_site("site_name").alias("_site")).distinct()
    at_site = reports.withColumn("_site", normalize_site("site_text")).filter("_site <> ''")
    fuelled = refuel_sites.withColumn("_site", F.col("site")).filter("_site <> ''")
    fits = F.coalesce(F.col("hours").between(0, HOURS_PER_DAY), F.lit(False))
    return {
        "report_machine": (reports, reports.join(known, "machine_id", "left_anti")),
        "refuel_machine": (refuels, refuels.join(known, "machine_id", "left_anti")),
        "report_site": (at_site, at_site.join(names, "_site", "left_anti").drop("_site")),
        "refuel_site": (fuelled, fuelled.join(names, "_site", "left_anti").drop("_site")),
        "roster_machine": (links, links.filter(F.col("machine_id").isNull())),
        "machine_roster": (codes, codes.join(roster.select("code"), "code", "left_anti")),
        "machine_repeated": (machines, machines.join(repeated, "machine_id", "left_semi")),
        "report_hours": (reports, reports.filter(~fits)),
    }


FLEET_DATA_AUDIT_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        **CLEAN_REFUELS_CTE,
        **ROSTER_LINKS_CTE,
        **REFUEL_SITES_CTE,
        "names": f"SELECT DISTINCT {q.norm_site('site_name')} AS name FROM site_dimension",
        "sited": f"SELECT {q.norm_site('site_text')} AS site FROM clean_reports",
        "examined": """SELECT 'report_machine' AS rule,
  NOT EXISTS (SELECT 1 FROM clean_machines m WHERE m.machine_id = r.machine_id) AS bad FROM clean_reports r
UNION ALL SELECT 'refuel_machine',
  NOT EXISTS (SELECT 1 FROM clean_machines m WHERE m.machine_id = r.machine_id) FROM clean_refuels r
UNION ALL SELECT 'report_site', site NOT IN (SELECT name FROM names) FROM sited WHERE site <> ''
UNION ALL SELECT 'refuel_site', site NOT IN (SELECT name FROM names) FROM refuel_sites WHERE site <> ''
UNION ALL SELECT 'roster_machine', machine_id IS NULL FROM roster_links
UNION ALL SELECT 'machine_roster',
  NOT EXISTS (SELECT 1 FROM fleet_roster f WHERE f.code = c.code) FROM machine_codes c
UNION ALL SELECT 'machine_repeated', count(*) OVER (PARTITION BY machine_id) > 1 FROM clean_machines
UNION ALL SELECT 'report_hours', hours IS NULL OR hours < 0 OR hours > 24 FROM clean_reports""",
        "rules": """SELECT unnest(['report_machine', 'refuel_machine', 'report_site', 'refuel_site',
  'roster_machine', 'machine_roster', 'machine_repeated', 'report_hours']) AS rule""",
    },
    """SELECT rule, count(bad) AS checked, count(*) FILTER (WHERE bad) AS failed
FROM rules LEFT JOIN examined USING (rule) GROUP BY rule""",
)

# ---------------------------------------------------------------- resubmitted reports

_TEXTS = ("machine_id", "operator", "site_text", "description")
_COMPARED = ("machine_id", "operator", "started_at", "hours", "site_text", "description")


def report_revisions(raw: DataFrame) -> DataFrame:
    """Reports with several versions, and what the latest changed against the kept one.

    Versions of a report ID differ in ``src_order``; cleaning keeps the lowest. Texts are
    compared without outer white space.
    """
    rows = raw.filter(F.col("report_id").isNotNull() & F.col("started_at").isNotNull())
    # Most reports have one version: find the others by their numbers alone, before texts are shuffled.
    several = (
        rows.groupBy("report_id")
        .agg(
            F.count_distinct("src_order").alias("versions"),
            F.min("src_order").alias("_kept"),
            F.max("src_order").alias("_latest"),
        )
        .filter("versions > 1")
    )
    ends = rows.join(several, "report_id").filter(F.col("src_order").isin(F.col("_kept"), F.col("_latest")))
    values = F.struct(
        *(strip(c).alias(c) if c in _TEXTS else nan_to_null(c).alias(c) if c == "hours" else F.col(c) for c in _COMPARED)
    )
    both = ends.groupBy("report_id", "versions").agg(
        F.min_by(values, "src_order").alias("kept"), F.max_by(values, "src_order").alias("latest")
    )

    def differs(c: str) -> Column:
        return F.when(~F.col(f"kept.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c))

    kept, latest = F.col("kept.hours"), F.col("latest.hours")
    return both.select(
        "report_id",
        "versions",
        kept.alias("kept_hours"),
        latest.alias("latest_hours"),
        (F.coalesce(latest, F.lit(0.0)) - F.coalesce(kept, F.lit(0.0))).alias("hours_change"),
        F.array_compact(F.array(*map(differs, _COMPARED))).alias("changed"),
    )


def _changed_sql() -> str:
    parts = (f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


REPORT_REVISIONS_SQL = q.with_ctes(
    {
        "versions": f"""SELECT DISTINCT report_id, src_order, started_at, {q.nan_null('hours')} AS hours,
  {', '.join(f'{q.strip(c)} AS {c}' for c in _TEXTS)}
FROM work_reports WHERE report_id IS NOT NULL AND started_at IS NOT NULL""",
        "ends": """SELECT report_id, count(*) AS versions, min(src_order) AS first, max(src_order) AS last
FROM versions GROUP BY report_id HAVING count(*) > 1""",
    },
    f"""SELECT e.report_id, e.versions, a.hours AS kept_hours, b.hours AS latest_hours,
  coalesce(b.hours, 0) - coalesce(a.hours, 0) AS hours_change, {_changed_sql()} AS changed
FROM ends e JOIN versions a ON a.report_id = e.report_id AND a.src_order = e.first
JOIN versions b ON b.report_id = e.report_id AND b.src_order = e.last""",
)

# ---------------------------------------------------------------- overlapping shifts


def overlapping_shifts(reports: DataFrame, max_shift: int = 24) -> DataFrame:
    """Groups of one operator's shifts that overlap, directly or through others.

    ``double_hours`` is the time claimed more than once. Shifts longer than
    ``max_shift`` hours are typing errors and left out; shifts that only touch don't overlap.

    Shifts are first joined into stretches per user and day, then the stretches
    of all days into groups, so a user account that a whole depot shares is
    spread over as many tasks as it has days.
    """
    length = micros_between(F.col("started_at"), F.col("ended_at"))
    shifts = (
        reports.withColumn("_length", length)
        .filter((F.col("user_id") != "") & (F.col("_length") > 0) & (F.col("_length") <= max_shift * 3_600_000_000))
        .groupBy("user_id", "work_date", "started_at", "machine_id")
        .agg(F.max("ended_at").alias("ended_at"), F.count("*").alias("_n"), F.sum("_length").alias("_length"))
    )
    shifts = landed(stretches(shifts, ["user_id", "work_date"], "started_at", "ended_at", "_stretch"), "shifts")
    runs = shifts.groupBy("user_id", "_stretch").agg(F.max("ended_at").alias("_end"))
    groups = stretches(runs, ["user_id"], "_stretch", "_end", "group_start").drop("_end")
    found = (
        shifts.join(groups, ["user_id", "_stretch"])
        .groupBy("user_id", "group_start")
        .agg(
            F.max("ended_at").alias("group_end"),
            F.sum("_n").alias("reports"),
            F.count_distinct(F.struct("machine_id")).alias("machines"),
            F.sum("_length").alias("_length"),
        )
        .filter("reports > 1")
    )
    double = F.col("_length") - micros_between(F.col("group_start"), F.col("group_end"))
    return found.select(
        "user_id", "group_start", "group_end", "reports", "machines", (double / F.lit(3.6e9)).alias("double_hours")
    )


def stretches(df: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
    """Add ``name``: the first start of the unbroken run of overlapping intervals a row belongs to."""
    order = Window.partitionBy(*keys).orderBy(start)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = df.withColumn("_open", F.when(before.isNull() | (before <= F.col(start)), F.col(start)))
    return opened.withColumn(name, F.max("_open").over(order)).drop("_open")


OVERLAPPING_SHIFTS_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        "shifts": """SELECT user_id, machine_id, started_at, ended_at FROM clean_reports
WHERE user_id <> '' AND ended_at > started_at AND ended_at - started_at <= INTERVAL 24 HOUR""",
        "opened": """SELECT *, coalesce(started_at >= max(ended_at) OVER (PARTITION BY user_id
  ORDER BY started_at, ended_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM shifts""",
        "grouped": """SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id
  ORDER BY started_at, ended_at ROWS UNBOUNDED PRECEDING) AS g FROM opened""",
    },
    """SELECT user_id, min(started_at) AS group_start, max(ended_at) AS group_end, count(*) AS reports,
  count(DISTINCT machine_id) + CAST(bool_or(machine_id IS NULL) AS BIGINT) AS machines,
  (sum(epoch_us(ended_at) - epoch_us(started_at)) - (epoch_us(max(ended_at)) - epoch_us(min(started_at)))) / 3.6e9
    AS double_hours
FROM grouped GROUP BY user_id, g HAVING count(*) > 1""",
)
