"""What happens over time: machines at work on a site at once, and hours between refuels.

Both are running sums over events. They are taken per day first and carried
from day to day by one row per day, so a site or machine with very many events
is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import normalize_site
from rigwatch.functions.dates import micros_between
from rigwatch.operators import sqltext as q
from rigwatch.operators.audit import stretches
from rigwatch.operators.cleaning import CLEAN_REFUELS_CTE, CLEAN_REPORTS_CTE
from rigwatch.session import landed

_HOUR = 3_600_000_000


def _by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Cut intervals at each midnight; adds ``day``."""
    # The last moment before the end says which day is the last one touched.
    days = F.sequence(F.to_date(start), F.to_date(F.col(end) - F.expr("INTERVAL 0.000001 SECOND")))
    cut = intervals.withColumn("day", F.explode(days))
    midnight = F.col("day").cast("timestamp_ntz")
    return cut.withColumns(
        {start: F.greatest(start, midnight), end: F.least(end, F.date_add("day", 1).cast("timestamp_ntz"))}
    )


def _worked(reports: DataFrame, hours: str) -> DataFrame:
    """Add ``until``: ``hours`` after the start."""
    return reports.withColumn("until", F.timestamp_add("MICROSECOND", F.round(F.col(hours) * _HOUR).cast("long"), F.col("started_at")))


# ---------------------------------------------------------------- machines at once


def peak_site_machines(reports: DataFrame) -> DataFrame:
    """Per site the most machines at work at once, the first moment with so many, and when the first of them left.

    Reports without an end last their typed ``hours``. Those not longer than 0 or
    longer than 24 hours are left out as typing errors. A machine with several
    reports at once counts once.
    """
    sited = reports.filter(F.col("machine_id").isNotNull()).withColumn("site", normalize_site("site_text"))
    typed = F.when(F.col("hours").between(-1e6, 1e6), F.col("hours"))
    ends = _worked(sited.filter(F.col("site") != "").withColumn("_typed", typed), "_typed")
    spans = ends.select("site", "machine_id", "started_at", F.coalesce("ended_at", "until").alias("until"))
    length = micros_between(F.col("started_at"), F.col("until"))
    spans = _by_day(spans.filter((length > 0) & (length <= 24 * _HOUR)), "started_at", "until")
    runs = stretches(spans, ["site", "machine_id", "day"], "started_at", "until", "run")
    runs = runs.groupBy("site", "machine_id", "day", "run").agg(F.max("until").alias("until"))
    change = F.explode(F.array(F.struct(F.col("run").alias("at"), F.lit(1).alias("by")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("by"))))
    changes = runs.select("site", change.alias("c")).groupBy("site", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
    changes = landed(changes.withColumn("day", F.to_date("at")), "site-changes")

    so_far = Window.partitionBy("site", "day").orderBy("at")
    earlier = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("site", "day").agg(F.sum("by").alias("net"))
    days = days.select("site", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    steps = changes.withColumn("own", F.sum("by").over(so_far)).join(days, ["site", "day"])
    steps = landed(steps.select("site", "at", (F.col("own") + F.col("carried")).alias("machines")), "site-steps")
    peaks = steps.groupBy("site").agg(F.max("machines").alias("peak_machines"))
    peaks = steps.join(peaks, "site").filter("machines = peak_machines").groupBy("site", "peak_machines").agg(F.min("at").alias("peak_from"))
    after = steps.join(peaks, "site").filter("at > peak_from AND machines < peak_machines")
    return after.groupBy("site", "peak_machines", "peak_from").agg(F.min("at").alias("peak_until"))


PEAK_SITE_MACHINES_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        "spans": f"""SELECT {q.norm_site('site_text')} AS site, machine_id, started_at AS a,
  coalesce(ended_at, started_at + to_microseconds(CAST(round(hours * 3.6e9) AS BIGINT))) AS b
FROM clean_reports WHERE machine_id IS NOT NULL AND {q.norm_site('site_text')} <> ''""",
        "valid": "SELECT * FROM spans WHERE b > a AND b - a <= INTERVAL 24 HOUR",
        "moments": "SELECT site, a AS t FROM valid UNION SELECT site, b FROM valid",
        "counts": """SELECT m.site, m.t, count(DISTINCT machine_id) AS n FROM moments m
LEFT JOIN valid v ON v.site = m.site AND v.a <= m.t AND m.t < v.b GROUP BY 1, 2""",
        "peaks": """SELECT site, n, min(t) AS t FROM (SELECT *, max(n) OVER (PARTITION BY site) AS most FROM counts)
WHERE n = most GROUP BY site, n""",
    },
    """SELECT p.site, p.n AS peak_machines, p.t AS peak_from, min(c.t) AS peak_until
FROM peaks p JOIN counts c ON c.site = p.site AND c.t > p.t AND c.n < p.n GROUP BY 1, 2, 3""",
)

# ---------------------------------------------------------------- hours per tank


def refuel_fills(refuels: DataFrame, reports: DataFrame) -> DataFrame:
    """Per refuel but a machine's last: the hours the machine worked until the next one, and litres per hour.

    A report covers its ``hours`` (above 0, at most 24) from its start, and counts for each
    fill with the part that falls into it. Refuels at the same moment are one.

    ``worked`` is all time covered before a refuel; a fill's hours are the difference between two of them.
    """
    covered = reports.filter(F.col("machine_id").isNotNull() & (F.col("hours") > 0) & (F.col("hours") <= 24))
    covered = _by_day(_worked(covered.select("machine_id", "started_at", "hours"), "hours"), "started_at", "until")
    since = F.col("day").cast("timestamp_ntz")
    pieces = covered.select(
        "machine_id", "day",
        F.explode(F.array(
            F.struct(micros_between(since, F.col("started_at")).alias("at"), F.lit(1).alias("sign")),
            F.struct(micros_between(since, F.col("until")).alias("at"), F.lit(-1).alias("sign")),
        )).alias("edge"),
    ).groupBy("machine_id", "day", "edge.at").agg(F.sum("edge.sign").alias("sign"))
    tanks = refuels.filter(F.col("machine_id").isNotNull() & F.col("refueled_at").isNotNull())
    tanks = tanks.groupBy("machine_id", "refueled_at").agg(F.sum("litres").alias("litres")).withColumn("day", F.to_date("refueled_at"))
    tanks = tanks.withColumn("at", micros_between(since, F.col("refueled_at")))
    events = pieces.unionByName(tanks, allowMissingColumns=True)

    # With each piece's start counted +1 and its end -1, time covered up to t is t * (sum of signs) - (sum of signed times).
    inside = Window.partitionBy("machine_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    worked = F.col("at") * F.coalesce(F.sum("sign").over(inside), F.lit(0)) - F.coalesce(F.sum(F.col("sign") * F.col("at")).over(inside), F.lit(0))
    points = events.withColumn("worked", worked).filter("refueled_at IS NOT NULL")
    points = landed(points.select("machine_id", "day", "refueled_at", "litres", "worked"), "refuel-points")

    totals = pieces.groupBy("machine_id", "day").agg((-F.sum(F.col("sign") * F.col("at"))).alias("total"))
    first = points.groupBy("machine_id", "day").agg(F.min(F.struct("refueled_at", "worked")).alias("first"))
    order = Window.partitionBy("machine_id").orderBy("day")
    days = totals.unionByName(first, allowMissingColumns=True).groupBy("machine_id", "day").agg(F.max("total").alias("total"), F.max("first").alias("first"))
    days = days.withColumn("carried", F.coalesce(F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    opening = F.when(F.col("first").isNotNull(), F.struct(F.col("first.refueled_at").alias("at"), (F.col("first.worked") + F.col("carried")).alias("worked")))
    days = days.withColumn("later", F.first(opening, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)))

    same_day = F.lead(F.struct(F.col("refueled_at").alias("at"), "worked")).over(Window.partitionBy("machine_id", "day").orderBy("refueled_at"))
    fills = points.withColumn("next", same_day).join(days.select("machine_id", "day", "carried", "later"), ["machine_id", "day"])
    until = F.coalesce(F.col("next.worked") + F.col("carried"), F.col("later.worked"))
    hours = (until - F.col("carried") - F.col("worked")) / F.lit(float(_HOUR))
    fills = fills.select(
        "machine_id",
        F.col("refueled_at").alias("fill_start"),
        F.coalesce("next.at", "later.at").alias("fill_end"),
        "litres",
        hours.alias("hours"),
    ).filter("fill_end IS NOT NULL")
    return fills.withColumn("litres_per_hour", F.when(F.col("hours") > 0, F.col("litres") / F.col("hours")))


REFUEL_FILLS_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        **CLEAN_REFUELS_CTE,
        "tanks": """SELECT machine_id, refueled_at AS a, lead(refueled_at) OVER (PARTITION BY machine_id ORDER BY refueled_at) AS b, litres
FROM (SELECT machine_id, refueled_at, sum(litres) AS litres FROM clean_refuels
      WHERE machine_id IS NOT NULL AND refueled_at IS NOT NULL GROUP BY 1, 2)""",
        "work": """SELECT machine_id, started_at AS a, started_at + to_microseconds(CAST(round(hours * 3.6e9) AS BIGINT)) AS b
FROM clean_reports WHERE hours > 0 AND hours <= 24""",
        "fills": """SELECT t.machine_id, t.a, t.b, t.litres,
  coalesce(sum(epoch_us(least(t.b, w.b)) - epoch_us(greatest(t.a, w.a))) FILTER (WHERE w.a IS NOT NULL), 0) / 3.6e9 AS hours
FROM tanks t LEFT JOIN work w ON w.machine_id = t.machine_id AND w.a < t.b AND w.b > t.a
WHERE t.b IS NOT NULL GROUP BY 1, 2, 3, 4""",
    },
    """SELECT machine_id, a AS fill_start, b AS fill_end, litres, hours,
  CASE WHEN hours > 0 THEN litres / hours END AS litres_per_hour FROM fills""",
)
