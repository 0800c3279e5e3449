"""Where the figures are heading: late reports, changed levels of use, and coming fuel needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.dates import as_date_lit
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import CLEAN_REFUELS_CTE, CLEAN_REPORTS_CTE, clean_reports
from rigwatch.operators.sites import SITE_DIMENSION_CTE

#: Days after which reports hardly arrive any more.
LATEST = 21

# ---------------------------------------------------------------- late reports


def late_report_estimate(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """What the latest days' reports will amount to once the late ones have arrived.

    Of the rows known on ``as_of``, each day's reports are counted by how long
    they took to arrive. From older days follows by which factor a day's count
    still grows when it gets another day older; a recent day's count is multiplied
    by all factors it has yet to pass.
    """
    day = as_date_lit(as_of)
    known = clean_reports(raw.filter(F.to_date("synced_at") <= day)).filter(F.col("work_date") <= day)
    delay = F.least(F.greatest(F.datediff(F.to_date("synced_at"), "work_date"), F.lit(0)), F.lit(LATEST + 1))
    counts = known.groupBy("work_date", delay.alias("delay")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("hours", F.lit(0.0))).alias("hours")
    )
    age = F.datediff(day, F.col("work_date"))

    def growth(days: int) -> Column:
        """The factor from ``days`` after the work date to the day after, over all days old enough to show it."""
        old = age > days
        later = F.sum(F.when(old & (F.col("delay") <= days + 1), F.col("n")))
        return F.coalesce(F.try_divide(later, F.sum(F.when(old & (F.col("delay") <= days), F.col("n")))), F.lit(1.0))

    factors = counts.agg(F.array(*map(growth, range(LATEST))).alias("growth"))
    days = counts.filter(age < LATEST).groupBy("work_date").agg(F.sum("n").alias("known_reports"), F.sum("hours").alias("known_hours"))
    ahead = F.slice("growth", age + 1, F.lit(LATEST) - age)
    final = F.aggregate(ahead, F.col("known_reports").cast("double"), lambda total, factor: total * factor)
    return days.crossJoin(factors).select(  # one row
        "work_date",
        "known_reports",
        "known_hours",
        final.alias("estimated_reports"),
        (F.col("known_hours") * final / F.col("known_reports")).alias("estimated_hours"),
    )


LATE_REPORT_ESTIMATE_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        "day": "SELECT max(work_date) AS as_of FROM clean_reports",
        "known": f"""SELECT CAST(started_at AS DATE) AS work_date, coalesce({q.nan_null('hours')}, 0) AS hours, as_of,
  greatest(CAST(synced_at AS DATE) - CAST(started_at AS DATE), 0) AS delay
FROM (SELECT r.*, as_of, row_number() OVER (PARTITION BY report_id ORDER BY src_order) AS rn FROM work_reports r, day
      WHERE started_at IS NOT NULL AND CAST(synced_at AS DATE) <= as_of)
WHERE rn = 1 AND CAST(started_at AS DATE) <= as_of""",
        "growth": """SELECT a, coalesce(count(*) FILTER (WHERE delay <= a + 1) / nullif(count(*) FILTER (WHERE delay <= a), 0), 1) AS factor
FROM range(21) ages(a) LEFT JOIN known ON work_date <= as_of - CAST(a + 1 AS INTEGER) GROUP BY a""",
        "days": """SELECT work_date, any_value(as_of) - work_date AS age, count(*) AS n, sum(hours) AS hours
FROM known WHERE work_date >= as_of - 20 GROUP BY work_date""",
    },
    """SELECT work_date, n AS known_reports, hours AS known_hours, n * product(factor) AS estimated_reports,
  hours * product(factor) AS estimated_hours FROM days JOIN growth ON a >= age GROUP BY work_date, n, hours""",
)

# ---------------------------------------------------------------- changed levels


def usage_shifts(reports: DataFrame, min_days: int = 7) -> DataFrame:
    """Per machine, the day that best divides its daily hours into two levels.

    Both parts have at least ``min_days`` days with hours. ``explained`` is the
    part of the daily hours' spread that the two levels account for. Windows hold one
    row per day of a machine, never its reports.
    """
    hours = reports.filter(F.col("machine_id").isNotNull() & (F.col("hours") > 0) & (F.col("hours") <= 24))
    daily = hours.groupBy("machine_id", "work_date").agg(F.round(F.sum("hours"), 9).alias("hours"))
    every = Window.partitionBy("machine_id")
    before = every.orderBy("work_date").rowsBetween(Window.unboundedPreceding, -1)
    # Differences to the machine's mean add up to 0, so those before a day say all about those after it.
    off = daily.withColumns({"mean": F.avg("hours").over(every), "days": F.count("*").over(every)}).withColumn("off", F.col("hours") - F.col("mean"))
    sums = off.withColumns(
        {
            "n": F.count("*").over(before),
            "sum": F.sum("off").over(before),
            "spread": F.sum(F.col("off") * F.col("off")).over(every),
            "level": F.min("hours").over(every) == F.max("hours").over(every),
        }
    )
    rest = F.col("days") - F.col("n")
    splits = sums.filter(~F.col("level") & (F.col("n") >= min_days) & (rest >= min_days))
    splits = splits.withColumn("gain", F.col("sum") * F.col("sum") * (1 / F.col("n") + 1 / rest))
    best = splits.withColumn("best", F.max("gain").over(every)).filter(F.col("gain") >= F.col("best") - 1e-9 * F.col("spread"))
    first = best.groupBy("machine_id").agg(F.min_by(F.struct("*"), "work_date").alias("x"))
    return first.select(
        "machine_id",
        F.col("x.work_date").alias("shift_day"),
        (F.col("x.mean") + F.col("x.sum") / F.col("x.n")).alias("mean_before"),
        (F.col("x.mean") - F.col("x.sum") / (F.col("x.days") - F.col("x.n"))).alias("mean_after"),
        (F.col("x.gain") / F.col("x.spread")).alias("explained"),
    )


USAGE_SHIFTS_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        "daily": """SELECT machine_id, work_date, round(sum(hours), 9) AS hours FROM clean_reports
WHERE machine_id IS NOT NULL AND hours > 0 AND hours <= 24 GROUP BY 1, 2""",
        "splits": """SELECT a.machine_id, a.work_date AS shift_day,
  avg(b.hours) FILTER (WHERE b.work_date < a.work_date) AS mean_before,
  avg(b.hours) FILTER (WHERE b.work_date >= a.work_date) AS mean_after,
  coalesce(var_pop(b.hours) FILTER (WHERE b.work_date < a.work_date) * count(*) FILTER (WHERE b.work_date < a.work_date), 0)
    + var_pop(b.hours) FILTER (WHERE b.work_date >= a.work_date) * count(*) FILTER (WHERE b.work_date >= a.work_date) AS apart,
  var_pop(b.hours) * count(*) AS spread
FROM daily a JOIN daily b USING (machine_id) GROUP BY 1, 2
HAVING count(*) FILTER (WHERE b.work_date < a.work_date) >= 7 AND count(*) FILTER (WHERE b.work_date >= a.work_date) >= 7
  AND min(b.hours) < max(b.hours)""",
    },
    """SELECT machine_id, shift_day, mean_before, mean_after, 1 - apart / spread AS explained
FROM (SELECT *, min(apart) OVER (PARTITION BY machine_id) AS least FROM splits) WHERE apart <= least + 1e-9 * spread
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY shift_day) = 1""",
)

# ---------------------------------------------------------------- coming fuel needs

#: Weeks that a forecast looks back on; older ones hardly count any more.
PAST_WEEKS = 52


def forecast_start(refuels: DataFrame, weeks: int = 4) -> dt.date | None:
    """The latest Monday from which ``weeks`` whole weeks are known; None without dated refuels."""
    last = refuels.agg(F.max(F.to_date("refuel_date")).alias("day")).first()["day"]
    if last is None:
        return None
    monday = last - dt.timedelta(days=7 * weeks - 1)
    return monday - dt.timedelta(days=monday.weekday())


def site_fuel_forecast(sited_refuels: DataFrame, start: dt.date, weeks: int = 4, newest: float = 0.3) -> DataFrame:
    """The litres each site will refuel in each of ``weeks`` weeks from Monday ``start``.

    ``sited_refuels`` has ``refuel_date``, ``litres`` and ``site``. A site's level
    follows its weekly litres: each week moves it by the part ``newest`` of the
    difference. Weeks without refuels count as 0, up to the site's first one. A site's
    weeks, at most 52, are one short list, so no window runs over its refuels.
    """
    monday = as_date_lit(start)
    past = sited_refuels.filter((F.col("refuel_date") < monday.cast("timestamp_ntz")) & (F.col("site") != ""))
    ago = F.floor((F.datediff(monday, F.to_date("refuel_date")) - 1) / 7).cast("int")
    weekly = past.groupBy("site", ago.alias("ago")).agg(F.sum("litres").alias("litres"))
    recent = F.col("ago") < PAST_WEEKS
    sites = weekly.groupBy("site").agg(
        F.map_from_entries(F.collect_list(F.when(recent, F.struct("ago", "litres")))).alias("known"),
        F.coalesce(F.max(F.when(recent, F.col("ago"))), F.lit(0)).alias("first"),
    )
    litres = F.transform(F.sequence("first", F.lit(0)), lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0.0)))
    level = F.aggregate(
        F.slice(litres, F.lit(2), F.size(litres)), F.get(litres, F.lit(0)), lambda so_far, week: so_far + newest * (week - so_far)
    )
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.date_add(monday, i * 7)))
    return sites.select("site", ahead.alias("week_start"), level.alias("litres"))


SITED_REFUELS_CTE = {
    **CLEAN_REFUELS_CTE,
    **SITE_DIMENSION_CTE,
    "sited": f"""SELECT r.refuel_date, r.litres, {q.norm_site('coalesce(d.site_name, ' + q.strip('r.site_ref') + ')')} AS site
FROM clean_refuels r LEFT JOIN site_dimension d ON {q.strip('r.site_ref')} = d.site_id""",
}
SITE_FUEL_FORECAST_SQL = q.with_ctes(
    {
        **SITED_REFUELS_CTE,
        "span": "SELECT CAST(date_trunc('week', max(refuel_date) - INTERVAL 27 DAY) AS DATE) AS start FROM clean_refuels",
        "weekly": """SELECT site, CAST(floor((start - CAST(refuel_date AS DATE) - 1) / 7) AS INTEGER) AS ago, sum(litres) AS litres
FROM sited, span WHERE refuel_date < start AND site <> '' GROUP BY 1, 2""",
        # The level after all weeks is a weighted sum: 0.3 * 0.7^ago of each week, and 0.7^ago of the first one.
        "levels": """SELECT site, coalesce(sum(litres * power(0.7, ago) * CASE WHEN ago = first THEN 1 ELSE 0.3 END) FILTER (WHERE ago <= first), 0) AS litres
FROM (SELECT *, max(ago) FILTER (WHERE ago < 52) OVER (PARTITION BY site) AS first FROM weekly) GROUP BY site""",
    },
    "SELECT site, CAST(start + 7 * CAST(i AS INTEGER) AS DATE) AS week_start, litres FROM levels, span, range(4) ahead(i)",
)
