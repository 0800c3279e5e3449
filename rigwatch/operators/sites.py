"""Work sites: the site lookup, refuel site resolution, the per-machine site
timeline and what is derived from it (summary, stays, site-change alarms).

The timeline is ordered per machine, and one pooled machine works at every
site and files a tenth of all reports. Nothing here runs a window over all of
one machine's events: sequence numbers come from ranges of the time order
(``numbered``), stays from equi-joins on (machine, seq). The summary and the
alarms need no numbers; they compare the events' times in aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import normalize_site, strip
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import HISTORY_REFUELS_CTE, HISTORY_REPORTS_CTE
from rigwatch.operators.ordering import numbered
from rigwatch.operators.roster import ROSTER_LINKS_CTE
from rigwatch.params import DEFAULT_PARAMS, FleetParams

SOURCE_REPORT = "report"
SOURCE_REFUEL = "refuel"
_SITE_ID = r"^[A-Za-z0-9]{1,10}$"

# ---------------------------------------------------------------- lookup


def site_dimension(sites: DataFrame) -> DataFrame:
    """One name per well-formed site ID (1-10 ASCII letters or digits); last row wins."""
    df = sites.select(
        strip("site_id").alias("site_id"), strip("site_name").alias("site_name"), "src_order"
    ).filter(F.col("site_name").isNotNull() & F.col("site_id").rlike(_SITE_ID))
    return df.groupBy("site_id").agg(
        F.max_by("site_name", "src_order").alias("site_name")
    )


SITE_DIMENSION_BODY = f"""SELECT site_id, arg_max(site_name, src_order) AS site_name FROM (
  SELECT {q.strip('site_id')} AS site_id, {q.strip('site_name')} AS site_name, src_order
  FROM work_sites) WHERE site_name IS NOT NULL AND regexp_full_match(site_id, '[A-Za-z0-9]{{1,10}}')
GROUP BY site_id"""
SITE_DIMENSION_CTE = {"site_dimension": SITE_DIMENSION_BODY}
SITE_DIMENSION_SQL = SITE_DIMENSION_BODY


def refuel_sites(
    history_refuels: DataFrame, dimension: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Each refuel's site: the lookup name when ``site_ref`` is a known site ID,
    else the reference text itself; then normalized ('' when blank). Columns in
    ``carry`` are passed through."""
    refs = history_refuels.withColumn("_ref", strip("site_ref"))
    names = dimension.select(F.col("site_id").alias("_ref"), "site_name")
    df = refs.join(names, "_ref", "left")
    return df.select(
        "src_order",
        "refuel_id",
        "machine_id",
        "refuel_date",
        "site_ref",
        normalize_site(F.coalesce(F.col("site_name"), F.col("_ref"))).alias("site"),
        *carry,
    )


REFUEL_SITES_BODY = f"""SELECT h.src_order, h.refuel_id, h.machine_id, h.refuel_date, h.site_ref,
  {q.norm_site('coalesce(d.site_name, ' + q.strip('h.site_ref') + ')')} AS site
FROM history_refuels h LEFT JOIN site_dimension d ON {q.strip('h.site_ref')} = d.site_id"""
REFUEL_SITES_CTE = {
    **HISTORY_REFUELS_CTE,
    **SITE_DIMENSION_CTE,
    "refuel_sites": REFUEL_SITES_BODY,
}
REFUEL_SITES_SQL = q.with_ctes(REFUEL_SITES_CTE, "SELECT * FROM refuel_sites")

# ---------------------------------------------------------------- timeline


def site_events(history_reports: DataFrame, refuel_site_rows: DataFrame) -> DataFrame:
    """Every dated event of a machine at a known site, in no particular order."""
    reports = history_reports.select(
        "machine_id",
        F.col("started_at").alias("event_time"),
        normalize_site("site_text").alias("site"),
        F.lit(SOURCE_REPORT).alias("source"),
        "src_order",
    )
    refuels = refuel_site_rows.filter(
        F.col("refuel_date").isNotNull() & F.col("site_ref").isNotNull()
    ).select(
        "machine_id",
        F.col("refuel_date").alias("event_time"),
        "site",
        F.lit(SOURCE_REFUEL).alias("source"),
        "src_order",
    )
    return reports.unionByName(refuels).filter(F.col("site") != "")


def _moment() -> F.Column:
    """What orders a machine's events: time, reports first, ``src_order``. Only copies of a row tie."""
    return F.struct("event_time", (F.col("source") != SOURCE_REPORT).alias("refuel"), "src_order")


def site_timeline(events: DataFrame) -> DataFrame:
    """The site events numbered per machine, in order of time, reports first."""
    seq = numbered(events, [_moment().asc()], "seq", ["machine_id"])
    return seq.select("machine_id", "seq", "event_time", "site", "source", "src_order")


SITE_TIMELINE_BODY = f"""SELECT machine_id,
  CAST(row_number() OVER (PARTITION BY machine_id ORDER BY event_time,
    CASE WHEN source = 'report' THEN 0 ELSE 1 END, src_order) AS BIGINT) AS seq,
  event_time, site, source, src_order
FROM (
  SELECT machine_id, started_at AS event_time, {q.norm_site('site_text')} AS site,
    'report' AS source, src_order FROM history_reports
  UNION ALL SELECT machine_id, refuel_date, site, 'refuel', src_order FROM refuel_sites
    WHERE refuel_date IS NOT NULL AND site_ref IS NOT NULL
) WHERE site <> ''"""
SITE_TIMELINE_CTE = {
    **HISTORY_REPORTS_CTE,
    **REFUEL_SITES_CTE,
    "site_timeline": SITE_TIMELINE_BODY,
}
# Events that tie on (time, source, src_order) are copies of one row, so the
# reference compares the timeline without seq among such copies.
SITE_TIMELINE_SQL = q.with_ctes(SITE_TIMELINE_CTE, "SELECT * FROM site_timeline")


def site_history(history_reports: DataFrame, history_refuels: DataFrame) -> DataFrame:
    """The site history in long form: one row per non-null raw site value, with
    its ``position`` in the machine's time order for that source (undated rows
    last, in src_order). No machine's history is gathered in one row or task.
    """

    def rows(df: DataFrame, source: str, time_col: str, value_col: str) -> DataFrame:
        return df.filter(F.col(value_col).isNotNull()).select(
            "machine_id",
            F.lit(source).alias("source"),
            F.col(time_col).alias("event_time"),
            F.col(value_col).alias("site"),
            "src_order",
        )

    events = rows(history_reports, SOURCE_REPORT, "started_at", "site_text").unionByName(
        rows(history_refuels, SOURCE_REFUEL, "refuel_date", "site_ref")
    )
    order = [F.col("event_time").asc_nulls_last(), F.col("src_order").asc(), F.col("site").asc()]
    return numbered(events, order, "position", ["machine_id", "source"]).select("machine_id", "source", "position", "event_time", "site", "src_order")


SITE_HISTORY_SQL = q.with_ctes(
    {**HISTORY_REPORTS_CTE, **HISTORY_REFUELS_CTE},
    """SELECT machine_id, source,
  CAST(row_number() OVER (PARTITION BY machine_id, source ORDER BY event_time NULLS LAST, src_order, site)
    AS BIGINT) AS position, event_time, site, src_order
FROM (SELECT machine_id, 'report' AS source, started_at AS event_time, site_text AS site, src_order
      FROM history_reports WHERE site_text IS NOT NULL
      UNION ALL SELECT machine_id, 'refuel', refuel_date, site_ref, src_order
      FROM history_refuels WHERE site_ref IS NOT NULL)""",
)

# ---------------------------------------------------------------- summary


def site_summary(events: DataFrame) -> DataFrame:
    """Per machine: most frequent site (ties to the earliest first event), events, sites."""
    per_site = events.groupBy("machine_id", "site").agg(
        F.count(F.lit(1)).alias("_n"), F.min(_moment()).alias("_first")
    )
    return per_site.groupBy("machine_id").agg(
        F.min_by("site", F.struct((-F.col("_n")).alias("n"), F.col("_first").alias("f"))).alias(
            "top_site"
        ),
        F.sum("_n").cast("long").alias("event_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_sites"),
    )


SITE_SUMMARY_BODY = """SELECT machine_id, arg_min(site, n * -1000000000000 + first) AS top_site,
  CAST(sum(n) AS BIGINT) AS event_count, count(*) AS distinct_sites
FROM (SELECT machine_id, site, count(*) AS n, min(seq) AS first FROM site_timeline
      GROUP BY machine_id, site) GROUP BY machine_id"""
SITE_SUMMARY_CTE = {**SITE_TIMELINE_CTE, "site_summary": SITE_SUMMARY_BODY}
SITE_SUMMARY_SQL = q.with_ctes(SITE_SUMMARY_CTE, "SELECT * FROM site_summary")

# ---------------------------------------------------------------- stays


def site_stays(timeline: DataFrame) -> DataFrame:
    """Maximal runs of consecutive events at one site, per machine.

    The previous event of (machine, seq) is (machine, seq - 1): an equi-join,
    so the busiest machine's events spread over all tasks by (machine, seq).
    Each run's end is the event just before the next run's start.
    """
    ev = timeline.select("machine_id", "seq", "event_time", "site")
    prev = ev.select(
        "machine_id", (F.col("seq") + 1).alias("seq"), F.col("site").alias("_prev_site")
    )
    starts = (
        ev.join(prev, ["machine_id", "seq"], "left")
        .filter(F.col("_prev_site").isNull() | (F.col("_prev_site") != F.col("site")))
        .select("machine_id", F.col("seq").alias("_start"), "event_time", "site")
    )
    starts = numbered(starts, [F.col("_start").asc()], "stay_no", ["machine_id"])
    last_seq = ev.groupBy("machine_id").agg(F.max("seq").alias("_last"))
    nxt = starts.select(
        "machine_id",
        (F.col("stay_no") - 1).alias("stay_no"),
        (F.col("_start") - 1).alias("_end"),
    )
    before = starts.select(
        "machine_id",
        (F.col("stay_no") + 1).alias("stay_no"),
        F.col("site").alias("previous_site"),
    )
    runs = (
        starts.join(nxt, ["machine_id", "stay_no"], "left")
        .join(last_seq, "machine_id")
        .withColumn("_end", F.coalesce(F.col("_end"), F.col("_last")))
        .join(before, ["machine_id", "stay_no"], "left")
    )
    end_times = ev.select("machine_id", F.col("seq").alias("_end"), F.col("event_time").alias("last_time"))
    runs = runs.join(end_times, ["machine_id", "_end"], "left")
    return runs.select(
        "machine_id",
        "stay_no",
        "site",
        F.col("event_time").alias("first_time"),
        "last_time",
        (F.col("_end") - F.col("_start") + 1).cast("long").alias("events"),
        "previous_site",
    )


SITE_STAYS_SQL = q.with_ctes(
    {
        **SITE_TIMELINE_CTE,
        "marked": """SELECT *, CASE WHEN lag(site) OVER w IS NULL OR lag(site) OVER w <> site
  THEN 1 ELSE 0 END AS is_start FROM site_timeline WINDOW w AS (PARTITION BY machine_id ORDER BY seq)""",
        "grouped": """SELECT *, sum(is_start) OVER (PARTITION BY machine_id ORDER BY seq
  ROWS UNBOUNDED PRECEDING) AS stay_no FROM marked""",
        "runs": """SELECT machine_id, stay_no, any_value(site) AS site, min(event_time) AS first_time,
  max(event_time) AS last_time, count(*) AS events FROM grouped GROUP BY machine_id, stay_no""",
    },
    """SELECT machine_id, CAST(stay_no AS BIGINT) AS stay_no, site, first_time, last_time,
  CAST(events AS BIGINT) AS events,
  lag(site) OVER (PARTITION BY machine_id ORDER BY stay_no) AS previous_site FROM runs""",
)

# ---------------------------------------------------------------- site changes


def _cut(c, n: int) -> F.Column:
    """The first ``n`` characters, to keep long site names readable in a reason."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, n)


def site_changes(
    links: DataFrame,
    events: DataFrame,
    summary: DataFrame,
    params: FleetParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Per roster code: the first of three site-change rules that holds, if any.

    1. The last ``site_change_window`` events hold more than one site.
    2. The latest site differs from the most frequent site of all history.
    3. The last report site and last refuel site both exist and, lower-cased,
       neither contains the other.
    """
    n = params.site_change_window
    events = events.select("machine_id", "site", "source", _moment().alias("moment"))
    recent_w = Window.partitionBy("machine_id").orderBy(F.col("moment").desc())
    recent = (
        events.withColumn("_rn", F.row_number().over(recent_w))
        .filter(F.col("_rn") <= n)
        .groupBy("machine_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("moment", "site"))).alias("_recent"),
            F.max_by("site", "moment").alias("_latest"),
        )
    )

    def last_of(source: str) -> F.Column:
        return F.max(F.when(F.col("source") == source, F.struct("moment", "site")))["site"]

    last_by_source = events.groupBy("machine_id").agg(
        last_of(SOURCE_REPORT).alias("_rep"), last_of(SOURCE_REFUEL).alias("_rec")
    )
    per_machine = recent.join(last_by_source, "machine_id").join(
        summary.select("machine_id", "top_site"), "machine_id"
    )
    distinct_recent = F.array_distinct(F.transform("_recent", lambda x: x["site"]))
    per_machine = per_machine.withColumn("_distinct", distinct_recent)

    rep_l, rec_l = F.lower("_rep"), F.lower("_rec")
    rule3 = (
        F.col("_rep").isNotNull()
        & F.col("_rec").isNotNull()
        & ~rep_l.contains(rec_l)
        & ~rec_l.contains(rep_l)
    )
    rule = (
        F.when(F.size("_distinct") > 1, F.lit(1))
        .when(F.col("_latest") != F.col("top_site"), F.lit(2))
        .when(rule3, F.lit(3))
    )
    reason = (
        F.when(
            F.size("_distinct") > 1,
            F.concat(
                F.lit("Site change: "),
                F.array_join(F.transform("_distinct", lambda s: _cut(s, 20)), " -> "),
            ),
        )
        .when(
            F.col("_latest") != F.col("top_site"),
            F.concat(
                F.lit("Current '"), _cut("_latest", 22), F.lit("' differs from usual '"),
                _cut("top_site", 22), F.lit("'"),
            ),
        )
        .when(
            rule3,
            F.concat(
                F.lit("Report site '"), _cut("_rep", 22), F.lit("' differs from refuel site '"),
                _cut("_rec", 22), F.lit("'"),
            ),
        )
    )
    flags = per_machine.select("machine_id", rule.alias("_rule"), reason.alias("_reason"))
    exempt = F.col("family").isin(list(params.site_change_exempt_families))
    df = links.join(flags, "machine_id", "left")
    applies = F.col("machine_id").isNotNull() & ~F.coalesce(exempt, F.lit(False))
    rule_col = F.when(applies, F.col("_rule")).cast("int")
    return df.select(
        "code",
        "machine_id",
        rule_col.isNotNull().alias("flag"),
        rule_col.alias("site_change_rule"),
        F.when(applies, F.col("_reason")).alias("reason"),
    )


SITE_CHANGES_CTE = {
    **ROSTER_LINKS_CTE,
    **SITE_SUMMARY_CTE,
    "last5": """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY seq DESC)
  AS rn FROM site_timeline) WHERE rn <= 5""",
    "recent": """SELECT machine_id, count(DISTINCT site) AS n_sites, arg_max(site, seq) AS latest,
  string_agg(substr(site, 1, 20), ' -> ' ORDER BY first_seq) FILTER (WHERE seq = first_seq) AS seen
  FROM (SELECT *, min(seq) OVER (PARTITION BY machine_id, site) AS first_seq FROM last5)
  GROUP BY machine_id""",
    "last_src": """SELECT machine_id, arg_max(site, seq) FILTER (WHERE source = 'report') AS rep,
  arg_max(site, seq) FILTER (WHERE source = 'refuel') AS rec FROM site_timeline GROUP BY machine_id""",
    "flags": """SELECT r.machine_id,
  CASE WHEN r.n_sites > 1 THEN 1
       WHEN r.latest <> s.top_site THEN 2
       WHEN l.rep IS NOT NULL AND l.rec IS NOT NULL AND NOT contains(lower(l.rep), lower(l.rec))
            AND NOT contains(lower(l.rec), lower(l.rep)) THEN 3 END AS rule,
  CASE WHEN r.n_sites > 1 THEN 'Site change: ' || r.seen
       WHEN r.latest <> s.top_site THEN 'Current ' || chr(39) || substr(r.latest, 1, 22) || chr(39)
            || ' differs from usual ' || chr(39) || substr(s.top_site, 1, 22) || chr(39)
       ELSE 'Report site ' || chr(39) || substr(l.rep, 1, 22) || chr(39) || ' differs from refuel site '
            || chr(39) || substr(l.rec, 1, 22) || chr(39) END AS reason
  FROM recent r JOIN last_src l USING (machine_id) JOIN site_summary s USING (machine_id)""",
    "site_changes": """SELECT k.code, k.machine_id,
  CAST(CASE WHEN k.machine_id IS NOT NULL AND NOT coalesce(k.family IN ('Camioneta', 'Camión Aljibe',
    'Camión Ganadero', 'Camión Mixer', 'Camión Plano', 'Camión Pluma', 'Camión Plano/Pluma',
    'Camión Slurry', 'Tracto Camión', 'Camión Imprimad', 'Generador'), false) THEN f.rule END AS INTEGER)
    AS site_change_rule, f.reason AS f_reason
  FROM roster_links k LEFT JOIN flags f ON k.machine_id = f.machine_id""",
}
SITE_CHANGES_SQL = q.with_ctes(
    SITE_CHANGES_CTE,
    """SELECT code, machine_id, site_change_rule IS NOT NULL AS flag, site_change_rule,
  CASE WHEN site_change_rule IS NOT NULL THEN f_reason END AS reason FROM site_changes""",
)
