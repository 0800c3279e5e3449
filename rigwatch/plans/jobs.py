"""Whole jobs that land tables: the nightly batch run, the export load, the
report-control run, the executive refresh, and incremental merges.

Every job takes the folder of input tables and an output folder. Without an
output folder it uses a fresh folder under the session's checkpoint folder
(``rigwatch.session.work_dir``). Jobs write with ``overwrite`` into folders
they own, and later steps read the written tables back, which cuts the lineage:
a lost executor recomputes from the landed files, not from the raw exports.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions import strip
from rigwatch.operators import alerts as al
from rigwatch.operators import cleaning as cl
from rigwatch.operators import control as ct
from rigwatch.operators import executive as ex
from rigwatch.operators import sketches as sk
from rigwatch.operators import sqltext as q
from rigwatch.plans.fleet import Fleet
from rigwatch.session import landed, work_dir
from rigwatch.sources import MissingTableError, load_tables, read_table
from rigwatch.sources.tables import CSV_OPTIONS, own_columns, read_pass_through
from rigwatch.sources.keyed_table import KeyedTable
from rigwatch.sources.sinks import write_by_date, write_csv, write_table
from rigwatch.sources.schemas import FUEL_REFUELS, TABLES, WORK_REPORTS
from rigwatch.sources.workbook import SHEET_NAMES, land_workbooks, newest_exports


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else work_dir(spark, name)


def _write(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(df, path, fmt)


def _land(
    spark: SparkSession, df: DataFrame, path: str, by_date: tuple[str, str] | None = None
) -> DataFrame:
    """Write ``df`` (optionally one folder per date, see ``write_by_date``) and
    return the written table with its own column order, cutting the lineage."""
    if by_date:
        write_by_date(df, path, *by_date)
    else:
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- export load

# Why a raw row is left out of the cleaned table.
RULE_NO_START = "missing_started_at"
RULE_REPEATED_REPORT = "repeated_report_id"
RULE_NOT_POSITIVE = "litres_not_positive"
RULE_REPEATED_REFUEL = "repeated_refuel_id"
RULE_NO_MACHINE = "missing_machine_id"


def quarantine_rules(name: str, raw: DataFrame) -> DataFrame:
    """``raw`` plus ``rule``: why cleaning drops the row, NULL for kept rows."""
    if name == "work_reports":
        return _first_kept(raw, "report_id", F.col("started_at").isNotNull(), RULE_NO_START, RULE_REPEATED_REPORT)
    if name == "fuel_refuels":
        litres = F.col("litres")
        positive = F.coalesce((~F.isnan(litres)) & (litres > 0), F.lit(False))
        return _first_kept(raw, "refuel_id", positive, RULE_NOT_POSITIVE, RULE_REPEATED_REFUEL)
    rule = F.when(F.col("machine_id").isNull(), RULE_NO_MACHINE) if name == "machine_catalog" else F.lit(None)
    return raw.withColumn("rule", rule.cast("string"))


def _first_kept(raw: DataFrame, key: str, usable: F.Column, unusable: str, repeated: str) -> DataFrame:
    """Tag all but the lowest-src_order usable row of each key.

    The first rows are found by an aggregate, so the rows of one key, or those
    without a key, never meet in one task. The rows are landed first, since
    their row numbers must be the same for the aggregate and the joins. Only
    numbers and keys are moved to find the repeated rows, which are few.
    """
    rows = landed(raw.withColumn("_row", F.monotonically_increasing_id()), "tagged")
    place = F.struct(F.col("src_order").isNull(), F.col("src_order"), F.col("_row"))
    candidates = rows.filter(usable)
    first = candidates.groupBy(F.col(key).alias("_key")).agg(F.min_by("_row", place).alias("_first"), F.count(F.lit(1)).alias("_n"))
    again = candidates.select(key, "_row").join(first.filter("_n > 1"), F.col(key).eqNullSafe(F.col("_key")))
    again = landed(again.filter("_row <> _first").select("_row"), "repeated").withColumn("_again", F.lit(True))
    return rows.join(again, "_row", "left").withColumn(
        "rule", F.when(~usable, unusable).when(F.col("_again"), repeated)
    ).select(*raw.columns, "rule")


def _tidy(name: str, kept: DataFrame) -> DataFrame:
    """The per-row cleaning of the rows that ``quarantine_rules`` keeps."""
    if name == "work_reports":
        return cl.tidy_reports(kept)
    if name == "fuel_refuels":
        return cl.tidy_refuels(kept)
    if name == "machine_catalog":
        return cl.clean_machines(kept)
    return kept


EXPORT_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("raw_columns", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("clean_columns", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
    ]
)


def export_load(
    spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Land the five fleet tables typed and cleaned, with a quarantine of dropped rows.

    Writes ``<out>/<table>`` (cleaned or, for sites and roster, as read) and
    ``<out>/quarantine/<table>`` (dropped raw rows with their ``rule``), then
    returns one row of counts per table. Each table is tagged and split into the two outputs. Exports that are
    only carried along are landed as read and not counted. A missing required
    table raises before anything is written.
    """
    out = _out(spark, out, "export_load")
    raw = {name: read_table(spark, root, name, fmt) for name in TABLES}
    rows = []
    for name, df in raw.items():
        tagged = quarantine_rules(name, df)
        kept = tagged.filter(F.col("rule").isNull()).drop("rule")
        by_date = ("work_date", "report_id") if name == "work_reports" else None
        clean = _land(spark, _tidy(name, kept), os.path.join(out, name), by_date)
        _write(tagged.filter(F.col("rule").isNotNull()), os.path.join(out, "quarantine", name))
        raw_rows = tagged.count()
        clean_rows = clean.count()
        rows.append(
            (name.lower(), raw_rows, own_columns(spark, root, name, fmt), clean_rows, len(clean.columns), raw_rows - clean_rows)
        )
    for name, df in read_pass_through(spark, root, fmt).items():
        _write(df, os.path.join(out, name))
    return spark.createDataFrame(rows, EXPORT_LOAD_SCHEMA)


# ---------------------------------------------------------------- nightly run

PUBLISHED = (
    "clean_reports",
    "machine_hours",
    "fuel_consumption",
    "operator_ranking",
    "all_alerts",
    "daily_digest",
)


def fleet_daily_run(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    fmt: str = "parquet",
    input_fmt: str = "parquet",
) -> DataFrame:
    """The nightly batch: clean, measure, alert and publish; returns the published alerts.

    Cleaned reports and refuels are landed first and every result is computed
    from the landed copies, so the deduplication runs once. Reruns overwrite
    every output, empty ones included.
    """
    out = _out(spark, out, "fleet_daily_run")
    fleet = Fleet(load_tables(spark, root, input_fmt).require())
    reports = _land(spark, fleet.clean_reports, os.path.join(out, "clean_reports"), ("work_date", "report_id"))
    refuels = _land(spark, fleet.clean_refuels, os.path.join(out, "staging", "clean_refuels"))
    fleet.use_cleaned(clean_reports=reports, clean_refuels=refuels)
    results = {
        "machine_hours": fleet.machine_hours,
        "fuel_consumption": fleet.fuel_consumption,
        "operator_ranking": fleet.operator_ranking,
        "all_alerts": fleet.all_alerts,
        "daily_digest": fleet.daily_digest,
    }
    for name, df in results.items():
        _write(df, os.path.join(out, name), fmt)
    reader = spark.read.format(fmt).schema(results["all_alerts"].schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(os.path.join(out, "all_alerts"))


# ---------------------------------------------------------------- control run


def control_run(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    today: dt.date | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    input_fmt: str = "parquet",
) -> DataFrame:
    """Report control for ``today``; also publishes refuel pairs without reports,
    the daily ledger, control alerts and control counts."""
    out = _out(spark, out, "control_run")
    fleet = Fleet(load_tables(spark, root, input_fmt).require(), start=start, end=end, today=today)
    fleet.stage(work_dir(spark, "control"), ("report_days", "refuel_days"))
    control = _land(spark, fleet.report_control, os.path.join(out, "report_control"))
    pairs = _land(spark, fleet.unreported_refuel_pairs, os.path.join(out, "unreported_refuel_pairs"))
    _write(fleet.daily_ledger, os.path.join(out, "daily_ledger"))
    gaps = ct.refuel_gap_summary(pairs)
    _write(ct.control_alerts(control, gaps), os.path.join(out, "control_alerts"))
    _write(ct.control_counts(control, pairs, fleet.report_days), os.path.join(out, "control_counts"))
    return control


# ---------------------------------------------------------------- executive refresh


def executive_refresh(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    input_fmt: str = "parquet",
) -> DataFrame:
    """The executive row for a period; also publishes its trend and day-over-day tables."""
    out = _out(spark, out, "executive_refresh")
    fleet = Fleet(load_tables(spark, root, input_fmt).require(), start=start, end=end)
    fleet.stage(os.path.join(out, "staging"))
    _write(fleet.trend_stats, os.path.join(out, "trend_stats"))
    _write(fleet.day_over_day, os.path.join(out, "day_over_day"))
    row = (
        fleet.period_kpis.crossJoin(fleet.fleet_health.select("health_pct", "band"))
        .crossJoin(fleet.reporting_compliance.select("compliance_pct"))
        .crossJoin(fleet.executive_assessment.select("action"))
    )  # one-row sides
    return row.select(
        F.lit(fleet.start).alias("start"),
        F.lit(fleet.end).alias("end"),
        "total_hours",
        "total_litres",
        "machines",
        "operators",
        "alerts",
        "reports",
        "days",
        "health_pct",
        "band",
        "compliance_pct",
        "action",
    )


# ---------------------------------------------------------------- audit


def fleet_data_audit(spark: SparkSession, root: str, out: str | None = None, input_fmt: str = "parquet") -> DataFrame:
    """Check the fleet tables against eight rules; one row per rule with rows checked and failed.

    ``<out>/<rule>`` gets every failing row with the rule it breaks.
    """
    out = _out(spark, out, "fleet_data_audit")
    fleet = Fleet(load_tables(spark, root, input_fmt))
    fleet.stage(work_dir(spark, "audit"), ("clean_reports", "clean_refuels"))
    counts = []
    for rule, (examined, failing) in fleet.data_rules.items():
        failed = _land(spark, failing.withColumn("rule", F.lit(rule)), os.path.join(out, rule))
        counts.append((rule, examined.count(), failed.count()))
    return spark.createDataFrame(counts, "rule string, checked bigint, failed bigint")


# ---------------------------------------------------------------- daily summaries


def activity_sketches(spark: SparkSession, root: str, out: str | None = None, days: int = 28, input_fmt: str = "parquet") -> DataFrame:
    """Store one summary of machines and operators per work date, and count both over the ``days`` days up to each day.

    ``rigwatch.operators.sketches.period_counts`` answers other periods from the stored summaries.
    """
    out = _out(spark, out, "activity_sketches")
    reports = cl.clean_reports(read_table(spark, root, "work_reports", input_fmt))
    return sk.rolling_counts(_land(spark, sk.daily_sketches(reports), out), days)


# ---------------------------------------------------------------- downloads


def export_views(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    today: dt.date | None = None,
    input_fmt: str = "parquet",
) -> DataFrame:
    """Write fleet board, operators, fuel, report control and alerts as CSV.

    Returns one row per view and column, read back from the files: its position,
    the view's rows, and how many of them have text in the column.
    """
    out = _out(spark, out, "export_views")
    fleet = Fleet(load_tables(spark, root, input_fmt).require(), start=start, end=end, today=today)
    fleet.stage(work_dir(spark, "exports"))
    filled = []
    for view, df in fleet.downloads.items():
        path = os.path.join(out, view)
        write_csv(df, path)
        back = spark.read.options(**CSV_OPTIONS).csv(path)
        counts = back.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(
                *(
                    F.struct(
                        F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.count_if(strip(c) != "").alias("filled")
                    )
                    for i, c in enumerate(back.columns, 1)
                )
            ).alias("cells"),
        )
        filled.append(counts.select(F.lit(view).alias("view"), "row_count", F.inline("cells")))
    return reduce(DataFrame.union, filled).select("view", "position", "column_name", "row_count", "filled")


# ---------------------------------------------------------------- board from workbooks


def workbook_board_run(
    spark: SparkSession,
    exports: str,
    out: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Publish the fleet board from a folder of dated workbook exports.

    Each fleet's newest export is loaded whole and older ones are left alone.
    Raises ``MissingTableError`` if one has no roster sheet, since its machines would
    silently be missing. Writes ``<out>/fleet_board`` and returns it.
    """
    out = _out(spark, out, "workbook_board_run")
    newest = _land(spark, newest_exports(spark, exports), os.path.join(out, "exports"))
    tables = os.path.join(out, "tables")
    land_workbooks(spark, exports, tables, only=newest)
    rows = spark.read.parquet(os.path.join(tables, "_rows"))
    listed = rows.filter(F.col("sheet") == SHEET_NAMES["fleet_roster"]).select("file").distinct()
    missing = newest.join(newest.join(listed, "file").select("fleet"), "fleet", "left_anti").first()
    if missing:
        raise MissingTableError(f"the export of {missing.fleet} from {missing.exported} has no roster sheet")
    fleet = Fleet.load(spark, tables, start=start, end=end).stage(os.path.join(out, "staging"))
    return _land(spark, fleet.fleet_board.drop("reason"), os.path.join(out, "fleet_board"))


# ---------------------------------------------------------------- merges


def _empty_clean_schema(spark: SparkSession, clean, raw_schema: T.StructType) -> T.StructType:
    return clean(spark.createDataFrame([], raw_schema)).schema


def report_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The cleaned report table at ``path``, one row per report_id."""
    schema = _empty_clean_schema(spark, cl.clean_reports, WORK_REPORTS)
    return KeyedTable(spark, path, "report_id", schema, "src_order", buckets)


def refuel_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The cleaned refuel table at ``path``, one row per refuel_id."""
    schema = _empty_clean_schema(spark, cl.clean_refuels, FUEL_REFUELS)
    return KeyedTable(spark, path, "refuel_id", schema, "src_order", buckets)


def merge_reports(table: KeyedTable, raw_batch: DataFrame) -> int:
    """Clean a batch of raw report rows and merge it; the lowest src_order per
    report_id wins across all batches, so the result equals cleaning all rows."""
    return table.merge(cl.clean_reports(table.placed(raw_batch)), placed=True)


def merge_refuels(table: KeyedTable, raw_batch: DataFrame) -> int:
    """Filter (positive litres first), strip and merge a batch of raw refuel rows."""
    return table.merge(cl.clean_refuels(table.placed(raw_batch)), placed=True)



# ---------------------------------------------------------------- reference SQL

EXPORT_LOAD_SQL = q.with_ctes(
    {
        **cl.CLEAN_REPORTS_CTE,
        **cl.CLEAN_REFUELS_CTE,
        **cl.CLEAN_MACHINES_CTE,
        "counts": """SELECT 'work_reports' AS table_name, (SELECT count(*) FROM work_reports) AS raw_rows,
  13 AS raw_columns, (SELECT count(*) FROM clean_reports) AS clean_rows, 14 AS clean_columns
UNION ALL SELECT 'fuel_refuels', (SELECT count(*) FROM fuel_refuels), 10,
  (SELECT count(*) FROM clean_refuels), 10
UNION ALL SELECT 'machine_catalog', (SELECT count(*) FROM machine_catalog), 14,
  (SELECT count(*) FROM clean_machines), 14
UNION ALL SELECT 'work_sites', (SELECT count(*) FROM work_sites), 3, (SELECT count(*) FROM work_sites), 3
UNION ALL SELECT 'fleet_roster', (SELECT count(*) FROM fleet_roster), 5,
  (SELECT count(*) FROM fleet_roster), 5""",
    },
    """SELECT table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(raw_columns AS BIGINT) AS raw_columns,
  CAST(clean_rows AS BIGINT) AS clean_rows, CAST(clean_columns AS BIGINT) AS clean_columns,
  CAST(raw_rows - clean_rows AS BIGINT) AS quarantined_rows FROM counts""",
)

FLEET_DAILY_RUN_SQL = al.ALL_ALERTS_SQL
CONTROL_RUN_SQL = ct.REPORT_CONTROL_SQL
EXECUTIVE_REFRESH_SQL = q.with_ctes(
    {
        **ex.PERIOD_ALERTS_CTE,
        **ex.FUEL_CONSUMPTION_CTE,
        **ex.FLEET_HEALTH_CTE,
        **ex.REPORTING_COMPLIANCE_CTE,
        **ex.EXECUTIVE_ASSESSMENT_CTE,
        "ranked": ex.OPERATOR_RANKING_CTE["operator_ranking"].replace("clean_reports", "period_reports"),
    },
    """SELECT b.p_start AS start, b.p_end AS "end", t.total_hours, f.total_litres, m.machines,
  o.operators, a.alerts, m.reports, CAST(b.p_end - b.p_start + 1 AS BIGINT) AS days, h.health_pct,
  CASE WHEN h.health_pct >= 90 THEN 'green' WHEN h.health_pct >= 70 THEN 'yellow' ELSE 'red' END AS band,
  c.compliance_pct, x.action
FROM (SELECT coalesce(sum(hours), 0.0) AS total_hours FROM period_reports) t,
     (SELECT coalesce(sum(total_litres), 0.0) AS total_litres FROM fuel_consumption) f,
     (SELECT count(DISTINCT machine_id) + coalesce(max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END), 0)
        AS machines, count(*) AS reports FROM period_reports) m,
     (SELECT count(*) AS operators FROM ranked) o,
     (SELECT count(*) AS alerts FROM period_alerts) a,
     fleet_health h, reporting_compliance c, executive_assessment x, bounds b""",
)
