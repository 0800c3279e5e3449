"""Live monitors over arriving report and refuel rows (Structured Streaming).

Rows arrive in sync order, so a report can land days after its start time,
and an earlier copy of a report ID can arrive after a later one. Each monitor
is a ``foreachBatch`` sink that merges the micro-batch into keyed tables
(``KeyedTable``): the merge is idempotent, so when a restarted query replays a
batch that had been written but not yet committed in the checkpoint, the
tables end up the same. Spark's checkpoint keeps the source offsets; the keyed
tables hold the state.

Per batch, only what the batch changes is counted: the rows that it adds to the
cleaned table and the stored rows that they replace.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rigwatch.operators import cleaning as cl
from rigwatch.functions import round_even
from rigwatch.params import ALERT_NO_REPORT, ALERT_UNUSUAL_FUEL, DEFAULT_PARAMS, FleetParams
from rigwatch.plans.jobs import merge_reports, refuel_table, report_table
from rigwatch.sources.keyed_table import KeyedTable


def read_landed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet files landed under ``path`` (oldest files first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, drain: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- report sink


def live_report_sink(
    stream: DataFrame, target: str, checkpoint: str, drain: bool = True, buckets: int = 64
) -> StreamingQuery:
    """Land each arriving batch of raw reports into the cleaned report table."""
    spark = stream.sparkSession
    table = report_table(spark, target, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_reports(table, batch)

    return _run(stream, handle, checkpoint, drain)


# ---------------------------------------------------------------- daily activity

# Sums that grow and shrink by deltas are kept as decimals, since doubles would gather small errors.
EXACT = T.DecimalType(38, 12)


def _exact(c: str) -> F.Column:
    """A double as a decimal; 0 if it is null or too large to be one."""
    return F.coalesce(F.col(c).try_cast(EXACT), F.lit(0).cast(EXACT))


_DAY_KEY = T.StructType([T.StructField("work_date", T.DateType()), T.StructField("value", T.StringType())])
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("k", _DAY_KEY),
        T.StructField("reports", T.LongType()),
        T.StructField("hours", EXACT),
        T.StructField("_order", T.LongType()),
    ]
)


class _CountTable(KeyedTable):
    """Counts per key; a merge adds the batch's signed deltas to the stored counts."""

    adds_up = True

    def _combine(self, both: DataFrame) -> DataFrame:
        return both.groupBy("k").agg(
            F.sum("reports").cast("long").alias("reports"),
            F.sum("hours").cast(EXACT).alias("hours"),
            F.lit(0).cast("long").alias("_order"),
        )


def count_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    return _CountTable(spark, path, "k", COUNT_SCHEMA, "_order", buckets)


def _apply_once(table: KeyedTable, delta: DataFrame, batch_id: int, checkpoint: str) -> None:
    """Merge ``delta`` unless this table already recorded the batch (a replay).

    Batch numbers start again with each new checkpoint, so the stream's own ID,
    which Spark keeps in the checkpoint, is recorded with them.
    """
    query = table.spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    done = table.meta()
    if done.get("query") != query or done.get("batch", -1) < batch_id:
        table.merge(delta, meta={"batch": batch_id, "query": query})


def _signed(rows: DataFrame, value: F.Column, sign: int) -> DataFrame:
    return rows.select(
        F.struct(F.col("work_date"), value.cast("string").alias("value")).alias("k"),
        F.lit(sign).cast("long").alias("reports"),
        (_exact("hours") if sign > 0 else -_exact("hours")).alias("hours"),
        F.lit(0).cast("long").alias("_order"),
    )


def live_daily_activity(
    stream: DataFrame, reports_target: str, counts_target: str, checkpoint: str, drain: bool = True
) -> StreamingQuery:
    """Keep daily activity exact as rows arrive, late rows and resubmissions included.

    Three count tables hold, per work date, the reports of each machine, of
    each operator, and of the day as a whole (with its hours). A batch changes
    them by what its winning rows add minus what the rows they replace took
    away, so the counts are never rebuilt, however late its rows are.
    The count deltas are committed before the report merge and each count table
    records the batch it applied, so a replayed batch neither skips nor
    repeats them.
    """
    spark = stream.sparkSession
    reports = report_table(spark, reports_target)
    tables = {
        part: count_table(spark, f"{counts_target.rstrip('/')}/{part}")
        for part in ("machines", "operators", "days")
    }
    values = {"machines": F.col("machine_id"), "operators": F.col("operator"), "days": F.lit("")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = reports.stage(cl.clean_reports(reports.placed(batch)), placed=True)
        for part, table in tables.items():
            delta = _signed(staged.added, values[part], 1).unionByName(_signed(staged.replaced, values[part], -1))
            _apply_once(table, delta, batch_id, checkpoint)
        reports.commit(staged)

    return _run(stream, handle, checkpoint, drain)


def read_activity(spark: SparkSession, counts_target: str) -> DataFrame:
    """Daily activity from the count tables: days with at least one report."""
    base = counts_target.rstrip("/")

    def distinct_per_day(part: str, name: str) -> DataFrame:
        live = count_table(spark, f"{base}/{part}").read().filter(F.col("reports") > 0)
        return live.groupBy(F.col("k.work_date").alias("work_date")).agg(F.count(F.lit(1)).alias(name))

    days = (
        count_table(spark, f"{base}/days")
        .read()
        .filter(F.col("reports") > 0)
        .select(
            F.col("k.work_date").alias("work_date"),
            F.col("reports").alias("report_count"),
            round_even(F.col("hours").cast("double"), 1).alias("total_hours"),
        )
    )
    return (
        days.join(distinct_per_day("machines", "active_machines"), "work_date", "left")
        .join(distinct_per_day("operators", "active_operators"), "work_date", "left")
        .select(
            "work_date",
            F.coalesce("active_machines", F.lit(0)).cast("long").alias("active_machines"),
            F.coalesce("active_operators", F.lit(0)).cast("long").alias("active_operators"),
            "total_hours",
            "report_count",
        )
    )


# ---------------------------------------------------------------- last known state

STATE_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("last_report_at", T.TimestampNTZType()),
        T.StructField(
            "op",
            T.StructType(
                [
                    T.StructField("started_at", T.TimestampNTZType()),
                    T.StructField("src_order", T.LongType()),
                    T.StructField("v", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "site",
            T.StructType(
                [
                    T.StructField("started_at", T.TimestampNTZType()),
                    T.StructField("src_order", T.LongType()),
                    T.StructField("v", T.StringType()),
                ]
            ),
        ),
    ]
)


def _state_rows(history: DataFrame) -> DataFrame:
    def last_of(c: str) -> F.Column:
        return F.max(
            F.when(F.col(c).isNotNull(), F.struct("started_at", "src_order", F.col(c).alias("v")))
        )

    return history.groupBy("machine_id").agg(
        F.max("started_at").alias("last_report_at"),
        last_of("operator").alias("op"),
        last_of("site_text").alias("site"),
    )


class _StateTable(KeyedTable):
    """Per-machine state where a merge keeps the newest value of every field."""

    adds_up = True

    def _combine(self, both: DataFrame) -> DataFrame:
        return both.groupBy("machine_id").agg(
            F.max("last_report_at").alias("last_report_at"),
            F.max("op").alias("op"),
            F.max("site").alias("site"),
        )


def state_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    return _StateTable(spark, path, "machine_id", STATE_SCHEMA, "last_report_at", buckets)


def live_last_known_state(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Keep each machine's last report time, operator and site; order is by start
    time then src_order, never by arrival, so a late row only wins if it is newer."""
    spark = stream.sparkSession
    table = state_table(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(_state_rows(cl.history_reports(batch)))

    return _run(stream, handle, checkpoint, drain)


def read_last_known_state(spark: SparkSession, target: str) -> DataFrame:
    return state_table(spark, target).read().select(
        "machine_id",
        "last_report_at",
        F.col("op.v").alias("last_operator"),
        F.col("site.v").alias("last_site"),
    )


# ---------------------------------------------------------------- silence monitor

LAST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("last_report_at", T.TimestampNTZType()),
        T.StructField("_newest", T.LongType()),
    ]
)


def live_silence_monitor(
    stream: DataFrame,
    production: DataFrame,
    reports_target: str,
    last_target: str,
    alerts_log: str,
    checkpoint: str,
    drain: bool = True,
    params: FleetParams = DEFAULT_PARAMS,
) -> StreamingQuery:
    """Detect production machines that fall silent as reports arrive.

    Silence is an absence, so it is re-evaluated after every batch against the
    fleet's newest report, and the batch's alert set is written to
    ``alerts_log/batch_id=<id>``, so changes show up as they occur.

    The last report per machine is kept incrementally: the newest of the stored
    time and the batch's winning rows. Reports without a machine have a row of
    their own, since they move the fleet's newest report too. Only when the
    batch replaces a stored row that held a machine's latest time (an earlier
    copy of a report arriving late) is that machine recomputed from its own
    rows. The update is applied once per batch ID, before the report merge, so a
    replayed batch neither skips nor repeats it.
    """
    spark = stream.sparkSession
    reports = report_table(spark, reports_target)
    last = last_report_table(spark, last_target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = reports.stage(cl.clean_reports(reports.placed(batch)), placed=True)
        added, removed = staged.added, staged.replaced
        same = ["report_id", "src_order"]
        stored = last.read().select("machine_id", F.col("last_report_at").alias("_stored"))
        # Machines whose latest row is being replaced; at most the batch's machines.
        replaced = _matched(removed, stored, "inner").filter(F.col("started_at") >= F.col("_stored"))
        suspect_ids = replaced.select("machine_id").distinct().collect()
        suspect = spark.createDataFrame(suspect_ids, "machine_id string")
        # Suspect machines: their rows without the replaced ones, plus the winners.
        stored_rows = _matched(reports.read(), suspect, "left_semi") if suspect_ids else reports.read().limit(0)
        rest = _matched(stored_rows, removed.select(*same), "left_anti", same)
        rows = rest.select("machine_id", "started_at").unionByName(
            _matched(added, suspect, "left_semi").select("machine_id", "started_at")
        )
        recomputed = _matched(suspect, rows.groupBy("machine_id").agg(F.max("started_at").alias("last_report_at")), "left")
        newest = added.groupBy("machine_id").agg(F.max("started_at").alias("_new"))
        grown = _matched(_matched(newest, suspect, "left_anti"), stored, "left").select(
            "machine_id", F.greatest("_new", "_stored").alias("last_report_at")
        )
        # The table's own version says which row is newer: batch numbers start again with a new checkpoint.
        update = grown.unionByName(recomputed).withColumn("_newest", F.lit(-last.version() - 1).cast("long"))
        _apply_once(last, update, batch_id, checkpoint)
        reports.commit(staged)
        current = silence_alerts(production, last.read(), params)
        current.write.mode("overwrite").parquet(f"{alerts_log.rstrip('/')}/batch_id={int(batch_id)}")

    return _run(stream, handle, checkpoint, drain)


def last_report_table(spark: SparkSession, path: str) -> KeyedTable:
    """The silence monitor's time of each machine's last report."""
    return KeyedTable(spark, path, "machine_id", LAST_REPORT_SCHEMA, "_newest", buckets=16)


def _matched(left: DataFrame, right: DataFrame, how: str, on: tuple[str, ...] | list[str] = ("machine_id",)) -> DataFrame:
    """Join on columns in which null equals null; the result has the left side's."""
    other = right.withColumnsRenamed({c: f"_other_{c}" for c in on})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in on))
    return left.join(other, same, how).drop(*(f"_other_{c}" for c in on))


def read_alert_changes(spark: SparkSession, alerts_log: str) -> DataFrame:
    """Alert changes per batch from the silence monitor's log: ``raised`` when a
    machine is silent after a batch but was not after the previous one,
    ``cleared`` for the reverse. Snapshots hold production machines only, so the
    comparison joins small tables on (batch, machine)."""
    snaps = spark.read.parquet(alerts_log).select("batch_id", "machine_id").distinct()
    earlier = snaps.select((F.col("batch_id") + 1).alias("batch_id"), "machine_id", F.lit(True).alias("_before"))
    now = snaps.withColumn("_after", F.lit(True))
    batches = snaps.select("batch_id").distinct()
    changes = now.join(earlier, ["batch_id", "machine_id"], "full").join(batches, "batch_id", "left_semi")
    return changes.select(
        "batch_id",
        "machine_id",
        F.when(F.col("_before").isNull(), F.lit("raised")).otherwise(F.lit("cleared")).alias("change"),
    ).filter(F.col("_before").isNull() | F.col("_after").isNull())


def silence_alerts(production: DataFrame, last: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The silent-machine rule over a per-machine last-report table, against the latest report in it."""
    ref = last.agg(F.max("last_report_at").alias("_ref"))
    df = (
        production.join(last.select("machine_id", "last_report_at"), "machine_id", "left")
        .crossJoin(ref)  # one row
        .filter(F.col("_ref").isNotNull())
        .withColumn(
            "silent_hours",
            F.timestamp_diff("MICROSECOND", F.col("last_report_at"), F.col("_ref")) / F.lit(3.6e9),
        )
        .filter(F.col("silent_hours").isNull() | (F.col("silent_hours") >= params.silent_hours))
    )
    return df.select(
        "machine_id",
        "last_report_at",
        "silent_hours",
        F.lit(ALERT_NO_REPORT).alias("alert_type"),
        F.lit(params.silent_hours).cast("long").alias("threshold_hours"),
    )


# ---------------------------------------------------------------- unusual refuels

STATS_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("litres_sum", EXACT),
        T.StructField("refuels", T.LongType()),
        T.StructField("_order", T.LongType()),
    ]
)


class _SumTable(KeyedTable):
    """Per-machine running sums; a merge adds the batch's deltas to the stored totals."""

    adds_up = True

    def _combine(self, both: DataFrame) -> DataFrame:
        return both.groupBy("machine_id").agg(
            F.sum("litres_sum").cast(EXACT).alias("litres_sum"),
            F.sum("refuels").cast("long").alias("refuels"),
            F.lit(0).cast("long").alias("_order"),
        )


def live_unusual_refuels(
    stream: DataFrame, refuels_target: str, stats_target: str, checkpoint: str, drain: bool = True
) -> StreamingQuery:
    """Keep per-machine litres totals and counts exact as refuels arrive.

    The batch changes a machine's totals by what it adds minus what it
    replaces (an earlier copy of a refuel ID arriving late replaces the stored
    copy), so the stats table is updated by deltas and never rescans a
    machine's history, however hot the machine is. As for daily activity, the
    deltas are applied once per batch even when the batch is replayed.
    """
    spark = stream.sparkSession
    refuels = refuel_table(spark, refuels_target)
    stats = _SumTable(spark, stats_target, "machine_id", STATS_SCHEMA, "_order", buckets=16)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = refuels.stage(cl.clean_refuels(refuels.placed(batch)), placed=True)

        def totals(df: DataFrame, sign: int) -> DataFrame:
            litres, refuels = F.sum(_exact("litres")), F.count(F.lit(1))
            return df.filter(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
                (litres if sign > 0 else -litres).cast(EXACT).alias("litres_sum"),
                (refuels if sign > 0 else -refuels).alias("refuels"),
            )

        delta = totals(staged.added, 1).unionByName(totals(staged.replaced, -1)).withColumn(
            "_order", F.lit(0).cast("long")
        )
        # Deltas first, recorded with the batch ID, then the refuel merge: a
        # replayed batch skips the deltas it already applied.
        _apply_once(stats, delta, batch_id, checkpoint)
        refuels.commit(staged)

    return _run(stream, handle, checkpoint, drain)


def read_unusual_refuels(
    spark: SparkSession, refuels_target: str, stats_target: str, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Refuels above ``factor`` x their machine's running mean (machines with > 2 refuels)."""
    stats = _SumTable(spark, stats_target, "machine_id", STATS_SCHEMA, "_order", buckets=16).read()
    means = stats.filter(F.col("refuels") > params.unusual_fuel_min_refuels).select(
        "machine_id", (F.col("litres_sum").cast("double") / F.col("refuels")).alias("mean_litres")
    )
    rows = refuel_table(spark, refuels_target).read().filter(F.col("machine_id").isNotNull())
    flagged = rows.join(means, "machine_id").filter(
        F.col("litres") > F.lit(params.unusual_fuel_factor) * F.col("mean_litres")
    )
    return flagged.select(
        "refuel_id",
        "machine_id",
        "refuel_date",
        "litres",
        "mean_litres",
        F.lit(ALERT_UNUSUAL_FUEL).alias("alert_type"),
    )

