"""Jobs that land tables: batch run, export load, control run, executive refresh,
and the keyed table behind the incremental merges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_same_rows, data_root, duck, rows_of_spark
from rigwatch.operators import audit as au
from rigwatch.operators import cleaning as cl
from rigwatch.plans import jobs
from rigwatch.sources import MissingTableError, read_table


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def con(odd):
    c = duck(odd)
    yield c
    c.close()


def scratch() -> str:
    return tempfile.mkdtemp(prefix="rigwatch-job-")


def test_export_load_counts_and_quarantine(spark, odd, con):
    out = scratch()
    counts = jobs.export_load(spark, odd, out)
    assert_same_rows(counts, con, jobs.EXPORT_LOAD_SQL)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine", "work_reports"))
    raw = read_table(spark, odd, "work_reports").count()
    clean = spark.read.parquet(os.path.join(out, "work_reports")).count()
    assert quarantined.count() == raw - clean
    assert {r[0] for r in quarantined.select("rule").distinct().collect()} <= {
        jobs.RULE_NO_START,
        jobs.RULE_REPEATED_REPORT,
    }


def test_export_load_missing_required_table_writes_nothing(spark):
    empty = scratch()
    out = os.path.join(scratch(), "out")
    with pytest.raises(MissingTableError):
        jobs.export_load(spark, empty, out)
    assert not os.path.exists(out)


def test_fleet_daily_run_publishes_each_result(spark, odd, con):
    out = scratch()
    alerts = jobs.fleet_daily_run(spark, odd, out)
    assert_same_rows(alerts, con, jobs.FLEET_DAILY_RUN_SQL)
    from rigwatch.plans.reference_sql import REFERENCE_SQL

    for name in jobs.PUBLISHED:
        published = spark.read.parquet(os.path.join(out, name))
        assert_same_rows(published, con, REFERENCE_SQL[name])
    # A rerun replaces every output with the same contents.
    first = rows_of_spark(spark.read.parquet(os.path.join(out, "machine_hours")))
    jobs.fleet_daily_run(spark, odd, out)
    assert rows_of_spark(spark.read.parquet(os.path.join(out, "machine_hours"))) == first


def test_control_run_and_executive_refresh(spark, odd, con):
    assert_same_rows(jobs.control_run(spark, odd, scratch()), con, jobs.CONTROL_RUN_SQL)
    assert_same_rows(jobs.executive_refresh(spark, odd, scratch()), con, jobs.EXECUTIVE_REFRESH_SQL)


def test_keyed_merge_equals_cleaning_all_rows_whatever_the_cuts(spark, odd, con):
    raw = read_table(spark, odd, "work_reports")
    table = jobs.report_table(spark, scratch(), buckets=8)
    # Cut by src_order parity and range so that later copies can arrive first.
    parts = [
        raw.filter((F.col("src_order") % 3 == 2)),
        raw.filter((F.col("src_order") % 3 == 0)),
        raw.filter((F.col("src_order") % 3 == 1)),
    ]
    for p in parts:
        jobs.merge_reports(table, p)
    jobs.merge_reports(table, parts[0])  # merging a batch twice changes nothing
    assert_same_rows(table.read(), con, cl.CLEAN_REPORTS_SQL)


def test_keyed_merge_ignores_an_uncommitted_attempt(spark, odd, con):
    raw = read_table(spark, odd, "fuel_refuels")
    path = scratch()
    table = jobs.refuel_table(spark, path, buckets=4)
    jobs.merge_refuels(table, raw.filter(F.col("src_order") % 2 == 0))
    version = table.version()
    # A merge that stopped after writing data but before its manifest.
    cl.clean_refuels(raw).write.parquet(os.path.join(path, "data", "orphan-attempt"))
    assert table.version() == version
    jobs.merge_refuels(table, raw.filter(F.col("src_order") % 2 == 1))
    assert_same_rows(table.read(), con, cl.CLEAN_REFUELS_SQL)


def test_staged_intermediates_give_the_same_results(spark, odd, con):
    from rigwatch.plans.fleet import Fleet
    from rigwatch.plans.reference_sql import REFERENCE_SQL

    fleet = Fleet.load(spark, odd).stage(scratch())
    assert "report_days" in fleet.__dict__
    for name in ("fleet_board", "machine_scorecard", "control_counts", "daily_digest", "site_changes"):
        assert_same_rows(getattr(fleet, name), con, REFERENCE_SQL[name])


def test_new_keys_append_and_conflicts_rewrite(spark):
    from pyspark.sql import types as T

    from rigwatch.sources.keyed_table import KeyedTable

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("src_order", T.LongType()),
                           T.StructField("v", T.StringType())])
    table = KeyedTable(spark, scratch(), "id", schema, buckets=1, max_folders=3)

    def rows(*items):
        return spark.createDataFrame(list(items), schema)

    table.merge(rows(("a", 5, "a5"), ("b", 1, "b1")))
    table.merge(rows(("c", 2, "c2")))  # only a new key: appended
    assert len(table._manifest(table.version())["0"]) == 2
    table.merge(rows(("a", 3, "a3"), ("a", 9, "a9")))  # an earlier copy of a stored key: rewritten
    assert len(table._manifest(table.version())["0"]) == 1
    table.merge(rows(("d", 1, "d1")))
    table.merge(rows(("e", 1, "e1")))
    table.merge(rows(("f", 1, "f1")))  # the bucket had three folders: compacted
    assert len(table._manifest(table.version())["0"]) == 1
    got = sorted((r.id, r.v) for r in table.read().collect())
    assert got == [("a", "a3"), ("b", "b1"), ("c", "c2"), ("d", "d1"), ("e", "e1"), ("f", "f1")]


def test_nightly_run_with_a_missing_table_writes_nothing(spark, odd):
    partial = scratch()
    for name in ("work_reports", "machine_catalog"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(partial, f"{name}.parquet"))
    out = os.path.join(scratch(), "published")
    with pytest.raises(MissingTableError):
        jobs.fleet_daily_run(spark, partial, out)
    assert not os.path.exists(out)


def test_command_line_control_run_publishes_its_tables(spark, odd):
    from rigwatch.__main__ import main

    out = os.path.join(scratch(), "control")
    main(["control", odd, out, "--today", "2025-07-01"])
    assert sorted(os.listdir(out)) == [
        "control_alerts",
        "control_counts",
        "daily_ledger",
        "report_control",
        "unreported_refuel_pairs",
    ]


def test_configure_keeps_settings_already_made(spark):
    from rigwatch.session import configure

    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1MB")
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "1MB"
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_export_load_carries_pass_through_exports(spark, odd):
    folder = scratch()
    for name in ("work_reports", "fuel_refuels", "machine_catalog"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    # A made-up users export for the test: two people, columns the library never reads.
    spark.createDataFrame([("u1", "Ana"), ("u2", "Luis")], "user_id string, name string").write.parquet(
        os.path.join(folder, "users.parquet")
    )
    out = scratch()
    counts = {r.table_name: r for r in jobs.export_load(spark, folder, out).collect()}
    assert len(counts) == 5 and counts["work_sites"].raw_columns == 0
    assert counts["work_sites"].raw_rows == 0 and counts["fleet_roster"].raw_rows == 0
    assert spark.read.parquet(os.path.join(out, "users")).count() == 2


def test_nightly_run_returns_the_same_alerts_from_csv(spark, odd):
    rows = [jobs.fleet_daily_run(spark, odd, scratch(), fmt).count() for fmt in ("parquet", "csv")]
    assert rows[0] == rows[1]


def test_fleet_data_audit_counts_and_writes_failing_rows(spark, odd, con):
    out = scratch()
    counts = jobs.fleet_data_audit(spark, odd, out)
    assert_same_rows(counts, con, au.FLEET_DATA_AUDIT_SQL)
    for r in counts.collect():
        rows = spark.read.parquet(os.path.join(out, r.rule))
        assert rows.count() == r.failed == rows.filter(F.col("rule") == r.rule).count()


def test_export_views_read_back_as_written(spark, odd, con):
    from rigwatch.plans.reference_sql import REFERENCE_SQL

    out = scratch()
    got = jobs.export_views(spark, odd, out).collect()
    columns = {v: [r.column_name for r in sorted(got, key=lambda r: r.position) if r.view == v] for v in {r.view for r in got}}
    wanted = {
        "fleet_board": "fleet_board",
        "operators": "operator_ranking",
        "fuel": "fuel_consumption",
        "report_control": "report_control",
        "alerts": "all_alerts",
    }
    assert columns.keys() == wanted.keys()
    for view, job in wanted.items():
        want = con.execute(REFERENCE_SQL[job]).df()
        mine = {r.column_name: r for r in got if r.view == view}
        assert {r.row_count for r in mine.values()} == {len(want)}
        for c in set(columns[view]) & set(want.columns) - {"indicators"}:
            text = want[c].dropna().astype(str).str.strip()
            assert mine[c].filled == (text != "").sum(), (view, c)


def test_export_views_without_alerts_still_has_their_header(spark, tmp_path):
    raw = {name: read_table(spark, os.path.join(data_root(), "odd"), name) for name in ("work_reports", "fleet_roster")}
    raw["work_reports"].limit(1).write.parquet(str(tmp_path / "work_reports.parquet"))
    for name in ("fuel_refuels", "machine_catalog", "work_sites"):
        read_table(spark, os.path.join(data_root(), "odd"), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    raw["fleet_roster"].write.parquet(str(tmp_path / "fleet_roster.parquet"))
    day = dt.date(2024, 1, 1)
    got = jobs.export_views(spark, str(tmp_path), scratch(), start=day, end=day).collect()
    alerts = [r for r in got if r.view == "alerts"]
    assert len(alerts) > 3 and {(r.row_count, r.filled) for r in alerts} == {(0, 0)}


def _versions_table(spark, **options):
    from rigwatch.sources.keyed_table import KeyedTable

    return KeyedTable(spark, scratch(), "id", T.StructType.fromDDL("id string, src_order long, v string"), **options)


def _copies(spark, ids, order, v):
    return spark.createDataFrame([(i, order, v) for i in ids], "id string, src_order long, v string")


def test_a_merge_rewrites_no_bucket_for_a_few_stored_keys(spark):
    table = _versions_table(spark, buckets=1)
    ids = [None, *(f"k{i}" for i in range(50))]
    table.merge(_copies(spark, ids, 5, "first"))
    stored = table._manifest(1)["0"]
    table.merge(_copies(spark, ["k1", None, "new"], 3, "earlier"))
    table.merge(_copies(spark, ["k1", "k2", "newer"], 4, "between"))
    assert table._manifest(3)["0"][:1] == stored and len(table._manifest(3)["0"]) == 3
    got = {r.id: r.v for r in table.read().collect()}
    assert table.read().count() == len(got) == 53
    assert {i: v for i, v in got.items() if v != "first"} == {"k1": "earlier", None: "earlier", "new": "earlier", "newer": "between", "k2": "between"}


def test_a_repeated_batch_makes_no_new_version(spark):
    table = _versions_table(spark, buckets=4)
    batch = _copies(spark, ["a", "b", None], 5, "x")
    assert [table.merge(batch), table.merge(batch)] == [1, 1]
    assert table.read().count() == 3


def test_count_deltas_are_appended_and_add_up(spark):
    from rigwatch.streaming import live

    table = live.count_table(spark, scratch(), buckets=1)
    day = dt.date(2025, 3, 1)
    for reports in (2, 3, -1):
        table.merge(spark.createDataFrame([(((day, "m")), reports, None, 0)], live.COUNT_SCHEMA))
    assert len(table._manifest(3)["0"]) == 3
    assert [(r.k.value, r.reports) for r in table.read().collect()] == [("m", 4)]


def test_a_staged_batch_tells_what_it_changes(spark):
    table = _versions_table(spark, buckets=1)
    table.merge(_copies(spark, [f"k{i}" for i in range(50)], 5, "first"))
    table.merge(_copies(spark, ["k1"], 3, "second"))
    staged = table.stage(_copies(spark, ["k1", "k2", "new"], 2, "third").union(_copies(spark, ["k3"], 9, "late")))
    assert sorted((r.id, r.v) for r in staged.added.collect()) == [("k1", "third"), ("k2", "third"), ("new", "third")]
    assert sorted((r.id, r.v) for r in staged.replaced.collect()) == [("k1", "second"), ("k2", "first")]
    assert table.read().filter("v = 'third'").isEmpty()
    table.commit(staged)
    assert table.read().filter("v = 'third'").count() == 3 and table.read().count() == 51


def test_repeated_reports_are_tagged_without_moving_all_rows(spark):
    start = F.lit(dt.datetime(2025, 3, 1)).cast("timestamp_ntz")
    raw = spark.range(20_000).select(
        F.when(F.col("id") > 1, F.greatest(F.col("id"), F.lit(5)).cast("string")).alias("report_id"),
        F.when(F.col("id") != 3, start).alias("started_at"), F.col("id").alias("src_order"),
    )
    limits = {"spark.sql.autoBroadcastJoinThreshold": "20KB", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        tagged = jobs.quarantine_rules("work_reports", raw)
        assert "SortMergeJoin" not in tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    rules = {r.src_order: r.rule for r in tagged.filter("rule is not null").collect()}
    assert rules == {1: jobs.RULE_REPEATED_REPORT, 3: jobs.RULE_NO_START, 4: jobs.RULE_REPEATED_REPORT, 5: jobs.RULE_REPEATED_REPORT}
