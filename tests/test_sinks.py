"""Sinks: CSV round trip, empty results, export views."""

from __future__ import annotations

import os
import tempfile

from rigwatch.sources.sinks import FLEET_BOARD_VIEW, export_view, write_csv


def test_csv_round_trip_and_empty_result_keeps_its_header(spark):
    folder = tempfile.mkdtemp(prefix="sinks-")
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "machine_id string, litres double")
    write_csv(df, os.path.join(folder, "full"))
    back = spark.read.option("header", True).schema(df.schema).csv(os.path.join(folder, "full"))
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df.limit(0), os.path.join(folder, "empty"))
    text = "".join(
        open(os.path.join(folder, "empty", f), encoding="utf-8").read()
        for f in os.listdir(os.path.join(folder, "empty"))
        if f.endswith(".csv")
    )
    assert text.strip() == "machine_id,litres"


def test_export_view_relabels_and_flattens_lists(spark):
    cols = list(FLEET_BOARD_VIEW)
    row = {c: None for c in cols}
    row.update(position=1, code="CT-01", indicators=["site_change", "usage"])
    schema = ", ".join(
        f"{c} {'array<string>' if c == 'indicators' else 'bigint' if c in ('position', 'days_since_report') else 'string'}"
        for c in cols
    )
    df = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    out = export_view(df, FLEET_BOARD_VIEW).first()
    assert out["Code"] == "CT-01" and out["Indicators"] == "site_change, usage"


def test_csv_exports_load_leniently_and_give_the_same_results(spark):
    from conftest import assert_same_rows, data_root, duck
    from rigwatch.plans.fleet import Fleet
    from rigwatch.plans.reference_sql import REFERENCE_SQL
    from rigwatch.sources import load_tables

    odd = os.path.join(data_root(), "odd")
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    parquet = load_tables(spark, odd)
    for name, df in parquet.as_dict().items():
        write_csv(df, os.path.join(folder, f"{name}.csv"))
    fleet = Fleet.load(spark, folder, fmt="csv")
    assert fleet.tables.work_reports.schema == parquet.work_reports.schema
    con = duck(odd)
    for name in ("fuel_totals", "report_control", "machine_hours"):
        assert_same_rows(getattr(fleet, name), con, REFERENCE_SQL[name])
    assert_same_rows(fleet.unusual_refuels.drop("src_order"), con, REFERENCE_SQL["unusual_refuels"])


def test_lenient_cast_rejects_java_only_numbers(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from rigwatch.sources.tables import lenient_cast

    df = spark.createDataFrame([("8",), ("8d",), ("1e3",), ("NaN",), ("x",), ("2025-03-03 08:00:00",)], "v string")
    nums = [r[0] for r in df.select(lenient_cast(F.col("v"), T.StringType(), T.DoubleType())).collect()]
    assert nums[:3] == [8.0, None, 1000.0] and nums[3] != nums[3] and nums[4] is None
    ts = df.select(lenient_cast(F.col("v"), T.StringType(), T.TimestampNTZType())).collect()
    assert ts[5][0].hour == 8 and ts[4][0] is None


def test_csv_keeps_line_breaks_and_quotes(spark, tmp_path):
    from rigwatch.sources.sinks import write_csv
    from rigwatch.sources.tables import read_table

    # Made-up descriptions with what free text may hold.
    texts = ['line one\nline "two", end', 'a \\ b', "plain"]
    rows = spark.createDataFrame([(str(i), t, i) for i, t in enumerate(texts)], "report_id string, description string, src_order long")
    write_csv(rows, str(tmp_path / "work_reports.csv"))
    back = read_table(spark, str(tmp_path), "work_reports", "csv").orderBy("src_order").collect()
    assert [r.description for r in back] == texts
