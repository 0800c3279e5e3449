"""Laws the results must satisfy on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of_spark
from rigwatch.operators import cleaning as cl
from rigwatch.plans.fleet import Fleet


@pytest.fixture(scope="module")
def fleet(spark):
    return Fleet.load(spark, os.path.join(data_root(), "odd"))


def test_cleaning_is_idempotent(fleet):
    reports = fleet.clean_reports
    assert rows_of_spark(cl.clean_reports(reports)) == rows_of_spark(reports)
    refuels = fleet.clean_refuels
    assert rows_of_spark(cl.clean_refuels(refuels)) == rows_of_spark(refuels)
    machines = fleet.clean_machines
    assert rows_of_spark(cl.clean_machines(machines)) == rows_of_spark(machines)


def test_cleaned_keys_are_unique_and_litres_positive(fleet):
    assert fleet.clean_reports.groupBy("report_id").count().filter("count > 1").count() == 0
    assert fleet.clean_reports.filter(F.col("started_at").isNull()).count() == 0
    assert fleet.clean_refuels.groupBy("refuel_id").count().filter("count > 1").count() == 0
    assert fleet.clean_refuels.filter(~(F.col("litres") > 0)).count() == 0


def test_hours_and_reports_agree_across_results(fleet):
    total = fleet.clean_reports.agg(F.sum("hours")).first()[0]
    by_machine = fleet.machine_hours.agg(F.sum("total_hours")).first()[0]
    assert by_machine == pytest.approx(total)
    assert fleet.daily_activity.agg(F.sum("report_count")).first()[0] == fleet.clean_reports.count()


def test_stays_cover_each_timeline(fleet):
    stays = fleet.site_stays.groupBy("machine_id").agg(F.sum("events").alias("n"))
    events = fleet.site_timeline.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of_spark(stays) == rows_of_spark(events)


def test_board_has_one_row_per_roster_code(fleet):
    board = fleet.fleet_board
    assert board.count() == fleet.tables.fleet_roster.count()
    assert board.select("code").distinct().count() == board.count()
    counts = fleet.fleet_status_counts.first()
    assert counts.no_data + counts.no_activity + counts.low_output + counts.active == counts.roster_size


def test_results_do_not_depend_on_partitioning(spark, fleet):
    from rigwatch.sources import FleetTables

    t = fleet.tables
    shuffled = FleetTables(
        work_reports=t.work_reports.repartition(7),
        fuel_refuels=t.fuel_refuels.repartition(5),
        machine_catalog=t.machine_catalog.repartition(3),
        work_sites=t.work_sites,
        fleet_roster=t.fleet_roster.repartition(2),
    )
    other = Fleet(shuffled)
    for name in ("operator_ranking", "site_timeline", "report_control", "unreported_refuel_pairs"):
        assert rows_of_spark(getattr(other, name)) == rows_of_spark(getattr(fleet, name)), name


def test_empty_facts_still_give_a_full_board(spark, fleet):
    import datetime as dt

    from rigwatch.sources import FleetTables
    from rigwatch.sources.schemas import FUEL_REFUELS, WORK_REPORTS

    t = fleet.tables
    empty = FleetTables(
        work_reports=spark.createDataFrame([], WORK_REPORTS),
        fuel_refuels=spark.createDataFrame([], FUEL_REFUELS),
        machine_catalog=t.machine_catalog,
        work_sites=t.work_sites,
        fleet_roster=t.fleet_roster,
    )
    quiet = Fleet(empty, start=dt.date(2025, 3, 3), end=dt.date(2025, 6, 30))
    assert quiet.fleet_board.count() == t.fleet_roster.count()
    assert quiet.all_alerts.count() == 0
    assert quiet.machine_hours.count() == 0 and quiet.daily_activity.count() == 0
    kpis = quiet.period_kpis.first()
    assert (kpis.total_hours, kpis.reports, kpis.days) == (0.0, 0, 120)


def test_thresholds_are_parameters(fleet):
    from rigwatch.params import FleetParams

    strict = Fleet(fleet.tables, params=FleetParams(silent_hours=1, unusual_fuel_factor=1.5, low_utilization_limit=8))
    loose = Fleet(fleet.tables, params=FleetParams(silent_hours=10_000, unusual_fuel_factor=10.0, low_utilization_limit=0))
    assert strict.silent_machines.count() >= fleet.silent_machines.count() >= loose.silent_machines.count()
    assert {r[0] for r in strict.silent_machines.select("threshold_hours").distinct().collect()} == {1}
    assert strict.unusual_refuels.count() > fleet.unusual_refuels.count() >= loose.unusual_refuels.count()
    assert strict.low_utilization.count() >= fleet.low_utilization.count() and loose.low_utilization.count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_period_from_raw_rows_equals_the_cleaned_period(spark, folder):
    fleet = Fleet.load(spark, os.path.join(data_root(), folder))
    assert fleet.period == cl.resolve_period(fleet.clean_reports)
