"""Estimates, forecasts, sketches, site names and status periods, against what really happened or a plain version.

Rows that aren't read from the test tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from rigwatch.operators import catalog_history as ch
from rigwatch.operators import cleaning as cl
from rigwatch.operators import downtime as dn
from rigwatch.operators import presence as pr
from rigwatch.operators import sites as st
from rigwatch.operators import sketches as sk
from rigwatch.operators import trends as tr
from rigwatch.operators.aliases import site_aliases
from rigwatch.sources import read_table

DAY = dt.date(2025, 3, 3)


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, os.path.join(data_root(), "sf0.01"), "work_reports")


def test_late_reports_are_estimated_better_than_ignored(raw):
    final = {r.work_date: r["count"] for r in cl.clean_reports(raw).groupBy("work_date").count().collect()}
    got = tr.late_report_estimate(raw, dt.date(2025, 5, 30)).collect()
    assert len(got) == 21 and all(r.estimated_reports >= r.known_reports for r in got)
    missed = sum(abs(final[r.work_date] - r.known_reports) for r in got)
    assert sum(abs(final[r.work_date] - r.estimated_reports) for r in got) < missed / 2
    # Rows that reach the export later change nothing.
    known = raw.filter(F.to_date("synced_at") <= "2025-05-30")
    assert sorted(tr.late_report_estimate(known, dt.date(2025, 5, 30)).collect()) == sorted(got)


def test_forecast_is_no_worse_than_plain_ones(spark):
    folder = os.path.join(data_root(), "sf0.01")
    refuels = cl.clean_refuels(read_table(spark, folder, "fuel_refuels"))
    sited = st.refuel_sites(refuels, st.site_dimension(read_table(spark, folder, "work_sites")), carry=("litres",))
    start = tr.forecast_start(refuels)
    weeks = sited.groupBy("site", F.floor(F.datediff(F.to_date("refuel_date"), F.lit(start)) / 7).alias("week")).agg(F.sum("litres").alias("x"))
    real = {(r.site, r.week): r.x for r in weeks.collect()}
    got = tr.site_fuel_forecast(sited, start).collect()
    errors = [0.0, 0.0, 0.0]
    for r in got:
        litres = real.get((r.site, (r.week_start - start).days // 7), 0.0)
        last, mean = real.get((r.site, -1), 0.0), sum(real.get((r.site, -i), 0.0) for i in range(1, 5)) / 4
        for i, guess in enumerate((r.litres, last, mean)):
            errors[i] += abs(guess - litres)
    assert len(got) % 4 == 0 and errors[0] <= 1.1 * max(errors[1:])


def test_stored_sketches_answer_any_period(raw):
    reports = cl.clean_reports(raw)
    sketches = sk.daily_sketches(reports).cache()
    draw = random.Random(2)
    for _ in range(5):
        start = DAY + dt.timedelta(draw.randrange(100))
        end = start + dt.timedelta(draw.randrange(60))
        inside = reports.filter(F.col("work_date").between(start, end))
        got = sk.period_counts(sketches, start, end).first()
        for column, value in (("machine_id", got.machines), ("operator", got.operators)):
            exact = inside.select(column).distinct().count()
            assert abs(value - exact) <= max(1, 0.05 * exact)
    assert sk.period_counts(sketches, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first().machines == 0


def _one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_site_aliases_equal_a_comparison_of_all_names(spark):
    names = {"POZO NORTE": 200, "POZO NRTE": 20, "POZO NRT": 2, "POZO ÑORTE": 1, "POZO 1": 90, "POZO 2": 1, "POZO": 9, "OBRA": 300, "OBRAS": 25, "OBR": 30, "O": 1, "A": 10}
    names |= {f"{'ABCDEFGH'[i % 8]}ALLE {i // 8}X": 1 + i * i for i in range(40)}
    want = {}
    for name, n in names.items():
        near = [
            (-m, other) for other, m in names.items()
            if m >= 10 * n and _one_change(name, other) and [c for c in name if c.isdigit()] == [c for c in other if c.isdigit()]
        ]
        want[name] = min(near)[1] if near else name
    for _ in names:
        want = {name: want[main] for name, main in want.items()}
    rows = spark.createDataFrame([(name,) for name, n in names.items() for _ in range(n)], "site string")
    assert {r.name: (r.events, r.main_name) for r in site_aliases(rows).collect()} == {k: (names[k], v) for k, v in want.items()}


def test_exports_loaded_twice_or_late_change_nothing(spark, tmp_path):
    statuses = {0: "a", 7: "a", 14: "b", 28: None, 35: None}
    found = []
    for name, order in (("once", statuses), ("again", [35, 7, 0, 28, 14, 7, 35])):
        for day in order:
            listed = [("m", statuses[day], 1), ("other", "x", 2)]
            ch.add_export(spark.createDataFrame(listed, "machine_id string, status string, src_order long"), str(tmp_path / name), DAY + dt.timedelta(day))
        ch.add_export(spark.createDataFrame([("other", "x", 2)], "machine_id string, status string, src_order long"), str(tmp_path / name), DAY + dt.timedelta(21))
        periods = ch.status_periods(ch.read_exports(spark, str(tmp_path / name)))
        reports = spark.createDataFrame(
            [("m", DAY + dt.timedelta(i), 1.0) for i in range(-2, 40)], "machine_id string, work_date date, hours double"
        )
        used = ch.period_use(periods, ch.report_statuses(reports, periods)).filter("machine_id = 'm'").orderBy("valid_from")
        found.append([(r.status, (r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days, r.reports) for r in used.collect()])
    assert found[0] == found[1] == [("a", 0, 14, 14), ("b", 14, 21, 7), (None, 28, None, 12)]


def test_hours_of_all_fills_add_up(spark):
    start = dt.datetime(2025, 3, 3, 8)
    refuels = spark.createDataFrame(
        [("m", start, 5.0), ("m", start + dt.timedelta(hours=4), 9.0), ("m", start + dt.timedelta(hours=12), 1.0), ("m", start + dt.timedelta(days=9), 1.0)],
        "machine_id string, refueled_at timestamp_ntz, litres double",
    )
    reports = spark.createDataFrame(
        [("m", start + dt.timedelta(hours=2), 5.0), ("m", start + dt.timedelta(days=2, hours=14), 20.0), ("m", start, 25.0)],
        "machine_id string, started_at timestamp_ntz, hours double",
    )
    got = pr.refuel_fills(refuels, reports).orderBy("fill_start").collect()
    assert [(r.litres, r.hours, r.litres_per_hour) for r in got] == [(5.0, 2.0, 2.5), (9.0, 3.0, 3.0), (1.0, 20.0, 0.05)]


def test_causes_are_whole_words_in_any_spelling(spark):
    texts = ["MANTENCIÓN; espera de operador", "fallas", "Falla, falla y AVERÍA", None, "neumático2 taller_1", "(lluvia)"]
    reports = spark.createDataFrame([("m", DAY, t) for t in texts], "machine_id string, work_date date, description string")
    got = {r.cause: r.reports for r in dn.downtime_causes(reports).collect()}
    assert got == {"maintenance": 2, "waiting": 1, "breakdown": 1, "weather": 1}


def test_shift_of_daily_hours(spark):
    hours = [4.0] * 10 + [9.0] * 10
    rows = [("m", DAY + dt.timedelta(i), h) for i, h in enumerate(hours)] + [("even", DAY + dt.timedelta(i), 8.0) for i in range(30)]
    rows += [("short", DAY + dt.timedelta(i), float(i + 1)) for i in range(13)]
    (got,) = tr.usage_shifts(spark.createDataFrame(rows, "machine_id string, work_date date, hours double")).collect()
    assert (got.machine_id, got.shift_day, got.mean_before, got.mean_after) == ("m", DAY + dt.timedelta(10), 4.0, 9.0)
    assert got.explained == pytest.approx(1)
