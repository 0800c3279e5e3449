"""Boundary cases of the fleet rules on small hand-built tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rigwatch.operators import alerts as al
from rigwatch.operators import audit as au
from rigwatch.operators import cleaning as cl
from rigwatch.operators import control as ct
from rigwatch.operators import executive as ex
from rigwatch.operators import metrics as mt
from rigwatch.operators import roster as rs
from rigwatch.operators import sites as st
from rigwatch.operators import usage as us
from rigwatch.sources.schemas import FLEET_ROSTER, FUEL_REFUELS, MACHINE_CATALOG, WORK_REPORTS, WORK_SITES

D = dt.date(2025, 3, 1)


def ts(day: int, hour: int = 8, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


def table(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    if rows and "src_order" in names and all(r.get("src_order") is None for r in rows):
        data = [tuple(i if n == "src_order" else v for n, v in zip(names, row)) for i, row in enumerate(data)]
    return spark.createDataFrame(data, schema)


def reports(spark, rows):
    return table(spark, WORK_REPORTS, rows)


def refuels(spark, rows):
    return table(spark, FUEL_REFUELS, rows)


def machines(spark, rows):
    return table(spark, MACHINE_CATALOG, rows)


# ---------------------------------------------------------------- cleaning


def test_first_row_is_taken_after_dropping_rows_without_start(spark):
    raw = reports(spark, [{"report_id": "r1", "hours": 1.0}, {"report_id": "r1", "started_at": ts(2), "hours": 2.0}])
    assert [r.hours for r in cl.clean_reports(raw).collect()] == [2.0]


def test_null_report_ids_collapse_to_the_first(spark):
    raw = reports(spark, [{"started_at": ts(2), "hours": float(h)} for h in (1, 2, 3)])
    assert [r.hours for r in cl.clean_reports(raw).collect()] == [1.0]


def test_refuel_litres_filter_comes_before_keep_first(spark):
    raw = refuels(spark, [{"refuel_id": "f", "machine_id": " m1 ", "litres": v} for v in (0.0, 40.0, 50.0)])
    rows = cl.clean_refuels(raw).collect()
    assert [(r.litres, r.machine_id) for r in rows] == [(40.0, "m1")]


def test_strip_removes_tabs_and_unicode_spaces_only_at_the_edges(spark):
    raw = reports(spark, [{"report_id": "r", "started_at": ts(2), "operator": "\t Ana  María　 "}])
    assert cl.clean_reports(raw).first().operator == "Ana  María"


def test_period_start_after_end_is_an_error(spark):
    with pytest.raises(ValueError):
        cl.filter_period(reports(spark, []), dt.date(2025, 3, 5), dt.date(2025, 3, 4))


# ---------------------------------------------------------------- metrics


def test_relabelled_machine_splits_and_null_hours_sum_to_zero(spark):
    raw = reports(spark, [
        {"report_id": "a", "machine_id": "m", "machine_label": "L1", "started_at": ts(2)},
        {"report_id": "b", "machine_id": "m", "machine_label": "L2", "started_at": ts(3)},
    ])
    rows = mt.machine_hours(cl.clean_reports(raw)).collect()
    assert sorted((r.machine_label, r.total_hours) for r in rows) == [("L1", 0.0), ("L2", 0.0)]


def test_mean_litres_rounds_half_to_even_on_the_scaled_value(spark):
    four = [{"refuel_id": f"a{i}", "machine_id": "a", "litres": v} for i, v in enumerate((30.0, 35.0, 36.0, 36.0))]
    eighty = [{"refuel_id": f"b{i}", "machine_id": "b", "litres": 135.0} for i in range(79)]
    eighty.append({"refuel_id": "b79", "machine_id": "b", "litres": 10804.0 - 79 * 135.0})
    got = {r.machine_id: r.mean_litres for r in mt.fuel_totals(cl.clean_refuels(refuels(spark, four + eighty))).collect()}
    assert got == {"a": 34.2, "b": 135.0}


def test_null_operator_counts_as_active_but_is_not_ranked(spark):
    raw = reports(spark, [
        {"report_id": "a", "operator": "op1", "started_at": ts(2), "hours": 1.0},
        {"report_id": "b", "operator": None, "started_at": ts(2), "hours": 1.0},
        {"report_id": "c", "operator": "nan", "started_at": ts(2), "hours": 1.0},
    ])
    clean = cl.clean_reports(raw)
    assert mt.daily_activity(clean).first().active_operators == 3
    assert [r.operator for r in mt.operator_ranking(mt.operator_totals(clean)).collect()] == ["op1"]


def test_ranking_positions_are_never_shared(spark):
    raw = reports(spark, [
        {"report_id": str(i), "operator": op, "started_at": ts(2), "hours": 5.0}
        for i, op in enumerate(["b", "a", "c"])
    ])
    ranked = mt.operator_ranking(mt.operator_totals(cl.clean_reports(raw))).orderBy("position").collect()
    assert [(r.position, r.operator) for r in ranked] == [(1, "a"), (2, "b"), (3, "c")]


# ---------------------------------------------------------------- codes and sites


def test_machine_codes_from_free_text(spark):
    texts = ["[AB-14 ZZ99] - MAKE", "ABc-09 X", "AB-1234", "ABCDE-1", "SMALL TOOL", "cuatri 01", "CUATRI-01", "  ", None]
    cat = machines(spark, [{"machine_id": f"m{i}", "raw_code": t} for i, t in enumerate(texts)])
    roster = table(spark, FLEET_ROSTER, [{"code": "CUATRI 01", "family": "Cuatrimoto", "group_order": 1,
                                          "subgroup_order": 1, "unit_order": 1}])
    got = [r.code for r in rs.machine_codes(cat, roster).orderBy("src_order").collect()]
    assert got == ["AB-14", "ABc-09", "AB-123", None, None, "CUATRI 01", "CUATRI-01", None, None]


def test_refuel_site_reference_is_an_id_or_free_text(spark):
    sites = table(spark, WORK_SITES, [{"site_id": "s1", "site_name": "north  pit"}])
    hist = cl.history_refuels(refuels(spark, [
        {"refuel_id": str(i), "machine_id": "m", "site_ref": ref} for i, ref in enumerate(["s1", "s9", " South ", None])
    ]))
    got = [r.site for r in st.refuel_sites(hist, st.site_dimension(sites)).orderBy("src_order").collect()]
    assert got == ["NORTH PIT", "S9", "SOUTH", ""]


def test_site_dimension_keeps_the_last_row_of_well_formed_ids(spark):
    sites = table(spark, WORK_SITES, [
        {"site_id": "OB1", "site_name": "old"},
        {"site_id": " OB1 ", "site_name": "new"},
        {"site_id": "OB-2", "site_name": "dash"},
        {"site_id": "OB 3", "site_name": "space"},
        {"site_id": "OB4", "site_name": None},
    ])
    assert [(r.site_id, r.site_name) for r in st.site_dimension(sites).collect()] == [("OB1", "new")]


# ---------------------------------------------------------------- alerts


def _production(spark, ids):
    cat = machines(spark, [{"machine_id": m, "status": "En producción"} for m in ids])
    return cl.production_machines(cl.clean_machines(cat))


def test_silence_threshold_is_inclusive_and_never_reported_alerts(spark):
    raw = reports(spark, [
        {"report_id": "ref", "machine_id": "x", "started_at": ts(10, 12)},
        {"report_id": "a", "machine_id": "a", "started_at": ts(9, 12)},
        {"report_id": "b", "machine_id": "b", "started_at": ts(9, 12, 1)},
    ])
    got = {r.machine_id: r.silent_hours for r in al.silent_machines(_production(spark, ["a", "b", "c"]),
                                                                    cl.clean_reports(raw)).collect()}
    assert got == {"a": 24.0, "c": None}


def test_no_reports_means_no_silence_alerts(spark):
    assert al.silent_machines(_production(spark, ["a"]), cl.clean_reports(reports(spark, []))).count() == 0


def test_unusual_refuel_needs_more_than_two_and_strictly_above(spark):
    rows = []
    for m, values in {"a": (10, 10, 101), "b": (10, 10, 100), "c": (1, 1000)}.items():
        rows += [{"refuel_id": f"{m}{i}", "machine_id": m, "litres": float(v)} for i, v in enumerate(values)]
    got = [(r.machine_id, r.litres) for r in al.unusual_refuels(cl.clean_refuels(refuels(spark, rows))).collect()]
    assert got == [("a", 101.0)]


# ---------------------------------------------------------------- report control


def _days(raw):
    return cl.report_days(cl.history_reports(raw))


def _fuel_days(raw):
    return cl.refuel_days(cl.history_refuels(raw))


def _scope(spark, n):
    cat = machines(spark, [{"machine_id": f"m{i}", "raw_code": f"CT-{i:02d}"} for i in range(n)])
    roster = table(spark, FLEET_ROSTER, [
        {"code": f"CT-{i:02d}", "family": "Camión Tolva", "group_order": 1, "subgroup_order": 1, "unit_order": i}
        for i in range(n)
    ])
    return rs.reporting_scope(cat, roster)


def test_report_control_levels_and_never_reported(spark):
    today = dt.date(2025, 3, 20)
    raw = reports(spark, [
        {"report_id": str(i), "machine_id": f"m{i}", "started_at": ts(20 - ago)} for i, ago in enumerate((0, 1, 4, 5))
    ])
    control = ct.report_control(_scope(spark, 5), cl.report_days(cl.history_reports(raw)), today).collect()
    got = {r.machine_id: (r.days_since, r.level, r.never_reported) for r in control}
    assert got == {
        "m1": (1, "follow_up", False),
        "m2": (4, "follow_up", False),
        "m3": (5, "critical", False),
        "m4": (999, "critical", True),
    }
    assert [r.machine_id for r in sorted(control, key=lambda r: r.position)] == ["m4", "m3", "m2", "m1"]


def test_refuel_pairs_without_reports_in_between(spark):
    fuel = refuels(spark, [{"refuel_id": str(d), "machine_id": "m0", "refuel_date": ts(d, 0), "litres": 10.0}
                           for d in (1, 3, 5, 8)])
    work = reports(spark, [{"report_id": str(d), "machine_id": "m0", "started_at": ts(d)} for d in (1, 5)])
    pairs = ct.unreported_refuel_pairs(_scope(spark, 1), _days(work), _fuel_days(fuel),
                                       dt.date(2025, 3, 1), dt.date(2025, 3, 10)).collect()
    assert sorted((r.day_1.day, r.day_2.day) for r in pairs) == [(1, 3), (5, 8)]


@pytest.mark.parametrize("minute, pairs", [(0, 1), (1, 0)])
def test_refuel_pairs_reach_midnight_after_the_period(spark, minute, pairs):
    fuel = refuels(spark, [
        {"refuel_id": "a", "machine_id": "m0", "refuel_date": ts(8, 0), "litres": 10.0},
        {"refuel_id": "b", "machine_id": "m0", "refuel_date": ts(9, 0, minute), "litres": 10.0},
    ])
    got = ct.unreported_refuel_pairs(_scope(spark, 1), _days(reports(spark, [])),
                                     _fuel_days(fuel), dt.date(2025, 3, 1), dt.date(2025, 3, 8)).count()
    assert got == pairs


def test_ledger_fuel_only_day(spark):
    fuel = refuels(spark, [{"refuel_id": "a", "machine_id": "m0", "refuel_date": ts(4, 0), "litres": 12.0}])
    row = ct.daily_ledger(_scope(spark, 1), _days(reports(spark, [])), _fuel_days(fuel)).first()
    assert (row.reported, row.hours, row.report_count, row.litres) == (0, 0.0, None, 12.0)


# ---------------------------------------------------------------- usage


def test_last_known_values_may_come_from_different_rows(spark):
    raw = reports(spark, [
        {"report_id": "a", "machine_id": "m", "operator": "op1", "site_text": "A", "started_at": ts(2)},
        {"report_id": "b", "machine_id": "m", "operator": None, "site_text": "B", "started_at": ts(3)},
    ])
    row = us.last_known_state(cl.report_days(cl.history_reports(raw))).first()
    assert (row.last_operator, row.last_site) == ("op1", "B")


@pytest.mark.parametrize(
    "hours, expected",
    [
        ((8, 8, 8, 8, 8), (8.0, 0.0, 5, "optimal", "low", "well_used")),
        ((2, 10), (6.0, 5.7, 2, "normal", "high", "review")),
        ((5, 0, 7), (6.0, 1.4, 2, "normal", "low", "normal_use")),
    ],
)
def test_utilization_profile_labels(spark, hours, expected):
    raw = reports(spark, [
        {"report_id": str(i), "machine_id": "m", "started_at": ts(10 + i), "hours": float(h)} for i, h in enumerate(hours)
    ])
    r = us.utilization_profile(cl.report_days(cl.history_reports(raw)), dt.date(2025, 3, 20)).first()
    assert (r.mean_hours, r.std_hours, r.days, r.usage_class, r.variation, r.verdict) == expected


def test_days_since_report_rounds_down(spark):
    raw = reports(spark, [{"report_id": "a", "machine_id": "m", "started_at": ts(8, 8)}])
    state = us.last_known_state(cl.report_days(cl.history_reports(raw)))
    assert us.days_since_report(state, dt.date(2025, 3, 8)).first().days_since_report == -1


def test_operational_status_and_low_utilization_limits(spark):
    usage = spark.createDataFrame(
        [("A", "a", 0.0), ("B", "b", 3.9), ("C", "c", 4.0), ("D", None, 0.0), ("E", "e", 5.0)],
        "code string, machine_id string, hours_per_day double",
    )
    active = spark.createDataFrame([("a",), ("b",), ("c",)], "machine_id string")
    got = {r.code: r.operational_status for r in us.operational_status(usage, active).collect()}
    assert got == {"A": "active", "B": "low_output", "C": "active", "D": "no_data", "E": "no_activity"}
    mh = spark.createDataFrame(
        [("a", None, None, 0.0, 1, 0.0), ("b", None, None, 3.9, 1, 3.9), ("c", None, None, 4.0, 1, 4.0)],
        "machine_id string, machine_label string, machine_type string, total_hours double, active_days long, "
        "hours_per_day double",
    )
    assert sorted(r.machine_id for r in ex.low_utilization(mh).collect()) == ["a", "b"]


# ---------------------------------------------------------------- site changes


def _changes(spark, report_sites, refuel_sites=()):
    rep = reports(spark, [
        {"report_id": f"r{i}", "machine_id": "m0", "site_text": s, "started_at": ts(10 + i)}
        for i, s in enumerate(report_sites)
    ])
    fuel = refuels(spark, [
        {"refuel_id": f"f{i}", "machine_id": "m0", "site_ref": s, "refuel_date": ts(1 + i, 0), "litres": 5.0}
        for i, s in enumerate(refuel_sites)
    ])
    sites = table(spark, WORK_SITES, [])
    hr, hf = cl.history_reports(rep), cl.history_refuels(fuel)
    timeline = st.site_events(hr, st.refuel_sites(hf, st.site_dimension(sites)))
    cat = machines(spark, [{"machine_id": "m0", "raw_code": "CT-00"}])
    roster = table(spark, FLEET_ROSTER, [{"code": "CT-00", "family": "Excavadora", "group_order": 1,
                                          "subgroup_order": 1, "unit_order": 1}])
    links = rs.roster_links(roster, rs.machine_codes(cl.clean_machines(cat), roster))
    return st.site_changes(links, timeline, st.site_summary(timeline)).first().site_change_rule


def test_site_change_rules(spark):
    assert _changes(spark, ["A", "A", "A", "A", "B"]) == 1
    assert _changes(spark, ["A"] * 5 + ["B"] * 5) == 2
    assert _changes(spark, ["NORTH"] * 5, ["SOUTH"]) == 3
    assert _changes(spark, ["NORTH"] * 5, ["NORTH PIT"]) is None


def test_site_stays_split_runs(spark):
    rep = reports(spark, [
        {"report_id": str(i), "machine_id": "m", "site_text": s, "started_at": ts(2 + i)}
        for i, s in enumerate(["A", "A", "B", "A"])
    ])
    hr = cl.history_reports(rep)
    events = st.site_events(hr, st.refuel_sites(cl.history_refuels(refuels(spark, [])),
                                                st.site_dimension(table(spark, WORK_SITES, []))))
    timeline = st.site_timeline(events)
    stays = st.site_stays(timeline).orderBy("stay_no").collect()
    assert [(r.stay_no, r.site, r.events, r.previous_site) for r in stays] == [
        (1, "A", 2, None), (2, "B", 1, "A"), (3, "A", 1, "B")]


# ---------------------------------------------------------------- executive


def test_health_counts_any_status_and_compliance_only_production(spark):
    cat = cl.clean_machines(machines(spark, [
        {"machine_id": "p1", "status": "En producción"},
        {"machine_id": "p2", "status": "En Producción"},
        {"machine_id": "o1", "status": "Vendido"},
    ]))
    raw = reports(spark, [{"report_id": m, "machine_id": m, "started_at": ts(2)} for m in ("p1", "o1", "x")])
    period = cl.clean_reports(raw)
    prod = cl.production_machines(cat)
    assert ex.fleet_health(period, cat, prod).first().health_pct == 100.0
    assert ex.reporting_compliance(period, prod).first().compliance_pct == 50.0


def test_day_over_day_compares_days_with_data(spark):
    raw = reports(spark, [
        {"report_id": "f", "machine_id": "m", "started_at": dt.datetime(2025, 3, 7, 8), "hours": 0.0},
        {"report_id": "m", "machine_id": "m", "started_at": dt.datetime(2025, 3, 10, 8), "hours": 8.0},
    ])
    rows = {r.metric: r for r in ex.day_over_day(mt.daily_activity(cl.clean_reports(raw))).collect()}
    h = rows["hours"]
    assert (h.difference, h.percent, h.direction) == (8.0, 0.0, "up")
    assert rows["machines"].direction == "flat"


# ---------------------------------------------------------------- filters


def test_board_search_text_is_literal_and_ignores_case(spark):
    from rigwatch.operators import board as bd

    board = spark.createDataFrame(
        [(1, "CT-01", "Camión Tolva", "active", None), (2, "CTX01", "Excavadora (grande)", "no_data", 1)],
        "position long, code string, family string, operational_status string, site_change_rule int",
    )
    assert [r.code for r in bd.filter_fleet_board(board, text="ct-0").collect()] == ["CT-01"]
    assert [r.code for r in bd.filter_fleet_board(board, text="CT.01").collect()] == []
    assert [r.code for r in bd.filter_fleet_board(board, text="(GRANDE)").collect()] == ["CTX01"]
    assert [r.position for r in bd.filter_fleet_board(board, alarms_only=True).collect()] == [2]
    assert bd.filter_fleet_board(board, family="  ").count() == 2


def test_report_control_filter_hides_discontinued_in_any_case(spark):
    control = spark.createDataFrame(
        [(1, "A", "m1", None, 999, True, "critical"), (2, "B", "m2", None, 6, False, "critical"),
         (3, "C", "m3", None, 2, False, "follow_up")],
        "position long, code string, machine_id string, last_report_date date, days_since long, "
        "never_reported boolean, level string",
    )
    scope = spark.createDataFrame(
        [("A", "m1", "PESADA", None, " discontinuado "), ("B", "m2", "PESADA", None, None),
         ("C", "m3", "MENOR", None, "En producción")],
        "code string, machine_id string, equipment_family string, machine_type string, status string",
    )
    assert [r.code for r in ct.filter_report_control(control, scope).orderBy("position").collect()] == ["B", "C"]
    hidden = ct.filter_report_control(control, scope, hide_discontinued=False, hide_never=True, text="b")
    assert [r.code for r in hidden.collect()] == ["B"]


def test_top_operators_keep_ranking_positions_when_only_positive(spark):
    raw = reports(spark, [
        {"report_id": str(i), "operator": op, "started_at": ts(2), "hours": h}
        for i, (op, h) in enumerate([("a", 5.0), ("b", 0.0), ("c", 10.0), ("d", -1.0)])
    ])
    totals = mt.operator_totals(cl.clean_reports(raw))
    ranked = {r.operator: r.position for r in mt.operator_ranking(totals).collect()}
    top = ex.top_operators(totals, k=20, positive_only=True).orderBy("position").collect()
    assert [(r.operator, r.position, r.pct_of_leader) for r in top] == [("c", 1, 100.0), ("a", 2, 50.0)]
    assert all(ranked[r.operator] == r.position for r in top)


def test_machine_history_for_chosen_codes(spark):
    from rigwatch.operators import board as bd

    links = spark.createDataFrame([("A", "m1"), ("B", "m2"), ("C", None)], "code string, machine_id string")
    rep = cl.clean_reports(reports(spark, [
        {"report_id": "r1", "machine_id": "m1", "started_at": ts(2), "hours": 1.0},
        {"report_id": "r2", "machine_id": "m2", "started_at": ts(20), "hours": 2.0},
    ]))
    fuel = cl.clean_refuels(refuels(spark, [{"refuel_id": "f1", "machine_id": "m1", "litres": 5.0}]))
    got = bd.machine_history(links, rep, fuel, dt.date(2025, 3, 1), dt.date(2025, 3, 10), codes=["A"]).collect()
    assert sorted((r.code, r.source, r.in_period) for r in got) == [("A", "refuel", False), ("A", "report", True)]


def test_period_ignores_dropped_copies_of_a_report(spark):
    raw = reports(spark, [
        {"report_id": "r1", "started_at": ts(5), "src_order": 1},
        {"report_id": "r1", "started_at": ts(1), "src_order": 2},  # a later copy, dropped by cleaning
        {"report_id": "r2", "started_at": None, "src_order": 3},
        {"report_id": "r2", "started_at": ts(9), "src_order": 4},
        {"report_id": None, "started_at": ts(7), "src_order": 5},
        {"report_id": None, "started_at": ts(12), "src_order": 6},  # only the first NULL-ID row is kept
    ])
    row = cl.reported_period(raw).first()
    assert (row.period_start.day, row.period_end.day) == (5, 9)
    assert cl.resolve_period(cl.clean_reports(raw)) == (row.period_start, row.period_end)


def test_a_period_without_reports_is_red(spark, odd_dir):
    from datetime import date

    from rigwatch.plans.fleet import Fleet

    health = Fleet.load(spark, odd_dir, start=date(1990, 1, 1), end=date(1990, 1, 2)).fleet_health.first()
    assert (health.reporting, health.health_pct, health.band) == (0, 0.0, "red")


def test_a_refuel_with_a_padded_machine_meets_its_report(spark):
    from datetime import date, datetime

    from rigwatch.operators import cleaning, control
    from rigwatch.sources.schemas import FUEL_REFUELS, WORK_REPORTS
    from rigwatch.sources.tables import conform

    day = datetime(2025, 5, 5, 8)
    reports = spark.createDataFrame([("r", "m1", day, 0)], "report_id string, machine_id string, started_at timestamp_ntz, src_order long")
    refuels = spark.createDataFrame(
        [("a", "m1 ", day, 10.0, 0), ("b", "m2 ", day, 10.0, 1), ("b", "m2", day, 10.0, 2)],
        "refuel_id string, machine_id string, refuel_date timestamp_ntz, litres double, src_order long",
    )
    idle = control.idle_refuel_machines(
        cleaning.clean_reports(conform(reports, WORK_REPORTS)),
        cleaning.clean_refuels(conform(refuels, FUEL_REFUELS)),
        date(2025, 5, 1),
        date(2025, 5, 31),
    )
    assert [(r.machine_id, r.litres) for r in idle.collect()] == [("m2", 10.0)]


def _shift(user, start, end, machine="M-1"):
    return {"report_id": f"{user}{start}{end}{machine}", "user_id": user, "machine_id": machine, "started_at": start, "ended_at": end}


def test_shifts_that_touch_do_not_overlap(spark):
    rows = [_shift("u", ts(1, 8), ts(1, 12)), _shift("u", ts(1, 11), ts(1, 15), None), _shift("u", ts(1, 15), ts(1, 16))]
    found = au.overlapping_shifts(cl.clean_reports(reports(spark, rows))).collect()
    assert [tuple(r) for r in found] == [("u", ts(1, 8), ts(1, 15), 2, 2, 1.0)]


def test_shifts_overlap_across_midnight_and_through_others(spark):
    rows = [
        _shift("u", ts(1, 20), ts(2, 4)), _shift("u", ts(2, 3), ts(2, 9)), _shift("u", ts(2, 8), ts(2, 12)),
        _shift("v", ts(1, 20), ts(2, 4)), _shift("v", ts(2, 4), ts(2, 9)), _shift("v", ts(1, 1), ts(3, 1)),
    ]
    found = au.overlapping_shifts(cl.clean_reports(reports(spark, rows))).collect()
    assert [tuple(r) for r in found] == [("u", ts(1, 20), ts(2, 12), 3, 1, 2.0)]
