"""``Fleet``: the operators wired together over one folder of fleet tables.

Each property is a lazy DataFrame built once per ``Fleet`` and reused, so a
job that asks for several results shares one logical plan per intermediate.
Nothing runs until the caller's action, except resolving a default period,
which is a one-row aggregate, and writing rows that get positions (see
``rigwatch.operators.ordering``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rigwatch.operators import alerts as al
from rigwatch.operators import audit as au
from rigwatch.operators import board as bd
from rigwatch.operators import cleaning as cl
from rigwatch.operators import control as ct
from rigwatch.operators import downtime as dn
from rigwatch.operators import executive as ex
from rigwatch.operators import maintenance as mn
from rigwatch.operators import metrics as mt
from rigwatch.operators import patterns as pt
from rigwatch.operators import presence as pr
from rigwatch.operators import roster as rs
from rigwatch.operators import sites as st
from rigwatch.operators import trends as tr
from rigwatch.operators import usage as us
from rigwatch.params import DEFAULT_PARAMS, FleetParams
from rigwatch.session import landed
from rigwatch.sources import FleetTables, load_tables
from rigwatch.sources.sinks import FLEET_BOARD_DOWNLOAD, REPORT_CONTROL_DOWNLOAD, export_view


class Fleet:
    """All fleet results over one set of tables and one period.

    ``start`` and ``end`` default to the first and last work date of the
    cleaned reports; ``today`` (report control) defaults to the day after the
    last work date, the morning after the export.
    """

    def __init__(
        self,
        tables: FleetTables,
        params: FleetParams = DEFAULT_PARAMS,
        start: dt.date | None = None,
        end: dt.date | None = None,
        today: dt.date | None = None,
    ):
        self.tables = tables
        self.params = params
        self._start, self._end, self._today = start, end, today
        self._landed: set[str] = set()

    def use_cleaned(
        self, clean_reports: DataFrame | None = None, clean_refuels: DataFrame | None = None
    ) -> "Fleet":
        """Use already landed cleaned tables instead of cleaning the raw exports again."""
        if clean_reports is not None:
            self.__dict__["clean_reports"] = clean_reports
            self._landed.add("clean_reports")
        if clean_refuels is not None:
            self.__dict__["clean_refuels"] = clean_refuels
            self._landed.add("clean_refuels")
        return self

    STAGED = ("clean_reports", "clean_refuels", "report_days", "refuel_days")

    def stage(self, folder: str, names: tuple[str, ...] = STAGED) -> "Fleet":
        """Land shared intermediates once and read them back from ``folder``.

        Results such as the fleet board draw on the cleaned facts and the
        machine-day rollups from many branches of one plan; without landing,
        each branch rescans and re-deduplicates the raw exports, and exchange
        reuse does not help because column pruning makes the branches differ.
        Landing also cuts the lineage, so a lost executor recomputes from these
        files. They have no folders per date: results read them once, mostly whole. Call
        it before asking for any result.
        """
        spark = self.tables.work_reports.sparkSession
        for name in names:
            path = f"{folder.rstrip('/')}/{name}"
            # Descriptions are most of a report's bytes, and only ``downtime_causes`` reads them, from the raw reports.
            df = getattr(self, name).drop("description")
            df.write.mode("overwrite").parquet(path)
            self.__dict__[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
            self._landed.add(name)
        return self

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet", **kwargs) -> "Fleet":
        return cls(load_tables(spark, root, fmt), **kwargs)

    # ------------------------------------------------------------ period

    @cached_property
    def period(self) -> tuple[dt.date, dt.date]:
        start, end = self._start, self._end
        if start is None or end is None:
            if "clean_reports" in self._landed:
                found = cl.resolve_period(self.clean_reports)
            else:
                # One aggregate over the raw reports, not the keep-first window.
                row = cl.reported_period(self.tables.work_reports).first()
                found = (row["period_start"], row["period_end"])
            start = start if start is not None else found[0]
            end = end if end is not None else found[1]
        cl.check_period(start, end)
        if start is None or end is None:
            raise ValueError("no cleaned reports, so there is no default period")
        return start, end

    @property
    def start(self) -> dt.date:
        return self.period[0]

    @property
    def end(self) -> dt.date:
        return self.period[1]

    @property
    def today(self) -> dt.date:
        return self._today if self._today is not None else self.end + dt.timedelta(days=1)

    # ------------------------------------------------------------ cleaned facts

    @cached_property
    def clean_reports(self) -> DataFrame:
        return cl.clean_reports(self.tables.work_reports)

    @cached_property
    def clean_refuels(self) -> DataFrame:
        return cl.clean_refuels(self.tables.fuel_refuels)

    @cached_property
    def clean_machines(self) -> DataFrame:
        return cl.clean_machines(self.tables.machine_catalog)

    @cached_property
    def history_reports(self) -> DataFrame:
        return cl.history_reports(self.tables.work_reports)

    @cached_property
    def history_refuels(self) -> DataFrame:
        return cl.history_refuels(self.tables.fuel_refuels)

    @cached_property
    def report_days(self) -> DataFrame:
        return cl.report_days(self.history_reports)

    @cached_property
    def refuel_days(self) -> DataFrame:
        return cl.refuel_days(self.history_refuels)

    @cached_property
    def period_reports(self) -> DataFrame:
        return cl.period_reports(self.clean_reports, self.start, self.end)

    @cached_property
    def period_bounds(self) -> DataFrame:
        return cl.period_bounds(self.clean_reports)

    @cached_property
    def production_machines(self) -> DataFrame:
        return cl.production_machines(self.clean_machines, self.params)

    # ------------------------------------------------------------ metrics

    @cached_property
    def machine_hours(self) -> DataFrame:
        return mt.machine_hours(self.clean_reports)

    @cached_property
    def period_machine_hours(self) -> DataFrame:
        return mt.machine_hours(self.period_reports)

    @cached_property
    def fuel_totals(self) -> DataFrame:
        return mt.fuel_totals(self.clean_refuels)

    @cached_property
    def fuel_consumption(self) -> DataFrame:
        return mt.fuel_consumption(self.fuel_totals, self.clean_machines)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return mt.daily_activity(self.clean_reports)

    @cached_property
    def approx_daily_activity(self) -> DataFrame:
        return mt.daily_activity(self.clean_reports, approximate=True)

    @cached_property
    def period_daily_activity(self) -> DataFrame:
        return mt.daily_activity(self.period_reports)

    @cached_property
    def daily_fuel(self) -> DataFrame:
        return mt.daily_fuel(self.clean_refuels, self.start, self.end)

    @cached_property
    def trend_stats(self) -> DataFrame:
        return mt.trend_stats(self.period_daily_activity, self.daily_fuel)

    @cached_property
    def period_hours(self) -> DataFrame:
        return mt.period_hours(self.period_reports)

    @cached_property
    def period_litres(self) -> DataFrame:
        return mt.period_litres(self.clean_refuels, self.start, self.end)

    @cached_property
    def operator_totals(self) -> DataFrame:
        return mt.operator_totals(self.clean_reports)

    @cached_property
    def operator_ranking(self) -> DataFrame:
        return mt.operator_ranking(self.operator_totals)

    @cached_property
    def period_operator_totals(self) -> DataFrame:
        return mt.operator_totals(self.period_reports)

    @cached_property
    def site_activity(self) -> DataFrame:
        sites = st.refuel_sites(self.clean_refuels, self.site_dimension, carry=("litres",))
        return mt.site_activity(self.clean_reports, sites)

    @cached_property
    def fuel_per_hour_trend(self) -> DataFrame:
        return mt.fuel_per_hour_trend(self.clean_reports, self.clean_refuels)

    @cached_property
    def operator_machine_hours(self) -> DataFrame:
        return mt.operator_machine_hours(self.period_reports)

    @cached_property
    def approx_litres_quantiles(self) -> DataFrame:
        return ex.litres_quantiles(self.clean_refuels)

    # ------------------------------------------------------------ alerts

    @cached_property
    def silent_machines(self) -> DataFrame:
        return al.silent_machines(self.production_machines, self.clean_reports, self.params)

    @cached_property
    def unusual_refuels(self) -> DataFrame:
        return al.unusual_refuels(self.clean_refuels, self.params)

    @cached_property
    def all_alerts_ordered(self) -> DataFrame:
        return al.all_alerts(self.silent_machines, self.unusual_refuels, keep_order=True)

    @cached_property
    def all_alerts(self) -> DataFrame:
        return self.all_alerts_ordered.drop("alert_order")

    @cached_property
    def alert_counts(self) -> DataFrame:
        return al.alert_counts(self.all_alerts)

    @cached_property
    def filter_alerts(self) -> DataFrame:
        return al.filter_alerts(self.all_alerts)

    @cached_property
    def period_alerts(self) -> DataFrame:
        silent = al.silent_machines(self.production_machines, self.period_reports, self.params)
        return al.all_alerts(silent, self.unusual_refuels)

    # ------------------------------------------------------------ roster

    @cached_property
    def machine_codes(self) -> DataFrame:
        return rs.machine_codes(self.clean_machines, self.tables.fleet_roster, self.params)

    @cached_property
    def ordered_roster(self) -> DataFrame:
        return rs.ordered_roster(self.tables.fleet_roster)

    @cached_property
    def roster_links(self) -> DataFrame:
        return rs.roster_links(self.tables.fleet_roster, self.machine_codes)

    @cached_property
    def reporting_scope(self) -> DataFrame:
        return rs.reporting_scope(self.tables.machine_catalog, self.tables.fleet_roster, self.params)

    # ------------------------------------------------------------ sites

    @cached_property
    def site_dimension(self) -> DataFrame:
        return st.site_dimension(self.tables.work_sites)

    @cached_property
    def refuel_sites(self) -> DataFrame:
        return st.refuel_sites(self.history_refuels, self.site_dimension)

    @cached_property
    def site_events(self) -> DataFrame:
        return st.site_events(self.history_reports, self.refuel_sites)

    @cached_property
    def placed_events(self) -> DataFrame:
        """The site events, written once for results that read them several times."""
        return landed(self.site_events, "site-events")

    @cached_property
    def site_timeline(self) -> DataFrame:
        return st.site_timeline(self.site_events)

    @cached_property
    def site_history(self) -> DataFrame:
        return st.site_history(self.history_reports, self.history_refuels)

    @cached_property
    def site_summary(self) -> DataFrame:
        return st.site_summary(self.site_events)

    @cached_property
    def site_stays(self) -> DataFrame:
        return st.site_stays(self.site_timeline)

    @cached_property
    def site_changes(self) -> DataFrame:
        events = self.placed_events
        return st.site_changes(self.roster_links, events, st.site_summary(events), self.params)

    # ------------------------------------------------------------ control

    @cached_property
    def report_control(self) -> DataFrame:
        return ct.report_control(self.reporting_scope, self.report_days, self.today, self.params)

    @cached_property
    def control_history(self) -> DataFrame:
        return ct.control_history(self.reporting_scope, self.report_days, self.start, self.end, self.params)

    @cached_property
    def unreported_refuel_pairs(self) -> DataFrame:
        return ct.unreported_refuel_pairs(
            self.reporting_scope, self.report_days, self.refuel_days, self.start, self.end
        )

    @cached_property
    def refuel_gap_summary(self) -> DataFrame:
        return ct.refuel_gap_summary(self.unreported_refuel_pairs)

    @cached_property
    def idle_refuel_machines(self) -> DataFrame:
        return ct.idle_refuel_machines(self.clean_reports, self.clean_refuels, self.start, self.end)

    @cached_property
    def daily_ledger(self) -> DataFrame:
        return ct.daily_ledger(self.reporting_scope, self.report_days, self.refuel_days)

    @cached_property
    def recent_ledger(self) -> DataFrame:
        return ct.recent_ledger(self.daily_ledger)

    @cached_property
    def control_alerts(self) -> DataFrame:
        return ct.control_alerts(self.report_control, self.refuel_gap_summary)

    @cached_property
    def control_counts(self) -> DataFrame:
        return ct.control_counts(self.report_control, self.unreported_refuel_pairs, self.report_days)

    @cached_property
    def filter_report_control(self) -> DataFrame:
        return ct.filter_report_control(self.report_control, self.reporting_scope)

    # ------------------------------------------------------------ downloads

    @cached_property
    def downloads(self) -> dict[str, DataFrame]:
        """The five tables that users download, with hours and silence within the period."""
        scope = self.reporting_scope.select("code", "equipment_family", "machine_type", "status")
        return {
            "fleet_board": export_view(self.fleet_board, {c: c for c in FLEET_BOARD_DOWNLOAD}),
            "operators": mt.operator_ranking(self.period_operator_totals),
            "fuel": self.fuel_consumption,
            "report_control": self.report_control.join(scope, "code", "left").select(*REPORT_CONTROL_DOWNLOAD),
            "alerts": self.period_alerts,
        }

    # ------------------------------------------------------------ audit and maintenance

    @cached_property
    def data_rules(self) -> dict[str, tuple[DataFrame, DataFrame]]:
        return au.fleet_rules(
            self.clean_reports,
            self.clean_refuels,
            self.clean_machines,
            self.refuel_sites,
            self.site_dimension,
            self.machine_codes,
            self.roster_links,
            self.tables.fleet_roster,
        )

    @cached_property
    def report_revisions(self) -> DataFrame:
        return au.report_revisions(self.tables.work_reports)

    @cached_property
    def overlapping_shifts(self) -> DataFrame:
        return au.overlapping_shifts(self.clean_reports)

    @cached_property
    def service_due(self) -> DataFrame:
        return mn.service_due(self.clean_machines, self.clean_reports)

    @cached_property
    def fuel_peers(self) -> DataFrame:
        return mn.fuel_peers(self.clean_refuels, self.clean_reports, self.clean_machines)

    # ------------------------------------------------------------ trends and patterns

    @cached_property
    def late_report_estimate(self) -> DataFrame:
        return tr.late_report_estimate(self.tables.work_reports, self.end)

    @cached_property
    def usage_shifts(self) -> DataFrame:
        return tr.usage_shifts(self.clean_reports)

    @cached_property
    def site_fuel_forecast(self) -> DataFrame:
        sited = st.refuel_sites(self.clean_refuels, self.site_dimension, carry=("litres",))
        start = tr.forecast_start(self.clean_refuels)
        # Without dated refuels there is nothing to forecast, whatever the week.
        return tr.site_fuel_forecast(sited, start or dt.date.min)

    @cached_property
    def refuel_fills(self) -> DataFrame:
        return pr.refuel_fills(self.clean_refuels, self.clean_reports)

    @cached_property
    def peak_site_machines(self) -> DataFrame:
        return pr.peak_site_machines(self.clean_reports)

    @cached_property
    def downtime_causes(self) -> DataFrame:
        return dn.downtime_causes(cl.clean_reports(self.tables.work_reports))

    @cached_property
    def alert_patterns(self) -> DataFrame:
        traits = pt.machine_traits(
            self.fleet_board, self.control_alerts, self.machine_indicators, self.roster_links, self.unusual_refuels
        )
        return pt.alert_patterns(traits, self.tables.fleet_roster.count())

    # ------------------------------------------------------------ usage

    @cached_property
    def last_known_state(self) -> DataFrame:
        return us.last_known_state(self.report_days)

    @cached_property
    def days_since_report(self) -> DataFrame:
        return us.days_since_report(self.last_known_state, self.end)

    @cached_property
    def utilization_profile(self) -> DataFrame:
        return us.utilization_profile(self.report_days, self.end, self.params)

    @cached_property
    def recently_active(self) -> DataFrame:
        return us.recently_active(self.report_days, self.refuel_days, self.end, self.params)

    @cached_property
    def fleet_period_usage(self) -> DataFrame:
        return us.fleet_period_usage(self.roster_links, self.period_hours, self.period_litres)

    @cached_property
    def operational_status(self) -> DataFrame:
        return us.operational_status(self.fleet_period_usage, self.recently_active, self.params)

    @cached_property
    def inactive_machines(self) -> DataFrame:
        return us.inactive_machines(self.roster_links, self.days_since_report, self.params)

    # ------------------------------------------------------------ board

    @cached_property
    def machine_indicators(self) -> DataFrame:
        return bd.machine_indicators(
            self.roster_links,
            self.site_changes,
            self.inactive_machines,
            self.utilization_profile,
            self.params,
        )

    @cached_property
    def fleet_board(self) -> DataFrame:
        return bd.fleet_board(
            self.ordered_roster,
            self.roster_links,
            self.operational_status,
            self.last_known_state,
            self.fleet_period_usage,
            self.machine_indicators,
            self.site_changes,
            self.days_since_report,
        )

    @cached_property
    def filter_fleet_board(self) -> DataFrame:
        return bd.filter_fleet_board(self.fleet_board)

    @cached_property
    def fleet_status_counts(self) -> DataFrame:
        return bd.fleet_status_counts(self.fleet_board)

    @cached_property
    def machine_profile(self) -> DataFrame:
        return bd.machine_profile(self.fleet_board, self.report_days, self.clean_refuels)

    @cached_property
    def machine_history(self) -> DataFrame:
        return bd.machine_history(
            self.roster_links, self.clean_reports, self.clean_refuels, self.start, self.end
        )

    @cached_property
    def facet_values(self) -> DataFrame:
        return bd.facet_values(self.ordered_roster, self.all_alerts, self.clean_machines)

    # ------------------------------------------------------------ executive

    @cached_property
    def low_utilization(self) -> DataFrame:
        return ex.low_utilization(self.machine_hours, self.params)

    @cached_property
    def period_low_utilization(self) -> DataFrame:
        return ex.low_utilization(self.period_machine_hours, self.params)

    @cached_property
    def fleet_health(self) -> DataFrame:
        return ex.fleet_health(
            self.period_reports, self.clean_machines, self.production_machines, self.params
        )

    @cached_property
    def reporting_compliance(self) -> DataFrame:
        return ex.reporting_compliance(self.period_reports, self.production_machines, self.params)

    @cached_property
    def period_kpis(self) -> DataFrame:
        return ex.period_kpis(
            self.period_reports,
            self.period_machine_hours,
            self.fuel_consumption,
            self.period_operator_totals,
            self.period_alerts,
            self.start,
            self.end,
        )

    @cached_property
    def executive_assessment(self) -> DataFrame:
        return ex.executive_assessment(
            self.period_alerts, self.period_low_utilization, self.fleet_health, self.params
        )

    @cached_property
    def operator_kpis(self) -> DataFrame:
        return ex.operator_kpis(self.operator_totals)

    @cached_property
    def fuel_kpis(self) -> DataFrame:
        return ex.fuel_kpis(self.fuel_consumption)

    @cached_property
    def day_over_day(self) -> DataFrame:
        return ex.day_over_day(self.period_daily_activity)

    @cached_property
    def fuel_share(self) -> DataFrame:
        return ex.fuel_share(self.fuel_consumption)

    @cached_property
    def top_machines(self) -> DataFrame:
        return ex.top_machines(self.machine_hours)

    @cached_property
    def top_operators(self) -> DataFrame:
        return ex.top_operators(self.operator_totals)

    @cached_property
    def top_fuel_consumers(self) -> DataFrame:
        return ex.top_fuel_consumers(self.fuel_consumption)

    @cached_property
    def attention_list(self) -> DataFrame:
        return ex.attention_list(self.silent_machines, self.low_utilization)

    @cached_property
    def daily_digest(self) -> DataFrame:
        return ex.daily_digest(
            self.daily_activity,
            self.top_machines,
            self.operator_totals,
            self.fuel_consumption,
            self.all_alerts_ordered,
        )

    @cached_property
    def machine_scorecard(self) -> DataFrame:
        return ex.machine_scorecard(
            self.clean_reports,
            self.clean_refuels,
            self.clean_machines,
            self.last_known_state,
            self.days_since_report,
            self.utilization_profile,
        )
