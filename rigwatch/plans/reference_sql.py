"""Index of the reference SQL statements kept beside each operator.

Each value is the DuckDB statement, over the raw fleet tables registered as
views under their own names, that states what the job of the same name in
``rigwatch.plans.queries`` returns with its default parameters. The
approximate jobs have none: their answers are checked against error bounds.
"""

from __future__ import annotations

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

REFERENCE_SQL: dict[str, str] = {
    "clean_reports": cl.CLEAN_REPORTS_SQL,
    "clean_refuels": cl.CLEAN_REFUELS_SQL,
    "clean_machines": cl.CLEAN_MACHINES_SQL,
    "history_reports": cl.HISTORY_REPORTS_SQL,
    "history_refuels": cl.HISTORY_REFUELS_SQL,
    "period_bounds": cl.PERIOD_BOUNDS_SQL,
    "period_reports": cl.PERIOD_REPORTS_SQL,
    "production_machines": cl.PRODUCTION_MACHINES_SQL,
    "machine_hours": mt.MACHINE_HOURS_SQL,
    "fuel_totals": mt.FUEL_TOTALS_SQL,
    "fuel_consumption": mt.FUEL_CONSUMPTION_SQL,
    "daily_activity": mt.DAILY_ACTIVITY_SQL,
    "daily_fuel": mt.DAILY_FUEL_SQL,
    "trend_stats": mt.TREND_STATS_SQL,
    "period_hours": mt.PERIOD_HOURS_SQL,
    "period_litres": mt.PERIOD_LITRES_SQL,
    "operator_ranking": mt.OPERATOR_RANKING_SQL,
    "site_activity": mt.SITE_ACTIVITY_SQL,
    "fuel_per_hour_trend": mt.FUEL_PER_HOUR_TREND_SQL,
    "operator_machine_hours": mt.OPERATOR_MACHINE_HOURS_SQL,
    "silent_machines": al.SILENT_MACHINES_SQL,
    "unusual_refuels": al.UNUSUAL_REFUELS_SQL,
    "all_alerts": al.ALL_ALERTS_SQL,
    "alert_counts": al.ALERT_COUNTS_SQL,
    "filter_alerts": al.FILTER_ALERTS_SQL,
    "machine_codes": rs.MACHINE_CODES_SQL,
    "ordered_roster": rs.ORDERED_ROSTER_SQL,
    "roster_links": rs.ROSTER_LINKS_SQL,
    "reporting_scope": rs.REPORTING_SCOPE_SQL,
    "site_dimension": st.SITE_DIMENSION_SQL,
    "refuel_sites": st.REFUEL_SITES_SQL,
    "site_timeline": st.SITE_TIMELINE_SQL,
    "site_history": st.SITE_HISTORY_SQL,
    "site_summary": st.SITE_SUMMARY_SQL,
    "site_stays": st.SITE_STAYS_SQL,
    "site_changes": st.SITE_CHANGES_SQL,
    "report_control": ct.REPORT_CONTROL_SQL,
    "unreported_refuel_pairs": ct.UNREPORTED_REFUEL_PAIRS_SQL,
    "refuel_gap_summary": ct.REFUEL_GAP_SUMMARY_SQL,
    "daily_ledger": ct.DAILY_LEDGER_SQL,
    "idle_refuel_machines": ct.IDLE_REFUEL_MACHINES_SQL,
    "recent_ledger": ct.RECENT_LEDGER_SQL,
    "control_alerts": ct.CONTROL_ALERTS_SQL,
    "control_counts": ct.CONTROL_COUNTS_SQL,
    "filter_report_control": ct.FILTER_REPORT_CONTROL_SQL,
    "last_known_state": us.LAST_KNOWN_STATE_SQL,
    "days_since_report": us.DAYS_SINCE_REPORT_SQL,
    "utilization_profile": us.UTILIZATION_PROFILE_SQL,
    "recently_active": us.RECENTLY_ACTIVE_SQL,
    "fleet_period_usage": us.FLEET_PERIOD_USAGE_SQL,
    "operational_status": us.OPERATIONAL_STATUS_SQL,
    "inactive_machines": us.INACTIVE_MACHINES_SQL,
    "machine_indicators": bd.MACHINE_INDICATORS_SQL,
    "fleet_board": bd.FLEET_BOARD_SQL,
    "filter_fleet_board": bd.FILTER_FLEET_BOARD_SQL,
    "fleet_status_counts": bd.FLEET_STATUS_COUNTS_SQL,
    "machine_profile": bd.MACHINE_PROFILE_SQL,
    "machine_history": bd.MACHINE_HISTORY_SQL,
    "facet_values": bd.FACET_VALUES_SQL,
    "low_utilization": ex.LOW_UTILIZATION_SQL,
    "fleet_health": ex.FLEET_HEALTH_SQL,
    "reporting_compliance": ex.REPORTING_COMPLIANCE_SQL,
    "period_kpis": ex.PERIOD_KPIS_SQL,
    "executive_assessment": ex.EXECUTIVE_ASSESSMENT_SQL,
    "operator_kpis": ex.OPERATOR_KPIS_SQL,
    "fuel_kpis": ex.FUEL_KPIS_SQL,
    "day_over_day": ex.DAY_OVER_DAY_SQL,
    "fuel_share": ex.FUEL_SHARE_SQL,
    "top_machines": ex.TOP_MACHINES_SQL,
    "top_operators": ex.TOP_OPERATORS_SQL,
    "top_fuel_consumers": ex.TOP_FUEL_CONSUMERS_SQL,
    "attention_list": ex.ATTENTION_LIST_SQL,
    "daily_digest": ex.DAILY_DIGEST_SQL,
    "machine_scorecard": ex.MACHINE_SCORECARD_SQL,
    "control_history": ct.CONTROL_HISTORY_SQL,
    "report_revisions": au.REPORT_REVISIONS_SQL,
    "overlapping_shifts": au.OVERLAPPING_SHIFTS_SQL,
    "service_due": mn.SERVICE_DUE_SQL,
    "fuel_peers": mn.FUEL_PEERS_SQL,
    "late_report_estimate": tr.LATE_REPORT_ESTIMATE_SQL,
    "usage_shifts": tr.USAGE_SHIFTS_SQL,
    "site_fuel_forecast": tr.SITE_FUEL_FORECAST_SQL,
    "refuel_fills": pr.REFUEL_FILLS_SQL,
    "peak_site_machines": pr.PEAK_SITE_MACHINES_SQL,
    "downtime_causes": dn.DOWNTIME_CAUSES_SQL,
    "alert_patterns": pt.ALERT_PATTERNS_SQL,
}
