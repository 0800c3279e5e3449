"""Every published result as a job of (spark, root): read the fleet tables under
``root``, compute one result over all of them, return it as a DataFrame.

The period defaults to the data's own first and last work date and "today"
to the day after the last one (see ``Fleet``). Each job selects its published
columns in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigwatch.plans.fleet import Fleet
from rigwatch.session import work_dir


def _fleet(spark: SparkSession, root: str) -> Fleet:
    return Fleet.load(spark, root)


FACTS = ("clean_reports", "clean_refuels")
ROLLUPS = ("report_days", "refuel_days")


def _staged(spark: SparkSession, root: str, name: str, names: tuple[str, ...] = Fleet.STAGED) -> Fleet:
    """A Fleet whose intermediates ``names`` are landed once, for results that
    read them from many branches."""
    return Fleet.load(spark, root).stage(work_dir(spark, name), names)


def _cols(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


# ---------------------------------------------------------------- cleaning


def clean_reports(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned work reports: rows with a start time, first row per report ID, stripped keys, work date."""
    return _fleet(spark, root).clean_reports


def clean_refuels(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned refuels: positive litres, stripped machine IDs, first remaining row per refuel ID."""
    return _fleet(spark, root).clean_refuels


def clean_machines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned catalog: rows with a machine ID, stripped ID and status, every row kept."""
    return _fleet(spark, root).clean_machines


def history_reports(spark: SparkSession, root: str) -> DataFrame:
    """Lightly typed reports for history rules: every row with a machine and a start time, missing hours as 0."""
    return _fleet(spark, root).history_reports


def history_refuels(spark: SparkSession, root: str) -> DataFrame:
    """Lightly typed refuels for history rules: every row with a machine, missing litres as 0, refuel day."""
    return _fleet(spark, root).history_refuels


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The data's own period: first and last work date and the number of days."""
    return _fleet(spark, root).period_bounds


def period_reports(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reports within the period."""
    return _fleet(spark, root).period_reports


def production_machines(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of machines in production."""
    return _fleet(spark, root).production_machines


# ---------------------------------------------------------------- metrics


def machine_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours, active days, last report and report count per machine ID, label and type."""
    return _fleet(spark, root).machine_hours


def fuel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean litres, refuel count and latest refuel time per machine."""
    return _fleet(spark, root).fuel_totals


def fuel_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Fuel totals with the machine's catalog name and type."""
    return _fleet(spark, root).fuel_consumption


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per work date: distinct machines and operators, hours and reports."""
    return _fleet(spark, root).daily_activity


def approx_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity with sketch-based distinct counts, for very long histories."""
    return _fleet(spark, root).approx_daily_activity


def daily_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Fleet litres per day within the period."""
    return _fleet(spark, root).daily_fuel


def trend_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, mean and maximum of daily machines, hours and litres over the period's days with data."""
    return _fleet(spark, root).trend_stats


def period_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: hours in the period and hours per active day."""
    return _fleet(spark, root).period_hours


def period_litres(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: litres refuelled within the period."""
    return _fleet(spark, root).period_litres


def operator_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Operators ranked by total hours, with days, reports, machines and hours per day."""
    return _fleet(spark, root).operator_ranking


def site_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per work site and day: machines seen, reports, report hours and litres."""
    return _fleet(spark, root).site_activity


def fuel_per_hour_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and week: hours, litres and litres per reported hour."""
    return _fleet(spark, root).fuel_per_hour_trend


def operator_machine_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours, reports and active days of each operator on each machine in the period."""
    return _fleet(spark, root).operator_machine_hours


def approx_litres_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: refuel count and approximate median and 95th percentile of litres."""
    return _fleet(spark, root).approx_litres_quantiles


# ---------------------------------------------------------------- alerts


def silent_machines(spark: SparkSession, root: str) -> DataFrame:
    """Production machines that never reported or fell silent for 24 hours before the fleet's latest report."""
    return _cols(
        _fleet(spark, root).silent_machines,
        "machine_id", "machine_name", "machine_type", "status", "last_report_at",
        "silent_hours", "alert_type", "description", "threshold_hours",
    )


def unusual_refuels(spark: SparkSession, root: str) -> DataFrame:
    """Refuels above 2.5 times their machine's mean, for machines with more than two refuels."""
    return _cols(
        _fleet(spark, root).unusual_refuels,
        "refuel_id", "machine_id", "refuel_date", "litres", "mean_litres", "alert_type", "description",
    )


def all_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All batch alerts, silent machines then unusual refuels, in one schema."""
    return _fleet(spark, root).all_alerts


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per type plus a total row."""
    return _fleet(spark, root).alert_counts


def filter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, optionally of one type."""
    return _fleet(spark, root).filter_alerts


# ---------------------------------------------------------------- roster


def machine_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog machine's fleet code taken from its free-form code text."""
    return _cols(_fleet(spark, root).machine_codes, "src_order", "machine_id", "raw_code", "code")


def ordered_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster codes numbered in fleet order."""
    return _fleet(spark, root).ordered_roster


def roster_links(spark: SparkSession, root: str) -> DataFrame:
    """Each roster code linked to the first catalog machine carrying it."""
    return _fleet(spark, root).roster_links


def reporting_scope(spark: SparkSession, root: str) -> DataFrame:
    """Machines that must report: on the roster, outside exempt families, one per code."""
    return _fleet(spark, root).reporting_scope


# ---------------------------------------------------------------- sites


def site_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Valid site lookup: one name per well-formed site ID, the last row winning."""
    return _fleet(spark, root).site_dimension


def refuel_sites(spark: SparkSession, root: str) -> DataFrame:
    """Each refuel's site reference resolved to a normalized site name."""
    return _fleet(spark, root).refuel_sites


def site_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, every dated site event from reports and refuels, numbered in time order."""
    return _fleet(spark, root).site_timeline


def site_history(spark: SparkSession, root: str) -> DataFrame:
    """The site history in long form, one numbered row per site value."""
    return _fleet(spark, root).site_history


def site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: most frequent site, event count and number of sites."""
    return _fleet(spark, root).site_summary


def site_stays(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, runs of consecutive events at one site: where it stayed, from when to when."""
    return _fleet(spark, root).site_stays


def site_changes(spark: SparkSession, root: str) -> DataFrame:
    """Roster machines whose recent events show a change of work site, by three ordered rules."""
    return _fleet(spark, root).site_changes


# ---------------------------------------------------------------- control


def report_control(spark: SparkSession, root: str) -> DataFrame:
    """In-scope machines not reporting today: days since the last report, critical or follow-up."""
    return _fleet(spark, root).report_control


def unreported_refuel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive refuel days of a machine with no report in between."""
    return _fleet(spark, root).unreported_refuel_pairs


def refuel_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: refuel pairs without reports and the span they cover."""
    return _fleet(spark, root).refuel_gap_summary


def idle_refuel_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines that refuelled on days without a report in the period, most litres first."""
    return _fleet(spark, root).idle_refuel_machines


def daily_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per in-scope machine and day: reports, hours, litres and whether it reported."""
    return _fleet(spark, root).daily_ledger


def recent_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope machine's ten latest ledger rows."""
    return _fleet(spark, root).recent_ledger


def control_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered alerts per report-control machine: silence, then fuel without reports."""
    return _staged(spark, root, "control_alerts", ROLLUPS).control_alerts


def control_counts(spark: SparkSession, root: str) -> DataFrame:
    """Report-control headline: critical and follow-up machines, machines with refuel pairs, latest report."""
    return _staged(spark, root, "control_counts", ROLLUPS).control_counts


def filter_report_control(spark: SparkSession, root: str) -> DataFrame:
    """Report-control rows without discontinued machines, with status and family."""
    return _fleet(spark, root).filter_report_control


# ---------------------------------------------------------------- usage


def last_known_state(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: last report time, last known operator and last known site."""
    return _fleet(spark, root).last_known_state


def days_since_report(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: whole days from its last report to the start of the period's last day."""
    return _fleet(spark, root).days_since_report


def utilization_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: mean and spread of positive daily hours over the last 30 days, with labels."""
    return _fleet(spark, root).utilization_profile


def recently_active(spark: SparkSession, root: str) -> DataFrame:
    """Machines with a report or refuel in the ten days before the period end."""
    return _fleet(spark, root).recently_active


def fleet_period_usage(spark: SparkSession, root: str) -> DataFrame:
    """Roster machines with period hours, litres and litres per hour."""
    return _fleet(spark, root).fleet_period_usage


def operational_status(spark: SparkSession, root: str) -> DataFrame:
    """Per roster code: no data, no activity, low output or active."""
    return _fleet(spark, root).operational_status


def inactive_machines(spark: SparkSession, root: str) -> DataFrame:
    """Roster machines in production silent for more than seven days."""
    return _fleet(spark, root).inactive_machines


# ---------------------------------------------------------------- board


def machine_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Per roster code: the ordered site-change, inactivity and usage indicators."""
    return _staged(spark, root, "machine_indicators").machine_indicators


def fleet_board(spark: SparkSession, root: str) -> DataFrame:
    """The fleet board: one row per roster code with status, last state, usage and indicators."""
    return _staged(spark, root, "fleet_board").fleet_board


def filter_fleet_board(spark: SparkSession, root: str) -> DataFrame:
    """Fleet board rows selected by family, status, alarm and search text."""
    return _staged(spark, root, "filter_fleet_board").filter_fleet_board


def fleet_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over the fleet board: roster size, machines per status, site alarms."""
    return _staged(spark, root, "fleet_status_counts").fleet_status_counts


def machine_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per roster machine: board row plus last report time and latest refuel date."""
    return _staged(spark, root, "machine_profile").machine_profile


def machine_history(spark: SparkSession, root: str) -> DataFrame:
    """Every report and refuel of linked roster machines, flagged in or out of the period."""
    return _fleet(spark, root).machine_history


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Values offered as filters: families, alert types, statuses and equipment families."""
    return _staged(spark, root, "facet_values", FACTS).facet_values


# ---------------------------------------------------------------- executive


def low_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Machine-hour rows averaging under four hours per active day."""
    return _fleet(spark, root).low_utilization


def fleet_health(spark: SparkSession, root: str) -> DataFrame:
    """Machines that reported in the period against production catalog rows, with a band."""
    return _fleet(spark, root).fleet_health


def reporting_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Share of production machines that reported in the period."""
    return _fleet(spark, root).reporting_compliance


def period_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures for the period."""
    return _staged(spark, root, "period_kpis", FACTS).period_kpis


def executive_assessment(spark: SparkSession, root: str) -> DataFrame:
    """The recommended action from silence, low use, unusual refuels and health."""
    return _staged(spark, root, "executive_assessment", FACTS).executive_assessment


def operator_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Operator headline: number ranked, mean and maximum hours, top operator."""
    return _fleet(spark, root).operator_kpis


def fuel_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fuel headline: total litres, rows, mean of per-machine means, top consumer."""
    return _fleet(spark, root).fuel_kpis


def day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """The two latest days with data compared for machines and hours."""
    return _fleet(spark, root).day_over_day


def fuel_share(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest fuel consumers with their share of all litres and of the leader's."""
    return _fleet(spark, root).fuel_share


def top_machines(spark: SparkSession, root: str) -> DataFrame:
    """Five machine-hour rows with the most hours and their percent of the leader."""
    return _fleet(spark, root).top_machines


def top_operators(spark: SparkSession, root: str) -> DataFrame:
    """Five best-ranked operators with their percent of the leader."""
    return _fleet(spark, root).top_operators


def top_fuel_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Twenty machines with the most litres, named by catalog name or ID."""
    return _fleet(spark, root).top_fuel_consumers


def attention_list(spark: SparkSession, root: str) -> DataFrame:
    """Short lists for attention: longest-silent machines and lowest users."""
    return _fleet(spark, root).attention_list


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """The daily digest as (section, position, label, value) rows."""
    return _staged(spark, root, "daily_digest", FACTS).daily_digest


def machine_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per machine ID: hours, fuel, last state, usage verdict and silence."""
    return _fleet(spark, root).machine_scorecard


# ---------------------------------------------------------------- audit and maintenance


def control_history(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the period: machines up to date, to follow up and critical."""
    return _fleet(spark, root).control_history


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Resubmitted reports and what their latest version changed."""
    return _fleet(spark, root).report_revisions


def overlapping_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Operators' shifts that overlap, with the hours claimed more than once."""
    return _fleet(spark, root).overlapping_shifts


def service_due(spark: SparkSession, root: str) -> DataFrame:
    """Estimated hour meters and the services that fell due since the last reading."""
    return _fleet(spark, root).service_due


def fuel_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's litres per hour against the median of its type."""
    return _fleet(spark, root).fuel_peers


# ---------------------------------------------------------------- trends and patterns


def late_report_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The latest days' reports and hours, with what is still to arrive."""
    return _fleet(spark, root).late_report_estimate


def usage_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each machine's daily hours changed level most."""
    return _fleet(spark, root).usage_shifts


def site_fuel_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Litres that each site will refuel in the coming weeks."""
    return _fleet(spark, root).site_fuel_forecast


def refuel_fills(spark: SparkSession, root: str) -> DataFrame:
    """Hours that each machine worked from one refuel to the next."""
    return _fleet(spark, root).refuel_fills


def peak_site_machines(spark: SparkSession, root: str) -> DataFrame:
    """Most machines at work on each site at once, and when."""
    return _fleet(spark, root).peak_site_machines


def downtime_causes(spark: SparkSession, root: str) -> DataFrame:
    """Causes of standstill that operators name, per machine."""
    return _fleet(spark, root).downtime_causes


def alert_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, families and sites that occur together more often than chance."""
    return _staged(spark, root, "alert_patterns").alert_patterns
