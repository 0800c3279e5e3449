"""Thresholds and word lists used by the rules, with the fleet's usual values."""

from __future__ import annotations

from dataclasses import dataclass

# Status strings that mean "in production" in the machine catalog. Both
# spellings occur in exports; matching is exact (case and accents count).
PRODUCTION_STATES = ("En producción", "En Producción")

# Catalog equipment families that are not expected to file work reports.
REPORT_EXEMPT_EQUIPMENT_FAMILIES = ("CAMIONETA",)

# Roster families that never raise a site-change alarm: pickups, road and
# service trucks (every truck except dump trucks) and generators.
SITE_CHANGE_EXEMPT_FAMILIES = (
    "Camioneta",
    "Camión Aljibe",
    "Camión Ganadero",
    "Camión Mixer",
    "Camión Plano",
    "Camión Pluma",
    "Camión Plano/Pluma",
    "Camión Slurry",
    "Tracto Camión",
    "Camión Imprimad",
    "Generador",
)

# Word prefix of quad-bike codes ("CUATRI 01"), which use a space or hyphen
# and adopt the roster's spelling.
QUAD_PREFIX = "CUATRI"

ALERT_NO_REPORT = "NO_REPORT"
ALERT_UNUSUAL_FUEL = "UNUSUAL_FUEL"

# Days-since value that report control uses for "never reported".
NEVER_REPORTED_DAYS = 999


@dataclass(frozen=True)
class FleetParams:
    """Every threshold the operators use. Defaults are the fleet's usual rules.

    - ``production_states``: catalog statuses that mean "in production".
    - ``silent_hours``: hours before the fleet's latest report that make a machine silent.
    - ``unusual_fuel_factor``, ``unusual_fuel_min_refuels``: a refuel is unusual above
      factor x its machine's mean, for machines with more than the minimum refuels.
    - ``low_utilization_limit``: hours per active day below which use is low.
    - ``report_exempt_families``: catalog equipment families that need not report.
    - ``site_change_exempt_families``: roster families that never raise a site alarm.
    - ``site_change_window``: how many latest events the first site-change rule reads.
    - ``recent_activity_days``: days before the period end that count as recent activity.
    - ``utilization_days``, ``utilization_min_days``: the utilization window, and the days
      of data a machine needs for its usage indicator.
    - ``inactive_days``: days without reports after which a production machine is inactive.
    - ``critical_days``: days without reports from which report control is critical.
    - ``health_green``, ``health_yellow``: percent bands for health and compliance.
    - ``quad_prefix``: the word that starts quad-bike codes.
    """

    production_states: tuple[str, ...] = PRODUCTION_STATES
    silent_hours: int = 24
    unusual_fuel_factor: float = 2.5
    unusual_fuel_min_refuels: int = 2
    low_utilization_limit: float = 4.0
    report_exempt_families: tuple[str, ...] = REPORT_EXEMPT_EQUIPMENT_FAMILIES
    site_change_exempt_families: tuple[str, ...] = SITE_CHANGE_EXEMPT_FAMILIES
    site_change_window: int = 5
    recent_activity_days: int = 10
    utilization_days: int = 30
    utilization_min_days: int = 5
    inactive_days: int = 7
    critical_days: int = 5
    health_green: float = 90.0
    health_yellow: float = 70.0
    quad_prefix: str = QUAD_PREFIX


DEFAULT_PARAMS = FleetParams()
