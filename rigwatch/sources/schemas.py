"""Declared schemas of the five fleet tables.

Files are read against these: a declared column the file lacks becomes a typed
NULL column, a column the file has but the schema does not passes through.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WORK_REPORTS = _schema(
    ("report_id", S),
    ("machine_id", S),
    ("machine_label", S),
    ("machine_type", S),
    ("user_id", S),
    ("operator", S),
    ("started_at", TS),
    ("ended_at", TS),
    ("hours", D),
    ("site_text", S),
    ("description", S),
    ("synced_at", TS),
    ("src_order", L),
)

FUEL_REFUELS = _schema(
    ("refuel_id", S),
    ("machine_id", S),
    ("refuel_date", TS),
    ("refueled_at", TS),
    ("litres", D),
    ("odometer", D),
    ("site_ref", S),
    ("user_id", S),
    ("synced_at", TS),
    ("src_order", L),
)

MACHINE_CATALOG = _schema(
    ("machine_id", S),
    ("machine_name", S),
    ("machine_type", S),
    ("raw_code", S),
    ("equipment_family", S),
    ("status", S),
    ("hour_meter", D),
    ("km_meter", D),
    ("hours_updated_at", TS),
    ("km_updated_at", TS),
    ("hour_meter_at", TS),
    ("km_meter_at", TS),
    ("updated_at", TS),
    ("src_order", L),
)

WORK_SITES = _schema(
    ("site_id", S),
    ("site_name", S),
    ("src_order", L),
)

FLEET_ROSTER = _schema(
    ("code", S),
    ("family", S),
    ("group_order", I),
    ("subgroup_order", I),
    ("unit_order", I),
)

# Exports that are landed as they are and never queried: users, contracts and
# machine arrivals and departures. Their columns are not declared.
PASS_THROUGH = ("users", "contracts", "machine_movements")

# Table name -> (declared schema, required?)
TABLES: dict[str, tuple[T.StructType, bool]] = {
    "work_reports": (WORK_REPORTS, True),
    "fuel_refuels": (FUEL_REFUELS, True),
    "machine_catalog": (MACHINE_CATALOG, True),
    "work_sites": (WORK_SITES, False),
    "fleet_roster": (FLEET_ROSTER, False),
}
