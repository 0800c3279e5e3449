"""Fleet codes: extracting them from catalog text, ordering and linking the roster.

The roster is the list of codes the fleet is managed by; the catalog names a
machine's code inside free text such as ``[ZQ-203 ABXY12] - ACME``. Codes are
extracted with native regular expressions, then equi-joined, so nothing here
runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import strip
from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import CLEAN_MACHINES_CTE, keep_first
from rigwatch.operators.ordering import numbered
from rigwatch.params import DEFAULT_PARAMS, FleetParams

# A code is 1-4 ASCII letters, a hyphen and the first 1-3 digits, at the start.
_GENERAL_CODE = r"^[A-Za-z]{1,4}-[0-9]{1,3}"


def _quad_code(prefix: str) -> str:
    return rf"(?i)^{prefix}[ -][0-9]+"


def extract_code(raw_code: F.Column, params: FleetParams = DEFAULT_PARAMS) -> F.Column:
    """Struct(code, quad): the code found at the start of the cleaned raw text.

    ``quad`` marks word-prefixed codes ("CUATRI 01"), which later adopt the
    roster's spelling. Blank or unmatched text gives a NULL code.
    """
    s = strip(F.regexp_replace(strip(raw_code), r"^\[+", ""))
    is_quad = F.upper(s).startswith(params.quad_prefix.upper())
    quad = F.nullif(F.regexp_extract(s, _quad_code(params.quad_prefix), 0), F.lit(""))
    general = F.nullif(F.regexp_extract(s, _GENERAL_CODE, 0), F.lit(""))
    return F.struct(
        F.when(is_quad, quad).otherwise(general).alias("code"), is_quad.alias("quad")
    )


def machine_codes(
    machines: DataFrame, roster: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """One row per catalog row with its fleet code (NULL when the text has none)."""
    spelled = roster.groupBy(F.upper("code").alias("_upper")).agg(F.min("code").alias("_roster"))
    df = machines.withColumn("_c", extract_code(F.col("raw_code"), params))
    df = df.withColumn("_upper", F.when(F.col("_c.quad"), F.upper(F.col("_c.code"))))
    df = df.join(spelled, "_upper", "left")
    return df.select(
        "src_order",
        "machine_id",
        "raw_code",
        F.coalesce(F.col("_roster"), F.col("_c.code")).alias("code"),
        "equipment_family",
        "status",
        "machine_type",
    )


def _code_sql(x: str) -> str:
    s = q.strip(f"regexp_replace({q.strip(x)}, '^\\[+', '')")
    return f"""(CASE WHEN upper({s}) LIKE 'CUATRI%'
   THEN nullif(regexp_extract({s}, '(?i)^CUATRI[ -][0-9]+', 0), '')
   ELSE nullif(regexp_extract({s}, '^[A-Za-z]{{1,4}}-[0-9]{{1,3}}', 0), '') END)"""


def _codes_cte(source: str) -> str:
    return f"""SELECT c.src_order, c.machine_id, c.raw_code,
  CASE WHEN upper(c.raw_code_x) LIKE 'CUATRI%' THEN coalesce(r.code, c.code_x) ELSE c.code_x END AS code,
  c.equipment_family, c.status, c.machine_type
FROM (SELECT *, {_code_sql('raw_code')} AS code_x,
        {q.strip(f"regexp_replace({q.strip('raw_code')}, '^\\[+', '')")} AS raw_code_x FROM {source}) c
LEFT JOIN (SELECT upper(code) AS u, min(code) AS code FROM fleet_roster GROUP BY 1) r
  ON upper(c.raw_code_x) LIKE 'CUATRI%' AND upper(c.code_x) = r.u"""


MACHINE_CODES_CTE = {**CLEAN_MACHINES_CTE, "machine_codes": _codes_cte("clean_machines")}
MACHINE_CODES_SQL = q.with_ctes(
    MACHINE_CODES_CTE, "SELECT src_order, machine_id, raw_code, code FROM machine_codes"
)


def ordered_roster(roster: DataFrame) -> DataFrame:
    """Roster rows numbered 1..n by group, subgroup, unit and code."""
    order = [F.col(c).asc() for c in ("group_order", "subgroup_order", "unit_order", "code")]
    return numbered(roster, order).select(
        "position", "code", "family", "group_order", "subgroup_order", "unit_order"
    )


ORDERED_ROSTER_BODY = """SELECT CAST(row_number() OVER (ORDER BY group_order, subgroup_order,
  unit_order, code) AS BIGINT) AS position, code, family, group_order, subgroup_order, unit_order
FROM fleet_roster"""
ORDERED_ROSTER_CTE = {"ordered_roster": ORDERED_ROSTER_BODY}
ORDERED_ROSTER_SQL = ORDERED_ROSTER_BODY


def roster_links(roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Every roster row with the first catalog machine (lowest src_order) carrying its code."""
    first = keep_first(codes.filter(F.col("code").isNotNull()), "code").select(
        "code", "machine_id", "equipment_family", "status"
    )
    return roster.join(first, "code", "left").select(
        "code",
        "family",
        "group_order",
        "subgroup_order",
        "unit_order",
        "machine_id",
        "equipment_family",
        "status",
    )


ROSTER_LINKS_BODY = """SELECT f.code, f.family, f.group_order, f.subgroup_order, f.unit_order,
  m.machine_id, m.equipment_family, m.status
FROM fleet_roster f LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY src_order) AS rn
                 FROM machine_codes WHERE code IS NOT NULL) WHERE rn = 1) m
  ON f.code = m.code"""
ROSTER_LINKS_CTE = {**MACHINE_CODES_CTE, "roster_links": ROSTER_LINKS_BODY}
ROSTER_LINKS_SQL = q.with_ctes(ROSTER_LINKS_CTE, "SELECT * FROM roster_links")


def reporting_scope(
    raw_machines: DataFrame, roster: DataFrame, params: FleetParams = DEFAULT_PARAMS
) -> DataFrame:
    """Catalog machines (as exported, IDs unstripped) that must report: on the roster,
    outside the exempt equipment families, first catalog row per code."""
    codes = machine_codes(raw_machines, roster, params)
    on_roster = codes.join(roster.select("code"), "code", "left_semi")
    exempt = F.col("equipment_family").isin(list(params.report_exempt_families))
    kept = on_roster.filter(~F.coalesce(exempt, F.lit(False)))
    return keep_first(kept, "code").select(
        "code", "machine_id", "equipment_family", "machine_type", "status"
    )


REPORTING_SCOPE_BODY = """SELECT code, machine_id, equipment_family, machine_type, status FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY src_order) AS rn FROM raw_codes
  WHERE code IN (SELECT code FROM fleet_roster)
    AND NOT coalesce(equipment_family IN ('CAMIONETA'), false)) WHERE rn = 1"""
REPORTING_SCOPE_CTE = {
    "raw_codes": _codes_cte("machine_catalog"),
    "reporting_scope": REPORTING_SCOPE_BODY,
}
REPORTING_SCOPE_SQL = q.with_ctes(REPORTING_SCOPE_CTE, "SELECT * FROM reporting_scope")
