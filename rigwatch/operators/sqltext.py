"""Shared pieces of the reference SQL kept next to each operator.

Each operator module carries, as a top-level ``*_SQL`` constant, an
independent statement of what it computes in portable SQL (DuckDB dialect)
over the raw tables ``work_reports``, ``fuel_refuels``, ``machine_catalog``,
``work_sites`` and ``fleet_roster``. The test suite runs those statements with
DuckDB and compares them with the Spark operators. The fragments below are the
SQL forms of the column expressions in ``rigwatch.functions``.
"""

from __future__ import annotations

# Same white-space set as rigwatch.functions.text.WHITESPACE_CLASS, RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm_site(x: str) -> str:
    return f"coalesce(upper(regexp_replace({strip(x)}, '{WS}+', ' ', 'g')), '')"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def round_even(x: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def round_exact(x: str, places: int) -> str:
    return f"CAST(printf('%.{places}f', {x}) AS DOUBLE)"


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """``WITH a AS (...), b AS (...) body``; later CTEs may use earlier ones."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
