"""The fleet rules as DataFrame functions.

- ``cleaning``  typed, cleaned and lightly typed facts; periods; machine-day rollups
- ``metrics``   machine hours, fuel totals, daily activity, operator ranking, site and week views
- ``alerts``    silent production machines and unusual refuels
- ``roster``    fleet codes from catalog text, roster order, roster links, reporting scope
- ``sites``     site lookup, refuel sites, site timeline, stays, summary, site-change rules
- ``control``   report control, refuel pairs without reports, daily ledger, control alerts
- ``usage``     last known state, utilization profile, recent activity, operational status
- ``board``     the fleet board and what is read off it
- ``executive`` headline figures, health, compliance, top lists, digest, scorecard
- ``ordering``  global and per-key numbering that never gathers a key in one task

Each module keeps, next to its operators, ``*_SQL`` constants that state the
same results in DuckDB SQL over the raw tables; the test suite compares them.
"""
