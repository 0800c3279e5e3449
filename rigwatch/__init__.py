"""rigwatch: fleet operations analytics for heavy equipment, on Spark.

Work reports, refuels, a machine catalog, work sites and a roster of fleet
codes go in; machine utilization, fuel use, operator rankings, fleet health,
report control and alerts come out. Every operator is a lazy DataFrame
transformation, so a caller composes them and Catalyst plans the whole job.

Modules:

- ``rigwatch.sources``   read and write the fleet tables (Parquet, CSV, workbooks)
- ``rigwatch.functions`` column expressions shared by the operators
- ``rigwatch.operators`` cleaning, metrics, alerts, sites, roster, control, board
- ``rigwatch.plans``     whole jobs over a folder of tables: batch run, control run,
                         executive refresh, incremental merges
- ``rigwatch.streaming`` Structured Streaming versions of the live monitors
"""

from rigwatch.params import FleetParams

__all__ = ["FleetParams"]
