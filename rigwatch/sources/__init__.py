"""Sources and sinks: fleet tables in, published results out."""

from rigwatch.sources.schemas import TABLES
from rigwatch.sources.sinks import export_view, write_csv, write_table
from rigwatch.sources.tables import FleetTables, MissingTableError, conform, load_tables, read_table

__all__ = [
    "TABLES",
    "FleetTables",
    "MissingTableError",
    "conform",
    "export_view",
    "load_tables",
    "read_table",
    "write_csv",
    "write_table",
]
