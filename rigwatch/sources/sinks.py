"""Writing results: tables and CSV files, and display or export views.

Results are always written, empty ones included (as a header-only CSV or an
empty typed Parquet table), so a rerun never leaves a stale file from an
earlier run behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` in ``fmt`` (parquet, csv, json, orc)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(
            header=True, emptyValue="", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_by_date(df: DataFrame, path: str, date_col: str, tie: str) -> None:
    """Overwrite ``path`` as Parquet with one folder per value of ``date_col``.

    Rows are first range-partitioned on (date, ``tie``), so each task writes a
    contiguous slice of dates (few files per folder) and a busy day is still
    split over several tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(date_col), F.col(tie))
    ranged.write.mode("overwrite").partitionBy(date_col).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with a header line, UTF-8; an empty result still gets its header."""
    write_table(df, path, "csv")


def export_view(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project and relabel columns for display or export: ``{column: label}`` in order.

    Arrays (such as the board's indicators) become comma-separated text, since
    spreadsheets and CSV files have no list type.
    """
    types = dict(df.dtypes)
    cols = []
    for name, label in columns.items():
        c = F.col(name)
        if types[name].startswith("array"):
            c = F.array_join(c, ", ")
        cols.append(c.alias(label))
    return df.select(*cols)


# Display labels of the fleet board, in board order.
FLEET_BOARD_VIEW = {
    "position": "#",
    "code": "Code",
    "family": "Family",
    "operational_status": "Status",
    "last_operator": "Last operator",
    "last_site": "Last site",
    "hours": "Hours",
    "hours_per_day": "Hours per day",
    "litres": "Litres",
    "litres_per_hour": "Litres per hour",
    "indicators": "Indicators",
    "reason": "Site change",
    "days_since_report": "Days since report",
}

# Display labels of the operator ranking.
OPERATOR_RANKING_VIEW = {
    "position": "#",
    "operator": "Operator",
    "total_hours": "Hours",
    "active_days": "Days",
    "report_count": "Reports",
    "machine_count": "Machines",
    "hours_per_day": "Hours per day",
}

# Display labels of the alert table.
ALERTS_VIEW = {
    "alert_type": "Alert",
    "machine_id": "Machine",
    "machine_name": "Name",
    "description": "Description",
    "last_report_at": "Last report",
    "refuel_date": "Refuel date",
    "litres": "Litres",
}

# Columns of the tables that users download. Operators, fuel and alerts go out whole.
FLEET_BOARD_DOWNLOAD = (
    "position",
    "code",
    "family",
    "operational_status",
    "last_operator",
    "hours",
    "litres",
    "litres_per_hour",
    "last_site",
    "indicators",
    "reason",
    "days_since_report",
)
REPORT_CONTROL_DOWNLOAD = (
    "code",
    "equipment_family",
    "machine_type",
    "status",
    "last_report_date",
    "days_since",
    "level",
)
