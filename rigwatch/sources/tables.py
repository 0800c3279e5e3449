"""Load the fleet tables from a folder, conformed to the declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rigwatch.sources.schemas import PASS_THROUGH, TABLES


class MissingTableError(FileNotFoundError):
    """A required input table is absent or cannot be read."""


class FleetTables:
    """The raw fleet tables. Each is read on first use (its files listed and its
    schema taken from the footers) and nothing is computed until an action.

    Build it from DataFrames (``FleetTables(work_reports=df, ...)``) or with
    ``load_tables``, which reads from a folder.
    """

    NAMES = tuple(TABLES)

    def __init__(
        self,
        work_reports: DataFrame | None = None,
        fuel_refuels: DataFrame | None = None,
        machine_catalog: DataFrame | None = None,
        work_sites: DataFrame | None = None,
        fleet_roster: DataFrame | None = None,
        paths: tuple[str, ...] = (),
        loader: Callable[[str], DataFrame] | None = None,
    ):
        given = {
            "work_reports": work_reports,
            "fuel_refuels": fuel_refuels,
            "machine_catalog": machine_catalog,
            "work_sites": work_sites,
            "fleet_roster": fleet_roster,
        }
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader
        self.paths = paths

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FleetTables.NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            if loader is None:
                raise AttributeError(f"table {name!r} was not given")
            frames[name] = loader(name)
        return frames[name]

    def require(self) -> "FleetTables":
        """Read every required table now, so a missing one fails before any output."""
        for name, (_, required) in TABLES.items():
            if required:
                getattr(self, name)
        return self

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FleetTables.NAMES}


# As write_table writes it: quotes inside text are doubled, and text may hold line breaks.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}

# Plain decimal or scientific notation, or the words NaN and Infinity. Spark's
# try_cast alone also takes Java number syntax such as '8d'.
NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"


def lenient_cast(c: F.Column, source: T.DataType, target: T.DataType) -> F.Column:
    """Cast ``c`` to ``target``; text that does not parse becomes NULL instead of failing."""
    if source == target:
        return c
    if isinstance(source, T.StringType):
        if isinstance(target, T.NumericType):
            return F.when(c.rlike(NUMBER_TEXT), c.try_cast(target))
        if isinstance(target, (T.TimestampNTZType, T.TimestampType)):
            return F.try_to_timestamp(c).cast(target)
        return c.try_cast(target)
    return c.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their types, add absent ones as typed NULLs.

    Declared columns come first in declared order; columns the schema does not
    know follow unchanged. Text columns (CSV exports) are cast leniently.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = lenient_cast(F.col(field.name), present[field.name], field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    extra = [F.col(n) for n in df.columns if n not in declared]
    return df.select(*cols, *extra)


def _table_path(root: str, name: str, fmt: str) -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read one fleet table; an absent optional table is an empty typed table.

    A missing or unreadable required table raises ``MissingTableError``.
    """
    schema, required = TABLES[name]
    path = _table_path(root, name, fmt)
    try:
        reader = spark.read.format(fmt).options(**(options or {}))
        if fmt == "csv":
            # CSV carries no types: read text under the declared names and cast.
            reader = reader.options(**CSV_OPTIONS)
        df = reader.load(path)
    except AnalysisException as exc:
        if required:
            raise MissingTableError(f"required table {name!r} not readable at {path}") from exc
        return spark.createDataFrame([], schema)
    return conform(df, schema)


def own_columns(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> int:
    """How many columns a table's files have themselves; 0 for an absent optional table."""
    try:
        reader = spark.read.format(fmt)
        return len((reader.options(**CSV_OPTIONS) if fmt == "csv" else reader).load(_table_path(root, name, fmt)).columns)
    except AnalysisException:
        return 0


def read_pass_through(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The pass-through exports present under ``root``, read with their own schemas."""
    out = {}
    for name in PASS_THROUGH:
        path = _table_path(root, name, fmt)
        try:
            reader = spark.read.format(fmt)
            if fmt == "csv":
                reader = reader.options(**CSV_OPTIONS)
            out[name] = reader.load(path)
        except AnalysisException:
            continue
    return out


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> FleetTables:
    """Read the five fleet tables under ``root`` (``<root>/<table>.<fmt>``)."""
    paths = tuple(_table_path(root, name, fmt) for name in TABLES)
    return FleetTables(paths=paths, loader=lambda name: read_table(spark, root, name, fmt))
