"""Numeric expressions: NaN handling and the two rounding conventions.

Published tables round half to even on the scaled value (``round_even``).
Headline percentages and messages round the exact binary value of the double
to the nearest decimal (``round_exact``), the way a text format does, so
10804 / 80 = 135.05 (stored as 135.0499...) becomes 135.0. Spark's ``round``
is half-up on the decimal expansion and matches neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_even(c: Column | str, places: int) -> Column:
    """Round half to even after scaling by 10**places."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_exact(c: Column | str, places: int) -> Column:
    """Round the exact binary value to ``places`` decimals (correctly rounded text)."""
    text = F.format_number(_col(c), places)
    return F.regexp_replace(text, ",", "").cast("double")
