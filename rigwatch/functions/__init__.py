"""Column expressions shared by the operators: text, rounding and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from rigwatch.functions.numeric import nan_to_null, round_even, round_exact
from rigwatch.functions.text import collapse_spaces, normalize_site, strip
from rigwatch.functions.dates import floor_days_between, midnight

__all__ = [
    "collapse_spaces",
    "floor_days_between",
    "midnight",
    "nan_to_null",
    "normalize_site",
    "round_even",
    "round_exact",
    "strip",
]
