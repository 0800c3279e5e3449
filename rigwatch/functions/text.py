"""Text expressions: Unicode-aware strip and site-name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space when stripping typed text:
# ASCII controls tab..carriage return, the file/group/record/unit separators,
# next-line, and every Unicode space separator (no-break, em, ideographic...).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_RUNS = rf"{WHITESPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL, inner text is kept.

    Spark's ``trim`` only removes the ASCII space, so tabs and no-break spaces
    would survive it.
    """
    return F.regexp_replace(_col(c), _EDGES, "")


def collapse_spaces(c: Column | str) -> Column:
    """Replace every run of white space with a single ASCII space."""
    return F.regexp_replace(_col(c), _RUNS, " ")


def normalize_site(c: Column | str) -> Column:
    """Canonical site name: stripped, upper case, single spaces; NULL or blank -> ''.

    Accents are kept, so 'Cañada' and 'CANADA' stay different sites.
    """
    return F.coalesce(F.upper(collapse_spaces(strip(c))), F.lit(""))
