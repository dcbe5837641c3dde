"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from the ends of names and addresses: space, tab, the
# line breaks (LF, VT, FF, CR, NEL, LS, PS) and the no-break spaces
# (U+00A0, U+2007, U+202F).
WHITESPACE = " \t\n\x0b\x0c\r\u0085\u2028\u2029\u00a0\u2007\u202f"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner text as it is."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(strip_whitespace(col), F.lit(""))


def normal_room_number(col: Column | str) -> Column:
    """Room number without edge white space, upper-cased, leading zeros removed.

    The last character is always kept, so ``000`` becomes ``0``.
    """
    return F.regexp_replace(F.upper(strip_whitespace(col)), r"^0+(?=.)", "")
