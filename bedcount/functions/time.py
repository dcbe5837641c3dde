"""Calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


MICROS_PER_DAY = 86_400_000_000


def whole_days(micros: Column) -> Column:
    """Microseconds as days, rounded down; in whole numbers, since doubles can't tell late instants apart."""
    day = F.lit(MICROS_PER_DAY)
    return F.call_function("div", micros - F.pmod(micros, day), day)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(whole_days(F.unix_micros(ts)).cast("int"))
