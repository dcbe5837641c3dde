"""Derived keys of rooms and assignments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def room_key(building_id: Column, room_number: Column) -> Column:
    """``<building_id>-<room_number>``, the room number verbatim; null if either is null."""
    return F.concat(building_id.cast("string"), F.lit("-"), room_number)


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("long").cast("string"), 2, "0")


def instant_text_from_micros(micros: Column) -> Column:
    """UTC text of an instant given as epoch microseconds (see :func:`instant_text`)."""
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = ((micros - of_day) / F.lit(_MICROS_PER_DAY)).cast("int")
    fraction = F.pmod(micros, F.lit(1_000_000))
    clock = F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit(" "),
        _two_digits(F.floor(of_day / F.lit(3_600_000_000))), F.lit(":"),
        _two_digits(F.floor(of_day / F.lit(60_000_000)) % 60), F.lit(":"),
        _two_digits(F.floor(of_day / F.lit(1_000_000)) % 60),
    )
    fraction_text = (
        F.when(fraction == 0, F.lit(""))
        .when(fraction % 1000 == 0,
              F.concat(F.lit("."), F.lpad((fraction / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))
    )
    return F.when(micros.isNotNull(), F.concat(clock, fraction_text, F.lit("+00")))


def instant_text(ts: Column) -> Column:
    """An instant as UTC text: ``yyyy-MM-dd HH:mm:ss``, a fraction, then ``+00``.

    The fraction is absent for whole seconds, three digits for whole
    milliseconds and six digits otherwise.  Computed from the epoch
    microseconds with plain string functions, so the result does not depend
    on the session time zone and stays in generated code.
    """
    return instant_text_from_micros(F.unix_micros(ts))


def key_instant_micros(assigned_at: Column, ingested_at: Column) -> Column:
    """Epoch microseconds of the instant an assignment key uses: placement time, else load time."""
    return F.unix_micros(F.coalesce(assigned_at, ingested_at))


def assignment_key_from_micros(student_id: Column, building_id: Column, room_number: Column,
                               micros: Column) -> Column:
    """Hex MD5 of ``student|building|room|instant`` with the instant as epoch microseconds.

    ``concat`` (not ``concat_ws``) keeps the key null when the instant is null.
    """
    return F.md5(
        F.concat(
            student_id.cast("string"), F.lit("|"),
            building_id.cast("string"), F.lit("|"),
            room_number, F.lit("|"),
            instant_text_from_micros(micros),
        )
    )


def assignment_key(student_id: Column, building_id: Column, room_number: Column,
                   assigned_at: Column, ingested_at: Column) -> Column:
    """Hex MD5 of ``student|building|room|instant``; the instant falls back to the ingestion time."""
    return assignment_key_from_micros(student_id, building_id, room_number,
                                      key_instant_micros(assigned_at, ingested_at))
