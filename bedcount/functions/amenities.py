"""Amenity preferences and their matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four amenities: name, the student's preference column, the placement's column.
AMENITIES = (
    ("ac", "wants_ac", "has_ac"),
    ("dining", "wants_dining", "has_dining"),
    ("kitchen", "wants_kitchen", "has_kitchen"),
    ("private_bathroom", "wants_private_bathroom", "has_private_bathroom"),
)


def is_true(col: Column | str) -> Column:
    """A flag read as a definite boolean: null counts as false."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(False))


def amenity_mask(ac: Column, dining: Column, kitchen: Column, private_bathroom: Column) -> Column:
    """Four flags as a 4-bit integer (ac = 8, dining = 4, kitchen = 2, bathroom = 1); null is false."""
    return (
        F.when(is_true(ac), 8).otherwise(0)
        + F.when(is_true(dining), 4).otherwise(0)
        + F.when(is_true(kitchen), 2).otherwise(0)
        + F.when(is_true(private_bathroom), 1).otherwise(0)
    )


def lacks(want: str, has: str) -> Column:
    """The student wants the amenity and the placement does not have it."""
    return is_true(want) & ~is_true(has)


def lacks_wanted_amenity() -> Column:
    """True when any wanted amenity is missing from the placement."""
    out = None
    for _, want, has in AMENITIES:
        term = lacks(want, has)
        out = term if out is None else (out | term)
    return out
