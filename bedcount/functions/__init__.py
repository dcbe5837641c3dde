"""Column expressions shared by the models: all built-in, so they stay in generated code."""

from bedcount.functions.amenities import AMENITIES, amenity_mask, lacks_wanted_amenity
from bedcount.functions.keys import assignment_key, instant_text, room_key
from bedcount.functions.numeric import percent
from bedcount.functions.text import WHITESPACE, blank_to_null, normal_room_number, strip_whitespace
from bedcount.functions.time import utc_date, whole_days

__all__ = [
    "AMENITIES",
    "WHITESPACE",
    "amenity_mask",
    "assignment_key",
    "blank_to_null",
    "instant_text",
    "lacks_wanted_amenity",
    "normal_room_number",
    "percent",
    "room_key",
    "strip_whitespace",
    "utc_date",
    "whole_days",
]
