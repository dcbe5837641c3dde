"""The ten models of the warehouse, wired together.

``core_models`` gives the four staging views and the two intermediate
models; ``mart_models`` builds the four marts from whichever intermediate
DataFrames it is handed (computed in place, or read back from stored
tables).  Everything is lazy: nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bedcount.operators import intermediate, marts, staging
from bedcount.sources.raw import RawTables

STAGING_MODELS = ("stg_buildings", "stg_rooms", "stg_students", "stg_assignments")
INTERMEDIATE_MODELS = ("int_assignments_enhanced", "int_room_occupancy")
CORE_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS
#: Distinct occupants per room, which both room occupancy and a check need.
ROOM_OCCUPANTS = "_room_occupants"
MART_MODELS = (
    "fct_building_availability",
    "fct_student_assignments",
    "fct_assignments_daily",
    "fct_assignment_activity_daily",
)
ALL_MODELS = CORE_MODELS + MART_MODELS


def core_models(raw: RawTables) -> dict[str, DataFrame]:
    """Staging views and the two intermediate models, computed from the raw snapshots."""
    models = staging.stage_all(raw)
    models["int_assignments_enhanced"] = intermediate.int_assignments_enhanced(
        models["stg_assignments"], models["stg_students"], models["stg_rooms"], models["stg_buildings"]
    )
    models["int_room_occupancy"] = intermediate.int_room_occupancy(
        models["stg_rooms"], models["stg_buildings"], models["stg_assignments"]
    )
    return models


def mart_models(core: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts over the intermediate models in ``core``."""
    placements = marts.fct_student_assignments(core["int_assignments_enhanced"])
    return {
        "fct_building_availability": marts.fct_building_availability(core["int_room_occupancy"]),
        "fct_student_assignments": placements,
        "fct_assignments_daily": marts.fct_assignments_daily(placements),
        "fct_assignment_activity_daily": marts.fct_assignment_activity_daily(
            core["int_assignments_enhanced"]
        ),
    }


def all_models(raw: RawTables) -> dict[str, DataFrame]:
    """All ten models, computed in place from the raw snapshots."""
    core = core_models(raw)
    return {**core, **mart_models(core)}
