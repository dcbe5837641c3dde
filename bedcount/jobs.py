"""Ready-to-run jobs: each reads the raw tables in a folder and returns one result.

Every function here takes ``(spark, data_dir)``; ``data_dir`` holds the raw
snapshots as ``<name>.parquet``.  The functions only wire readers to the
transformations in :mod:`bedcount.operators` and :mod:`bedcount.plans`, so
the same transformations serve batch refreshes, reports and tests.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bedcount.operators import (analyses, approx, checks, closures, intermediate, marts, proposals, reports, room_spellings,
                                staging, successive)
from bedcount.plans import alerts, layers, merge, placement_store, quality, repair, replay
from bedcount.plans import delivery_history as history_of_deliveries
from bedcount.plans.models import all_models, core_models
from bedcount.session import configure
from bedcount.sources import deliveries, delivery, publish
from bedcount.sources.raw import read_daily_deliveries, read_landing_lines, read_raw, read_raw_tables
from bedcount.storage import new_run_dir


def _raw(spark: SparkSession, data_dir: str):
    return read_raw_tables(configure(spark), data_dir)


# Staging views.

def stg_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings with an id, names and addresses trimmed."""
    return staging.stg_buildings(read_raw(configure(spark), data_dir, "raw_buildings"))


def stg_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms with a building and number, keyed by room_id."""
    return staging.stg_rooms(read_raw(configure(spark), data_dir, "raw_rooms"))


def stg_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with an id, names trimmed."""
    return staging.stg_students(read_raw(configure(spark), data_dir, "raw_students"))


def stg_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements with student, building and room, plus room and assignment keys."""
    return staging.stg_assignments(read_raw(configure(spark), data_dir, "raw_assignments"))


# Intermediate models.

def _stored(spark: SparkSession, models: dict[str, DataFrame], name: str) -> DataFrame:
    return publish.write_table(models[name], new_run_dir(spark, name), publish.new_version(), name)


def _placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched placements computed in place, so that filters and column choices reach the raw tables."""
    return core_models(_raw(spark, data_dir))["int_assignments_enhanced"]


def int_assignments_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements enriched with student preferences and room and building amenities, stored as a table."""
    return _stored(spark, core_models(_raw(spark, data_dir)), "int_assignments_enhanced")


def int_room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupants, free beds and occupancy rate per room version, stored as a table."""
    return _stored(spark, core_models(_raw(spark, data_dir)), "int_room_occupancy")


# Marts.

def fct_building_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beds, occupants and free beds per building, fullest first."""
    return marts.fct_building_availability(int_room_occupancy(spark, data_dir))


def fct_student_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement report, newest first."""
    return marts.newest_first(_placements(spark, data_dir))


def fct_assignments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement rows per UTC day."""
    return all_models(_raw(spark, data_dir))["fct_assignments_daily"]


def fct_assignment_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students and assignments per UTC day."""
    return all_models(_raw(spark, data_dir))["fct_assignment_activity_daily"]


def partitioned_placement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements and students per building and day, counted on the report as stored by building and week."""
    placements = all_models(_raw(spark, data_dir))["int_assignments_enhanced"]
    return placement_store.placements_by_day(
        placement_store.store_placements(placements, new_run_dir(spark, "placement_report")))


# Data-quality checks.

def _built_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All ten models over freshly stored intermediate tables."""
    core = layers.build_core_layers(_raw(spark, data_dir), new_run_dir(spark, "checks"), publish.new_version(),
                                    register=False)
    return {**core, **layers.build_mart_layers(core, register=False)}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the 42 required columns of the ten models."""
    return checks.check_not_null(_built_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the ten declared unique keys."""
    return checks.check_unique(_built_models(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys without a parent for the three declared foreign keys."""
    return checks.check_relationships(staging.stage_all(_raw(spark, data_dir)))


def check_one_assignment_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with more than one staged placement row."""
    return checks.check_one_assignment_per_student(stg_assignments(spark, data_dir))


def check_positive_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rooms with zero or negative beds."""
    return checks.check_positive_capacity(stg_rooms(spark, data_dir))


def check_capacity_not_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms with more distinct occupants than beds."""
    return checks.check_capacity_not_exceeded(stg_rooms(spark, data_dir), stg_assignments(spark, data_dir))


def check_available_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room occupancy rows with negative free beds."""
    return checks.check_available_beds(int_room_occupancy(spark, data_dir))


def check_preferences_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements lacking an amenity the student wants."""
    return checks.check_preferences_met(_placements(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging columns missing from or mistyped against the type contract."""
    return checks.check_column_types(configure(spark), staging.stage_all(_raw(spark, data_dir)))


# Layer builds and the quality suite, over tables stored in a fresh run folder.

def build_core_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and store the intermediate tables; row count per model."""
    core = layers.build_core_layers(_raw(spark, data_dir), new_run_dir(spark, "core"), publish.new_version())
    return layers.core_row_counts(core)


def build_mart_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts over freshly stored intermediate tables; row count per mart."""
    core = layers.build_core_layers(_raw(spark, data_dir), new_run_dir(spark, "marts"), publish.new_version())
    return layers.mart_row_counts(layers.build_mart_layers(core))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 61 checks over freshly built layers; one row per check."""
    core = layers.build_core_layers(_raw(spark, data_dir), new_run_dir(spark, "quality"), publish.new_version(),
                                    for_checks=True)
    marts_ = layers.build_mart_layers(core)
    return quality.quality_report(spark, {**core, **marts_})


# Reports.

def _availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.building_totals(int_room_occupancy(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals and the overall occupancy rate."""
    return reports.executive_kpis(_availability(spark, data_dir))


def capacity_split_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied and available beds per building."""
    return reports.capacity_split_by_building(_availability(spark, data_dir))


def building_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's rate beside the overall rate."""
    return reports.building_rate_comparison(_availability(spark, data_dir))


def building_capacity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free beds, rooms, beds and amenity counts per building."""
    return reports.building_capacity_detail(_availability(spark, data_dir))


def occupancy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings banded as nearly full (>= 90), normal or largely free (< 50)."""
    return reports.occupancy_bands(_availability(spark, data_dir), low=50, high=90)


def students_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct placed students per building of assignment."""
    return reports.students_by_building(stg_assignments(spark, data_dir))


def placement_detail(spark: SparkSession, data_dir: str, building_ids=(1000,),
                     first_date: str = "2026-08-20", last_date: str = "2026-08-24") -> DataFrame:
    """Placements of the move-in week in the campus complex (parameters adjustable)."""
    return reports.placement_detail(_placements(spark, data_dir), building_ids, first_date, last_date)


def rooms_with_free_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room occupancy rows with free beds."""
    return reports.rooms_with_free_beds(int_room_occupancy(spark, data_dir))


def rooms_matching_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, open rooms and free beds that meet every preference."""
    s = staging.stage_all(_raw(spark, data_dir))
    occupancy = intermediate.int_room_occupancy(s["stg_rooms"], s["stg_buildings"], s["stg_assignments"])
    return reports.rooms_matching_preferences(s["stg_students"], occupancy, s["stg_buildings"])


def unplaced_student_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference matches of students without any placement."""
    core = core_models(_raw(spark, data_dir))
    matching = reports.rooms_matching_preferences(core["stg_students"], core["int_room_occupancy"],
                                                  core["stg_buildings"])
    return reports.unplaced_student_options(matching, core["stg_assignments"])


def unplaced_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waiting list."""
    return reports.unplaced_students(stg_students(spark, data_dir), stg_assignments(spark, data_dir))


def preference_match_rate_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of placements per building meeting all preferences."""
    return reports.preference_match_rate_by_building(_placements(spark, data_dir))


def amenity_gap_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements lacking each wanted amenity, per building."""
    return reports.amenity_gap_by_building(_placements(spark, data_dir))


def amenity_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students wanting and free beds offering each of the 16 amenity combinations."""
    core = core_models(_raw(spark, data_dir))
    return reports.amenity_demand_supply(core["stg_students"], core["int_room_occupancy"],
                                         core["stg_buildings"])


# Investigations.

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and null counts of every raw column."""
    return analyses.null_profile(_raw(spark, data_dir).by_name())


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return analyses.duplicate_raw_rows(_raw(spark, data_dir).by_name())


def late_arriving_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early rows per nightly load."""
    return analyses.late_arriving_assignments(stg_assignments(spark, data_dir))


def daily_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per placement day delivered on time versus finally."""
    return analyses.daily_late_revisions(stg_assignments(spark, data_dir))


def occupancy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative placed students for every day of the placement period."""
    return analyses.occupancy_by_day(stg_assignments(spark, data_dir))


def building_fill_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative students per building by start day."""
    return analyses.building_fill_curve(stg_assignments(spark, data_dir))


def beds_by_room_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity and occupancy per room size."""
    return analyses.beds_by_room_size(int_room_occupancy(spark, data_dir))


def assignment_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment keys shared by different rows."""
    return analyses.assignment_id_collisions(stg_assignments(spark, data_dir))


def conflicting_room_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms listed with differing attributes."""
    return analyses.conflicting_room_versions(stg_rooms(spark, data_dir))


def orphan_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements whose student, room or building is unknown."""
    s = staging.stage_all(_raw(spark, data_dir))
    return analyses.orphan_assignments(s["stg_assignments"], s["stg_students"], s["stg_rooms"],
                                       s["stg_buildings"])


def students_in_several_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students placed in more than one room."""
    return analyses.students_in_several_rooms(stg_assignments(spark, data_dir))


def overbooked_room_occupants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupants of over-capacity rooms."""
    return analyses.overbooked_room_occupants(stg_rooms(spark, data_dir), stg_assignments(spark, data_dir))


def room_number_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room numbers that differ only by padding, case or leading zeros."""
    return analyses.room_number_variants(stg_rooms(spark, data_dir), stg_assignments(spark, data_dir))


def buildings_without_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings absent from availability because they have no rooms."""
    s = staging.stage_all(_raw(spark, data_dir))
    return analyses.buildings_without_rooms(s["stg_buildings"], s["stg_rooms"], s["stg_assignments"])


# Approximate statistics.

def approx_distinct_students_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students and assignments per day."""
    return approx.approx_distinct_students_daily(stg_assignments(spark, data_dir))


def approx_students_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per building."""
    return approx.approx_students_by_building(stg_assignments(spark, data_dir))


def approx_occupancy_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile room rate per building."""
    return approx.approx_occupancy_rate_quantiles(int_room_occupancy(spark, data_dir))


def approx_assignment_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of placement-to-load delay in hours."""
    return approx.approx_assignment_lag_quantiles(stg_assignments(spark, data_dir))


# Delivery validation.

def delivery_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered data line that a strict load would reject."""
    return delivery.malformed_lines(read_landing_lines(configure(spark), data_dir))


# Current placements (latest per student).

def current_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's latest placement."""
    return analyses.current_placements(stg_assignments(spark, data_dir))


def current_building_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students currently in, ever placed in, and moved away from each building."""
    return analyses.current_building_occupancy(stg_assignments(spark, data_dir))


def waiting_list_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplaced students per amenity combination, beside the free beds that satisfy it."""
    core = core_models(_raw(spark, data_dir))
    return reports.waiting_list_by_preference(core["stg_students"], core["int_room_occupancy"],
                                              core["stg_buildings"], core["stg_assignments"])


def student_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose latest placement is in another room than their first."""
    return analyses.student_moves(stg_assignments(spark, data_dir))


def building_amenity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: rows, versions and the resolved A/C and dining flags."""
    return analyses.building_amenity_profile(stg_buildings(spark, data_dir))


# Partial and successive deliveries.

def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building availability after the delivered records replaced those they name."""
    raw = _raw(spark, data_dir)
    merged = merge.merge_delivery(spark, raw, read_landing_lines(spark, data_dir), new_run_dir(spark, "merge"))
    return marts.fct_building_availability(core_models(merged)["int_room_occupancy"])


def placement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each placement began and ended, from successive full deliveries."""
    lines = read_daily_deliveries(configure(spark), data_dir)
    days, tables = successive.complete_days(spark, lines, new_run_dir(spark, "successive"))
    return successive.placement_periods(days, tables["raw_assignments"])


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each full delivery adds, removes or changes, record by record."""
    lines = read_daily_deliveries(configure(spark), data_dir)
    return successive.delivery_changes(*successive.complete_days(spark, lines, new_run_dir(spark, "successive")))


def replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh over every delivered day, with each day's outcome."""
    lines = read_daily_deliveries(configure(spark), data_dir)
    return replay.replay_deliveries(spark, lines, new_run_dir(spark, "replay"))


def published_marts_by_name(spark: SparkSession, data_dir: str, raw_namespace: str = "housing_raw",
                            model_namespace: str = "housing_analytics") -> DataFrame:
    """The placement report as another session reads it by name after a replay."""
    lines = read_daily_deliveries(configure(spark), data_dir)
    log = replay.replay_deliveries(spark, lines, new_run_dir(spark, "replay"), raw_namespace, model_namespace)
    if log.where("outcome = 'published'").isEmpty():
        return all_models(_raw(spark, data_dir))["fct_student_assignments"].limit(0)
    return configure(spark.newSession()).table(f"{model_namespace}.fct_student_assignments")


def delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building availability as of every delivered day, from the deliveries that loaded strictly."""
    root = new_run_dir(spark, "delivery_history")
    _, defects = deliveries.keep_deliveries(spark, read_daily_deliveries(configure(spark), data_dir), root)
    return history_of_deliveries.availability_as_of(spark, root, sorted(defects))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a load or a check began to fail, or passed again."""
    return alerts.quality_alerts(spark, read_daily_deliveries(configure(spark), data_dir), new_run_dir(spark, "alerts"))


# Repairs.

def repair_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and set aside per table and reason, after publishing models that pass all checks."""
    return repair.repair_and_publish(spark, _raw(spark, data_dir), new_run_dir(spark, "repair"))


def propose_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suitable free room for as many as possible of the students whose placement breaks a rule."""
    return repair.propose_moves(spark, _raw(spark, data_dir), new_run_dir(spark, "moves"))


def reconcile_room_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building availability once misspelt room numbers are linked to their rooms, and the students this recovers."""
    raw, root, version = _raw(spark, data_dir), new_run_dir(spark, "reconcile"), publish.new_version()
    before = core_models(raw)
    rows = room_spellings.reconcile_assignments(raw.assignments, before["stg_rooms"])
    rows = publish.write_table(rows, root, version, "raw_assignments")
    publish.write_table(room_spellings.corrected_numbers(rows), root, version, "corrected_numbers")
    publish.publish(spark, root, version)
    after = core_models(replace(raw, assignments=rows.drop("original_room_number")))
    return room_spellings.recovered_availability(*(marts.building_totals(m["int_room_occupancy"]) for m in (before, after)))


# Waiting students.

def propose_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suitable room for as many waiting students as possible."""
    core = core_models(_raw(spark, data_dir))
    return proposals.propose_placements(core["stg_students"], core["stg_assignments"], core["int_room_occupancy"],
                                        core["stg_buildings"])


def building_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, how many more students would lack a suitable bed if it closed."""
    core = core_models(_raw(spark, data_dir))
    changes = closures.closure_changes(core["stg_students"], core["stg_assignments"], core["int_room_occupancy"],
                                       core["stg_buildings"])
    return closures.closure_impact(
        publish.write_table(changes, new_run_dir(spark, "closures"), publish.new_version(), "changes"))
