"""The gated refresh and the snapshot history, on deliveries written by the tests (made-up rows)."""

from __future__ import annotations

import os

from bedcount.plans import history
from bedcount.plans.refresh import gated_refresh, published_models
from bedcount.sources import publish

HEADERS = {
    "raw_buildings": "building_id,name,address,has_ac,has_dining,_ingested_at",
    "raw_rooms": "building_id,room_number,num_beds,private_bathrooms,has_kitchen,_ingested_at",
    "raw_students": "student_id,name,wants_ac,wants_dining,wants_kitchen,wants_private_bathroom,_ingested_at",
    "raw_assignments": "student_id,building_id,room_number,assigned_at,_ingested_at",
}
T = "2026-12-01T02:00:00Z"
CLEAN = {
    "raw_buildings": [f"1,Elm Hall,1 Elm Road,TRUE,TRUE,{T}", f"2,Oak Hall,2 Oak Road,FALSE,TRUE,{T}"],
    "raw_rooms": [f"1,101,2,TRUE,TRUE,{T}", f"1,102,1,FALSE,TRUE,{T}", f"2,201,3,FALSE,FALSE,{T}"],
    "raw_students": [f"10,Ana Test,TRUE,TRUE,TRUE,TRUE,{T}", f"11,Bo Test,FALSE,TRUE,FALSE,FALSE,{T}",
                     f"12,Cy Test,,,,,{T}"],
    "raw_assignments": [f"10,1,101,2026-08-20T10:00:00Z,{T}", f"11,2,201,2026-08-21T10:00:00Z,{T}",
                        f"12,1,102,2026-08-21T11:00:00.5Z,{T}"],
}


def _delivery(base, tables):
    for table, lines in tables.items():
        folder = os.path.join(base, "landing", "2026-12-02", table)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-00000.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([HEADERS[table], *lines]) + "\n")


def test_clean_refresh_publishes_and_rerun_is_stable(spark, tmp_path):
    _delivery(str(tmp_path / "in"), CLEAN)
    root = str(tmp_path / "wh")
    first = sorted(tuple(r) for r in gated_refresh(spark, str(tmp_path / "in"), root).collect())
    assert len(first) == 10 and all(r[2] for r in first)
    second = sorted(tuple(r) for r in gated_refresh(spark, str(tmp_path / "in"), root).collect())
    assert first == second
    kpis = published_models(spark, root)["fct_building_availability"].collect()
    assert sum(r["total_beds"] for r in kpis) == 6 and sum(r["total_students"] for r in kpis) == 3


def test_failed_checks_keep_previous_version(spark, tmp_path):
    root = str(tmp_path / "wh")
    _delivery(str(tmp_path / "clean"), CLEAN)
    gated_refresh(spark, str(tmp_path / "clean"), root)
    published = publish.current_version(spark, root)
    overbooked = dict(CLEAN)
    overbooked["raw_assignments"] = CLEAN["raw_assignments"] + [f"11,1,102,2026-08-22T10:00:00Z,{T}"]
    _delivery(str(tmp_path / "over"), overbooked)
    rows = gated_refresh(spark, str(tmp_path / "over"), root).collect()
    assert len(rows) == 10 and not any(r["published"] for r in rows)
    assert publish.current_version(spark, root) == published
    assert published_models(spark, root)["stg_assignments"].count() == 3


def test_malformed_delivery_builds_nothing(spark, tmp_path):
    root = str(tmp_path / "wh")
    broken = dict(CLEAN)
    broken["raw_rooms"] = CLEAN["raw_rooms"] + [f"1,103,two,TRUE,TRUE,{T}"]
    _delivery(str(tmp_path / "in"), broken)
    assert gated_refresh(spark, str(tmp_path / "in"), root).count() == 0
    assert publish.current_version(spark, root) is None


def test_snapshot_history_replaces_only_its_date(spark, small_dir, tmp_path):
    from bedcount import jobs
    path = str(tmp_path / "history")
    availability = jobs.fct_building_availability(spark, small_dir)
    for day in ("2026-12-01", "2026-12-02", "2026-12-01"):
        history.store_snapshot(availability, path, day)
    rows = history.read_history(spark, path).collect()
    n = availability.count()
    assert len(rows) == 2 * n
    assert sorted({str(r["snapshot_date"]) for r in rows}) == ["2026-12-01", "2026-12-02"]


def test_rerun_after_a_stop_midway(spark, tmp_path):
    from bedcount.plans import refresh as refresh_module
    from bedcount.plans.layers import build_core_layers

    _delivery(str(tmp_path / "in"), CLEAN)
    root = str(tmp_path / "wh")
    # A run that stopped after building the core layers: its version is never published.
    version = publish.new_version()
    raw = refresh_module._load_all(spark, str(tmp_path / "in"), root, version,
                                   refresh_module.DELIVERY_PATTERN.format(table="*"))
    build_core_layers(raw, root, version)
    assert publish.current_version(spark, root) is None
    rows = sorted(tuple(r) for r in gated_refresh(spark, str(tmp_path / "in"), root).collect())
    assert all(r[2] for r in rows)
    assert publish.current_version(spark, root) != version
    fresh = sorted(tuple(r) for r in gated_refresh(spark, str(tmp_path / "in"), str(tmp_path / "other")).collect())
    assert rows == fresh


def test_refused_refresh_leaves_every_name_on_the_published_rows(spark, tmp_path):
    from bedcount.plans.models import ALL_MODELS
    root = str(tmp_path / "wh")
    _delivery(str(tmp_path / "clean"), CLEAN)
    assert all(r["published"] for r in gated_refresh(spark, str(tmp_path / "clean"), root).collect())
    before = {m: sorted(map(str, spark.table(m).collect())) for m in ALL_MODELS}
    # Made-up defect: two more students in a room that then holds too many.
    crowded = dict(CLEAN)
    crowded["raw_rooms"] = [line.replace(",2,TRUE", ",0,TRUE") for line in CLEAN["raw_rooms"]]
    crowded["raw_assignments"] = CLEAN["raw_assignments"] + CLEAN["raw_assignments"][-1:]
    _delivery(str(tmp_path / "crowded"), crowded)
    assert not any(r["published"] for r in gated_refresh(spark, str(tmp_path / "crowded"), root).collect())
    assert {m: sorted(map(str, spark.table(m).collect())) for m in ALL_MODELS} == before


def test_history_ignores_a_run_that_stopped_midway(spark, small_dir, tmp_path):
    from bedcount import jobs
    path = str(tmp_path / "history")
    availability = jobs.fct_building_availability(spark, small_dir)
    history.store_snapshot(availability, path, "2026-12-01")
    # What a stopped run leaves: a newer folder with part of the rows and no marker.
    availability.limit(3).write.parquet(f"{path}/snapshot_date=2026-12-01/run=99991231T000000000000-stopped")
    assert history.read_history(spark, path).count() == availability.count()
