"""Strict and quarantining loads of CSV deliveries written by the tests (made-up records)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bedcount.sources import publish
from bedcount.sources.delivery import read_delivery_lines
from bedcount.sources.loads import MalformedDeliveryError, load_raw_table, quarantine_load, read_loaded

GOOD = [
    "﻿building_id,name,address,has_ac,has_dining,_ingested_at",
    '7,"Hall, North","1 ""Main"" St",TRUE,false,2026-12-02T02:00:00Z',
    "8, Padded ,,True,,2026-12-02T02:00:00.123456Z",
    '9,"","  ",FALSE,TRUE,2026-12-02T02:00:00.5Z',
]
BAD = [
    "10,x,y,yes,TRUE,2026-12-02T02:00:00Z",            # yes is not a boolean
    " 11 ,x,y,TRUE,TRUE,2026-12-02T02:00:00Z",         # padded number
    '12,"open,y,TRUE,TRUE,2026-12-02T02:00:00Z',       # unterminated quote
    "13;x;y;TRUE;TRUE;2026-12-02T02:00:00Z",           # wrong delimiter
    "14,x,y,TRUE,TRUE,2026-02-30T02:00:00Z",           # no such day
    "15,x,y,TRUE,TRUE",                                 # a field short
    "16,x,y,TRUE,TRUE,2026-12-02 02:00:00",            # another date format
    "9223372036854775808,x,y,TRUE,TRUE,2026-12-02T02:00:00Z",  # beyond 64 bits
    '17,x"y,z,TRUE,TRUE,2026-12-02T02:00:00Z',         # quote inside an unquoted field
]


def _write(base, table, lines, name="part-00000.csv", crlf=False):
    folder = os.path.join(base, "landing", "2026-12-02", table)
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(end.join(lines) + end)


def test_line_numbering(spark, tmp_path):
    _write(str(tmp_path), "raw_buildings", GOOD, crlf=True)
    _write(str(tmp_path), "raw_buildings", GOOD[:2], name="part-00001.csv")
    rows = read_delivery_lines(spark, str(tmp_path), "landing/*/*/*.csv").collect()
    got = sorted((r["file_name"], r["line_no"]) for r in rows)
    assert got == sorted([("landing/2026-12-02/raw_buildings/part-00000.csv", i) for i in range(1, 5)]
                         + [("landing/2026-12-02/raw_buildings/part-00001.csv", i) for i in range(1, 3)])


def test_strict_load_types_fields(spark, tmp_path):
    _write(str(tmp_path / "in"), "raw_buildings", GOOD, crlf=True)
    df = load_raw_table(spark, str(tmp_path / "in"), "raw_buildings", str(tmp_path / "wh"))
    rows = sorted(df.collect(), key=lambda r: r["building_id"])
    assert [tuple(r) for r in rows] == [
        (7, "Hall, North", '1 "Main" St', True, False, dt.datetime(2026, 12, 2, 2, 0)),
        (8, " Padded ", None, True, None, dt.datetime(2026, 12, 2, 2, 0, 0, 123456)),
        (9, "", "  ", False, True, dt.datetime(2026, 12, 2, 2, 0, 0, 500000)),
    ]


@pytest.mark.parametrize("bad", BAD)
def test_strict_load_refuses_and_keeps_previous(spark, tmp_path, bad):
    root = str(tmp_path / "wh")
    _write(str(tmp_path / "first"), "raw_buildings", GOOD)
    load_raw_table(spark, str(tmp_path / "first"), "raw_buildings", root)
    before = publish.current_version(spark, root)
    _write(str(tmp_path / "second"), "raw_buildings", GOOD[:2] + [bad])
    with pytest.raises(MalformedDeliveryError):
        load_raw_table(spark, str(tmp_path / "second"), "raw_buildings", root)
    assert publish.current_version(spark, root) == before
    assert read_loaded(spark, root, "raw_buildings").count() == 3


def test_reload_gives_same_table(spark, tmp_path):
    _write(str(tmp_path / "in"), "raw_buildings", GOOD)
    root = str(tmp_path / "wh")
    first = sorted(tuple(r) for r in load_raw_table(spark, str(tmp_path / "in"), "raw_buildings", root).collect())
    second = sorted(tuple(r) for r in load_raw_table(spark, str(tmp_path / "in"), "raw_buildings", root).collect())
    assert first == second


def test_quarantine_load_splits_lines(spark, tmp_path):
    _write(str(tmp_path / "in"), "raw_buildings", GOOD + BAD + [GOOD[1]])
    _write(str(tmp_path / "in"), "raw_rooms", ["building_id,room_number,num_beds,private_bathrooms,has_kitchen,_ingested_at",
                                               "7,007,2,TRUE,FALSE,2026-12-02T02:00:00Z"])
    root = str(tmp_path / "wh")
    for _ in range(2):
        counts = {r["file_name"]: tuple(r)[1:] for r in quarantine_load(spark, str(tmp_path / "in"), root).collect()}
    assert counts == {
        "landing/2026-12-02/raw_buildings/part-00000.csv": ("raw_buildings", 13, 4, 9),
        "landing/2026-12-02/raw_rooms/part-00000.csv": ("raw_rooms", 1, 1, 0),
    }
    assert read_loaded(spark, root, "raw_buildings").count() == 4
    assert publish.read_current(spark, root, "quarantine").count() == 9
    assert read_loaded(spark, root, "raw_rooms").first()["room_number"] == "007"


def test_line_numbering_across_file_splits(spark, tmp_path):
    lines = [f"{i},name {i},addr,TRUE,FALSE,2026-12-02T02:00:00Z" for i in range(1, 400)]
    _write(str(tmp_path), "raw_buildings", [GOOD[0]] + lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_delivery_lines(spark, str(tmp_path), "landing/*/*/*.csv")
        assert df.rdd.getNumPartitions() > 5
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    numbered = sorted((r["line_no"], r["line"]) for r in rows)
    assert [n for n, _ in numbered] == list(range(1, 401))
    assert numbered[1][1].startswith("1,") and numbered[-1][1].startswith("399,")
