"""Small raw tables built in the tests.  All names, ids and times are made up."""

from __future__ import annotations

import datetime as dt

from bedcount.sources.raw import RAW_SCHEMAS, RawTables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_tables(spark, buildings=(), rooms=(), students=(), assignments=()) -> RawTables:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), RAW_SCHEMAS[name])

    return RawTables(
        frame("raw_buildings", buildings),
        frame("raw_rooms", rooms),
        frame("raw_students", students),
        frame("raw_assignments", assignments),
    )


T0 = ts("2026-12-01 02:00:00")
