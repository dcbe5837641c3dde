"""Column helpers: keys, instants, trimming, rounding and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bedcount.functions import (
    assignment_key, blank_to_null, instant_text, normal_room_number, percent, room_key, utc_date,
)
from tests.rows import ts


def test_instant_text_fraction_digits(spark):
    df = spark.createDataFrame(
        [(ts("2020-01-02 03:04:05"),), (ts("2020-01-02 03:04:05.120"),), (ts("2020-01-02 03:04:05.000120"),),
         (None,)], "t timestamp")
    got = [r[0] for r in df.select(instant_text(F.col("t"))).collect()]
    assert got == ["2020-01-02 03:04:05+00", "2020-01-02 03:04:05.120+00",
                   "2020-01-02 03:04:05.000120+00", None]


def test_assignment_key_vectors(spark):
    rows = [(1, 2, "007", ts("2020-01-02 03:04:05"), None),
            (1, 2, "007", None, ts("2020-01-02 03:04:05.120")),
            (1, 2, "007", ts("2020-01-02 03:04:05.000120"), ts("2021-01-01 00:00:00")),
            (1, 2, "007", None, None)]
    df = spark.createDataFrame(rows, "s long, b long, r string, a timestamp, i timestamp")
    keys = [r[0] for r in df.select(assignment_key(F.col("s"), F.col("b"), F.col("r"), F.col("a"), F.col("i"))).collect()]
    assert keys == ["34e108d76d3807107bcc369d70f3a5b6", "0d2be7702769a716d26f7eb7d3203d27",
                    "e27f323098b51c0f9193a90df6302aa5", None]


def test_instant_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2020-01-02 03:04:05.120"),)], "t timestamp")
        assert df.select(instant_text(F.col("t"))).first()[0] == "2020-01-02 03:04:05.120+00"
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2020, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_room_key_keeps_number_verbatim(spark):
    df = spark.createDataFrame([(1, "007"), (1, "7"), (1, "7 "), (None, "7"), (1, None)], "b long, r string")
    assert [r[0] for r in df.select(room_key(F.col("b"), F.col("r"))).collect()] == ["1-007", "1-7", "1-7 ", None, None]


def test_blank_to_null(spark):
    df = spark.createDataFrame([(" Elm ",), ("",), ("  ",), ("\t Oak ",), ("a  b",), (None,)], "s string")
    assert [r[0] for r in df.select(blank_to_null(F.col("s"))).collect()] == ["Elm", None, None, "Oak", "a  b", None]


def test_normal_room_number(spark):
    df = spark.createDataFrame([(" 0b12 ",), ("000",), ("0",), ("A1",)], "s string")
    assert [r[0] for r in df.select(normal_room_number(F.col("s"))).collect()] == ["B12", "0", "0", "A1"]


def test_percent_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (1, 3), (2, 3), (-1, 8), (0, -1), (3, 2), (1, 0), (1, None), (None, 4), (5, 40000)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [12.5, 33.33, 66.67, -12.5, 0.0, 150.0, None, None, None, 0.01]
    assert str(got[4]) == "0.0"


def test_percent_exact_at_ties(spark):
    # 1/8000 of 100 is 0.0125, a tie at two decimals that binary division can miss.
    df = spark.createDataFrame([(1, 8000), (3, 8000), (5, 8000)], "n long, d long")
    assert [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()] == [0.01, 0.04, 0.06]
