"""Linking placements to the rooms that their room numbers only spell differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcount.functions import normal_room_number
from bedcount.operators.marts import AVAILABILITY_COLUMNS, BUILDING_KEYS


def reconcile_assignments(raw_assignments: DataFrame, stg_rooms: DataFrame) -> DataFrame:
    """All raw placements with ``room_number`` corrected where exactly one room is meant.

    A number is corrected if its building has no such room, and exactly one room
    there has the same number but for edge spaces, case and leading zeros.  The
    number as delivered stays in ``original_room_number``.  Rooms are matched by
    building and number, so that placements are shuffled without a longer room key.
    """
    known = stg_rooms.select("building_id", "room_number", F.lit(True).alias("_known")).distinct()
    meant = stg_rooms.groupBy("building_id", normal_room_number(F.col("room_number")).alias("_normal")).agg(
        F.min("room_number").alias("_least"), F.max("room_number").alias("_most")).where("_least = _most").drop("_most")
    rows = raw_assignments.join(known, ["building_id", "room_number"], "left").withColumn(
        "_normal", normal_room_number(F.col("room_number")))
    found = rows.join(meant, ["building_id", "_normal"], "left")
    corrected = F.when(F.col("_known").isNull(), F.col("_least"))
    return found.select(*[F.coalesce(corrected, "room_number").alias(c) if c == "room_number" else F.col(c)
                          for c in raw_assignments.columns], F.col("room_number").alias("original_room_number"))


def corrected_numbers(reconciled: DataFrame) -> DataFrame:
    """Each corrected room number beside the original, with its placements."""
    return reconciled.where("room_number <> original_room_number").groupBy(
        "building_id", "original_room_number", "room_number").agg(F.count("*").alias("placements"))


def recovered_availability(before: DataFrame, after: DataFrame) -> DataFrame:
    """Building availability after a correction, with the students it adds to each building."""
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in BUILDING_KEYS]
    return after.alias("a").join(before.alias("b"), same).select(
        *[f"a.{c}" for c in AVAILABILITY_COLUMNS],
        (F.col("a.total_students") - F.col("b.total_students")).alias("recovered_students"))
