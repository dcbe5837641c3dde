"""Building availability as of any earlier day, from the deliveries that were kept."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.operators.intermediate import int_room_occupancy
from bedcount.operators.marts import AVAILABILITY_COLUMNS, building_totals
from bedcount.operators.staging import stage_all
from bedcount.plans.models import all_models
from bedcount.sources import publish
from bedcount.sources.deliveries import kept_days, raw_tables_as_of, raw_tables_of_day


def models_as_of(spark: SparkSession, root: str, date: dt.date) -> dict[str, DataFrame]:
    """All ten models, built from the latest delivery kept on or before ``date``."""
    found = raw_tables_as_of(spark, root, date)
    if found is None:
        raise LookupError(f"no delivery up to {date} is kept under {root}")
    return all_models(found[1])


def availability_as_of(spark: SparkSession, root: str, dates: list[dt.date]) -> DataFrame:
    """Building availability as of each date: ``as_of_day``, ``kept_day`` and the columns of the mart.

    A date shows the latest kept day up to it, and has no rows before the first
    one.  Each kept day is computed and stored once, however many dates show it.
    """
    kept = kept_days(spark, root)
    shown = {date: max((day for day in kept if day <= date), default=None) for date in dates}
    version, parts = publish.new_version(), []
    for day in sorted({day for day in shown.values() if day}):
        staged = stage_all(raw_tables_of_day(spark, root, kept[day], day))
        totals = building_totals(int_room_occupancy(staged["stg_rooms"], staged["stg_buildings"], staged["stg_assignments"]))
        parts.append(publish.write_table(totals.withColumn("kept_day", F.lit(day)), root, version, f"availability_{day}"))
    if not parts:
        return spark.createDataFrame([], "as_of_day date, kept_day date, building_id long, building_name string, address string, "
                                         "total_rooms long, total_beds long, total_students long, total_available_beds long, "
                                         "building_occupancy_rate double, rooms_with_private_bathroom long, rooms_with_kitchen long")
    days = spark.createDataFrame([pair for pair in shown.items() if pair[1]], "as_of_day date, kept_day date")
    return reduce(DataFrame.unionByName, parts).join(days, "kept_day").select("as_of_day", "kept_day", *AVAILABILITY_COLUMNS)
