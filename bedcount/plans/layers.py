"""Building the model layers into a version folder.

The core build stores the two intermediate models as tables (they are the
expensive joins that every mart and check reads) and exposes the staging
models as views over the raw tables.  The mart build defines the four marts
over the stored tables; marts are views, computed when read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.operators.intermediate import occupancy_from_counts, room_occupants
from bedcount.plans.models import (CORE_MODELS, INTERMEDIATE_MODELS, MART_MODELS, ROOM_OCCUPANTS, core_models,
                                   mart_models)
from bedcount.sources import publish
from bedcount.sources.raw import RawTables
from bedcount.storage import run_concurrently


def row_counts(models: dict[str, DataFrame], names) -> DataFrame:
    """(model, row_count) for ``names``, as one lazy union of counts."""
    parts = [models[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("model"), F.col("row_count").cast("long")) for n in names]
    return reduce(DataFrame.unionByName, parts)


def expose(models: dict[str, DataFrame]) -> None:
    """Register each model as a temporary view under its own name."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def build_core_layers(raw: RawTables, root: str, version: str, register: bool = True,
                      for_checks: bool = False) -> dict[str, DataFrame]:
    """Staging views plus the two intermediate models stored under ``root``/``version``.

    Returns the six models, the intermediate ones read back from storage,
    and with ``register`` makes them readable by name.  Building again over
    unchanged inputs writes the same tables.  With ``for_checks`` the occupants per
    room are stored and returned too, so that the quality suite need not count them again.
    """
    models, extra = core_models(raw), {}

    def store_occupancy() -> DataFrame:
        if for_checks:
            extra[ROOM_OCCUPANTS] = publish.write_table(
                room_occupants(models["stg_assignments"]), root, version, ROOM_OCCUPANTS)
            models["int_room_occupancy"] = occupancy_from_counts(
                models["stg_rooms"], models["stg_buildings"], extra[ROOM_OCCUPANTS])
        return publish.write_table(models["int_room_occupancy"], root, version, "int_room_occupancy")

    stored = run_concurrently(
        lambda: publish.write_table(models["int_assignments_enhanced"], root, version, "int_assignments_enhanced"),
        store_occupancy)
    models.update(zip(INTERMEDIATE_MODELS, stored))
    if register:
        expose(models)
    return {**models, **extra}


def build_mart_layers(core: dict[str, DataFrame], register: bool = True) -> dict[str, DataFrame]:
    """The four marts over the stored intermediate models; with ``register``, readable by name."""
    marts = mart_models(core)
    if register:
        expose(marts)
    return marts


def core_row_counts(core: dict[str, DataFrame]) -> DataFrame:
    return row_counts(core, CORE_MODELS)


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    return row_counts(marts, MART_MODELS)


def read_version_models(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """All ten models of a stored version: raw tables and intermediates read, the rest derived."""
    from bedcount.operators import staging
    from bedcount.sources.raw import RAW_TABLES

    from bedcount.sources.loads import accepted_records

    raw = RawTables(*(accepted_records(spark, root, version, t) for t in RAW_TABLES))
    models = staging.stage_all(raw)
    for name in INTERMEDIATE_MODELS:
        models[name] = spark.read.parquet(publish.version_path(root, version, name))
    models.update(mart_models(models))
    return models
