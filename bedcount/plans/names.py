"""Catalog names for stored tables, so other sessions can read them without knowing paths.

Every stored version of a table gets a catalog table of its own, and a view
under the plain name points to the newest one.  Moving a view changes no data
and leaves earlier versions readable by queries that already run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcount.plans.models import ALL_MODELS
from bedcount.sources import publish
from bedcount.sources.loads import accepted_path
from bedcount.sources.raw import RAW_SCHEMAS
from bedcount.storage import run_concurrently


def name_tables(spark: SparkSession, namespace: str, version: str, tables: dict[str, tuple[str, object]]) -> None:
    """Point ``namespace.<name>`` at a stored version; ``tables`` maps names to (path, schema)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    stored = {name: f"{namespace}.{name}_v{version.replace('-', '_')}" for name in tables}
    for name, (path, schema) in tables.items():
        spark.catalog.createTable(stored[name], path=path, source="parquet", schema=schema)
    for name, table in stored.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM {table}")


def name_raw_tables(spark: SparkSession, namespace: str, root: str, version: str) -> None:
    """Name the four raw tables that a strict load stored."""
    name_tables(spark, namespace, version, {t: (accepted_path(root, version, t), s) for t, s in RAW_SCHEMAS.items()})


def store_models(models: dict[str, DataFrame], root: str, version: str) -> dict[str, tuple[str, object]]:
    """Store all ten models whole, side by side, ready to be named."""
    folder = f"{version}/named"
    run_concurrently(*[(lambda m: lambda: publish.write_table(models[m], root, folder, m))(m) for m in ALL_MODELS])
    return {m: (publish.version_path(root, folder, m), models[m].schema) for m in ALL_MODELS}
