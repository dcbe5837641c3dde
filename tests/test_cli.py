"""The command line runs queries and the gated refresh (made-up delivery rows)."""

from __future__ import annotations

from bedcount.__main__ import main
from tests.test_refresh import CLEAN, _delivery


def test_query_writes_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["query", "executive_kpis", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_refresh_and_check(spark, tmp_path):
    _delivery(str(tmp_path / "in"), CLEAN)
    assert main(["refresh", str(tmp_path / "in"), str(tmp_path / "wh")]) == 0
    assert main(["check", str(tmp_path / "wh"), "--model", "stg_rooms"]) == 0


def test_load_refuses_malformed_delivery(spark, tmp_path):
    from tests.test_loads import BAD, GOOD, _write
    _write(str(tmp_path / "in"), "raw_buildings", GOOD + BAD[:1])
    assert main(["load", "raw_buildings", str(tmp_path / "in"), str(tmp_path / "wh")]) == 2
    _write(str(tmp_path / "ok"), "raw_buildings", GOOD)
    assert main(["load", "raw_buildings", str(tmp_path / "ok"), str(tmp_path / "wh")]) == 0
