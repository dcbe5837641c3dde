"""Streaming jobs reach the batch result whatever the batch split, across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bedcount import jobs
from bedcount.sources.raw import read_raw
from bedcount.streaming import activity


def _arrivals(spark, data_dir, source, parts=4):
    df = read_raw(spark, data_dir, "raw_assignments")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [(df.where(bucket == i), f"{source}/part_{i}") for i in range(parts)]


def _run_in_two_parts(spark, data_dir, tmp_path, start):
    source = str(tmp_path / "source")
    arrivals = _arrivals(spark, data_dir, source)
    for chunk in (arrivals[:2], arrivals[2:]):
        for df, path in chunk:
            df.coalesce(1).write.parquet(path)
        query = start(f"{source}/*")
        query.awaitTermination()
    return str(tmp_path)


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_activity_stream_matches_batch(spark, small_dir, tmp_path):
    out = str(tmp_path / "result")
    _run_in_two_parts(spark, small_dir, tmp_path, lambda src: activity.start(
        spark, src, out, str(tmp_path / "ckpt"), max_files_per_trigger=1))
    _same(activity.current(spark, out), jobs.fct_assignment_activity_daily(spark, small_dir))
