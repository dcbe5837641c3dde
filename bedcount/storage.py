"""Where jobs keep the tables they write.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would vanish with
the executor that wrote it.  Every run takes a new sub-folder, so a rerun never
reads or overwrites a half-written earlier attempt.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_version_id() -> str:
    """A sortable, unique version name: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/bedcount/{job}/{new_version_id()}"


def run_concurrently(*steps):
    """Run independent Spark actions from separate threads and return their results in order.

    Spark schedules jobs from several threads side by side, so small
    independent writes (one per table) share the cluster instead of queueing.
    The first failure is raised after all steps have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        results, error = [], None
        for future in futures:
            try:
                results.append(future.result())
            except Exception as exc:
                error = error or exc
                results.append(None)
    if error is not None:
        raise error
    return results
