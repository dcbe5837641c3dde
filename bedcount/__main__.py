"""Command line: run a query, a strict load, the gated refresh or the quality suite.

Examples::

    python -m bedcount query fct_building_availability /data/housing --output /out/availability
    python -m bedcount load raw_rooms /deliveries /warehouse/raw_rooms
    python -m bedcount refresh /deliveries /warehouse/refresh
    python -m bedcount check /warehouse/refresh --model stg_rooms --fail-fast

Run it with ``python -m bedcount`` where a Spark session can start, or pass
``bedcount/__main__.py`` to ``spark-submit``; the session comes from
``SparkSession.builder``, so cluster settings come from the submitting
environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from bedcount import jobs
from bedcount.session import configure


def _queries() -> list[str]:
    return sorted(name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
                  and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bedcount", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query over a folder of raw tables")
    q.add_argument("name", choices=_queries())
    q.add_argument("data_dir")
    q.add_argument("--output", help="write the result as parquet to this new folder instead of showing it")
    ld = sub.add_parser("load", help="strictly load one raw table from a CSV delivery")
    ld.add_argument("table")
    ld.add_argument("delivery")
    ld.add_argument("warehouse")
    rf = sub.add_parser("refresh", help="gated refresh from a CSV delivery")
    rf.add_argument("delivery")
    rf.add_argument("warehouse")
    ck = sub.add_parser("check", help="run the quality suite over the published refresh")
    ck.add_argument("warehouse")
    ck.add_argument("--model", action="append")
    ck.add_argument("--tag")
    ck.add_argument("--fail-fast", action="store_true")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"bedcount-{args.command}").getOrCreate())
    if args.command == "query":
        result = getattr(jobs, args.name)(spark, args.data_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
        return 0
    if args.command == "load":
        from bedcount.sources.loads import MalformedDeliveryError, load_raw_table
        try:
            rows = load_raw_table(spark, args.delivery, args.table, args.warehouse).count()
        except MalformedDeliveryError as exc:
            print(exc, file=sys.stderr)
            return 2
        print(f"{args.table}: {rows} rows published")
        return 0
    if args.command == "refresh":
        from bedcount.plans.refresh import gated_refresh
        rows = gated_refresh(spark, args.delivery, args.warehouse).collect()
        for row in rows:
            print(f"{row['model']}\t{row['row_count']}\t{'published' if row['published'] else 'held back'}")
        return 0 if rows and all(r["published"] for r in rows) else 1
    from bedcount.plans.quality import quality_report
    from bedcount.plans.refresh import published_models
    report = quality_report(spark, published_models(spark, args.warehouse), select_models=args.model,
                            tag=args.tag, fail_fast=args.fail_fast).collect()
    for row in report:
        print(f"{row['check_name']}\t{row['model']}\t{row['failures']}")
    return 0 if all(r["passed"] for r in report) else 1


if __name__ == "__main__":
    sys.exit(main())
