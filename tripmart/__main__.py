"""Command line: run the layer jobs or a single query from a scheduler.

    python -m tripmart refresh <landing_dir> [--new-files] [--workspace-key KEY] [--database NAME]
    python -m tripmart mart <short_name> [--schema NAME] [--catalog NAME] [--show N]
    python -m tripmart query <name> <raw_parquet_dir> [--table NAME] [--show N] [--out DIR]
    python -m tripmart check-headers <landing_dir>
    python -m tripmart list

``refresh`` loads every yearly CSV file under ``landing_dir``, cleans the
four tables and publishes the fact and the twelve metrics, in the catalog
database NAME if one is given; with ``--new-files`` it loads only files that are
new or have changed since the last run.  ``mart`` reads a table that was published
under a schema of its own.  ``query`` runs one query over a folder of raw
Parquet tables and shows its first rows or writes it as Parquet; ``query
catalog_scan`` reads the published table that ``--table`` names.  The session comes from ``SparkSession.builder``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``, …) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from tripmart.operators.header_checks import header_drift_check, normalize_headers
from tripmart.plans import ingest, source_jobs
from tripmart.plans.marts import read_mart
from tripmart.sources.raw_files import landing_headers
from tripmart.sources.layers import workspace_for
from tripmart.streaming import source_streams


def _queries() -> dict[str, object]:
    found = {}
    for module in (source_jobs, source_streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "source_dir"] and rest_have_defaults:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load, clean and publish every layer")
    refresh.add_argument("landing_dir")
    refresh.add_argument("--workspace-key", help="name the workspace by this key instead of the landing folder")
    refresh.add_argument("--database", help="publish the gold tables in this catalog database")
    refresh.add_argument("--new-files", action="store_true", help="load only yearly files that are new or have changed")
    mart = sub.add_parser("mart", help="show a published mart by its short name")
    mart.add_argument("name")
    mart.add_argument("--schema", default="travel_marts")
    mart.add_argument("--catalog", help="catalog of the schema; the session's current one by default")
    mart.add_argument("--show", type=int, default=20)
    query = sub.add_parser("query", help="run one query over raw Parquet tables")
    query.add_argument("name")
    query.add_argument("source_dir")
    query.add_argument("--table", help="short name of the published table that catalog_scan reads")
    query.add_argument("--show", type=int, default=20)
    query.add_argument("--out", help="write the result here as Parquet instead of showing it")
    check = sub.add_parser("check-headers", help="list yearly files whose header drifts, before loading")
    check.add_argument("landing_dir")
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    queries = _queries()
    if args.command == "list":
        print("\n".join(queries))
        return 0
    if args.command == "query" and args.table and args.name != "catalog_scan":
        parser.error("--table goes with catalog_scan only")
    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    # Glob paths make Spark log a harmless stack trace at WARN; keep the
    # command's output readable.
    spark.sparkContext.setLogLevel("ERROR")
    if args.command == "check-headers":
        headers = landing_headers(spark, args.landing_dir)
        normalize_headers(headers).where("NOT is_valid").show(100, truncate=False)
        header_drift_check(headers).show(100, truncate=False)
        return 0
    if args.command == "refresh":
        ws = workspace_for(spark, args.workspace_key or args.landing_dir)
        if args.database:
            ws = replace(ws, database=args.database)
        run = ingest.refresh_new_files if args.new_files else ingest.refresh_all_layers
        run(spark, args.landing_dir, ws).show(100, truncate=False)
        return 0
    if args.command == "mart":
        read_mart(spark, args.name, args.schema, args.catalog).show(args.show, truncate=False)
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    options = {"name": args.table} if args.table else {}
    result = queries[args.name](spark, args.source_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
