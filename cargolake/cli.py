"""Command line: list the batch jobs or run one over a folder of tables.

    python -m cargolake list
    python -m cargolake run delayed_by_origin /data/shipping --show 20
    python -m cargolake run invoice_by_region /data/shipping --output /data/out/invoice_by_region
    python -m cargolake run shipment_file_export /data/shipping --set fmt=csv
    python -m cargolake load /data/exports/shipments.csv shipping.shipment_history

``--set`` passes a parameter of the job, as ``describe`` lists them.

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); the package's SQL defaults are applied on top.
"""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cargolake.plans import analytics_jobs, billing_jobs, network_jobs, scan_jobs, shipment_jobs, upload_jobs
from cargolake.session import build_session
from cargolake.sources.files import ingest_shipment_csv

JOB_MODULES = (shipment_jobs, scan_jobs, upload_jobs, billing_jobs, network_jobs, analytics_jobs)


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def job_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Names and defaults of what a job takes besides its session and folder."""
    return {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}


def parse_settings(settings: list[str]) -> dict[str, object]:
    """``name=value`` pairs; values are Python literals, or text if they are none."""
    parsed = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        try:
            parsed[name] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            parsed[name] = value
    return parsed


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cargolake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="write the result to this folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    describe = sub.add_parser("describe", help="show what a job does and its parameters")
    describe.add_argument("job")
    load = sub.add_parser("load", help="load shipment CSV files into a catalog table")
    load.add_argument("path", help="CSV file or folder with the shipment columns and a header")
    load.add_argument("table")
    load.add_argument("--location", help="folder for the table's files; default: the warehouse")
    args = parser.parse_args(argv)

    jobs = batch_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.command == "load":
        ingest_shipment_csv(build_session("cargolake-load"), args.path, args.table, location=args.location)
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'cargolake list'")
    known = job_parameters(jobs[args.job])
    if args.command == "describe":
        print(inspect.getdoc(jobs[args.job]))
        for name, default in known.items():
            print(f"  {name} = {default!r}")
        return
    settings = parse_settings(args.set)
    if unknown := settings.keys() - known.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    spark = build_session(f"cargolake-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **settings)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
