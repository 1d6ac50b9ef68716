"""Run one job over a folder of tables and write its result as Parquet.

    python -m fiscalflow JOB DATA_DIR OUT_DIR [--master local[8]]
    python -m fiscalflow --list

JOB is any public job of ``fiscalflow.plans`` taking ``(spark, data_dir)``,
named ``module.function`` (e.g. ``invoices.revenue_by_state``) or by its
function name alone when that is unique.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from fiscalflow.session import configure

PLAN_MODULES = ("invoices", "benefits", "documents", "registry", "tables")


def available_jobs() -> dict[str, object]:
    jobs = {}
    for mod_name in PLAN_MODULES:
        module = importlib.import_module(f"fiscalflow.plans.{mod_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[f"{mod_name}.{name}"] = fn
    return jobs


def resolve(job: str, jobs: dict[str, object]):
    if job in jobs:
        return jobs[job]
    matches = [k for k in jobs if k.split(".", 1)[1] == job]
    if len(matches) != 1:
        raise SystemExit(f"unknown or ambiguous job {job!r}; try --list")
    return jobs[matches[0]]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fiscalflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; default: the cluster's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    builder = SparkSession.builder.appName(f"fiscalflow {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    resolve(args.job, jobs)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
