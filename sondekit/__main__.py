"""Run one job over a folder of landed tables and write its result.

    python -m sondekit boundary_layer_summary /data/landed /data/out/diagnostics
    python -m sondekit --list

Job names are the ``run_<name>`` functions of the ``sondekit.plans`` modules.
The result is written as Parquet (replacing the output folder) unless
``--format csv`` is given.
"""

from __future__ import annotations

import argparse
import importlib

from sondekit.session import build_session

PLAN_MODULES = ("forecast", "observed", "requests", "catalog", "grids", "loading", "responses", "analytics")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"sondekit.plans.{name}")
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sondekit", description="Run a sondekit job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="output folder")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return
    if not (args.job and args.input and args.output):
        parser.error("job, input and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.input)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
