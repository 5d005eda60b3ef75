"""Run one job and save its result.

    python -m gridtally JOB TABLES_FOLDER OUTPUT [--format parquet]

JOB is the name of a job function in ``gridtally.plans`` (for example
``hourly_main_meter_averages`` or ``meter_service``); TABLES_FOLDER holds the
``meter_messages``, ``meter_layouts`` and ``meter_exports`` tables; the result
is written to the new folder OUTPUT; an existing one is an error.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridtally.plans import archives, averages, exports, feed, history, streams
from gridtally.session import configure

PLAN_MODULES = (averages, feed, exports, history, archives, streams)


def find_job(name: str):
    """The job function called ``name``, or None."""
    if name.startswith("_"):
        return None
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__:
            return job
    return None


def _runnable(f) -> bool:
    """Takes (spark, folder) and nothing else without a default."""
    params = list(inspect.signature(f).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "folder"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


def job_names() -> list[str]:
    return sorted(
        n
        for m in PLAN_MODULES
        for n, f in vars(m).items()
        if inspect.isfunction(f) and f.__module__ == m.__name__ and not n.startswith("_") and _runnable(f)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name; one of: " + ", ".join(job_names()))
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None or args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = configure(SparkSession.builder.appName(f"gridtally {args.job}").getOrCreate())
    job(spark, args.tables).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
