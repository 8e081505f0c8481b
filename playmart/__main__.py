"""Run one job from the command line and write its result, or ingest from brokers.

    python -m playmart <module>.<job> <tables folder> <output folder> [--format parquet] [--set name=value ...]
    python -m playmart ingest <brokers> <lake folder> <checkpoint folder>

``<module>`` is one of the ``playmart.jobs`` modules (star, dashboard, reports,
lake, staging, lasting, live, analytics). ``--set`` gives a job's own arguments, such as the
``day`` of a daily load, or the ``target`` folder of tables that should last. ``ingest`` reads
Kafka until one of its queries ends. The session comes from ``spark-submit`` or
the local defaults; its ``spark.checkpoint.dir`` must name shared storage on a
cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from playmart.config import build_session

JOB_MODULES = ("star", "dashboard", "reports", "lake", "staging", "lasting", "live", "analytics")


def _ingest(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="playmart ingest", description="Ingest all topics from Kafka.")
    parser.add_argument("brokers", help="host:port, several joined by commas")
    parser.add_argument("lake", help="folder that gets one subfolder per topic")
    parser.add_argument("checkpoints", help="folder of the queries' checkpoints; a restart continues from them")
    args = parser.parse_args(argv)
    lake = importlib.import_module("playmart.jobs.lake")
    lake.ingest_from_brokers(build_session(app_name="playmart-ingest"), args.brokers, args.lake, args.checkpoints)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["ingest"]:
        return _ingest(argv[1:])
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job, for example dashboard.top_songs")
    parser.add_argument("tables", help="folder holding the staged tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    if module_name not in JOB_MODULES or not job_name:
        parser.error(f"job must be <module>.<job> with module one of {', '.join(JOB_MODULES)}")
    job = getattr(importlib.import_module(f"playmart.jobs.{module_name}"), job_name)
    own = dict(pair.partition("=")[::2] for pair in args.set)
    if unknown := own.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no argument {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"playmart-{job_name}")
    result = job(spark, args.tables, **own)
    result.write.mode("overwrite").format(args.format).option("header", True).save(args.output)


if __name__ == "__main__":
    main()
