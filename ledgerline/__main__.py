"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files ledgerline.zip -m ledgerline JOB TABLES_DIR OUT_PATH

``JOB`` is ``module.function`` under ``ledgerline.plans`` or
``ledgerline.streaming`` (for example ``reporting.daily_outcome_summary`` or
``feeds.stream_notifications``); the function is called with the session
and ``TABLES_DIR``, plus any ``--param name=value`` (a date as
``yyyy-mm-dd``, a list as comma-separated words, else text). The result is
written to ``OUT_PATH``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
from datetime import date

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    for package in ("ledgerline.plans", "ledgerline.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function_name):
            return getattr(module, function_name)
    raise SystemExit(f"no such job: {job}")


def parse_param(text: str) -> tuple[str, object]:
    name, _, raw = text.partition("=")
    value: object = raw
    try:
        value = date.fromisoformat(raw)
    except ValueError:
        if "," in raw:
            value = tuple(part for part in raw.split(",") if part)
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_path")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(parse_param(p) for p in args.param)
    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    resolve(args.job)(spark, args.tables_dir, **params).write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
