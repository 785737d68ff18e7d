"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit tallyho/cli.py similar_movies_strict \\
        --tables s3a://bucket/tables --param movie_id=50 --out s3a://bucket/out/similar-50

The session comes from the submitting environment (master, credentials and
file-system connectors), so any URI scheme Spark can read works for
``--tables`` and ``--out``.  Parameters are ``name=value`` pairs; values are
read as JSON when they parse (numbers, lists, booleans) and as text
otherwise.  Without ``--out`` the first rows are printed.

Streaming jobs run with ``stream``:

    spark-submit tallyho/cli.py stream status_counts \
        --folder s3a://bucket/landing/access --out s3a://bucket/out/status --checkpoint s3a://bucket/ckpt/status
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans import (
    books,
    cities,
    heroes,
    ingest,
    logs,
    movies,
    patients,
    people,
    raters,
    recommend,
    similarity,
    spend,
    traffic,
    weather,
)
from tallyho.session import DEFAULT_CONF
from tallyho.streaming import jobs as stream_jobs

#: Modules whose public ``(spark, tables, ...) -> DataFrame`` functions are jobs.
JOB_MODULES = (
    books, cities, heroes, ingest, logs, movies, patients, people, raters, recommend, similarity, spend, traffic, weather,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name: public functions of ``(spark, tables, ...)`` returning a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if name.startswith("_") or code is None or getattr(fn, "__module__", None) != module.__name__:
                continue
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code.co_varnames[:2] == ("spark", "tables") and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"parameter {pair!r} is not name=value")
        params[key.strip()] = _value(value.strip())
    return params


#: Streaming jobs: name -> runner taking (spark, folder, out, checkpoint, name=..., available_now=...).
STREAMS = {
    "status_counts": stream_jobs.run_status_counts,
    "day_totals": stream_jobs.run_day_totals,
    "hourly_status": stream_jobs.run_hourly_status,
    "movie_counts": stream_jobs.run_movie_counts,
}


def run_stream(argv: list[str]) -> int:
    """``stream NAME --folder F --out O --checkpoint C [--once]``: run a streaming job.

    Without ``--once`` the named query keeps running on newly landed files
    until it is stopped; with it, every file present is processed and the
    query stops.  Restarting with the same checkpoint resumes where it ended.
    """
    parser = argparse.ArgumentParser(prog="tallyho stream", description="Run one streaming job.")
    parser.add_argument("job", choices=sorted(STREAMS))
    parser.add_argument("--folder", required=True, help="folder that new files land in")
    parser.add_argument("--out", required=True, help="result location")
    parser.add_argument("--checkpoint", required=True, help="checkpoint location (shared storage)")
    parser.add_argument("--once", action="store_true", help="process the files present, then stop")
    args = parser.parse_args(argv)
    spark = _session(f"tallyho-stream-{args.job}")
    result = STREAMS[args.job](spark, args.folder, args.out, args.checkpoint, name=args.job, available_now=args.once)
    if args.once:
        result.show(50, truncate=False)
    else:
        result.awaitTermination()
    return 0


def _session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "stream":
        return run_stream(argv[1:])
    parser = argparse.ArgumentParser(prog="tallyho", description="Run one analytics job.")
    parser.add_argument("job", help="job name, e.g. similar_movies_strict")
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value (repeatable)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--mode", default="errorifexists", choices=("errorifexists", "overwrite"))
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; choose from: {', '.join(sorted(registry))}")
    spark = _session(f"tallyho-{args.job}")
    result = registry[args.job](spark, args.tables, **parse_params(args.param))
    if args.out:
        writer = result.write.mode(args.mode).format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
