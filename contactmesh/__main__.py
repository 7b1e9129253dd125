"""Run one job from the command line and write or show its result.

    python -m contactmesh JOB SOURCE_FOLDER [--target TABLE] [--output PATH] [--load-ts TS] [--show N]
    spark-submit --conf spark.checkpoint.dir=<shared folder> -m contactmesh ...

JOB is the name of any job function in ``contactmesh.jobs`` taking a session
and the source folder (for example ``load_all_contacts``, ``check_schema``,
``person_clusters``); ``--list`` prints them. Jobs that keep a contact table work
on the one that ``--target`` names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contactmesh.jobs import (
    analytics,
    approx,
    checks,
    graphs,
    history,
    learned,
    loading,
    operators,
    persons,
    published,
    ranges,
    selection,
    tables,
)

MODULES = (loading, selection, ranges, checks, analytics, history, tables, graphs, approx, learned, operators, persons, published)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contactmesh", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--target", help="contact table, or folder of published contacts, that the job works on")
    parser.add_argument("--load-ts", help="audit time of loads, e.g. 2024-01-01 00:00:00")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} keeps no contact table")
    from contactmesh.session import LOAD_TS_CONF, build_session

    spark = build_session()
    if args.load_ts:
        spark.conf.set(LOAD_TS_CONF, args.load_ts)
    result = jobs[args.job](spark, args.folder, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
