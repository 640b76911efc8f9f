"""Run a job over a data folder from the command line.

    python -m adresponse JOB DATA_DIR [--output-dir DIR] [--master local[8]] [--show N]

JOB is the name of a job in ``adresponse.plans`` (for example
``train_and_evaluate_click_model``, ``deviance_anova``, ``dedupe_impressions``).
``python -m adresponse --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adresponse.plans import encoding, evaluation, inference, ingest, profiling, sampling, training

MODULES = [encoding, evaluation, inference, ingest, profiling, sampling, training]


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adresponse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output-dir", default=None, help="folder for tables the job writes")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None, help="used only if the session names none")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:38s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")

    from adresponse.session import build_session

    spark = build_session(args.master, app_name=f"adresponse {args.job}", checkpoint_dir=args.checkpoint_dir)
    fn = jobs[args.job]
    kwargs = {"output_dir": args.output_dir} if "output_dir" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
