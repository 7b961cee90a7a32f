"""Run one job from the command line.

    python -m logyard report_monthly_revenue /data/sales --show 20
    python -m logyard report_best_diameter /data/sales --set year=2017 --output /data/out/best

``--output`` saves the result as Parquet (replacing what is there);
otherwise the first ``--show`` rows are printed. ``--set`` gives a job's own
parameters, such as a report's year, dates or length.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from decimal import Decimal

from logyard import jobs
from logyard.session import build_session
from logyard.sources.sinks import save_table


def job_names() -> list[str]:
    """Names of the jobs in ``logyard.jobs``."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def job_parameters(job, given: list[str]) -> dict:
    """``name=value`` texts as arguments of a job, read as the type of their defaults."""
    known = [p for p in inspect.signature(job).parameters.values() if p.kind is not p.KEYWORD_ONLY][2:]
    defaults = {p.name: p.default for p in known}
    values = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in defaults:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {sorted(defaults)}")
        if isinstance(defaults[name], dt.date):
            values[name] = dt.date.fromisoformat(value)
        elif isinstance(defaults[name], int) or (defaults[name] is None and value.isdigit()):
            values[name] = int(value) if value.isdigit() else Decimal(value)
        else:
            values[name] = value
    return values


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or save its result."""
    parser = argparse.ArgumentParser(prog="python -m logyard", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    if argv is None:
        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        print("\n".join(job_names()))
        return 0
    parser.add_argument("job", choices=job_names(), metavar="job",
                        help="job to run (python -m logyard --list shows them)")
    parser.add_argument("folder", help="folder holding the sales tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; may be repeated")
    parser.add_argument("--output", help="save the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    parameters = job_parameters(job, args.set)
    spark = build_session(master=args.master)
    result = job(spark, args.folder, **parameters)
    if args.output:
        save_table(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
